"""Unusual visits with their results written out. All visits are made up for the tests."""

import pytest

from searchlens.plans import views
from searchlens.plans.report import search_kpis, search_kpis_by_visitor
from tests.samples import buy, click, hit, session, sessions_df

DAY = "20260510"
BOUGHT = hit(9, "/checkout", products=buy(("p-1", 1, 10)), action="6")

#: Per shape: its hits, and (search, click, net_revenue, bounce) of its searches.
SHAPES = {
    "a search without a phrase ends the one before it": (
        [hit(1, "/", "x"), hit(2, "/", category="search"), hit(3, "/?q=x", products=click("p"))],
        {("x", 0, None, None)},
    ),
    "a search made on its own results page is a bounce": ([hit(1, "/?q=x", "x")], {("x", 0, None, 1)}),
    "the first product listed is credited with a click": (
        [hit(1, "/", "x"), hit(2, "/?q=x", products=[("p", False, 0, 0.0), ("q", True, 0, 0.0)]), BOUGHT],
        {("x", 1, 10.0, None)},
    ),
    "a clicked variant does not match the bought one": (
        [hit(1, "/", "x"), hit(2, "/?q=x", products=click("p-1")), BOUGHT],
        {("x", 1, None, None)},
    ),
    "a purchase before the search counts": (
        [hit(1, "/checkout", products=buy(("p-1", 1, 10)), action="6"), hit(2, "/", "x"),
         hit(3, "/?q=x", products=click("p")), hit(4, "/")],
        {("x", 1, 10.0, None)},
    ),
    "two searches that led to one product are both credited": (
        [hit(1, "/", "x"), hit(2, "/?q=x", products=click("p")), hit(3, "/", "y"), hit(4, "/?q=y", products=click("p")),
         BOUGHT],
        {("x", 1, 10.0, None), ("y", 1, 10.0, None)},
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = views.session_search_stats(
        sessions_df(spark, [session(name, 1, DAY, None, hits) for name, (hits, _) in SHAPES.items()])
    ).collect()
    return {name: {(r.search, r.click, r.net_revenue, r.bounce) for r in rows if r.fullvisitorid == name} for name in SHAPES}


@pytest.mark.parametrize("name", SHAPES)
def test_shape(found, name):
    assert found[name] == SHAPES[name][1]


def test_a_repeated_session_row_counts_twice(spark):
    visit = session("1", 1, DAY, 10, [hit(1, "/", "x"), hit(2, "/?q=x", products=click("p")), BOUGHT])
    row = search_kpis_by_visitor(sessions_df(spark, [visit, visit])).first()
    assert (row.user_revenue, row.search_data[0].freq, row.search_data[0].net_revenue) == (20.0, 2, 20.0)


def test_sessions_without_hits_or_network_are_dropped(spark):
    hits = [hit(1, "/", "x")]
    rows = [session("1", 1, DAY, 1, []), session("2", 1, DAY, 1, None), session("3", 1, DAY, 1, hits, net=None),
            session("4", 1, DAY, 4, hits)]
    assert [r.user_revenue for r in search_kpis(sessions_df(spark, rows), DAY, "shop", "office").collect()] == [4.0]
