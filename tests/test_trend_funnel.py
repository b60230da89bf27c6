"""The search funnel, term trend, refinements and no-click terms on small rows built here.

Each is checked against a brute-force count written out in Python, with odd
rows: a term listed twice in one stored row, NULL terms, empty search data,
repeated rows, and sessions with no hits or a NULL hits list.
"""

from datetime import date, timedelta

from pyspark.sql import types as T

from searchlens.plans import views
from searchlens.schema import RESULTS
from tests.samples import buy, click, hit, session, sessions_df, show

HISTORY = T.StructType([
    T.StructField("run_date", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("user_revenue", T.DoubleType()),
    T.StructField("results", RESULTS),
])


def _row(run_date, terms):
    results = (terms, None, None, None, None, None, None, None)
    return (run_date, run_date, None, results)


def _trend_by_hand(rows, days=7):
    totals = {}
    for run_date, _, _, results in rows:
        merged = {}
        for search, freq, clicks, net, bounce in results[0]:
            m = merged.setdefault(search, [[], [], [], []])
            for acc, v in zip(m, (freq, clicks, net, bounce)):
                if v is not None:
                    acc.append(v)
        for search, m in merged.items():
            t = totals.setdefault((run_date, search), [0, [], [], [], []])
            t[0] += 1
            for acc, vs in zip(t[1:], m):
                acc.extend(vs)

    def total(vs):
        return sum(vs) if vs else None

    def day(d):
        return date(int(d[:4]), int(d[4:6]), int(d[6:8]))

    out = set()
    for (run_date, search), (visitors, *measures) in totals.items():
        lo = day(run_date) - timedelta(days=days - 1)
        running = sum(
            v[0] for (r, s), v in totals.items() if s == search and lo <= day(r) <= day(run_date)
        )
        out.add((run_date, search, visitors, *(total(m) for m in measures), running))
    return out


def test_trend_counts_a_term_once_per_row(spark):
    a1 = ("a", 1, 1, None, 1)
    a2 = ("a", 2, 0, 5.0, None)
    b = ("b", 1, 1, 2.0, 1)
    rows = [
        _row("20260510", [a1, a2, (None, 1, 0, None, None), a2]),
        _row("20260510", [("a", 1, 0, None, None), b]),
        _row("20260510", [("a", 1, 0, None, None), b]),
        _row("20260510", []),
        _row("20260512", [("a", 3, 1, None, None), (None, 2, 1, 1.0, None)]),
        _row("20260516", [b]),
        _row("20260517", [("a", 1, 1, None, None)]),
    ]
    got = {tuple(r) for r in views.search_term_trend(spark.createDataFrame(rows, HISTORY)).collect()}
    assert got == _trend_by_hand(rows)


def test_trend_window_reaches_back_seven_days_only(spark):
    rows = [_row(d, [("x", 1, 0, None, None)]) for d in ["20260501", "20260507", "20260508", "20260514"]]
    got = {r.run_date: r.visitors_7d for r in views.search_term_trend(spark.createDataFrame(rows, HISTORY)).collect()}
    assert got == {"20260501": 1, "20260507": 2, "20260508": 2, "20260514": 2}


def test_funnel_counts_sessions_at_each_step(spark):
    # Made-up shop visits: a searcher who clicks, carts and buys what was clicked.
    bought_clicked = session("1", 1, "20260510", 50, [
        hit(1, "/", products=show("hat-2")),
        hit(2, "/", "shoes"),
        hit(3, "/search?q=shoes", products=click("shoe")),
        hit(4, "/cart", products=show("shoe-1"), action="3"),
        hit(5, "/checkout", products=buy(("shoe-1", 1, 50)), action="6"),
    ])
    buyer_only = session("2", 1, "20260510", 10, [
        hit(1, "/p/hat", products=show("hat-2")),
        hit(2, "/checkout", products=buy(("hat-2", 1, 10)), action="6"),
    ])
    looker = session("3", 1, "20260510", None, [hit(1, "/", "boots"), hit(2, "/search?q=boots")])
    carted_unclicked = session("4", 1, "20260511", None, [
        hit(1, "/", "coats"),
        hit(2, "/search?q=coats", products=show("coat-9")),
        hit(3, "/cart", products=show("coat-9"), action="3"),
    ])
    no_hits = session("5", 1, "20260510", None, [])
    null_hits = session("6", 1, "20260511", None, None)
    rows = [bought_clicked, bought_clicked, buyer_only, looker, no_hits, carted_unclicked, null_hits]
    got = {tuple(r) for r in views.session_search_funnel(sessions_df(spark, rows)).collect()}
    assert got == {
        ("20260510", 5, 3, 2, 2, 3, 2),
        ("20260511", 2, 1, 0, 1, 0, 0),
    }


def test_refinements_pair_each_search_with_the_next(spark):
    # Made-up visits: searches in hit order, with a NULL hit number (first),
    # a search with no label (skipped), a repeated term (not a refinement) and
    # the same pair twice in one session (one session, two refinements).
    one = session("1", 1, "20260510", None, [
        hit(3, "/", "Botas"),
        hit(None, "/", "casaco"),
        hit(4, "/", None, category="search"),
        hit(5, "/", "botas"),
        hit(6, "/", "Casaco"),
        hit(7, "/", "botas"),
        hit(8, "/search?q=botas"),
    ])
    two = session("2", 1, "20260510", None, [hit(1, "/", "casaco"), hit(2, "/", "botas")])
    three = session("3", 1, "20260511", None, [hit(1, "/", "Tênis"), hit(2, "/", "tenis")])
    rows = [one, two, two, three, session("4", 1, "20260511", None, None)]
    got = {tuple(r) for r in views.search_refinements(sessions_df(spark, rows)).collect()}
    # one: casaco, botas, botas, casaco, botas -> (casaco, botas) x2, (botas, casaco) x1
    assert got == {
        ("20260510", "casaco", "botas", 4, 3),
        ("20260510", "botas", "casaco", 1, 1),
    }


def test_no_click_terms_count_sessions_without_a_result_click(spark):
    # Made-up visits: "botas" clicked once out of three sessions, "casaco" never.
    clicked = session("1", 1, "20260510", None, [hit(1, "/", "botas"), hit(2, "/busca?q=botas", products=click("b1"))])
    looked = session("2", 1, "20260510", None, [hit(1, "/", "Botas"), hit(2, "/busca?q=botas", products=show("b1"))])
    both = session("3", 1, "20260510", None, [
        hit(1, "/", "casaco"),
        hit(2, "/p/c1", products=click("c1")),
        hit(3, "/", "botas"),
    ])
    rows = [clicked, looked, both, session("4", 1, "20260510", None, None)]
    got = {tuple(r) for r in views.search_no_click_terms(sessions_df(spark, rows)).collect()}
    assert got == {("20260510", "botas", 3, 2, 2 / 3), ("20260510", "casaco", 1, 1, 1.0)}
