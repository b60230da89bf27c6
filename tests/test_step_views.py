"""Steps of the report and insights from clicks, each on a few made-up visits with the rows written out."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchlens.functions.sql import register_sql_functions
from searchlens.plans import queries, relevance, views
from searchlens.plans.report import session_summaries, visitor_day_terms
from searchlens.sources.sessions import union_sessions
from tests.samples import blank, buy, click, hit, session, sessions_df, show

DAY = "20260510"
#: Searches "Botas", clicks a result, searches without a phrase and buys; its hits are listed out of order.
BUYER = session("1", 7, DAY, 30, [
    hit(3, "/busca?q=Botas", products=click("bt-1")),
    hit(1, "/", products=None),
    hit(2, "/busca?q=Botas", "Botas", products=show("bt-1", None)),
    hit(4, "/", None, category="search"),
    hit(5, "/fim", products=buy(("bt-1-P", 2, 15), ("x", 1, 1)), action="6"),
])
#: Hits without a number, an event of another kind, and a purchase hit without products.
ODD = session("2", 7, DAY, None, [
    hit(None, "/a", "Meias", products=blank()), hit(1, "/b", "Luvas", category="Search"),
    hit(1, None, products=None, action="6"),
])
EMPTY = [session("3", 7, DAY, -1, []), session("4", 7, DAY, None, None)]


@pytest.fixture(scope="module")
def visits(spark):
    return sessions_df(spark, [BUYER, ODD, ODD, *EMPTY])


def rows(df, *skip):
    """The rows without the session's own columns other than the visitor."""
    return Counter(tuple(r) for r in df.drop("visitid", "date", "shard_name", *skip).collect())


def twice(*odd):
    return [*odd, *odd]


def test_search_labels(visits):
    assert rows(views.search_labels(visits)) == Counter([("1", 2, "Botas"), ("1", 4, None), *twice(("2", None, "Meias"))])


def test_search_segments(visits):
    buyer = [("1", 1, 0), ("1", 2, 1), ("1", 3, 1), ("1", 4, 2), ("1", 5, 2)]
    assert rows(views.search_segments(visits)) == Counter(buyer + twice(("2", None, 1), ("2", 1, 1), ("2", 1, 1)))


def test_hits_with_click(visits):
    buyer = [("1", n, n == 3) for n in range(1, 6)]
    odd = twice(("2", None, False), ("2", 1, False), ("2", 1, False))
    assert rows(views.hits_with_click(visits)) == Counter(buyer + odd)


def test_purchase_hits(visits):
    found = {(r.fullvisitorid, r.hitNumber, r.pagePath, None if r.product is None else len(r.product))
             for r in views.purchase_hits(visits).collect()}
    assert found == {("1", 5, "/fim", 2), ("2", 1, None, None)}


def test_unnest_hit_products(visits):
    assert rows(views.unnest_hit_products(visits)) == Counter([
        ("1", 3, "0", "bt-1", True, 0, 0.0),
        ("1", 2, "0", "bt-1", False, 0, 0.0), ("1", 2, "0", None, False, 0, 0.0),
        ("1", 5, "6", "bt-1-P", False, 2, 15e6), ("1", 5, "6", "x", False, 1, 1e6),
        *twice(("2", None, "0", "", False, 0, 0.0)),
    ])


def test_visitor_day_revenue(spark):
    df = sessions_df(spark, [session("1", 1, DAY, 2, []), session("1", 2, DAY, None, []), session("1", 2, DAY, 3, None),
                             session("1", 1, "20260511", None, []), session("2", 1, DAY, 0, [])])
    assert {tuple(r) for r in views.visitor_day_revenue(df).collect()} == {
        ("1", DAY, 5.0), ("1", "20260511", None), ("2", DAY, 0.0)}


def test_scan_and_union_keep_whole_rows_and_repeats(spark, tmp_path):
    intraday = session("5", 1, DAY, 1, [hit(1, "/", "x")], shard="web_sessions_intraday_20260510")
    stored = sessions_df(spark, [BUYER, ODD, ODD, intraday, *EMPTY])
    stored.coalesce(1).write.parquet(str(tmp_path / "web_sessions.parquet"))
    want = Counter(map(str, stored.collect()))
    assert Counter(map(str, queries.scan_sessions(spark, str(tmp_path)).collect())) == want
    assert Counter(map(str, queries.union_sessions(spark, str(tmp_path)).collect())) == want
    other = stored.select(*reversed(stored.columns))
    assert Counter(map(str, union_sessions(stored, other).collect())) == want + want


def test_final_result_for_sql(spark):
    register_sql_functions(spark)
    entry = "named_struct('search', {}, 'freq', {}, 'click', {}, 'net_revenue', {}, 'bounce', {})"
    entries = [("'b'", "1L", "1L", "5D", "null"), ("'a'", "1L", "1L", "null", "1L"), ("'b'", "1L", "1L", "2.5D", "null"),
               ("'a'", "0L", "1L", "0D", "null")]
    told = f"array({', '.join(entry.format(*e) for e in entries)})"
    found = spark.sql(f"SELECT buildFinalResult({told}, 9D) AS r, buildFinalResult({told}, 0D) AS poor, "
                      "buildFinalResult(null, 9D) AS none").first()
    data = [("a", 1, 2, 0.0, 1), ("b", 2, 2, 7.5, None)]
    assert [tuple(x) for x in found.r.search_data] == data and tuple(found.r)[1:] == (1, 1, 9.0, 7.5, 1, 1, 2)
    assert tuple(found.poor)[1:] == (1, 1, 0.0, 7.5, None, None, 2)
    assert found.none.search_data == [] and tuple(found.none)[1:] == (None, None, None, None, 1, None, None)


# --- what clicks say ------------------------------------------------------------------------


def visit(visitor, day, term, *clicked, shown=(), bought=()):
    hits = [hit(1, "/", term), hit(2, f"/busca?q={term}", products=show(*shown) or None)]
    hits += [hit(3 + i, f"/busca?q={term}", products=click(sku)) for i, sku in enumerate(clicked)]
    hits.append(hit(90, "/fim", products=buy(*((sku, 1, 4) for sku in bought)) or None, action="6"))
    return session(visitor, 1, day, None, hits)


def test_judgments_count_sessions(spark):
    df = sessions_df(spark, [
        visit("1", DAY, "botas", "b1", "b1", shown=["b1", "b2", "b1"], bought=["b1-P", "b2-P"]),
        visit("2", DAY, "botas", shown=["b1"]),
        visit("3", DAY, "meias", "m1"),
    ])
    assert {tuple(r) for r in relevance.relevance_judgments(df).collect()} == {
        ("botas", "b1", 2, 1, 1, 4.0), ("botas", "b2", 1, 0, 0, None), ("meias", "m1", 1, 1, 0, None)}


def test_ranking_quality_on_later_days(spark):
    before = [visit("1", "20260501", "botas", sku) for sku in ("b1", "b1", "b1", "b2", "b3", "b3")]
    after = [visit("2", "20260510", "botas", "b3", "b9"), visit("3", "20260510", "meias", "m1"),
             visit("4", "20260511", "botas", "b2")]
    found = relevance.click_ranking_quality(sessions_df(spark, before + after), "20260510").collect()
    # earlier clicks rank b1, b3, b2
    assert {tuple(r) for r in found} == {("20260510", 3, 2, 1, (1 / 2) / 3), ("20260511", 1, 1, 1, 1 / 3)}


def test_similar_terms_share_products(spark):
    clicks = {"botas": "abc", "bota": "abc", "sapato": "cd", "meias": "x", "luvas": "xyz", "gorro": "q"}
    df = sessions_df(spark, [visit(str(n), DAY, term, *skus) for n, (term, skus) in enumerate(clicks.items())])
    want = set()
    for a, mine in clicks.items():
        near = sorted((-len({*mine} & {*skus}) / len({*mine} | {*skus}), -len({*mine} & {*skus}), b)
                      for b, skus in clicks.items() if b != a and {*mine} & {*skus})
        want |= {(a, b, rank, -shared, -score) for rank, (score, shared, b) in enumerate(near[:2], 1)}
    assert {tuple(r) for r in relevance.similar_terms(df, k=2).collect()} == want


def test_top_terms_of_a_day(spark):
    terms = [("b", 3), ("a", 3), ("c", 5), ("d", 1)]
    df = sessions_df(spark, [visit(f"{term}{n}", DAY, term) for term, count in terms for n in range(count)]
                     + [visit("a0", DAY, "a"), visit("z", "20260511", "d")])
    found = views.top_search_terms(visitor_day_terms(df), k=3).select("date", "rank", "search", "visitors", "freq").collect()
    assert {tuple(r) for r in found} == {
        (DAY, 1, "c", 5, 5), (DAY, 2, "a", 3, 4), (DAY, 3, "b", 3, 3), ("20260511", 1, "d", 1, 1)}


def test_summaries_mark_only_hits_that_tell_something(spark, visits):
    views_only = [hit(n, "/busca?q=Botas", products=show("bt-1")) for n in range(6, 90)]
    long = session("5", 7, DAY, 30, [*BUYER[5], *views_only, hit(90, "/busca?q=Botas")])
    lean, full = (session_summaries(sessions_df(spark, [BUYER, ODD, *EMPTY, long]), ["fullvisitorid"], full=f) for f in (False, True))
    entries = [sorted(map(str, s.select("fullvisitorid", "purchases", "entries").collect())) for s in (lean, full)]
    assert entries[0] == entries[1]
    assert {r[0]: r[1] for r in lean.select("fullvisitorid", F.size("hits")).collect()}["5"] == 5


def test_phrase_and_page_need_no_products(spark, visits):
    pages = F.transform("hits", lambda h: F.struct(*(h[f].alias(f) for f in ("hitNumber", "page", "eventInfo"))))
    assert rows(views.is_search_url_view(visits.withColumn("hits", pages))) == rows(views.is_search_url_view(visits))


def test_windowed_segments_sort_the_hits_once(spark, visits):
    found = views.search_segments_window(visits)
    assert rows(found) == rows(views.search_carry_forward(visits))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
