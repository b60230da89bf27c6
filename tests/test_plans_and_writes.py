"""Scans read only what they need, KPIs take one shuffle, and a failed write changes nothing."""

import pytest
from pyspark.sql import functions as F

from searchlens.plans import daily, queries, sql_queries, views
from searchlens.plans.report import search_kpis_by_visitor, search_kpis
from searchlens.sinks import ReportTable
from searchlens.streaming import finalize_search_kpis, start_search_kpis_stream
from tests.compare import spark_rows
from tests.samples import buy, click, hit, session, sessions_df, seven_sessions

HOST, NET = r"shop\.example", "office"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    sessions_df(spark, seven_sessions()).write.parquet(str(path / "web_sessions.parquet"))
    return str(path)


@pytest.mark.parametrize(("query", "unread"), [
    (queries.session_last_hit, "product"), (queries.search_labels, "product"), (queries.hits_with_click, "pagePath"),
    (queries.unnest_hit_products, "eventInfo"), (queries.remove_accents, "product"), (queries.slugify, "hitNumber"),
    (sql_queries.sql_functions, "product"),
])
def test_hit_views_read_only_their_fields(spark, folder, query, unread):
    scan = query(spark, folder)._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]
    assert unread not in scan.split("\n")[0]


@pytest.mark.parametrize("query", [
    queries.scan_trailing_days, queries.trailing_week_kpis, sql_queries.parameterized_sql, queries.search_kpis,
])
def test_day_selection_reaches_the_scan(spark, folder, query):
    pushed = plan_of(query(spark, folder)).split("PushedFilters:")[1].split("]")[0]
    assert "StringContains(shard_name" in pushed


def test_trailing_days_compares_text_across_a_month(spark):
    names = ["w_20260527", "w_20260528", "w_20260601", "w_20260602", "w_20260599", "w_202606", "w_2026052"]
    rows = spark.createDataFrame([(n,) for n in names], "shard_name string")
    kept = queries.src.scan_trailing_days(rows, "20260602", 5)
    assert {r.shard_name for r in kept.collect()} == {"w_20260528", "w_20260601", "w_20260599", "w_202606"}


def test_kpis_take_one_shuffle_and_match_the_report(spark, folder):
    assert plan_of(queries.kpi_net_clicks(spark, folder)).count("Exchange") == 1
    revenue_only = plan_of(queries.kpi_u_conversion(spark, folder))
    assert revenue_only.count("Exchange") == 1 and "hits" not in revenue_only.split("ReadSchema")[1].split("\n")[0]
    rows = seven_sessions()
    df = sessions_df(spark, [*rows, rows[0], rows[3]])  # repeated rows count twice
    got = views.visitor_day_kpis(df)
    assert spark_rows(got) == spark_rows(search_kpis_by_visitor(df).select(*got.columns))


def test_clicked_in_two_sessions_bought_in_one(spark):
    # made-up visits: the same bag is clicked twice, and bought in the second visit
    looks = [hit(1, "/", "bag"), hit(2, "/?q=bag", products=click("bag1"))]
    buys = [*looks, hit(3, "/checkout", products=buy(("bag1-M", 1, 50)), action="6")]
    df = sessions_df(spark, [session("9", 1, "20260510", None, looks), session("9", 2, "20260510", 50, buys)])
    row = views.visitor_day_kpis(df).first()
    assert (row.search_flg, row.net_search_flg, row.search_rvn, row.net_search_rvn) == (1, 1, 50.0, 50.0)
    assert (row.u_conversion, row.u_search_conversion, row.net_clicks) == (1, 1, 1)


def test_hits_and_searches_of_a_day_written_out(spark):
    df = sessions_df(spark, [session("9", 1, "20260510", None, [hit(1, "/", "bag"), hit(2, "/?q=bag", products=click("b"))]),
                             session("9", 2, "20260510", None, None)])
    first, second = views.project_hits(df).orderBy("visitid").collect()
    assert [(h.hn, h.pp, h.cat, h.act_type, len(h.product)) for h in first.hits] == [
        (1, "/", "search", "0", 0), (2, "/?q=bag", None, "0", 1)]
    assert second.hits == []
    entries = views.visitor_day_searches(df).first().entries
    assert [(e.search, e.freq, e.click, e.bounce) for e in entries] == [("bag", 1, 1, 1)]


def test_estimated_visitors_are_close(spark):
    sessions = [session(str(v), k, "20260510", None, [hit(1, "/", f"term {t}")])
                for t, n in enumerate((3, 40, 600)) for v in range(n) for k in range(2)]
    rows = {r.search: r.visitors for r in views.approx_term_visitors(sessions_df(spark, sessions)).collect()}
    assert len(rows) == 3
    for found, exact in zip(sorted(rows.values()), (3, 40, 600), strict=True):
        assert abs(found - exact) <= 0.1 * exact


def _report(spark):
    return search_kpis(sessions_df(spark, seven_sessions()), "20171220", HOST, NET, flat=False)


def test_a_failing_report_leaves_the_day_and_a_rerun_works(spark, tmp_path):
    table = ReportTable.create(spark, str(tmp_path / "r"))
    table.write_day("20171220", _report(spark))
    before = spark_rows(table.flat())
    broken = _report(spark).withColumn("date", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace_day("20171220", broken)
    with pytest.raises(Exception, match="made to fail"):
        table.write_day("20171221", broken)
    again = ReportTable(spark, str(tmp_path / "r"))
    assert spark_rows(again.flat()) == before and again.days() == ["20171220"]
    daily.backfill_days(sessions_df(spark, seven_sessions()), again, "20171220", "20171221", hostname=HOST, network=NET)
    assert again.days() == ["20171220", "20171221"]


def test_reopening_a_path_adds_no_table(spark, tmp_path):
    ReportTable.create(spark, str(tmp_path / "r"))
    tables = len(spark.catalog.listTables())
    for _ in range(3):
        ReportTable(spark, str(tmp_path / "r"))
    assert len(spark.catalog.listTables()) == tables


def test_stream_that_keeps_no_session_gives_an_empty_report(spark, tmp_path):
    sessions_df(spark, seven_sessions()).write.parquet(str(tmp_path / "in"))
    start_search_kpis_stream(spark, str(tmp_path / "in"), str(tmp_path / "parts"), str(tmp_path / "ckpt"),
                             hostname="no such host", network=NET).awaitTermination()
    assert finalize_search_kpis(spark, str(tmp_path / "parts")).count() == 0
