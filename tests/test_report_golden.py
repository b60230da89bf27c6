"""The report on seven small sample sessions, checked value by value."""

from pyspark.sql import functions as F

from searchlens.plans import views
from searchlens.plans.report import search_kpis_by_visitor
from tests.samples import seven_sessions, sessions_df


def _by_visitor(spark):
    rows = search_kpis_by_visitor(sessions_df(spark, seven_sessions())).collect()
    return {(r.fullvisitorid, r.date): r for r in rows}


def test_session_entries(spark):
    stats = views.session_search_stats(sessions_df(spark, seven_sessions())).collect()
    got = sorted(
        (r.fullvisitorid, r.visitid, r.date, r.search, r.freq, r.click, r.net_revenue, r.bounce) for r in stats
    )
    want = sorted([
        ("2", 1, "20171220", "search-string", 1, 0, None, 1),
        ("2", 2, "20171220", "search-string", 1, 1, None, None),
        ("2", 2, "20171220", "search-another-string", 1, 1, None, 1),
        ("3", 1, "20171220", "search-string", 1, 1, 200.0, None),
        ("4", 1, "20171220", "searchi-crazi-estring", 1, 1, 100.0, None),
        ("4", 2, "20171220", "searchi-crazi-estring", 1, 1, 150.0, None),
        ("4", 2, "20171220", "search-other-string", 1, 1, 100.0, None),
        ("4", 1, "20171221", "searchi-crazi-estring", 1, 1, None, 1),
    ])
    assert got == want


def test_visitor_day_kpis(spark):
    got = _by_visitor(spark)
    kpis = ["user_revenue", "search_flg", "net_search_flg", "search_rvn", "net_search_rvn",
            "u_conversion", "u_search_conversion", "net_clicks"]
    want = {
        ("1", "20171220"): (100.0, None, None, None, None, 1, None, None),
        ("2", "20171220"): (None, 1, None, None, None, None, None, None),
        ("3", "20171220"): (200.0, 1, 1, 200.0, 200.0, 1, 1, 1),
        ("4", "20171220"): (200.0, 1, 1, 200.0, 350.0, 1, 1, 3),
        ("4", "20171221"): (100.0, 1, None, 100.0, None, 1, 1, None),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert tuple(getattr(got[key], k) for k in kpis) == values, key


def test_search_data(spark):
    got = {k: [tuple(e) for e in r.search_data] for k, r in _by_visitor(spark).items()}
    assert got == {
        ("1", "20171220"): [],
        ("2", "20171220"): [("search-another-string", 1, 1, None, 1), ("search-string", 2, 1, None, 1)],
        ("3", "20171220"): [("search-string", 1, 1, 200.0, None)],
        ("4", "20171220"): [("search-other-string", 1, 1, 100.0, None), ("searchi-crazi-estring", 2, 2, 250.0, None)],
        ("4", "20171221"): [("searchi-crazi-estring", 1, 1, None, 1)],
    }


def test_report_without_visitor_keeps_identical_rows(spark):
    rows = seven_sessions()
    twice = [rows[0], rows[0]]
    df = search_kpis_by_visitor(sessions_df(spark, twice))
    r = df.collect()
    assert len(r) == 1 and r[0].user_revenue == 200.0
    assert df.schema["search_data"].dataType.elementType.names == ["search", "freq", "clicks", "net_revenue", "bounce"]


def test_plan_reads_narrow_schema_and_shuffles_twice(spark, tmp_path):
    path = str(tmp_path / "s.parquet")
    sessions_df(spark, seven_sessions()).write.parquet(path)
    from searchlens.plans.report import search_kpis
    from searchlens.sources.sessions import read_sessions

    df = search_kpis(read_sessions(spark, path), "20171220", r"shop\.example", "office")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "eventAction" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.count() == 4
    assert df.where(F.col("date") == "20171221").count() == 0
