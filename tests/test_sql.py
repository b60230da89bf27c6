"""SQL callers: registered functions and the stored report with bound parameters."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from searchlens.functions import config_sku, is_search_url, remove_accents, slugify
from searchlens.functions.sql import register_sql_functions
from searchlens.plans.report import search_kpis
from searchlens.plans.sql_queries import run_stored_report
from tests.compare import spark_rows
from tests.samples import hit, seven_sessions, session, sessions_df


def test_sql_functions_equal_column_functions(spark):
    register_sql_functions(spark)
    values = [("Cama & Mesa", "/?q=cama+mesa"), ("Calça  Jeans", "/?q=calca+jeans"), ("ação", None),
              (None, "/"), ("A-B-C-d", "/A-B"), ("Sêãrchí\tCrÃzĩ", "/?q=searchi"), ("", "")]
    df = spark.createDataFrame(values, "p string, u string")
    df.createOrReplaceTempView("sql_fn_input")
    via_sql = spark.sql(
        "SELECT remove_accents(p), slugify(p), is_search_url(p, u), config_sku(p) FROM sql_fn_input"
    ).collect()
    via_columns = df.select(remove_accents("p"), slugify("p"), is_search_url("p", "u"), config_sku("p")).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_columns]


def test_session_entries_function_on_samples(spark):
    register_sql_functions(spark)
    sessions_df(spark, seven_sessions()).createOrReplaceTempView("sql_samples")
    n = spark.sql("SELECT size(session_search_entries(hits)) AS n FROM sql_samples").agg(F.sum("n")).first()[0]
    assert n == 8


def _view(spark, name, rows):
    sessions_df(spark, rows).createOrReplaceTempView(name)
    return name


def test_stored_report_equals_dataframe_report(spark):
    table = _view(spark, "sql_report_samples", seven_sessions())
    got = spark_rows(run_stored_report(spark, table, "20171220", r"shop\.example", "office"))
    want = spark_rows(search_kpis(sessions_df(spark, seven_sessions()), "20171220", r"shop\.example", "office"))
    assert got == want and sum(got.values()) == 4


def test_parameters_are_values_not_text(spark):
    # Made-up hostnames and network names that look like SQL or templates.
    rows = [
        session("1", 1, "20260510", 1, [hit(1, "/", "x", host="a';DROP TABLE t;--")], net="{net}",
                shard="web_sessions_20260510"),
        session("2", 1, "20260510", 2, [hit(1, "/", "y", host="plain.example")], net="isp",
                shard="web_sessions_20260510"),
    ]
    table = _view(spark, "sql_param_samples", rows)
    out = run_stored_report(spark, table, "20260510", "';DROP TABLE t;--", r"\{net\}")
    assert out.count() == 0
    out = run_stored_report(spark, table, "20260510", "';DROP", "none")
    assert [r.user_revenue for r in out.collect()] == [1.0]
    out = run_stored_report(spark, table, "20260510'; --", ".", "none")
    assert out.count() == 0


def test_unknown_table_is_an_error(spark):
    with pytest.raises(AnalysisException):
        run_stored_report(spark, "no_such_sessions_table", "20260510", ".", "x").collect()
