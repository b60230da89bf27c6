"""The daily refresh of configured jobs, with one table per job and day."""

from searchlens.plans.configured_jobs import refresh_jobs, report_rows, table_names
from tests.samples import seven_sessions, sessions_df

JOBS = "job_name string, source_table string, dest_table string, hostname_pattern string, network_pattern string, total_days long"


def test_jobs_write_refuse_and_expire(spark):
    spark.sql("CREATE DATABASE refreshed_jobs")
    for name in ("search_20171218", "search_20171219", "taken_20171220"):
        spark.sql(f"CREATE TABLE refreshed_jobs.{name} USING parquet AS SELECT * FROM "
                  "(SELECT '20171218' AS date, 1D AS user_revenue) WHERE false")
    host, network = r"shop\.example", "office"
    jobs = spark.createDataFrame([
        ("a", "visits", "search_{}", host, network, 1),  # keeps one day besides today, so the 19th goes
        ("b", "visits", "taken_{}", host, network, 0),
        ("c", "missing", "other_{}", host, network, 0),
        ("d", "visits", "empty_{}", host, "", None),  # an empty network pattern keeps no session
        ("e", "visits", "search_{}", host, network, 1),
    ], JOBS)
    outcome = refresh_jobs(spark, jobs, {"visits": sessions_df(spark, seven_sessions())}, "refreshed_jobs", "20171221")
    assert outcome == {"a": "written", "b": "exists", "c": "unknown_source", "d": "written", "e": "exists"}
    assert table_names(spark, "refreshed_jobs") == ["empty_20171220", "search_20171218", "search_20171220", "taken_20171220"]
    assert spark.table("refreshed_jobs.empty_20171220").count() == 0
    assert spark.table("refreshed_jobs.search_20171220").columns == ["date", "user_revenue", "results"]
    for name in ("search_20171218", "taken_20171220"):
        spark.sql(f"DROP TABLE refreshed_jobs.{name}")
    assert {(r.table_name, r.user_revenue) for r in report_rows(spark, "refreshed_jobs").collect()} == {
        ("search_20171220", 100.0), ("search_20171220", None), ("search_20171220", 200.0)}


def test_a_job_with_bad_settings_does_not_stop_the_others(spark):
    spark.sql("CREATE DATABASE failing_jobs")
    jobs = spark.createDataFrame([
        ("a", "visits", "bad_{}", "shop(", "office", None),
        ("b", "visits", "worse_{}", "shop", "[z", None),
        ("c", "visits", "no name {}", "shop", "office", None),
        ("d", "visits", "good_{}", "shop", "office", None),
    ], JOBS)
    outcome = refresh_jobs(spark, jobs, {"visits": sessions_df(spark, seven_sessions())}, "failing_jobs", "20171221")
    assert outcome == {"a": "failed", "b": "failed", "c": "failed", "d": "written"}
    assert table_names(spark, "failing_jobs") == ["good_20171220"]
    assert report_rows(spark, "failing_jobs").count() == 4
