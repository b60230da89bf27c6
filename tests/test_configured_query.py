"""A query text run with each job's settings bound as values."""

import pytest

from searchlens.plans.sql_queries import JOB_SESSIONS, run_query_per_job
from tests.samples import seven_sessions, sessions_df

JOBS = "job_name string, source_table string, hostname_pattern string, network_pattern string"


def test_settings_are_values_and_errors_are_errors(spark):
    sessions_df(spark, seven_sessions()).createOrReplaceTempView("visits_for_jobs")
    rows = [("a", "web", r"shop\.example", "office"), ("b", "web", r"'; \{x\}", "office"), ("c", "web", "shop", "")]
    found = run_query_per_job(spark, JOB_SESSIONS.read_text(), spark.createDataFrame(rows, JOBS),
                              {"web": "visits_for_jobs"}, "20171220").collect()
    kept = [r for r in seven_sessions() if r[6].endswith("20171220")]
    assert (found[0].job_name, found[0].sessions, found[0].visitors) == ("a", len(kept), len({r[0] for r in kept}))
    assert [tuple(r) for r in found[1:]] == [("b", 0, 0, None), ("c", 0, 0, None)]
    jobs = spark.createDataFrame(rows[:1], JOBS)
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        run_query_per_job(spark, "SELECT :other AS x", jobs, {}, "20171220").collect()
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_query_per_job(spark, JOB_SESSIONS.read_text(), jobs, {}, "20171220").collect()
