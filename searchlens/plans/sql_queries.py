"""The report as stored SQL text, run with bound parameters.

The stored statement (``stored/search_report.sql``) is the whole daily
report in Spark SQL.  Table name, run date and patterns are passed as named
parameters, so a pattern holding quotes, braces or semicolons stays a
pattern and an unknown table name fails analysis.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.sql import register_sql_functions
from searchlens.operators.sessions import SEARCH_CATEGORY
from searchlens.plans.queries import HOSTNAME, NETWORK, RUN_DATE, sessions_table
from searchlens.sources.sessions import read_table

STORED_REPORT = Path(__file__).with_name("stored") / "search_report.sql"
JOB_SESSIONS = STORED_REPORT.with_name("job_sessions.sql")


def stored_report_sql() -> str:
    """The stored report statement, comments removed."""
    lines = [line for line in STORED_REPORT.read_text().splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines)


def run_stored_report(spark: SparkSession, source_table: str, run_date: str, hostname: str, network: str) -> DataFrame:
    """The stored report over catalog table or view ``source_table``."""
    register_sql_functions(spark)
    args = {"source_table": source_table, "run_date": run_date, "hostname": hostname, "network": network}
    return spark.sql(stored_report_sql(), args=args)


def _session_view(spark: SparkSession, source: str, *hit_fields: str) -> str:
    name = f"web_sessions_{uuid.uuid4().hex[:12]}"
    sessions_table(spark, source, narrow=False, hit_fields=hit_fields).createOrReplaceTempView(name)
    return name


def parameterized_sql(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                      hostname: str = HOSTNAME, network: str = NETWORK, source_table: str | None = None) -> DataFrame:
    """The stored report over the session table of ``source`` (or a named table)."""
    table = source_table or _session_view(spark, source)
    return run_stored_report(spark, table, run_date, hostname, network)


SEARCH_LABEL_FUNCTIONS_SQL = f"""
SELECT DISTINCT label, remove_accents(label) AS folded, slugify(label) AS slug
FROM (SELECT h.eventInfo.eventLabel AS label, h.eventInfo.eventCategory AS category
      FROM IDENTIFIER(:source_table) LATERAL VIEW explode(hits) x AS h)
WHERE category = '{SEARCH_CATEGORY}' AND label IS NOT NULL
"""


def sql_functions(spark: SparkSession, source: str) -> DataFrame:
    """SQL over the session table calling the registered text functions."""
    register_sql_functions(spark)
    view = _session_view(spark, source, "eventInfo.eventCategory", "eventInfo.eventLabel")
    return spark.sql(SEARCH_LABEL_FUNCTIONS_SQL, args={"source_table": view})


SESSION_RESULTS_SQL = """
SELECT fullvisitorid, visitid, date, shard_name, results.*
FROM (SELECT fullvisitorid, visitid, date, shard_name,
             buildFinalResult(session_search_entries(hits), totals.totalTransactionRevenue / 1000000D) AS results
      FROM IDENTIFIER(:source_table))
"""


def sql_session_results(spark: SparkSession, source: str) -> DataFrame:
    """The report's search data and KPIs of every single session, by the registered results function."""
    register_sql_functions(spark)
    return spark.sql(SESSION_RESULTS_SQL, args={"source_table": _session_view(spark, source)})


def run_query_per_job(spark: SparkSession, text: str, jobs: DataFrame, tables: dict[str, str], run_date: str) -> DataFrame:
    """The rows that a query text gives for each job's settings, after its ``job_name``.

    The text may use ``:source_table``, ``:run_date``, ``:hostname`` and
    ``:network``; they are bound as values, so quotes or braces in a setting
    stay part of it.  ``tables`` maps a configured table name to a view;
    other names are looked up in the catalog.  An unknown table, or another
    parameter in the text, is an error.  Jobs are few, one row each.
    """
    register_sql_functions(spark)
    parts = []
    for job in jobs.orderBy("job_name").collect():
        args = {
            "source_table": tables.get(job.source_table, job.source_table), "run_date": run_date,
            "hostname": job.hostname_pattern, "network": job.network_pattern,
        }
        parts.append(spark.sql(text, args=args).select(F.lit(job.job_name).alias("job_name"), "*"))
    if not parts:
        raise ValueError("no job is configured")
    return reduce(DataFrame.unionByName, parts)


def run_configured_query(
    spark: SparkSession, source: str, run_date: str = RUN_DATE, query_file: str | Path = JOB_SESSIONS
) -> DataFrame:
    """The query of ``query_file`` run for every configured job; by default, what each job reads."""
    tables = {"web_sessions": _session_view(spark, source)}
    jobs = read_table(spark, source, "job_settings")
    return run_query_per_job(spark, Path(query_file).read_text(), jobs, tables, run_date)
