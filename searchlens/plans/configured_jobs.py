"""The daily refresh of every configured job, each report in a dated table of its own.

A job's settings name its session table, the pattern of its report tables
(``{}`` stands for the run date), its hostname and network patterns and how
many days of reports it keeps. Report tables are managed tables of one catalog
database, so Spark itself removes the files of a dropped one.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from searchlens.plans.daily import TODAY, day_minus, expiry_day, read_staged, staged_reports
from searchlens.plans.queries import sessions_table
from searchlens.runtime import fresh_dir
from searchlens.schema import KPI_FIELDS
from searchlens.sources.sessions import read_table


def table_names(spark: SparkSession, database: str) -> list[str]:
    """The report tables of ``database``, without temporary views."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def _is_valid(spark: SparkSession, job: Row, table: str) -> bool:
    """Whether Spark takes the name of the job's table, and its patterns, tried on a single row."""
    tests = (F.lit("").rlike(pattern) for pattern in (job.hostname_pattern, job.network_pattern))
    try:
        spark.range(1).select(*tests).collect()
    except SparkRuntimeException:
        return False
    return re.fullmatch(r"\w+", table, re.ASCII) is not None


def refresh_jobs(
    spark: SparkSession, jobs: DataFrame, sources: dict[str, DataFrame], database: str, today: str
) -> dict[str, str]:
    """Write yesterday's report of every job, in name order; returns what became of each job.

    A job whose table of that day exists (``exists``), whose session table is
    not among ``sources`` (``unknown_source``), or whose patterns or table name
    are not valid (``failed``), changes nothing, and later jobs still run. Otherwise the report is written, even an empty one
    (``written``), and then the one table that has left the job's retention is
    dropped, if it is there. Jobs that read the same sessions share one pass.
    """
    run_date = day_minus(today, 1)
    held, outcome, due = set(table_names(spark, database)), {}, []
    for job in jobs.orderBy("job_name").collect():
        target = job.dest_table.replace("{}", run_date)
        if job.source_table not in sources:
            outcome[job.job_name] = "unknown_source"
        elif target.lower() in held:
            outcome[job.job_name] = "exists"
        elif not _is_valid(spark, job, target):
            outcome[job.job_name] = "failed"
        else:
            outcome[job.job_name] = "written"
            expired = None if job.total_days is None else job.dest_table.replace("{}", expiry_day(today, job.total_days))
            due.append((job, target, expired))
            held = (held | {target.lower()}) - {(expired or "").lower()}

    reports = {}
    for source in sorted({job.source_table for job, *_ in due}):
        wanted = [(j.job_name, j.hostname_pattern, j.network_pattern, [run_date]) for j, *_ in due if j.source_table == source]
        staged = fresh_dir(spark, "job-reports")
        staged_reports(sources[source], wanted).write.partitionBy("job_name", "run_date").parquet(staged)
        reports[source] = read_staged(spark, staged, ["job_name"])
    for job, target, expired in due:
        report = reports[job.source_table].where(F.col("job_name") == job.job_name)
        report.select("date", "user_revenue", "results").write.saveAsTable(f"`{database}`.`{target}`")
        if expired is not None:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{expired}`")
    return outcome


def report_rows(spark: SparkSession, database: str) -> DataFrame:
    """The rows of all report tables of ``database``, with ``table_name`` and the results as columns."""
    parts = [
        spark.table(f"`{database}`.`{name}`").select(
            F.lit(name).alias("table_name"), "date", "user_revenue",
            *[F.col(f"results.{field}").alias(field) for field in ("search_data", *KPI_FIELDS)],
        )
        for name in table_names(spark, database)
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_configured_jobs(spark: SparkSession, source: str, today: str = TODAY) -> DataFrame:
    """All report tables after the day's refresh, starting from a copy of the stored history.

    The copy is a new database with one table ``search_<run date>`` for each
    run date of the history. It stays, since the returned rows are read from it.
    """
    database = f"search_reports_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    history = read_table(spark, source, "search_kpi_history")
    for day in history.select("run_date").distinct().collect():
        rows = history.where(F.col("run_date") == day.run_date).select("date", "user_revenue", "results")
        rows.write.saveAsTable(f"`{database}`.`search_{day.run_date}`")
    sessions = {"web_sessions": sessions_table(spark, source)}
    refresh_jobs(spark, read_table(spark, source, "job_settings"), sessions, database, today)
    return report_rows(spark, database)
