"""The daily refresh job and its relatives: backfill, rewrite, expiry, replay.

The job computes one run date's report, appends it to the dated report table
and then expires the day that has just left the retention window.  The data
work is the report (a Spark job over the session table); the rest are
partition operations on :class:`~searchlens.sinks.ReportTable`.

The ``(spark, source)`` functions at the end run each job on a fresh copy of
the stored report history in the cluster's shared folder and return the
table afterwards, so they never change the tables they read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.functions.dates import date_key_validate_status, day_of_timestamp, yyyymmdd_minus_days
from searchlens.operators.rollup import results_struct
from searchlens.plans import report
from searchlens.plans.queries import HOSTNAME, NETWORK, RUN_DATE, sessions_table
from searchlens.runtime import fresh_dir
from searchlens.schema import RESULTS
from searchlens.sinks.report_table import DayExistsError, ReportTable
from searchlens.sources.sessions import has_hostname, in_network, in_shard_days, read_table, shard_suffix

TODAY = "20260518"
RETENTION_DAYS = 21


def _parse(day: str) -> date:
    return date(int(day[:4]), int(day[4:6]), int(day[6:8]))


def day_minus(day: str, days: int) -> str:
    """``day − days`` for a ``yyyyMMdd`` key."""
    return (_parse(day) - timedelta(days=days)).strftime("%Y%m%d")


def expiry_day(today: str, retention: int) -> str:
    """The one day that leaves a ``retention``-day window on ``today``."""
    return day_minus(today, 1 + retention)


def validate_run_date(spark: SparkSession, run_date: str | None) -> str:
    """'empty', 'valid' or 'invalid', by the same rule as the column function."""
    row = spark.range(1).select(date_key_validate_status(F.lit(run_date).cast("string")).alias("s")).first()
    return row.s


@dataclass
class RefreshResult:
    run_date: str
    expired: str | None


def refresh_daily(
    spark: SparkSession,
    sessions: DataFrame,
    dest: ReportTable,
    *,
    today: str,
    run_date: str | None = None,
    hostname: str = HOSTNAME,
    network: str = NETWORK,
    retention: int | None = RETENTION_DAYS,
) -> RefreshResult:
    """Compute ``run_date`` (default ``today − 1``), append it, then expire.

    An invalid run date, or one that already has rows, fails before any
    change.  An empty run date is accepted and matches no shard.  Expiry runs
    only after the write succeeded and removes the single day
    ``today − (1 + retention)``; a missing day is no error.
    """
    day = day_minus(today, 1) if run_date is None else run_date
    if validate_run_date(spark, day) == "invalid":
        raise ValueError(f"run date {day!r} does not read as yyyyMMdd")
    if dest.has_rows(day):
        raise DayExistsError(f"run date {day} already has rows in {dest.path}")
    dest.write_day(day, report.search_kpis(sessions, day, hostname, network, flat=False))
    expired = None
    if retention is not None:
        expired = expiry_day(today, retention)
        dest.drop_day(expired)
    return RefreshResult(day, expired)


def backfill_days(
    sessions: DataFrame,
    dest: ReportTable,
    first: str,
    last: str,
    *,
    hostname: str = HOSTNAME,
    network: str = NETWORK,
    work_dir: str | None = None,
) -> list[str]:
    """Write every run date from ``first`` to ``last`` that holds no rows yet.

    The reports of all missing days are computed in one pass over the
    sessions and staged in ``work_dir`` (a new folder under the cluster's
    shared folder by default), so the session table is read once however
    long the range.  Each day is then moved in as its own atomic write, so a
    rerun after a stop redoes only the days that did not finish.  Returns the
    days written.
    """
    held = set(dest.days())
    missing = []
    day = _parse(first)
    while day <= _parse(last):
        key = day.strftime("%Y%m%d")
        if key not in held:
            missing.append(key)
        day += timedelta(days=1)
    if not missing:
        return []
    spark = sessions.sparkSession
    work_dir = work_dir or fresh_dir(spark, "staged-backfill")
    staged_reports(sessions, [("backfill", hostname, network, missing)]).drop("job_name") \
        .write.partitionBy("run_date").parquet(work_dir)
    staged = read_staged(spark, work_dir)
    for key in missing:
        dest.write_day(key, staged.where(F.col("run_date") == key).select("date", "user_revenue", "results"))
    return missing


# --- replaying the trigger log ---------------------------------------------

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("expired", T.StringType()),
    ]
)


def plan_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each request with its job's settings, date status and candidate days.

    Columns: the request's ``request_id``, ``job_name``, ``requested_at`` and
    ``date_param``; ``known`` (a job of that name exists); ``date_status``;
    ``run_date`` (the parameter if given, else yesterday of the request day);
    ``expire_date``; and the job's patterns.
    """
    day = day_of_timestamp("requested_at")
    settings = jobs.select(
        "job_name", "hostname_pattern", "network_pattern", "total_days", F.lit(True).alias("known")
    )
    return requests.join(settings, "job_name", "left").select(
        "request_id",
        "job_name",
        "requested_at",
        "date_param",
        F.coalesce("known", F.lit(False)).alias("known"),
        date_key_validate_status("date_param").alias("date_status"),
        F.coalesce(F.col("date_param"), yyyymmdd_minus_days(day, 1)).alias("run_date"),
        yyyymmdd_minus_days(day, F.col("total_days") + 1).alias("expire_date"),
        "hostname_pattern",
        "network_pattern",
    )


def staged_reports(sessions: DataFrame, wanted: list[tuple[str, str, str, list[str]]]) -> DataFrame:
    """Reports of several jobs and run dates in one pass over the sessions.

    ``wanted`` lists ``(job_name, hostname, network, run_dates)``.  Every
    session is read once and copied for each job that keeps it.  Returns
    ``job_name``, ``run_date``, ``date``, ``user_revenue`` and ``results``,
    one row per job, run date and visitor-day.
    """
    keys = ["job_name", "run_date", "fullvisitorid", "date"]
    jobs = [
        F.when(in_shard_days(days) & has_hostname(host) & ~in_network(network), F.lit(job))
        for job, host, network, days in wanted
    ]
    every_day = sorted({day for *_, days in wanted for day in days})
    picked = sessions.where(in_shard_days(every_day)).withColumn("run_date", shard_suffix("shard_name"))
    kept = picked.withColumn("job_name", F.explode(F.array_compact(F.array(*jobs))))
    rows = report.search_kpis_by_visitor(kept, keys)
    return rows.select("job_name", "run_date", "date", "user_revenue", results_struct(rows))


def read_staged(spark: SparkSession, path: str, keys: list[str] | None = None) -> DataFrame:
    """Staged reports written partitioned by ``keys`` and ``run_date``, read back.

    The schema is declared, so partition values stay text and a staging
    folder that received no rows reads as an empty table.
    """
    fields = [T.StructField("date", T.StringType()), T.StructField("user_revenue", T.DoubleType()),
              T.StructField("results", RESULTS)]
    fields += [T.StructField(k, T.StringType()) for k in [*(keys or []), "run_date"]]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def run_requested_refreshes(
    spark: SparkSession,
    sessions: DataFrame,
    requests: DataFrame,
    jobs: DataFrame,
    destinations: dict[str, ReportTable],
    work_dir: str,
) -> DataFrame:
    """Replay the trigger log: decide and run each requested refresh in order.

    Requests run in ``requested_at`` order, then ``request_id``.  A request
    for an unknown job gives ``unknown_job``; an invalid date parameter gives
    ``invalid_date``; a run date its job's destination already holds gives
    ``exists``; otherwise the day is written (``ran``, with its row count),
    becomes held even with zero rows, and the job's expiry day is removed.

    What happens to a request depends only on the log and the days held, so
    that is decided first, on the driver: the log is small (one request per
    job and day).  Then the reports of the days to write are computed in one
    pass over the sessions, into ``work_dir``, and moved in one by one.
    """
    plan = plan_requests(requests, jobs).orderBy("requested_at", "request_id").collect()
    held = {job: set(dest.days()) for job, dest in destinations.items()}
    decided = []
    wanted: dict[str, tuple[str, str, set[str]]] = {}
    for r in plan:
        if not r.known:
            decided.append((r, None, "unknown_job"))
        elif r.date_status == "invalid":
            decided.append((r, None, "invalid_date"))
        elif r.run_date in held[r.job_name]:
            decided.append((r, r.run_date, "exists"))
        else:
            decided.append((r, r.run_date, "ran"))
            wanted.setdefault(r.job_name, (r.hostname_pattern, r.network_pattern, set()))[2].add(r.run_date)
            held[r.job_name].add(r.run_date)
            held[r.job_name].discard(r.expire_date)

    counts: dict[tuple[str, str], int] = {}
    if wanted:
        reports = staged_reports(sessions, [(job, h, n, sorted(days)) for job, (h, n, days) in sorted(wanted.items())])
        reports.write.partitionBy("job_name", "run_date").parquet(work_dir)
        staged = read_staged(spark, work_dir, ["job_name"])
        for c in staged.groupBy("job_name", "run_date").count().collect():
            counts[(c.job_name, c.run_date)] = c["count"]

    out = []
    for r, day, status in decided:
        if status != "ran":
            out.append((r.request_id, r.job_name, day, status, None, None))
            continue
        n = counts.get((r.job_name, day), 0)
        dest = destinations[r.job_name]
        if n:
            day_rows = staged.where((F.col("job_name") == r.job_name) & (F.col("run_date") == day))
            dest.write_day(day, day_rows.select("date", "user_revenue", "results"))
        if r.expire_date is not None:
            dest.drop_day(r.expire_date)
        out.append((r.request_id, r.job_name, day, status, n, r.expire_date))
    return spark.createDataFrame(out, REPLAY_SCHEMA)


# --- ready-to-run jobs over a folder of tables --------------------------------


def _history(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "search_kpi_history")


def _seeded(spark: SparkSession, source: str) -> ReportTable:
    return ReportTable.create(spark, fresh_dir(spark, "search-report"), _history(spark, source))


def refresh_daily_query(spark: SparkSession, source: str, today: str = TODAY, run_date: str | None = None,
                        hostname: str = HOSTNAME, network: str = NETWORK,
                        retention: int = RETENTION_DAYS) -> DataFrame:
    """The daily job on a copy of the stored history; returns the table after it."""
    dest = _seeded(spark, source)
    refresh_daily(spark, sessions_table(spark, source), dest, today=today, run_date=run_date,
                  hostname=hostname, network=network, retention=retention)
    return dest.flat()


def write_daily_table_query(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                            hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """One run date's report written into a new, empty report table, read back."""
    dest = ReportTable.create(spark, fresh_dir(spark, "search-report"))
    dest.write_day(run_date, report.search_kpis(sessions_table(spark, source), run_date, hostname, network, flat=False))
    return dest.flat()


def expire_daily_table_query(spark: SparkSession, source: str, today: str = TODAY,
                             retention: int = RETENTION_DAYS) -> DataFrame:
    """The stored history after expiring the one day that left the window."""
    dest = _seeded(spark, source)
    dest.drop_day(expiry_day(today, retention))
    return dest.flat()


def retention_sweep_query(spark: SparkSession, source: str, today: str = TODAY,
                          retention: int = RETENTION_DAYS) -> DataFrame:
    """The stored history after removing every day older than the window."""
    dest = _seeded(spark, source)
    dest.sweep(expiry_day(today, retention))
    return dest.flat()


def rewrite_daily_table_query(spark: SparkSession, source: str, run_date: str = "20260505",
                              hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The stored history with one run date recomputed and replaced."""
    dest = _seeded(spark, source)
    dest.replace_day(run_date, report.search_kpis(sessions_table(spark, source), run_date, hostname, network, flat=False))
    return dest.flat()


def backfill_days_query(spark: SparkSession, source: str, first: str = "20260505", last: str = "20260511",
                        hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The stored history after filling the missing run dates of a range."""
    dest = _seeded(spark, source)
    backfill_days(sessions_table(spark, source), dest, first, last, hostname=hostname, network=network)
    return dest.flat()


def run_requested_refreshes_query(spark: SparkSession, source: str) -> DataFrame:
    """Replay of the trigger log against copies of each job's report table."""
    jobs = read_table(spark, source, "job_settings")
    names = [r.job_name for r in jobs.select("job_name").collect()]
    destinations = {}
    for job in names:
        rows = _history(spark, source) if job == "update_dashboard_tables" else None
        destinations[job] = ReportTable.create(spark, fresh_dir(spark, f"report-{job}"), rows)
    return run_requested_refreshes(
        spark,
        sessions_table(spark, source),
        read_table(spark, source, "run_requests"),
        jobs,
        destinations,
        fresh_dir(spark, "staged-reports"),
    )


# --- streaming forms -----------------------------------------------------------


def stream_session_search_stats_query(spark: SparkSession, source: str) -> DataFrame:
    """Session summaries streamed into a fresh append-only sink, read back."""
    from searchlens.streaming.stream import start_session_search_stats_stream

    sink = fresh_dir(spark, "session-search-stats")
    q = start_session_search_stats_stream(
        spark, source, sink, fresh_dir(spark, "checkpoint"), file_glob="web_sessions.parquet"
    )
    q.awaitTermination()
    return spark.read.parquet(sink)


def stream_search_kpis_query(spark: SparkSession, source: str, hostname: str = HOSTNAME,
                             network: str = NETWORK) -> DataFrame:
    """The report of every shard day, built from the session table as a stream."""
    from searchlens.streaming.stream import finalize_search_kpis, start_search_kpis_stream

    partials = fresh_dir(spark, "report-partials")
    q = start_search_kpis_stream(
        spark, source, partials, fresh_dir(spark, "checkpoint"),
        hostname=hostname, network=network, file_glob="web_sessions.parquet",
    )
    q.awaitTermination()
    return finalize_search_kpis(spark, partials)
