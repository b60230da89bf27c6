"""Structured Streaming forms of the report.

Session rows arrive as files appended to a folder (one export shard after
another).  Two streams:

* **Session summaries** – each arriving session row's per-term entries are
  appended to a Parquet sink.  The file sink commits each micro-batch in its
  metadata log together with the checkpointed source offsets, so output is
  exactly once across restarts.
* **Daily report** – each micro-batch is pre-aggregated per run date (the
  shard day), visitor, day and term, and written as its own partition of a
  *partials* table keyed by batch id.  A batch replayed after a failure
  overwrites only its own partition, so nothing is lost or counted twice.
  :func:`finalize_search_kpis` merges the partials into the report of every
  run date: sums add and flags take their maximum, so the result equals the
  batch report however rows were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.arrays import explode_computed
from searchlens.operators import rollup
from searchlens.operators.rollup import results_struct
from searchlens.plans.report import SESSION_COLUMNS, FLAT_REPORT_COLUMNS, session_summaries
from searchlens.schema import report_sessions_schema
from searchlens.sources.sessions import exclude_network, filter_hostname, read_stream, shard_suffix

RUN_KEYS = ["run_date", "fullvisitorid", "date"]
#: Declared, so that a stream that kept no session reads as an empty report.
PARTIALS = (
    "fullvisitorid string, date string, search string, revenue double, freq long, clicks long, net_revenue double, "
    "bounce long, net_flag long, net_clicks long, searched long, run_date string, batch_id long"
)


def read_session_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Session rows as a stream of Parquet files (see :func:`searchlens.sources.sessions.read_stream`)."""
    return read_stream(spark, path, report_sessions_schema(), max_files_per_trigger, file_glob)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_session_search_stats_stream(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every arriving session row's per-term entries to ``sink_path``."""
    stream = read_session_stream(spark, source_path, max_files_per_trigger, file_glob)
    summaries = session_summaries(stream, SESSION_COLUMNS)
    e = F.col("e")
    rows = explode_computed(summaries, "entries", "e", *SESSION_COLUMNS).select(
        *SESSION_COLUMNS,
        e["search"].alias("search"),
        e["freq"].alias("freq"),
        e["click"].alias("click"),
        e["net_revenue"].alias("net_revenue"),
        e["bounce"].alias("bounce"),
    )
    writer = rows.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start()


def batch_partials(sessions: DataFrame, hostname: str, network: str) -> DataFrame:
    """One batch of session rows pre-aggregated per run date, visitor-day and term."""
    dated = sessions.withColumn("run_date", shard_suffix("shard_name")).where(F.col("run_date").isNotNull())
    kept = exclude_network(filter_hostname(dated, hostname), network)
    summaries = session_summaries(kept, RUN_KEYS)
    return rollup.visitor_day_terms(rollup.term_rows(summaries, RUN_KEYS), RUN_KEYS)


def write_partials(batch: DataFrame, batch_id: int, partials_path: str, *, hostname: str, network: str) -> None:
    """Write one micro-batch's partial aggregates in partitions of their run date and ``batch_id``.

    Writing the same batch again replaces those partitions only, which makes a
    replayed batch harmless.
    """
    part = batch_partials(batch, hostname, network).withColumn("batch_id", F.lit(batch_id))
    (
        part.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "batch_id")
        .parquet(partials_path)
    )


def start_search_kpis_stream(
    spark: SparkSession,
    source_path: str,
    partials_path: str,
    checkpoint: str,
    *,
    hostname: str,
    network: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the report's partial aggregates of every micro-batch in ``partials_path``."""
    stream = read_session_stream(spark, source_path, max_files_per_trigger, file_glob)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_partials(batch, batch_id, partials_path, hostname=hostname, network=network)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine per-batch term aggregates: sums add, flags take their maximum."""
    return partials.groupBy(*keys, "search").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("freq").alias("freq"),
        F.sum("clicks").alias("clicks"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("bounce").alias("bounce"),
        F.max("net_flag").alias("net_flag"),
        F.sum("net_clicks").alias("net_clicks"),
        F.max("searched").alias("searched"),
    )


def finalize_search_kpis(spark: SparkSession, partials_path: str, *, flat: bool = True) -> DataFrame:
    """The report of every run date seen by the stream, from its partials."""
    partials = spark.read.schema(PARTIALS).parquet(partials_path)
    rows = rollup.visitor_days(merge_partials(partials, RUN_KEYS), RUN_KEYS)
    if flat:
        return rows.select("run_date", *FLAT_REPORT_COLUMNS)
    return rows.select("run_date", "date", "user_revenue", results_struct(rows))
