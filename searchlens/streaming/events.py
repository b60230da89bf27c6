"""User sessions from single events, split by inactivity.

Events may arrive in any order and long after they happened: a late one can
join two sessions that looked finished. No watermark could tell when a session
is final, so the stream keeps what a session is made of, the narrow event
rows of each micro-batch, and sessions are read from all of them at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.runtime import fresh_dir
from searchlens.sources.sessions import read_stream

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"
#: What is kept of an event.
KEPT = "user_id long, ts timestamp_ntz, event_id long, purchase boolean, batch_id long"
#: A longer pause than this ends a session.
GAP = "INTERVAL 30 MINUTES"


def kept_events(events: DataFrame) -> DataFrame:
    """The fields that sessions need, of events with a user and a time; repeated events once."""
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    known = events.where("ts IS NOT NULL AND user_id IS NOT NULL")
    return known.select("user_id", "ts", "event_id", purchase.alias("purchase")).distinct()


def user_sessions(kept: DataFrame, gap: str = GAP) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end``, ``events`` and ``purchases`` of every session.

    ``kept`` has rows as :func:`kept_events` gives. Events are chained within
    each user's hour first, then the few stretches found in each hour, so a
    user with a large share of all events is spread over many tasks. An event
    that was delivered again counts once.
    """
    def starts(time: str, before: str, order: Window) -> Column:
        return F.coalesce(F.col(time) > F.lag(before).over(order) + F.expr(gap), F.lit(True))

    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts")
    events = kept.withColumn("hour", F.date_trunc("hour", "ts")).withColumn("starts", starts("ts", "ts", in_hour))
    events = events.withColumn("stretch", F.count_if("starts").over(in_hour))

    stretch = ["user_id", "hour", "stretch"]
    of_user = Window.partitionBy("user_id").orderBy("first")
    stretches = events.groupBy(*stretch).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    stretches = stretches.withColumn("opens", F.when(starts("first", "last", of_user), F.col("first")))
    opened = stretches.select(*stretch, F.last("opens", ignorenulls=True).over(of_user).alias("session_start"))

    once = events.join(opened, stretch).groupBy("user_id", "session_start", "event_id").agg(
        F.max("ts").alias("ts"), F.max("purchase").alias("purchase")
    )
    return once.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count("event_id").alias("events"),
        F.count_if(F.col("purchase") & F.col("event_id").isNotNull()).alias("purchases"),
    )


def start_event_stream(
    spark: SparkSession,
    source_path: str,
    kept_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the events of Parquet files that appear in ``source_path``, for :func:`read_event_sessions`.

    Each micro-batch is a partition of its own in ``kept_path``. A batch that
    runs again after a stop replaces that partition, so no event is lost.
    """
    events = read_stream(spark, source_path, EVENTS, max_files_per_trigger, file_glob)

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = kept_events(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
        rows.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(kept_path)

    writer = events.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_event_sessions(spark: SparkSession, kept_path: str) -> DataFrame:
    """The sessions of all events that the stream has kept so far."""
    return user_sessions(spark.read.schema(KEPT).parquet(kept_path))


def stream_event_sessions(spark: SparkSession, source: str) -> DataFrame:
    """The sessions of the folder's ``events`` table, read as a stream."""
    kept = fresh_dir(spark, "kept-events")
    start_event_stream(spark, source, kept, fresh_dir(spark, "checkpoint"), file_glob="events.parquet").awaitTermination()
    return read_event_sessions(spark, kept).select("user_id", "session_start", "session_end", "events", "purchases")
