"""Distinct visitors of each search term over any days, from small stored summaries.

Distinct visitors of single days cannot be added up, since a visitor may come
back. A sketch per day and term can be merged, and takes a few kilobytes at most however
many visitors it stands for. Sessions are read once, when a day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.plans.report import session_summaries
from searchlens.runtime import fresh_dir

#: Two to this power is a sketch's number of registers; 12 gives a standard error of about 1.6%.
SKETCH_BITS = 12
SUMMARIES = "search string, visitors binary, date string"


def summarise_days(sessions: DataFrame, path: str, sketch_bits: int = SKETCH_BITS) -> None:
    """Write one summary per date and search term to ``path``, in a partition per date.

    Dates already stored there are replaced by their new summaries, other
    dates stay, so a day can be summarised again when all its sessions are in.
    """
    keys = ["fullvisitorid", "date"]
    entries = explode_computed(session_summaries(sessions, keys), "entries", "e", *keys)
    sketches = entries.groupBy("date", F.col("e.search").alias("search")).agg(
        F.hll_sketch_agg("fullvisitorid", sketch_bits).alias("visitors")
    )
    stored = sketches.select("search", "visitors", "date").write.mode("overwrite")
    stored.option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def term_visitors(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """``search`` and its estimated distinct ``visitors`` from ``first_day`` to ``last_day``.

    Reads only the summaries of these days that :func:`summarise_days` stored.
    """
    days = spark.read.schema(SUMMARIES).parquet(path).where(F.col("date").between(first_day, last_day))
    return days.groupBy("search").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))


def term_visitors_any_range(spark: SparkSession, source: str, first_day: str = "20260511", last_day: str = "20260524",
                            hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Visitors of each of the shop's search terms over two weeks, from summaries stored for all days."""
    path = fresh_dir(spark, "term-visitors")
    summarise_days(filtered_sessions(spark, source, hostname, network), path)
    return term_visitors(spark, path, first_day, last_day)
