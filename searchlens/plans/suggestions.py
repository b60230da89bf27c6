"""The autocomplete table of a search box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.plans.report import session_summaries


def suggestions(sessions: DataFrame, k: int = 10) -> DataFrame:
    """``prefix``, ``search``, ``rank`` and ``visitors``: the ``k`` most visited terms per beginning of a term.

    Ties go by term. Each task keeps the first ``k`` of a beginning before the shuffle,
    so a beginning that most terms share is no burden.
    """
    entries = explode_computed(session_summaries(sessions, ["fullvisitorid"]), "entries", "e", "fullvisitorid")
    terms = entries.select("fullvisitorid", F.col("e.search").alias("search")).distinct()
    visitors = terms.where("search != ''").groupBy("search").agg(F.count(F.lit(1)).alias("visitors"))
    lengths = F.sequence(F.lit(1), F.length("search"))
    prefixes = visitors.select(
        F.explode(F.transform(lengths, lambda n: F.substring("search", F.lit(1), n))).alias("prefix"), "search", "visitors"
    )
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("visitors"), "search"))
    ranked = prefixes.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("prefix", "search", F.col("rank").cast("long").alias("rank"), "visitors")


def search_suggestions(spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """What the shop's search box suggests for everything a shopper may have typed so far."""
    return suggestions(filtered_sessions(spark, source, hostname, network))
