"""Groups search terms that serve one intent, judged by the products clicked under them.

Labels spread over the graph of terms and products. Every term starts with a
label of its own. In each round a product leans to the label that most of its
clicks come from, as strongly as their share, and a term takes the label that
most of its clicks lead to, weighed by how strongly their products lean. A product
clicked under everything leans to nothing much, so it does not merge what
other products keep apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.plans.relevance import clicked_skus
from searchlens.runtime import stored


def intent_groups(clicks: DataFrame, rounds: int = 20) -> DataFrame:
    """``search``, ``intent``, ``clicks`` and ``terms`` for every search with a click.

    ``clicks`` has one row per click, with its ``search`` and ``sku``. An
    intent is named by its most clicked term, ties by name, and ``terms`` is
    the number of terms in it. Rounds end when no label changes.
    """
    edges = clicks.groupBy("search", "sku").agg(F.count(F.lit(1)).alias("clicks"))
    state = stored(edges.withColumn("label", F.col("search")), "intent-labels")
    for _ in range(rounds):
        votes = state.groupBy("sku", "label").agg(F.sum("clicks").alias("clicks"))
        # one hash of the label decides every tie, so that products and terms choose alike
        most = F.max_by("label", F.struct("clicks", F.hash("label")))
        leaning = votes.groupBy("sku").agg(most.alias("lean"), (F.max("clicks") / F.sum("clicks")).alias("share"))
        pulls = state.join(leaning, "sku").groupBy("search", "lean").agg(F.sum(F.col("clicks") * F.col("share")).alias("pull"))
        taken = pulls.groupBy("search").agg(F.max_by("lean", F.struct(F.round("pull", 9), F.hash("lean"))).alias("taken"))
        moved = stored(state.join(taken, "search"), "intent-labels")
        state = moved.select("search", "sku", "clicks", F.col("taken").alias("label"))
        if moved.where("taken != label").isEmpty():
            break
    terms = state.groupBy("search", "label").agg(F.sum("clicks").alias("clicks"))
    names = terms.groupBy("label").agg(
        F.min_by("search", F.struct(-F.col("clicks"), F.col("search"))).alias("intent"), F.count(F.lit(1)).alias("terms")
    )
    return terms.join(names, "label").select("search", "intent", "clicks", "terms")


def search_intent_groups(
    spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK
) -> DataFrame:
    """The intents behind the shop's searches: which terms lead to the same products."""
    return intent_groups(clicked_skus(filtered_sessions(spark, source, hostname, network)))
