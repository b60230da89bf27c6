"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.runtime import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of (node, component) for the nodes of ``edges``, a DataFrame of (a, b).

    A component is named by its smallest node. Each round links the larger
    neighbours of every node, then its smaller ones, to the smallest node
    nearby, until every node points at its component's smallest; the number
    of rounds grows with the logarithm of the longest chain. Rounds are cut
    off by checkpoints in the shared folder. Repeated edges and edges from a
    node to itself do no harm.
    """
    shared_dir(edges.sparkSession)
    links = _down(edges.select("a", "b")).checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _down(larger)
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _down(smaller.union(least)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller one."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """The number of links and two digests of them, which change when the links do."""
    digests = (F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a")))
    return tuple(links.agg(F.count(F.lit(1)), *digests).first())
