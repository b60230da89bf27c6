"""Shares revenue over the successive searches of a visit.

Visits are seen as walks over search terms that end in a purchase or without
one; the chance of each next step is its share in all visits. A term
contributes as much as the chance of reaching a purchase would fall if every
walk ended where it meets the term. That fall is the chance of meeting the
term at all, times the chance of a purchase from there. The first follows
from how often visits contain the term and how often a walk comes back to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed, let
from searchlens.operators.sessions import built, session_revenue
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.runtime import stored

#: Pairs of successive terms that every task may hold, 16 bytes each; with more, walks are followed by joins.
MOST_HELD_STEPS = 1 << 22
#: With at most this many pairs of terms, met or not, tasks hold a chance for each: as much memory as for those steps.
MOST_HELD_CHANCES = 2 * MOST_HELD_STEPS
#: Walks with a smaller chance are no longer followed.
LEAST_CHANCE = 1e-13


def search_walks(sessions: DataFrame) -> DataFrame:
    """``walk``, the searches of a session row in hit order, and its ``revenue``; rows without a search are left out.

    Hits belong to the search before them, so repeats in a row are one search.
    """

    def merged(searches: Column) -> Column:
        return F.filter(searches, lambda x, i: (i == 0) | (x != F.get(searches, i - 1)))

    searches = F.filter(F.transform(built("searches"), lambda o: o["slug"]), lambda x: x.isNotNull())
    return sessions.select(let(searches, merged).alias("walk"), session_revenue().alias("revenue")).where(F.size("walk") > 0)


def walk_steps(walks: DataFrame) -> DataFrame:
    """``search``, ``next``, ``steps`` and ``bought``: how often a term was followed by another, null at the end."""
    steps = F.transform("walk", lambda x, i: F.struct(
        x.alias("search"), F.get("walk", i + 1).alias("next"),
        ((i == F.size("walk") - 1) & F.coalesce(F.col("revenue") > 0, F.lit(False))).alias("bought")))
    rows = explode_computed(walks.select(steps.alias("all")), "all", "s").select("s.*")
    return rows.groupBy("search", "next").agg(F.count(F.lit(1)).alias("steps"), F.count_if("bought").alias("bought"))


def _followed_in_tasks(steps: DataFrame) -> DataFrame:
    """Rows of (search, meetings, bought), each task following the walks of its own terms."""
    spark = steps.sparkSession
    totals = steps.groupBy("search").agg(F.sum("steps").alias("visits"), F.sum("bought").alias("bought")).toPandas()
    visits, ends = totals.visits.to_numpy(), (totals.bought / totals.visits).to_numpy()
    terms = spark.createDataFrame(list(enumerate(totals.search)), "id long, search string")
    numbered = steps.join(terms.withColumnRenamed("id", "before"), "search").join(
        terms.select(F.col("id").alias("after"), F.col("search").alias("next")), "next")
    before, after, times = (c.to_numpy() for c in numbered.select("before", "after", "steps").toArrow().columns)
    order = np.argsort(after, kind="stable")
    chance = (times / visits[before])[order]
    before, after = before[order].astype(np.int32), after[order].astype(np.int32)
    reached, starts = np.unique(after, return_index=True)
    shared = spark.sparkContext.broadcast((before, after, chance, reached, starts, ends))
    at_once = max((1 << 22) // max(len(before), len(ends), 1), 1)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # all walks at once: meetings are the inverse of what a step leaves of a walk
        before, after, chance, _, _, ends = shared.value
        left = np.eye(len(ends))
        left[before, after] -= chance
        for batch in batches:
            terms = batch.column(0).to_numpy()
            own = (terms, np.arange(len(terms)))
            wanted = np.zeros((len(ends), len(terms) + 1))
            wanted[own], wanted[:, -1] = 1, ends
            found = np.linalg.solve(left, wanted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[own]), pa.array(found[terms, -1])], names=["id", "meetings", "bought"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, _, chance, reached, starts, ends = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                terms = part.column(0).to_numpy()
                own = (terms, np.arange(len(terms)))
                walks = np.zeros((len(ends), len(terms)))
                walks[own] = 1
                meetings, bought = np.ones(len(terms)), ends @ walks
                while len(reached) and walks.max() >= LEAST_CHANCE:
                    moved = np.add.reduceat(walks[before] * chance[:, None], starts)
                    walks = np.zeros_like(walks)
                    walks[reached] = moved
                    meetings += walks[own]
                    bought += ends @ walks
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(meetings), pa.array(bought)], names=["id", "meetings", "bought"])

    followed = solve if len(ends) ** 2 <= MOST_HELD_CHANCES else follow
    found = spark.range(len(ends)).mapInArrow(followed, "id long, meetings double, bought double")
    return terms.join(found, "id").drop("id")


def _followed_by_joins(steps: DataFrame) -> DataFrame:
    """The same rows as :func:`_followed_in_tasks`, with a join for each step of all walks."""
    visits = steps.groupBy("search").agg(F.sum("steps").alias("visits"), (F.sum("bought") / F.sum("steps")).alias("ends"))
    chances = steps.where("next IS NOT NULL").join(visits, "search").select(
        F.col("search").alias("at"), "next", (F.col("steps") / F.col("visits")).alias("step"))
    ends = visits.select(F.col("search").alias("at"), "ends")
    walks = stored(visits.select("search", F.col("search").alias("at"), F.lit(1.0).alias("chance")), "walks")
    found = None
    while not walks.isEmpty():
        seen = walks.join(ends, "at").groupBy("search").agg(
            F.sum(F.when(F.col("at") == F.col("search"), F.col("chance")).otherwise(0.0)).alias("meetings"),
            F.sum(F.col("chance") * F.col("ends")).alias("bought"))
        if found is not None:
            seen = found.unionByName(seen).groupBy("search").agg(F.sum("meetings").alias("meetings"), F.sum("bought").alias("bought"))
        found = stored(seen, "walk-sums")
        moved = walks.join(chances, "at").groupBy("search", F.col("next").alias("at")).agg(F.sum(F.col("chance") * F.col("step")).alias("chance"))
        walks = stored(moved.where(F.col("chance") >= LEAST_CHANCE), "walks")
    return found


def path_attribution(walks: DataFrame, most_held_steps: int = MOST_HELD_STEPS) -> DataFrame:
    """``search``, ``effect``, ``share`` and ``revenue`` of every term that a walk contains.

    ``walks`` has rows as :func:`search_walks` gives. Shares add up to 1, and
    revenues to that of the walks that ended in a purchase; without any, all
    figures are 0.
    """
    walks = stored(walks, "search-walks")
    steps = stored(walk_steps(walks), "walk-steps")
    count, revenue = walks.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))), F.lit(0.0))).first()
    followed = _followed_in_tasks if steps.count() <= most_held_steps else _followed_by_joins
    visits = steps.groupBy("search").agg(F.sum("steps").alias("visits"))
    met = F.col("visits") / F.lit(count) / F.col("meetings")
    effects = stored(visits.join(followed(steps), "search").select("search", (met * F.col("bought")).alias("effect")), "search-effects")
    total = effects.agg(F.sum("effect")).first()[0]
    share = F.col("effect") / F.lit(total) if total else F.lit(0.0)
    return effects.select("search", "effect", share.alias("share"), (share * F.lit(revenue)).alias("revenue"))


def search_path_attribution(
    spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK
) -> DataFrame:
    """How much of the shop's revenue each search term contributed to."""
    fields = ["hitNumber", "page.hostname", "eventInfo.eventCategory", "eventInfo.eventLabel"]
    return path_attribution(search_walks(filtered_sessions(spark, source, hostname, network, hit_fields=fields)))
