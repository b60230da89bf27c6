"""Deals rows to shards of even size and keeps linked rows together.

Rows that share a value are linked. Balanced label propagation gathers them: in
each round every shared value leans to the shard that holds most of its rows,
and each row claims the shard of its strongest value. A shard accepts claims up
to its capacity, those of a value together, and the smallest sets first. Rows that no
shard accepted, such as those of a value too large for one shard, and rows
without links then fill what is left of each shard, in the order of their
values, so that even a refused set is cut as seldom as possible.

Rows are never paired with each other: a link is a row's membership in a value,
and what crosses the network are counts per value and shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.ordering import with_total_before
from searchlens.runtime import stored

#: Sets of linked rows that a shard accepts or refuses as one, per shard.
CLAIM_BINS = 1 << 12


def shard_rows(
    df: DataFrame, links: list[str], shards: int = 16, weight: str | None = None, rounds: int = 8
) -> DataFrame:
    """Every row of ``df`` as ``row``, with its ``shard`` and its ``slot`` there.

    ``links`` names the columns whose equal values link rows; nulls link
    nothing. Without ``weight`` the shards' row counts differ by one at most.
    With it, the sums of that column (whole numbers, not negative; null counts
    as 0) are even, up to the weight of single rows. ``slot`` numbers the rows of a shard from 0
    without gaps. Repeated rows are rows of their own, input columns may have
    any name, and an empty table gives no rows.
    """
    def link(place: int, column: str) -> Column:
        return F.concat(F.lit(f"{place}:"), F.col(f"`{column}`").cast("string"))

    rows = stored(
        df.select(
            F.monotonically_increasing_id().alias("id"),
            F.array_compact(F.array(*(link(i, c) for i, c in enumerate(links)))).alias("links"),
            (F.lit(1) if weight is None else F.coalesce(F.col(f"`{weight}`"), F.lit(0))).cast("long").alias("weight"),
            F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row"),
        ),
        "shard-rows",
    )
    nodes = rows.select("id", "links", "weight")
    total = nodes.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]

    gathered = _propagate(nodes, shards, total // shards, rounds)
    taken = dict(gathered.groupBy("shard").agg(F.sum("weight")).collect())
    free = nodes.join(gathered, "id", "left_anti").select("id", "weight", F.get("links", F.lit(0)).alias("link"))
    ends = list(accumulate(size - taken.get(shard, 0) for shard, size in enumerate(sizes)))
    dealt = with_total_before(free, [], ["link", "id"], "before", None if weight is None else "weight")
    middle = F.col("before") + F.floor(F.col("weight") / 2) if weight else F.col("before")
    full = F.filter(F.array(*map(F.lit, ends[:-1])), lambda end: end <= middle)
    placed = gathered.select("id", "shard").unionByName(dealt.select("id", F.size(full).alias("shard")))
    return rows.join(with_total_before(placed, ["shard"], ["id"], "slot"), "id").select("row", "shard", "slot")


def _propagate(nodes: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Rows of (id, weight, shard) for the linked rows that a shard accepted.

    Rows find their link's counts by link and shard, so that a link of very
    many rows, which no shard accepts as a whole, is spread over all shards'
    keys and never joined in one task.
    """
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    members = nodes.select("id", "weight", F.explode("links").alias("link"), start.alias("shard"))
    every_shard = Window.partitionBy("link")

    def held(rows: DataFrame) -> DataFrame:
        return rows.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("rows"))

    shared = held(members).withColumn("all", F.sum("rows").over(every_shard)).where(F.col("all") > 1)
    linked = members.join(shared.select("link", "shard"), ["link", "shard"])
    state = stored(linked.withColumn("accepted", F.lit(False)), "shard-labels")
    for _ in range(rounds):
        # equal counts are told apart by a hash, so that no shard is preferred
        lean = F.max(F.struct("rows", F.xxhash64("link", "shard").alias("tie"), F.col("shard").alias("to"), "link"))
        leaning = held(state).select("link", "shard", lean.over(every_shard).alias("lean"))
        claims = state.join(leaning, ["link", "shard"]).groupBy("id").agg(
            F.first("weight").alias("weight"), F.first("shard").alias("held"), F.max("lean").alias("claim")
        )
        claims = claims.select(
            "id", "weight", "held", F.col("claim.to").alias("claimed"),
            F.pmod(F.xxhash64("claim.link"), F.lit(CLAIM_BINS)).alias("bin"),
        )
        up_to = Window.partitionBy("claimed").orderBy("size", "bin").rowsBetween(Window.unboundedPreceding, 0)
        sets = claims.groupBy("claimed", "bin").agg(F.sum("weight").alias("size"))
        fits = sets.select("claimed", "bin", (F.sum("size").over(up_to) <= capacity).alias("accepted"))
        labels = claims.join(fits, ["claimed", "bin"]).select(
            "id", F.when(F.col("accepted"), F.col("claimed")).otherwise(F.col("held")).alias("shard"), "accepted",
            (F.col("accepted") & (F.col("claimed") != F.col("held"))).alias("moved"),
        )
        state = stored(state.select("id", "weight", "link").join(labels, "id"), "shard-labels")
        if state.where("moved").isEmpty():
            break
    return state.where("accepted").select("id", "weight", "shard").distinct()
