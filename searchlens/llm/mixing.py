"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget of words. Whole repeats of the source use up most
of it; for the rest, documents are counted by exact length, a knapsack over
those counts chooses how many documents of each length fit the remaining
budget, and a seeded order chooses which ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in name order, repeating.
WEIGHTS = (1, 2, 3)
#: A source is used up to this many times over.
MOST_REPEATS = 3
#: The knapsack fits the last so many words of a budget exactly.
EXACT_WORDS = 50_000
#: Documents of one source and length are dealt to this many bins before they are ranked.
BINS = 1024


def even_share(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that all sizes are taken alike, also where each is rare.

    Leaves about four of the longest documents' words of the budget, or
    ``EXACT_WORDS`` if that is less, for an exact fit.
    """
    whole = int((sizes * counts).sum())
    words = max(budget - min(4 * int(sizes.max()), EXACT_WORDS), 0)
    # from the longest down, the share of all documents so far, rounded down, never exceeds the words
    down = np.argsort(-sizes)
    so_far = [int(n) * words // whole for n in np.cumsum(np.where(sizes > 0, counts, 0)[down])]
    taken = np.zeros(len(sizes), dtype=np.int64)
    taken[down] = np.diff(so_far, prepend=0)
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, so that their words fill ``budget`` without exceeding it.

    Most of it goes to documents of all sizes alike, see :func:`even_share`.
    For the rest the longest documents fill up all but the last
    ``EXACT_WORDS`` words, and a bounded knapsack over the documents left
    comes as close as they allow. No document left would fit.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    whole = int((sizes * counts).sum())
    if budget <= 0 or whole <= 0:
        return taken
    if budget >= whole:
        return np.where(sizes > 0, counts, 0)
    taken = even_share(sizes, counts, budget)
    left = budget - int((sizes * taken).sum())
    for k in np.argsort(-sizes):
        if left <= EXACT_WORDS or sizes[k] <= 0:
            break
        more = min(int(counts[k] - taken[k]), max(0, left - EXACT_WORDS) // int(sizes[k]) + 1, left // int(sizes[k]))
        taken[k] += more
        left -= more * int(sizes[k])
    # bit s of `reached` says that some choice of documents has s words
    window, reached, steps = (1 << (left + 1)) - 1, 1, []
    for k in np.argsort(-sizes):
        size, free = int(sizes[k]), int(counts[k] - taken[k])
        if not 0 < size <= left:
            continue
        free, batch = min(free, left // size), 1
        while free and not reached >> left & 1:
            batch = min(batch, free)
            steps.append((k, batch, reached))
            reached |= reached << batch * size & window
            free, batch = free - batch, batch * 2
        if reached >> left & 1:
            break
    best = reached.bit_length() - 1
    for k, batch, before in reversed(steps):
        if not before >> best & 1:
            taken[k] += batch
            best -= batch * int(sizes[k])
    return taken


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size), one per source.

    All sources together get as many words as they hold, shared by weight.
    No target exceeds ``MOST_REPEATS`` times its source; what such a source
    leaves goes to the others by weight. That gives every other source the
    same number of words per unit of weight, which is the largest level at
    which sources in order of their capacity per weight stop being capped.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    weighted = sources.withColumn("weight", F.element_at(weights, (place % len(WEIGHTS) + 1).cast("int")))
    cap = MOST_REPEATS * F.col("source_size")
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        weighted.withColumn("level", level)
        .withColumn("target", F.least(cap.cast("double"), F.max("level").over(whole) * F.col("weight")))
        .drop("weight", "level")
    )


def mix_sources(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 11,
) -> DataFrame:
    """All rows of ``df`` with how often the mix takes each one.

    Keeps every column of ``df``, whatever its name, and adds ``mix_size`` (words of the text; 0 for null), ``mix_source_size``,
    ``mix_target`` (words for the row's source) and ``mix_copies``; columns
    of these names are replaced. A null source is a source of its own. Rows
    without words are never taken. A rerun takes the same rows; of rows that
    repeat an id, which one is taken is open. Rows are ranked in bins of
    their source, length and hashed id, so a source or length that holds
    most rows is still spread over many tasks.
    """
    added = ("mix_size", "mix_source_size", "mix_target", "mix_copies")
    kept = [name for name in df.columns if name not in added]
    rows = df.select(
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"),
        F.coalesce(F.regexp_count(F.col(f"`{text_column}`"), F.lit(WORDS)), F.lit(0)).cast("long").alias("mix_size"),
        F.xxhash64(F.col(f"`{id_column}`"), F.lit(seed)).alias("mix_order"),
        # one key for null and named sources
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source_column}`")), F.lit("")).alias("mix_source"),
    ).withColumn("mix_bin", F.pmod("mix_order", F.lit(BINS)))
    bins = rows.groupBy("mix_source", "mix_size", "mix_bin").agg(F.count(F.lit(1)).alias("n"))
    lengths = bins.groupBy("mix_source", "mix_size").agg(F.sum("n").alias("n"))
    totals = lengths.groupBy("mix_source").agg(F.sum(F.col("mix_size") * F.col("n")).alias("source_size"))
    named = F.when(F.col("mix_source") != "", F.substring("mix_source", 2, 1 << 30))
    targets = source_targets(totals.withColumn("source", named)).drop("source")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        repeats = math.floor(target / total) if total else 0
        budget = round(target - repeats * total)
        taken = fit_budget(group["mix_size"].to_numpy(), group["n"].to_numpy(), budget)
        return group[["mix_source", "mix_size", "source_size", "target"]].assign(repeats=repeats, taken=taken)

    chosen = lengths.join(targets, "mix_source").groupBy("mix_source").applyInPandas(
        choose, "mix_source string, mix_size long, source_size long, target double, repeats long, taken long"
    )
    in_order = Window.partitionBy("mix_source", "mix_size").orderBy("mix_bin")
    before = F.sum("n").over(in_order) - F.col("n")
    keys = ["mix_source", "mix_size", "mix_bin"]
    quotas = bins.withColumn("before", before).join(chosen, ["mix_source", "mix_size"]).select(
        *keys, "source_size", "target", "repeats", (F.col("taken") - F.col("before")).alias("quota")
    )
    ranked = F.row_number().over(Window.partitionBy(*keys).orderBy("mix_order", F.col("row").getField(id_column)))
    copies = F.when(F.col("mix_size") > 0, F.col("repeats") + (ranked <= F.col("quota")).cast("long"))
    return (
        rows.join(quotas, keys)
        .withColumn("mix_copies", F.coalesce(copies, F.lit(0)))
        .withColumnsRenamed({"source_size": "mix_source_size", "target": "mix_target"})
        .select(*(F.col("row").getField(name).alias(name) for name in kept), *added)
    )
