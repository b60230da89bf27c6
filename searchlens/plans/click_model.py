"""How attractive a product is in search results, whatever its place there.

Products at the top get more clicks because more people look there. The
position-based click model separates the two: a showing is clicked with the
chance ``seen(position) * appeal(product)``, where ``seen(1)`` is 1. Both are
fitted to the clicks by maximum likelihood.

In logarithms the likelihood has a single maximum. For given ``seen`` values
the best appeal of each product follows from its own row, so only the few
``seen`` values are searched for, by Newton's method: each step is one pass
over the products, from which sums come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed
from searchlens.operators.sessions import grouped
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.plans.report import session_summaries
from searchlens.runtime import stored


class ClickModel(NamedTuple):
    """``appeal``: rows of (sku, shown, clicked, appeal); ``seen``: rows of (position, seen)."""

    appeal: DataFrame
    seen: DataFrame


def result_showings(sessions: DataFrame) -> DataFrame:
    """``sku``, ``position`` and ``clicked``: one row per session row, search and product shown.

    A product is shown by a results page of the search that is not itself a
    click. Its position, from 1, is the first one on the first such page, and
    ``clicked`` says whether the session clicked it under that search.
    Products without a SKU are left out.
    """

    def marks(hits: Column, entries: Column) -> Column:
        pages = F.filter(hits, lambda h: h["is_results"] & ~h["click_hit"] & h["product"].isNotNull())
        listed = F.flatten(F.transform(pages, lambda h, page: F.transform(h["product"], lambda p, place: F.struct(
            h["search"].alias("search"), p["productSku"].alias("sku"), page.alias("page"), (place + 1).alias("position")))))
        clicks = F.flatten(F.transform(entries, lambda e: F.transform(e["skus"], lambda sku: F.struct(
            e["search"].alias("search"), sku.alias("sku"), F.lit(-1).alias("page"), F.lit(0).alias("position")))))
        # clicks sort before the pages that show the same product
        return F.sort_array(F.concat(F.filter(listed, lambda x: x["sku"].isNotNull()), clicks))

    def showing(product: Column, found: Column) -> Column:
        clicked = F.get(found, F.lit(0))["page"] < 0
        first = F.get(found, F.when(clicked, F.lit(1)).otherwise(F.lit(0)))
        return F.struct(product["sku"].alias("sku"), first["position"].alias("position"), clicked.alias("clicked"))

    pairs = grouped(marks(F.col("hits"), F.col("entries")), lambda x: F.struct(x["search"], x["sku"]), showing)
    rows = session_summaries(sessions, ["date"], full=True).select("date", pairs.alias("pairs"))
    return explode_computed(rows, "pairs", "s", "date").select("s.*").where("position IS NOT NULL")


def _dense(batch: pa.RecordBatch, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Showings and clicks as (product, position), with two more showings at position 1, one of them clicked.

    Showings at positions that are not in ``positions`` are left out.
    """
    counts = batch.column("counts")
    rows = np.repeat(np.arange(len(counts)), pc.list_value_length(counts).to_numpy(zero_copy_only=False))
    place, shown, clicked = (f.to_numpy(zero_copy_only=False) for f in counts.flatten().flatten())
    column = np.searchsorted(positions, place)
    known = positions[np.minimum(column, len(positions) - 1)] == place
    dense = np.zeros((2, len(counts), len(positions)))
    dense[0, rows[known], column[known]] = shown[known]
    dense[1, rows[known], column[known]] = clicked[known]
    dense[:, :, 0] += [[2], [1]]
    return dense[0], dense[1]


def _appeals(shown: np.ndarray, clicked: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each product's most likely appeal, by halving the interval it lies in."""
    low, high = np.zeros(len(shown)), np.ones(len(shown))
    for _ in range(50):
        middle = (low + high) / 2
        chance = middle[:, None] * seen
        rising = clicked.sum(1) > ((shown - clicked) * chance / (1 - chance)).sum(1)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def fit_click_model(showings: DataFrame, precision: float = 1e-5) -> ClickModel:
    """The click model of rows of (sku, position, clicked), such as :func:`result_showings` gives.

    For the fit only, every product gets two more showings at position 1, one
    of them clicked, so that a product shown once is not called irresistible.
    A position without any click has ``seen`` 0. The driver holds one number
    per pair of positions, as many as the longest results page has places.
    """
    spark = showings.sparkSession
    counts = showings.groupBy("sku", "position").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicked")
    )
    products = stored(counts.groupBy("sku").agg(F.collect_list(F.struct("position", "shown", "clicked")).alias("counts")),
                      "shown-products")
    totals = products.select(F.inline("counts")).groupBy("position").agg(F.sum("clicked").alias("clicked")).collect()
    positions = np.array(sorted({1} | {r["position"] for r in totals if r["clicked"]}))
    size = len(positions)

    def derivatives(seen: np.ndarray):
        """Sums over products of the log-likelihood and its derivatives by log ``seen``, in one flat array."""

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(1 + size + size * size)
            for batch in batches:
                shown, clicked = _dense(batch, positions)
                chance = _appeals(shown, clicked, seen)[:, None] * seen
                missed = shown - clicked
                slope = clicked - missed * chance / (1 - chance)
                bend = missed * chance / (1 - chance) ** 2
                found[0] += (clicked * np.log(chance) + missed * np.log1p(-chance)).sum()
                found[1 : size + 1] += slope.sum(0)
                # the appeals follow every change of ``seen``
                found[size + 1 :] += (bend.T @ (bend / bend.sum(1, keepdims=True)) - np.diag(bend.sum(0))).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["place", "value"])

        rows = products.mapInArrow(tally, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        found = np.zeros(1 + size + size * size)
        for place, value in rows:
            found[place] = value
        return found[0], found[1 : size + 1], found[size + 1 :].reshape(size, size)

    log_seen = np.zeros(size)
    now = derivatives(np.exp(log_seen))
    while True:
        # a position cannot be seen more than always; the first one is the measure
        free = (log_seen < 0) | (now[1] < 0)
        free[0] = False
        if not free.any():
            break
        step = np.zeros(size)
        step[free] = np.linalg.solve(-now[2][np.ix_(free, free)], now[1][free])
        while True:
            tried = np.minimum(log_seen + step, 0)
            change = np.abs(tried - log_seen).max()
            after = derivatives(np.exp(tried))
            if after[0] >= now[0] or change < precision:
                break
            step /= 2
        log_seen, now = tried, after
        if change < precision:
            break
    seen = np.exp(log_seen)

    def appeal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(_appeals(*_dense(batch, positions), seen))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "appeal"])

    fitted = products.mapInArrow(appeal, "sku string, counts array<struct<position int, shown long, clicked long>>, appeal double")
    sums = [F.aggregate(f"counts.{name}", F.lit(0).cast("long"), lambda a, b: a + b).alias(name) for name in ("shown", "clicked")]
    by_position = dict(zip(positions.tolist(), seen.tolist(), strict=True))
    places = sorted({1} | {r["position"] for r in totals})
    return ClickModel(
        fitted.select("sku", *sums, "appeal"),
        spark.createDataFrame([(p, by_position.get(p, 0.0)) for p in places], "position int, seen double"),
    )


def position_click_model(
    spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK
) -> DataFrame:
    """How attractive each product of the shop is in search results, whatever its place."""
    return fit_click_model(result_showings(filtered_sessions(spark, source, hostname, network))).appeal
