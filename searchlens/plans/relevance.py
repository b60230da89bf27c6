"""What past behaviour says about search results.

* :func:`relevance_judgments` counts how often each product was shown, clicked
  and bought under each search, to tune a search engine with;
* :func:`click_ranking_quality` tests, on later days, a ranking made from
  earlier clicks;
* :func:`similar_terms` finds searches that lead to the same products, as
  candidates for synonyms.

Clicks, purchases and results pages are those of the report, so the work per
session stays inside its row, and only (search, SKU) pairs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed, let
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.plans.report import session_summaries

#: First day whose clicks test the ranking; earlier ones make it.
SPLIT_DAY = "20260525"


def clicked_skus(sessions: DataFrame) -> DataFrame:
    """``date``, ``search`` and ``sku``: one row per session row, search and SKU clicked under it."""
    entries = explode_computed(session_summaries(sessions, ["date"]), "entries", "e", "date")
    sets = entries.select("date", F.col("e.search").alias("search"), F.col("e.skus").alias("skus"))
    return explode_computed(sets, "skus", "sku", "date", "search")


def relevance_judgments(sessions: DataFrame) -> DataFrame:
    """Per search and SKU: session rows that showed, clicked and bought it, and its revenue.

    A product is shown when a results page of the search lists it; several
    such pages in one session count once. Products without a SKU are left out.
    """

    def mark(search: Column, sku: Column, what: str, revenue: Column | None = None) -> Column:
        flags = [F.lit(1 if what == name else None).cast("int").alias(name) for name in ("shown", "clicked", "bought")]
        money = F.lit(None) if revenue is None else revenue
        return F.struct(search.alias("search"), sku.alias("sku"), *flags, money.cast("double").alias("revenue"))

    def shown(hits: Column) -> Column:
        pages = F.filter(hits, lambda h: h["is_results"] & h["product"].isNotNull())
        listed = F.flatten(F.transform(pages, lambda h: F.transform(
            F.filter(h["product"], lambda p: p["productSku"].isNotNull()),
            lambda p: F.struct(h["search"].alias("search"), p["productSku"].alias("sku")))))
        # sorted, so that a repeated pair follows its first copy
        once = let(F.sort_array(listed), lambda a: F.filter(a, lambda x, i: (i == 0) | ~F.get(a, i - 1).eqNullSafe(x)))
        return F.transform(once, lambda x: mark(x["search"], x["sku"], "shown"))

    def clicked(entries: Column) -> Column:
        return F.flatten(F.transform(entries, lambda e: F.transform(
            e["skus"], lambda sku: mark(e["search"], sku, "clicked"))))

    def bought(entries: Column) -> Column:
        return F.flatten(F.transform(entries, lambda e: F.transform(
            e["matched"], lambda m: mark(e["search"], m["sku"], "bought", m["revenue"]))))

    marks = F.concat(shown(F.col("hits")), clicked(F.col("entries")), bought(F.col("entries")))
    rows = explode_computed(session_summaries(sessions, ["date"], full=True).select("date", marks.alias("marks")),
                            "marks", "m", "date")
    return rows.groupBy(F.col("m.search").alias("search"), F.col("m.sku").alias("sku")).agg(
        *(F.count(f"m.{name}").alias(name) for name in ("shown", "clicked", "bought")),
        F.sum("m.revenue").alias("revenue"),
    )


def click_ranking_quality(sessions: DataFrame, split_day: str = SPLIT_DAY) -> DataFrame:
    """Per date from ``split_day`` on: how well earlier clicks rank the products clicked that day.

    Products of a search are ranked by clicks before ``split_day``, then by
    SKU. ``clicks`` counts the day's clicks, ``covered`` those whose search was
    clicked before, ``top10`` those on one of its first ten products; ``mrr``
    is the mean of 1 / rank over all of them, 0 for a product without a rank.
    """
    def counted(days: Column, *keys: str) -> DataFrame:
        return clicked_skus(sessions.where(days)).groupBy(*keys, "search", "sku").agg(F.count(F.lit(1)).alias("n"))

    best_first = Window.partitionBy("search").orderBy(F.desc("n"), "sku")
    ranked = counted(F.col("date") < split_day).select("search", "sku", F.row_number().over(best_first).alias("rank"))
    known = ranked.where("rank = 1").select("search", F.lit(True).alias("known"))
    tested = counted(F.col("date") >= split_day, "date").join(ranked, ["search", "sku"], "left").join(known, "search", "left")

    def clicks(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0))

    return tested.groupBy("date").agg(
        F.sum("n").alias("clicks"),
        clicks(F.col("known")).alias("covered"),
        clicks(F.col("rank") <= 10).alias("top10"),
        (F.sum(F.coalesce(F.col("n") / F.col("rank"), F.lit(0.0))) / F.sum("n")).alias("mrr"),
    )


def similar_terms(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Per search: the ``k`` others whose clicked products overlap most with its own.

    ``similarity`` is the number of products clicked under both (``shared``)
    over the number clicked under either; ties go to more shared products,
    then by term.

    Searches with the same products are compared as one set, so the many
    searches that led to a single popular product cost no more than one. The
    pairs left are those of different sets that share a product: their number
    grows with the square of the different sets that hold the same product.
    """
    clicked = clicked_skus(sessions).select("search", "sku").distinct()
    products = clicked.groupBy("search").agg(F.sort_array(F.collect_list("sku")).alias("skus"))
    terms = products.select("search", "skus", F.md5(F.to_json("skus")).alias("products"))
    by_name = Window.partitionBy("products").orderBy("search")
    # one more than asked for, since a search is not its own neighbour
    first = terms.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= k + 1)
    listed = first.where("place = 1").select("products", F.size("skus").alias("n"), F.explode("skus").alias("sku"))
    left = listed.select(F.col("products").alias("mine"), F.col("n").alias("n_mine"), "sku")
    overlaps = left.join(listed, "sku").groupBy("mine", "n_mine", "products", "n").agg(F.count(F.lit(1)).alias("shared"))
    alike = overlaps.withColumn("similarity", F.col("shared") / (F.col("n_mine") + F.col("n") - F.col("shared")))
    order = [F.desc("similarity"), F.desc("shared")]
    closest = alike.withColumn("place", F.rank().over(Window.partitionBy("mine").orderBy(*order)))
    named = closest.where(F.col("place") <= k + 1).drop("place").join(
        first.select("products", F.col("search").alias("similar")), "products"
    )
    in_set = named.withColumn("place", F.row_number().over(Window.partitionBy("mine").orderBy(*order, "similar")))
    neighbours = in_set.where(F.col("place") <= k + 1).select("mine", "similar", "shared", "similarity")
    pairs = terms.select("search", F.col("products").alias("mine")).join(neighbours, "mine").where("search != similar")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(*order, "similar")).cast("long")
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "search", "similar", "rank", "shared", "similarity"
    )


# --- ready to run over a folder of tables ---------------------------------------


def search_relevance_judgments(spark: SparkSession, source: str, hostname: str = HOSTNAME,
                               network: str = NETWORK) -> DataFrame:
    """How often each product was shown, clicked and bought under each search of the shop."""
    return relevance_judgments(filtered_sessions(spark, source, hostname, network))


def evaluate_click_ranking(spark: SparkSession, source: str, split_day: str = SPLIT_DAY, hostname: str = HOSTNAME,
                           network: str = NETWORK) -> DataFrame:
    """How well the shop's clicks before ``split_day`` rank the products clicked later."""
    return click_ranking_quality(filtered_sessions(spark, source, hostname, network), split_day)


def similar_searches(spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The ten searches of the shop that lead to most of the same products, for every search."""
    return similar_terms(filtered_sessions(spark, source, hostname, network))
