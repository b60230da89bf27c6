"""Days on which a search term was used unusually much or little, from the stored daily reports.

A term's day is compared with the median of the same weekday, so a weekly
rhythm is normal. Medians keep a single odd day from hiding itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed, let
from searchlens.sources.sessions import read_table

#: Makes a median absolute deviation comparable to a standard deviation.
DEVIATION_SCALE = 1.4826
#: Scores beyond this are unusual.
LEAST_SCORE = 3.5


def _median(values: Column) -> Column:
    """The middle value of a non-empty array, or the mean of the middle two."""

    def middle(ordered: Column) -> Column:
        low, high = F.floor((F.size(ordered) - 1) / 2), F.floor(F.size(ordered) / 2)
        return (F.get(ordered, low.cast("int")) + F.get(ordered, high.cast("int"))) / 2

    return let(F.sort_array(values), middle)


def term_anomalies(history: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``run_date``, ``search``, ``visitors``, ``expected`` and ``score`` of every unusual day of a term.

    ``history`` holds the stored report rows. A day without the term counts 0
    visitors. ``score`` is the distance from ``expected`` in units of the
    term's usual deviation, which is 1 visitor at least. Each term is one row
    with a number per stored day; the days themselves are few.
    """
    days = sorted(r.run_date for r in history.select("run_date").distinct().collect())
    terms = F.array_distinct(F.transform("results.search_data", lambda x: x["search"]))
    listed = explode_computed(history.select("run_date", terms.alias("terms")), "terms", "search", "run_date")
    counts = listed.groupBy("search", "run_date").agg(F.count(F.lit(1)).alias("visitors"))
    by_term = counts.groupBy("search").agg(F.map_from_entries(F.collect_list(F.struct("run_date", "visitors"))).alias("found"))

    all_days = F.transform(F.array(*map(F.lit, days)).cast("array<string>"), lambda d: F.struct(
        d.alias("run_date"), F.weekday(F.to_date(d, "yyyyMMdd")).alias("weekday")))
    filled = by_term.select("search", F.transform(all_days, lambda d: F.struct(
        d["run_date"].alias("run_date"), d["weekday"].alias("weekday"),
        F.coalesce(F.try_element_at("found", d["run_date"]), F.lit(0)).alias("visitors"))).alias("days"))
    usual = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda w: _median(
        F.transform(F.filter("days", lambda d: d["weekday"] == w), lambda d: d["visitors"])))

    def scored(expected: Column) -> Column:
        apart = F.transform("days", lambda d: F.abs(d["visitors"] - F.get(expected, d["weekday"])))
        return let(F.greatest(_median(apart) * DEVIATION_SCALE, F.lit(1.0)), lambda unit: F.transform("days", lambda d: F.struct(
            d["run_date"].alias("run_date"), d["visitors"].alias("visitors"), F.get(expected, d["weekday"]).alias("expected"),
            ((d["visitors"] - F.get(expected, d["weekday"])) / unit).alias("score"))))

    found = F.filter(let(usual, scored), lambda d: F.abs(d["score"]) > least_score)
    rows = explode_computed(filled.select("search", found.alias("found")), "found", "d", "search")
    return rows.select("d.run_date", "search", "d.visitors", "d.expected", "d.score")


def search_term_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Unusual days of every search term in the shop's stored reports."""
    return term_anomalies(read_table(spark, source, "search_kpi_history"))
