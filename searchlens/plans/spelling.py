"""Misspelt search terms and their likely corrections.

Terms that differ by two characters at most are found without comparing all
pairs. Two such terms become equal when up to two characters are deleted from
each, so terms are joined on their deletions. For very long terms, whose
deletions are too many, a second index is used: of three sections of a term,
two changes leave one intact, and it stands in the other term at most two
places away. Both indexes find every pair; the edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.plans.report import session_summaries

#: Most character changes between a misspelling and its correction.
MOST_CHANGES = 2
#: Characters of the longest term that is found by its deletions.
LONGEST_DELETED = 60


def term_sessions(sessions: DataFrame) -> DataFrame:
    """``search`` and ``sessions``: how many session rows searched each term."""
    entries = explode_computed(session_summaries(sessions, ["date"]), "entries", "e", "date")
    return entries.groupBy(F.col("e.search").alias("search")).agg(F.count(F.lit(1)).alias("sessions"))


def _deletions(term: Column) -> Column:
    """Hashes of the term and of what is left of it without any one or two characters."""

    def without(text: Column, place: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))

    places = F.sequence(F.lit(1), F.length(term))
    one = F.transform(places, lambda i: without(term, i))
    two = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j > i), lambda j: without(without(term, j), i))))
    return F.array_distinct(F.transform(F.concat(F.array(term), one, two), lambda left: F.xxhash64(left)))


def _sections(term: Column, length: Column, shifts: range) -> Column:
    """Hashes of three sections of ``term``, cut as for a term of ``length`` and shifted by each of ``shifts``."""
    count = MOST_CHANGES + 1
    found = []
    for i in range(count):
        start, end = F.floor(length * i / count), F.floor(length * (i + 1) / count)
        for shift in shifts:
            piece = F.substring(term, (start + 1 + shift).cast("int"), (end - start).cast("int"))
            found.append(F.when(start + shift >= 0, F.xxhash64(length.cast("int"), F.lit(i), piece)))
    return F.array_compact(F.array(*found))


def close_terms(terms: DataFrame) -> DataFrame:
    """Pairs of (search, correction, distance) that differ by one or two characters.

    ``terms`` has one row per ``search`` with its number of ``sessions``; the
    correction has more of them. The empty term has no pair.
    """
    term = F.col("search")
    length = F.length(term)
    nearby = range(-MOST_CHANGES, MOST_CHANGES + 1)
    known = terms.where(term != "")
    short = known.where(length <= LONGEST_DELETED + MOST_CHANGES)
    deleted = explode_computed(short.select("*", _deletions(term).alias("keys")), "keys", "key", "search", "sessions")
    long = known.where(length > LONGEST_DELETED)
    own = long.select("*", _sections(term, length, range(1)).alias("keys"))
    any_place = long.select("*", F.flatten(F.array(*(_sections(term, length + n, nearby) for n in nearby))).alias("keys"))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select("key", F.col("search").alias("correction"), F.col("sessions").alias("more"))
        return left.join(right, "key").where("more > sessions").select("search", "correction")

    sections = (explode_computed(side, "keys", "key", "search", "sessions") for side in (any_place, own))
    pairs = joined(deleted, deleted).unionByName(joined(*sections)).distinct()
    distance = F.levenshtein("search", "correction", MOST_CHANGES)
    return pairs.withColumn("distance", distance.cast("long")).where("distance > 0")


def spelling_variants(terms: DataFrame) -> DataFrame:
    """Every likely misspelling with its corrections in order: nearest, then most used, then by name."""
    uses = terms.select(F.col("search").alias("correction"), F.col("sessions").alias("correction_sessions"))
    pairs = close_terms(terms).join(terms, "search").join(uses, "correction")
    best_first = Window.partitionBy("search").orderBy("distance", F.desc("correction_sessions"), "correction")
    return pairs.select(
        "search",
        "correction",
        F.row_number().over(best_first).cast("long").alias("rank"),
        "distance",
        "sessions",
        "correction_sessions",
    )


def search_spelling_variants(
    spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK
) -> DataFrame:
    """Misspelt searches of the shop and the more used terms they probably stand for."""
    return spelling_variants(term_sessions(filtered_sessions(spark, source, hostname, network)))
