"""Exact deduplication by content hash, with a byte comparison inside groups.

Rows are grouped by a 128-bit hash of the text without white space together
with that text itself, so two texts that share a hash still form two groups.
The grouping combines copies within each task before the shuffle: a text that
a third of all rows share reaches the shuffle once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"


def without_blanks(text: Column) -> Column:
    """The text without white space; a null text counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    return bare


def _order(text: Column, id_column: Column) -> Column:
    """Least for the row to keep: longest text first, then smallest id, null ids last."""
    length = F.char_length(F.coalesce(text, F.lit("")))
    return F.struct((-length).alias("length"), id_column.isNull().alias("no_id"), id_column.alias("id"))


def copy_groups(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Per row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the copy that stays: the one with the longest
    original text, then the smallest id. Null and empty texts are copies of
    each other. Rows that repeat both an id and its text get the same answer;
    a row without an id stays only if no copy has one, and its ``keep_id`` is
    null. The text itself is shuffled once, by the grouping; rows then find
    their group by its digests, and a group holding a third of the rows can
    be split, since the other side of that join has one row per text.
    """
    bare = without_blanks(F.col(text_column))
    rows = df.select(
        F.col(id_column).alias("id"),
        _order(F.col(text_column), F.col(id_column)).alias("place"),
        bare.alias("bare"),
    ).withColumn("hash", content_hash(F.col("bare")))
    groups = (
        rows.groupBy("hash", "bare")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("place").alias("first"))
        .select("hash", F.sha2("bare", 256).alias("text_sha256"), "group_size", "first")
    )
    digests = rows.select("id", "place", "hash", F.sha2("bare", 256).alias("text_sha256"))
    return digests.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("first")).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """The rows that stay, one of each group of equal texts, with all columns.

    The same rule as :func:`copy_groups` in one shuffle. Exactly one row of a
    group stays, also where rows repeat an id.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in df.columns))
    rows = df.select(
        _order(F.col(text_column), F.col(id_column)).alias("place"),
        without_blanks(F.col(text_column)).alias("bare"),
        row.alias("row"),
    )
    return (
        rows.groupBy(content_hash(F.col("bare")).alias("hash"), "bare")
        .agg(F.min_by("row", "place").alias("row"))
        .select("row.*")
    )
