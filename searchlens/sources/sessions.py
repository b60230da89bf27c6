"""Session sources, shard selection and session filters.

Sessions arrive as daily export shards: every row names the shard it was
exported to (``shard_name``, e.g. ``web_sessions_20260517`` or
``web_sessions_intraday_20260517``).  A report run picks shards by the digits
after the last underscore of that name; the ``date`` column is only used for
grouping, so it may differ from the shard day.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.schema import SESSIONS, report_sessions_schema

# The shard day is the digit run after an underscore, found greedily: the
# report's shard rule, and the trailing-week rule that also anchors it at the end.
_SHARD_DAY = ".*_([0-9]+)"
_SHARD_DAY_AT_END = ".*_([0-9]+)$"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source``.

    ``source`` is either a folder of ``<name>.parquet`` files or the name of a
    catalog database (``catalog:<db>``) holding a table of that name.
    """
    if source.startswith("catalog:"):
        return spark.table(f"{source[len('catalog:'):]}.{name}")
    return spark.read.parquet(os.path.join(source, f"{name}.parquet"))


def read_sessions(
    spark: SparkSession,
    path: str,
    *,
    narrow: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a session table from Parquet with a declared schema.

    Declaring the schema keeps partition discovery from retyping ``yyyyMMdd``
    folders as integers, and the narrow report schema keeps Parquet from
    decoding nested fields the report never reads.  ``path`` may be a file, a
    folder, or a folder partitioned by ``shard_name``.
    """
    schema = schema or (report_sessions_schema() if narrow else SESSIONS)
    return spark.read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Rows of Parquet files as a stream, as the files appear in folder ``path``.

    ``file_glob`` keeps only the matching tables of a folder that holds others
    too; each may be a single file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        # braces make a pattern of any name: streams take both files and folders from patterns only
        reader = reader.option("basePath", path)
        path = f"{path.rstrip('/')}/{{{file_glob}}}"
    return reader.parquet(path)


def shard_suffix(shard: Column | str = "shard_name") -> Column:
    """The day digits of a shard name; NULL when the name has none."""
    s = F.col(shard) if isinstance(shard, str) else shard
    return F.when(s.rlike(_SHARD_DAY), F.regexp_extract(s, _SHARD_DAY, 1))


def trailing_shard_suffix(shard: Column | str = "shard_name") -> Column:
    """The digits ending a shard name after an underscore; NULL if none."""
    s = F.col(shard) if isinstance(shard, str) else shard
    return F.when(s.rlike(_SHARD_DAY_AT_END), F.regexp_extract(s, _SHARD_DAY_AT_END, 1))


def scan_shard_date(sessions: DataFrame, run_date: str) -> DataFrame:
    """Keep the rows of every shard whose day digits equal ``run_date``.

    Daily and intraday shards of the day are both read, so a visit present in
    both counts twice, as the export stores it.  The extra ``contains`` test is
    implied by the rule and lets Parquet skip data on ``shard_name``.
    """
    s = F.col("shard_name")
    return sessions.where(s.contains("_" + run_date) & (shard_suffix(s) == run_date))


def scan_trailing_days(sessions: DataFrame, today: str, days: int = 7) -> DataFrame:
    """Keep shards dated ``today − days`` to ``today − 1``, comparing text."""
    s = F.col("shard_name")
    t = date(int(today[:4]), int(today[4:6]), int(today[6:8]))
    lo = (t - timedelta(days=days)).strftime("%Y%m%d")
    hi = (t - timedelta(days=1)).strftime("%Y%m%d")
    # implied by the range, and pushed to the scan: the first digit in which its ends differ
    same = len(os.path.commonprefix([lo, hi]))
    digits = range(int(lo[same : same + 1] or 0), int(hi[same : same + 1] or 0) + 1)
    near = any_of(s.contains(f"_{lo[:same]}{d}" if lo != hi else f"_{lo}") for d in digits)
    return sessions.where(near & trailing_shard_suffix(s).between(lo, hi))


def any_of(tests: Iterable[Column]) -> Column:
    """Whether one of the tests holds; false without tests."""
    return reduce(or_, tests, F.lit(False))


def in_shard_days(days: Iterable[str]) -> Column:
    """Whether a session's shard is of one of ``days``, with a test that the scan can use."""
    days = list(days)
    s = F.col("shard_name")
    return any_of(s.contains("_" + day) for day in days) & shard_suffix(s).isin(days)


def has_hostname(pattern: str) -> Column:
    """Whether any hit's hostname contains ``pattern``, a case-sensitive regular expression."""
    return F.exists("hits", lambda h: h["page"]["hostname"].rlike(pattern))


def in_network(pattern: str) -> Column:
    """Whether the lowercased network name contains ``pattern``; NULL without a name."""
    return F.lower(F.col("geonetwork.networklocation")).rlike(pattern)


def filter_hostname(sessions: DataFrame, pattern: str) -> DataFrame:
    """Keep a whole session when any hit's hostname contains ``pattern``.

    The match is a case-sensitive, unanchored regular-expression search.  A
    session with no hits is dropped.
    """
    return sessions.where(has_hostname(pattern))


def exclude_network(sessions: DataFrame, pattern: str) -> DataFrame:
    """Drop sessions whose lowercased network name contains ``pattern``.

    Only the name is lowercased, not the pattern.  Sessions with no network
    name are dropped too, and an empty pattern drops every session.
    """
    return sessions.where(~in_network(pattern))


def union_sessions(*tables: DataFrame) -> DataFrame:
    """Stack session tables by column name, keeping repeated rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
