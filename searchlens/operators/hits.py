"""The search segments of one-row-per-hit data, with window functions.

For data that arrives flat (one row per hit, with a session key), the same
rules as the in-row logic are window functions partitioned by the session:

* segment = running count of search hits in hit-number order, NULL lowest;
  the default RANGE frame gives hits with equal hit numbers one value;
* phrase = label of the last search so far that is the first of its hit
  number, in hit order (hit number, search hits first, then array position);
* last hit = the session's highest hit number.

All windows share one exchange on the session key and one sort in hit order,
so a task holds its rows once.  A session is one window partition, so the
largest unit of work is one session, however many hits one visitor has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import slugify
from searchlens.operators.sessions import SEARCH_CATEGORY


def flat_hits(sessions: DataFrame, keep: list[str], key: str = "session_key") -> DataFrame:
    """One row per hit of each session row, with a per-row ``key`` and ``pos``.

    The key numbers the session rows of this read; it is stable across task
    retries because it depends only on the input split and row order.
    """
    keyed = sessions.select(*keep, F.monotonically_increasing_id().alias(key), "hits")
    return keyed.select(*keep, key, F.posexplode("hits").alias("pos", "h")).select(
        *keep,
        key,
        "pos",
        F.col("h.hitNumber").alias("hitNumber"),
        F.coalesce(F.col("h.eventInfo.eventCategory") == SEARCH_CATEGORY, F.lit(False)).alias("is_search"),
        F.col("h.eventInfo.eventLabel").alias("eventLabel"),
        F.col("h.page.pagePath").alias("pagePath"),
    )


def segment_hits(hits: DataFrame, key: str | list[str] = "session_key") -> DataFrame:
    """Add ``segment``, ``phrase``, ``search`` and ``last_hit`` to flat hits."""
    keys = [key] if isinstance(key, str) else list(key)
    number = F.col("hitNumber").asc_nulls_first()
    order = [F.col("is_search").desc(), F.col("pos")]
    # the finest order comes first: the windows after it need no other sort
    opens = F.col("is_search") & (F.row_number().over(Window.partitionBy(*keys, "hitNumber").orderBy(*order)) == 1)
    opened = hits.repartition(*keys).withColumn("phrase", F.when(opens, F.struct("eventLabel")))
    so_far = Window.partitionBy(*keys).orderBy(number, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = Window.partitionBy(*keys).orderBy(number).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        opened.withColumn("phrase", F.last("phrase", ignorenulls=True).over(so_far)["eventLabel"])
        .withColumn("segment", F.sum(F.col("is_search").cast("bigint")).over(running))
        .withColumn("search", slugify("phrase"))
        .withColumn("last_hit", F.max("hitNumber").over(Window.partitionBy(*keys)))
    )
