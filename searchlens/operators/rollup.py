"""Rolling session entries up to visitor-days and computing the KPIs.

The rollup runs in two aggregations, both combined map-side before their
shuffle:

1. ``(fullvisitorid, date, search)``: each session contributes one row per
   search term plus one term-less row carrying its revenue.  A visitor with a
   huge number of sessions (a crawler) is spread over its terms, and repeated
   terms are summed on the map side.
2. ``(fullvisitorid, date)``: one row per term arrives, so the per-term array
   a visitor-day gets is exactly the size of its output.

Raw hits are never collected, and no group is gathered whole into one task
beyond the output row itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.schema import KPI_FIELDS

VISITOR_DAY = ["fullvisitorid", "date"]


def _one() -> Column:
    return F.lit(1).cast("bigint")


def term_rows(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """One row per session and search term plus one term-less row per session.

    ``sessions`` has the ``keys``, ``revenue`` and ``entries`` columns.  The
    term-less row (``search`` NULL) carries the session revenue; term rows
    carry the entry measures.  One ``inline_outer`` produces both, so the
    sessions are computed once.
    """
    entry_type = "struct<search:string,revenue:double,freq:bigint,click:bigint,net_revenue:double,bounce:bigint>"
    session_row = F.struct(
        F.lit(None).cast("string").alias("search"),
        F.col("revenue").alias("revenue"),
        F.lit(None).cast("bigint").alias("freq"),
        F.lit(None).cast("bigint").alias("click"),
        F.lit(None).cast("double").alias("net_revenue"),
        F.lit(None).cast("bigint").alias("bounce"),
    ).cast(entry_type)
    entry_rows = F.transform(
        "entries",
        lambda e: F.struct(
            e["search"].alias("search"),
            F.lit(None).cast("double").alias("revenue"),
            e["freq"].alias("freq"),
            e["click"].alias("click"),
            e["net_revenue"].alias("net_revenue"),
            e["bounce"].alias("bounce"),
        ),
    )
    rows = F.concat(F.array(session_row), entry_rows)
    # inline_outer: the array always holds the session row, so the outer form
    # yields the same rows and keeps Catalyst from inferring a filter that
    # would compute the entries a second time.
    return sessions.select(*keys, F.inline_outer(rows))


def visitor_day_terms(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate :func:`term_rows` per ``keys`` and term (the first shuffle).

    Per term: summed ``freq``, ``clicks``, ``net_revenue`` and ``bounce``;
    ``net_flag`` 1 if an entry earned revenue; ``net_clicks`` the clicks of
    entries that earned revenue; ``searched`` 1 if an entry has ``freq > 0``.
    The term-less group carries ``revenue``.  Entry-level tests are made
    before entries merge, since a term's merged sum can differ from its parts.
    """
    earned = F.col("net_revenue") > 0
    return rows.groupBy(*keys, "search").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("freq").alias("freq"),
        F.sum("click").alias("clicks"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("bounce").alias("bounce"),
        F.max(F.when(earned, _one())).alias("net_flag"),
        F.sum(F.when((F.col("freq") > 0) & earned, F.col("click"))).alias("net_clicks"),
        F.max(F.when(F.col("freq") > 0, _one())).alias("searched"),
    )


def kpi_columns(rvn: Column, searched: Column, net_flag: Column, net_rvn: Column, net_clicks: Column) -> list[Column]:
    """The seven KPI columns; a false flag is NULL, never 0."""
    did_search = F.coalesce(searched == 1, F.lit(False))
    return [
        F.when(did_search, _one()).alias("search_flg"),
        net_flag.alias("net_search_flg"),
        F.when(did_search, rvn).alias("search_rvn"),
        net_rvn.alias("net_search_rvn"),
        F.when(rvn > 0, _one()).alias("u_conversion"),
        F.when(did_search & (rvn > 0), _one()).alias("u_search_conversion"),
        net_clicks.alias("net_clicks"),
    ]


def visitor_days(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (the second shuffle): revenue, sorted search data and KPIs."""
    is_term = F.col("search").isNotNull()
    term = F.struct(
        F.col("search"), F.col("freq"), F.col("clicks"), F.col("net_revenue"), F.col("bounce")
    )
    agg = terms.groupBy(*keys).agg(
        F.sum("revenue").alias("user_revenue"),
        F.array_sort(F.collect_list(F.when(is_term, term))).alias("search_data"),
        F.max("searched").alias("searched"),
        F.max("net_flag").alias("net_flag"),
        F.sum("net_revenue").alias("net_rvn"),
        F.sum("net_clicks").alias("net_clicks"),
    )
    kpis = kpi_columns(
        F.col("user_revenue"), F.col("searched"), F.col("net_flag"), F.col("net_rvn"), F.col("net_clicks")
    )
    return agg.select(*keys, "user_revenue", "search_data", *kpis)


def results_struct(df: DataFrame) -> Column:
    """Pack ``search_data`` and the KPI columns into the report's results struct."""
    return F.struct(F.col("search_data"), *[F.col(c) for c in KPI_FIELDS]).alias("results")
