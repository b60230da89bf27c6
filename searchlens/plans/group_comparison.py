"""Search KPIs of two groups of visitors, such as two versions of a site, with confidence intervals.

The intervals come from the bootstrap: both groups are drawn anew many times
from their own visitors, with replacement. Visitors with the same figures are
one row with a count, so the many who bought nothing cost no more than a few.
The rows are dealt to buckets. How many draws fall to each bucket is the same
random choice in every task, from one seed; a bucket then draws from its own rows,
and only sums per draw are added up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.sessions import session_search_of, session_revenue
from searchlens.plans.queries import HOSTNAME, NETWORK, filtered_sessions
from searchlens.runtime import stored
from searchlens.sources.sessions import has_hostname

KPIS = ["searched", "clicked", "revenue", "converted"]
#: Hostnames of the shop's mobile site.
MOBILE = r"^m\.vendamais"
#: Times that both groups are drawn anew; leaves an error of about 2% of an interval's width.
DRAWS = 4000
#: Rows of equal visitors in a bucket, on average.
BUCKET_ROWS = 4096


def visitor_figures(sessions: DataFrame, in_group_a: Column) -> DataFrame:
    """Per visitor: ``in_a``, true if a session passes the test, and the KPIs."""
    entries = session_search_of("hits")["entries"]
    # one pass over a session's entries: 0 without a search, 1 with one, 2 with a click
    searched = F.aggregate(entries, F.lit(0).cast("long"), lambda most, e: F.greatest(most, e["click"] + 1))
    per_session = sessions.select("fullvisitorid", in_group_a.alias("in_a"), searched.alias("level"), session_revenue().alias("revenue"))
    visitors = per_session.groupBy("fullvisitorid").agg(
        F.coalesce(F.max("in_a"), F.lit(False)).alias("in_a"),
        F.max("level").alias("level"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return visitors.select(
        "fullvisitorid",
        "in_a",
        (F.col("level") > 0).cast("double").alias("searched"),
        (F.col("level") > 1).cast("double").alias("clicked"),
        "revenue",
        (F.col("revenue") > 0).cast("double").alias("converted"),
    )


def _bucket_sums(visitors: dict[bool, np.ndarray], draws: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums of the KPIs over what each draw takes from a bucket; ``visitors`` counts those of each group's buckets."""

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        in_a, bucket = bool(rows.in_a.iloc[0]), int(rows.bucket.iloc[0])
        sizes = visitors[in_a]
        shares = np.random.default_rng([seed, in_a]).multinomial(sizes.sum(), sizes / sizes.sum(), size=draws)[:, bucket]
        rows = rows.sort_values([*KPIS, "visitors"])  # the same draw whatever order the rows arrive in
        chances = rows.visitors.to_numpy() / rows.visitors.sum()
        rng = np.random.default_rng([seed, in_a, bucket])
        figures = rows[KPIS].to_numpy()
        sums = np.concatenate([rng.multinomial(part, chances) @ figures for part in np.array_split(shares, -(-draws // 100))])
        return pd.DataFrame(sums, columns=KPIS).assign(in_a=in_a, draw=np.arange(draws))

    return draw


def compare_groups(visitors: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Per KPI: its mean in both groups, their difference and the bounds of its 95% interval.

    ``visitors`` has one row per visitor, as :func:`visitor_figures` gives.
    Without visitors a group's mean, the difference and the bounds are null.
    The same rows and seed give the same bounds.
    """
    spark = visitors.sparkSession
    alike = stored(visitors.groupBy("in_a", *KPIS).agg(F.count(F.lit(1)).alias("visitors")), "visitor-figures")
    buckets = -(-alike.count() // BUCKET_ROWS) or 1
    dealt = alike.withColumn("bucket", F.pmod(F.xxhash64(*KPIS), F.lit(buckets)))
    sizes = {True: np.zeros(buckets, dtype=np.int64), False: np.zeros(buckets, dtype=np.int64)}
    for in_a, bucket, count in dealt.groupBy("in_a", "bucket").agg(F.sum("visitors")).collect():
        sizes[in_a][bucket] = count

    weighted = [F.sum(F.col(k) * F.col("visitors")).alias(k) for k in KPIS]
    totals = {r.in_a: np.array([r[k] for k in KPIS]) for r in alike.groupBy("in_a").agg(*weighted).collect()}
    means = {a: (totals[a] / sizes[a].sum()).tolist() if a in totals else [None] * len(KPIS) for a in (True, False)}
    if len(totals) < 2:
        rows = [(k, a, b, None, None, None) for k, a, b in zip(KPIS, means[True], means[False], strict=True)]
    else:
        sums = dealt.groupBy("in_a", "bucket").applyInPandas(
            _bucket_sums(sizes, draws, seed), ", ".join(f"{k} double" for k in KPIS) + ", in_a boolean, draw long"
        )
        drawn = {True: np.empty((draws, len(KPIS))), False: np.empty((draws, len(KPIS)))}
        for row in sums.groupBy("in_a", "draw").agg(*(F.sum(k).alias(k) for k in KPIS)).collect():
            drawn[row.in_a][row.draw] = [row[k] for k in KPIS]
        low, high = np.percentile(drawn[True] / sizes[True].sum() - drawn[False] / sizes[False].sum(), [2.5, 97.5], axis=0)
        rows = [(k, a, b, a - b, x, y) for k, a, b, x, y in
                zip(KPIS, means[True], means[False], low.tolist(), high.tolist(), strict=True)]
    return spark.createDataFrame(rows, "kpi string, group_a double, group_b double, difference double, low double, high double")


def compare_search_groups(spark: SparkSession, source: str, group_a: str = MOBILE, hostname: str = HOSTNAME,
                          network: str = NETWORK) -> DataFrame:
    """Search KPIs of visitors with a hostname matching ``group_a``, compared with all others."""
    kept = filtered_sessions(spark, source, hostname, network)
    return compare_groups(visitor_figures(kept, has_hostname(group_a)))
