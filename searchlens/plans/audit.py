"""Checks stored report days against the sessions they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.plans.daily import staged_reports
from searchlens.plans.queries import HOSTNAME, NETWORK, sessions_table
from searchlens.schema import KPI_FIELDS
from searchlens.sources.sessions import read_table, shard_suffix


def _comparable() -> Column:
    """A report row in a form that equals another's if the rows say the same.

    Money is rounded to cents, and neither the order of the search data nor
    the difference between an empty and a missing list counts.
    """

    def cents(amount: Column) -> Column:
        return F.round(amount, 2).cast("decimal(38,2)")

    def term(x: Column) -> Column:
        return F.struct(x["search"], x["freq"], x["clicks"], cents(x["net_revenue"]), x["bounce"])

    terms = F.sort_array(F.transform(F.coalesce("results.search_data", F.array()), term))
    kpis = [cents(F.col(f"results.{k}")) if k.endswith("_rvn") else F.col(f"results.{k}") for k in KPI_FIELDS]
    return F.struct("date", cents(F.col("user_revenue")), terms, *kpis)


def audit_days(sessions: DataFrame, history: DataFrame, hostname: str, network: str) -> DataFrame:
    """Per stored run date with sessions: ``stored``, ``recomputed`` and ``matching`` rows, and ``changed``.

    All days are recomputed in one pass over the sessions. Equal rows are
    counted on both sides and paired as often as both hold them, so no row is
    compared with another. Run dates whose sessions are gone are left out.
    """
    held = {r[0] for r in history.select("run_date").distinct().collect()}
    with_sessions = {r[0] for r in sessions.select(shard_suffix()).distinct().collect()}
    days = sorted(held & with_sessions)
    again = staged_reports(sessions, [("audit", hostname, network, days)])
    sides = [
        rows.where(F.col("run_date").isin(days)).select("run_date", _comparable().alias("row"), F.lit(side).alias("stored"))
        for rows, side in ((history, True), (again, False))
    ]
    stored, recomputed = F.count_if("stored"), F.count_if(~F.col("stored"))
    same = sides[0].unionByName(sides[1]).groupBy("run_date", "row").agg(
        stored.alias("stored"), recomputed.alias("recomputed")
    )
    counts = same.groupBy("run_date").agg(
        F.sum("stored").alias("stored"),
        F.sum("recomputed").alias("recomputed"),
        F.sum(F.least("stored", "recomputed")).alias("matching"),
    )
    return counts.withColumn("changed", (F.col("matching") < F.col("stored")) | (F.col("matching") < F.col("recomputed")))


def audit_stored_days(spark: SparkSession, source: str, hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Which of the shop's stored report days no longer match their sessions and need a rewrite."""
    return audit_days(sessions_table(spark, source), read_table(spark, source, "search_kpi_history"), hostname, network)
