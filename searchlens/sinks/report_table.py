"""The dated search report table.

One Parquet table partitioned by ``run_date``: each run date's report is one
partition, the way the daily job keeps one report per day.  A day is written
in full beside the table first, and then moved in as one folder, so a report
that fails, or a job that stops before that move, leaves the table as it was:

* writing a day refuses one that already has rows;
* replacing a day removes its old rows only once the new ones are complete
  (an empty result empties the day); a stop between the two leaves the day
  absent, and the next refresh or backfill writes it;
* expiring a day overwrites it with nothing and drops the partition, so Spark
  itself removes the day's files.

The table is registered in the session catalog under a name made from its
folder, so opening a path again uses the same entry.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.runtime import fresh_dir
from searchlens.schema import KPI_FIELDS, REPORT, REPORT_TABLE, RESULTS

_DAY = re.compile(r"[0-9]{8}")


class DayExistsError(RuntimeError):
    """Raised when a run date that already has rows is written again."""


def _day_literal(day: str) -> str:
    if not _DAY.fullmatch(day):
        raise ValueError(f"run date must be eight digits, got {day!r}")
    return f"'{day}'"


class ReportTable:
    """The dated report table stored at ``path``.

    Opening an existing folder registers the partitions found in it; use
    :meth:`create` for a new folder.

    Columns: ``date``, ``user_revenue``, ``results`` (the KPI struct) and the
    partition column ``run_date``.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None, *, existing: bool = True):
        self.spark = spark
        self.path = path
        self.name = name or f"search_report_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"(date STRING, user_revenue DOUBLE, results {RESULTS.simpleString()}, run_date STRING) "
            f"USING parquet PARTITIONED BY (run_date) LOCATION '{location}'"
        )
        if existing:
            spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame | None = None, name: str | None = None) -> ReportTable:
        """A report table at a new ``path``, optionally filled with dated ``rows``."""
        table = cls(spark, path, name, existing=False)
        table._publish(rows if rows is not None else spark.createDataFrame([], REPORT_TABLE))
        return table

    # --- reading -------------------------------------------------------------

    def read(self) -> DataFrame:
        """The stored rows: ``run_date``, ``date``, ``user_revenue``, ``results``."""
        return self.spark.table(self.name).select("run_date", "date", "user_revenue", "results")

    def flat(self) -> DataFrame:
        """The stored rows with the results fields lifted to top-level columns."""
        return self.read().select(
            "run_date", "date", "user_revenue", *[F.col(f"results.{f}").alias(f) for f in ["search_data", *KPI_FIELDS]]
        )

    def has_rows(self, day: str) -> bool:
        """Whether run date ``day`` holds any row (reads only that partition)."""
        return bool(self.spark.table(self.name).where(F.col("run_date") == day).limit(1).count())

    def days(self) -> list[str]:
        """Run dates that hold rows, ascending."""
        rows = self.spark.table(self.name).select("run_date").distinct().collect()
        return sorted(r.run_date for r in rows if r.run_date is not None)

    def partitions(self) -> list[str]:
        """Run dates registered as partitions, with or without rows."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(r[0].split("=", 1)[1] for r in rows)

    # --- changing ------------------------------------------------------------

    def _publish(self, dated: DataFrame) -> None:
        """Move dated rows in: each run date among them is replaced as a whole.

        Spark writes the rows to a hidden staging folder and renames each
        day's folder into place when all of them are complete.
        """
        rows = dated.select("date", "user_revenue", "results", "run_date")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(self.path)
        )
        self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def write_day(self, day: str, report: DataFrame) -> None:
        """Add ``report`` (``date``, ``user_revenue``, ``results``) as run date ``day``.

        Refuses, before any change, a day that already holds rows.  An empty
        report writes nothing.
        """
        if self.has_rows(day):
            raise DayExistsError(f"run date {day} already has rows in {self.path}")
        self._publish(report.withColumn("run_date", F.lit(day)))

    def replace_day(self, day: str, report: DataFrame) -> None:
        """Replace run date ``day`` with ``report``; an empty report empties the day.

        The report is computed once, into the shared folder, before the old
        day is touched.
        """
        _day_literal(day)
        staged = fresh_dir(self.spark, "staged-day")
        report.select("date", "user_revenue", "results").write.parquet(staged)
        rows = self.spark.read.schema(REPORT).parquet(staged)
        if rows.isEmpty():
            self.drop_day(day)
        else:
            self._publish(rows.withColumn("run_date", F.lit(day)))

    def drop_day(self, day: str) -> bool:
        """Remove run date ``day``; a day that is not there is left alone.

        Returns whether the day was present.
        """
        if not _DAY.fullmatch(day) or day not in self.partitions():
            return False
        empty = f"CAST(NULL AS STRING) AS date, CAST(NULL AS DOUBLE) AS user_revenue, CAST(NULL AS {RESULTS.simpleString()}) AS results"
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (run_date = {_day_literal(day)}) SELECT {empty} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (run_date = {_day_literal(day)})")
        return True

    def sweep(self, cutoff: str) -> list[str]:
        """Remove every run date at or before ``cutoff`` (``yyyyMMdd`` text order)."""
        gone = [d for d in self.partitions() if d <= cutoff]
        for day in gone:
            self.drop_day(day)
        return gone
