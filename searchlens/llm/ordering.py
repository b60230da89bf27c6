"""Places and running totals over an order that is too long for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.runtime import stored

#: Bits of ``monotonically_increasing_id`` that count the rows of one partition.
_ROW_BITS = 33


def with_total_before(
    df: DataFrame, groups: list[str], order: list[str], name: str, weight: str | None = None
) -> DataFrame:
    """``df`` with a column ``name``: what the rows before each one in its group weigh together.

    Without ``weight`` every row weighs 1, so the column numbers a group's rows
    from 0 without gaps. Nulls come first, in ``groups`` and in ``order``.
    ``order`` should tell all rows apart: rows equal in it share a task.

    All rows are sorted together, so a group of any size spreads over many
    tasks. Each sorted partition adds up its own rows, and the totals of the
    partitions before it, one per partition and group, are added to them. The
    sorted rows are written first, since a sort that runs again may cut its
    partitions elsewhere.
    """
    def kept_apart(column: str) -> str:
        while column in (*df.columns, name):
            column = f"_{column}"
        return column

    row, part, first, before = (kept_apart(c) for c in ("row", "part", "first", "before"))
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    rows = stored(df.sort(*keys).withColumn(row, F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn(part, F.shiftright(row, _ROW_BITS))

    weights = F.count(F.lit(1)) if weight is None else F.sum(weight)
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*groups, part).agg(weights.alias(name), F.min(row).alias(first))
    parts = parts.select(*groups, part, first, F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(before))

    if weight is None:
        within: Column = F.col(row) - F.col(first)
    else:
        above = Window.partitionBy(*groups, part).orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn(name, F.coalesce(F.sum(weight).over(above), F.lit(0)))
        within = F.col(name)
    same = [F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")) for c in [*groups, part]]
    joined = rows.alias("a").join(parts.alias("b"), same)
    return joined.select(*(F.col(f"a.`{c}`") for c in df.columns), (F.col(before) + within).alias(name))
