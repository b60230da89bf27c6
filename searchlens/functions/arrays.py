"""Helpers for higher-order array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a variable.

    Catalyst may inline a projected column into every place that uses it.  When
    that place is the body of a lambda, the expression would be recomputed for
    every array element.  Wrapping the value in a one-element array and
    transforming it binds the value to a lambda variable instead, so it is
    computed exactly once per row however the plan is rewritten.
    """
    return F.get(F.transform(F.array(value), body), 0)


def null_sum(acc: Column, x: Column) -> Column:
    """Merge step of a sum that ignores NULLs and stays NULL over nothing."""
    return F.coalesce(acc + x, acc, x)


def null_sum_of(values: Column, dtype: str = "double") -> Column:
    """Sum an array's elements like SQL ``SUM``: NULLs ignored, NULL if none."""
    return F.aggregate(values, F.lit(None).cast(dtype), null_sum)


def explode_computed(df, array_col: str, alias: str, *keep: str):
    """``explode`` a computed array column without evaluating it twice.

    For a plain ``explode`` Catalyst infers a ``size(array) > 0`` filter and
    pushes it below the projection that computes the array, so an expensive
    array expression would run twice, the first time before any
    repartitioning.  ``explode_outer`` gets no inferred filter; dropping its
    NULL row afterwards is exact, because computed elements are never NULL.
    """
    return df.select(*keep, F.explode_outer(array_col).alias(alias)).where(F.col(alias).isNotNull())
