"""Helpers to compare Spark results with DuckDB statements as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["web_sessions", "search_kpi_history", "run_requests", "job_settings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable canonical form: floats rounded, lists as sorted multisets."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        items = [norm(x) for x in v]
        return ("list", tuple(sorted(items, key=repr)))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict(recursive=False).values())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"
