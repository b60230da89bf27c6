"""The report's functions registered for Spark SQL callers.

:func:`register_sql_functions` creates session-scoped SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN``), so SQL over session tables can
call ``remove_accents``, ``slugify`` (which itself calls ``remove_accents``),
``is_search_url``, ``config_sku``, ``shard_day``, ``attribute_revenue``,
``session_search_entries`` and ``buildFinalResult``, which turns the entries of
any group of sessions into the report's results struct.  The bodies are built-in Spark expressions, so
Catalyst inlines them like any other expression; nothing runs in Python.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

FUNCTIONS_SQL = Path(__file__).with_name("sql") / "functions.sql"


def function_statements() -> list[str]:
    """The ``CREATE TEMPORARY FUNCTION`` statements, in dependency order."""
    text = FUNCTIONS_SQL.read_text()
    parts = [p.strip() for p in text.split("\n;\n")]
    statements = []
    for part in parts:
        lines = [line for line in part.splitlines() if not line.lstrip().startswith("--") or "CREATE" in line]
        body = "\n".join(lines).strip()
        if body:
            statements.append(body)
    return statements


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the report's SQL functions in ``spark``; returns their names."""
    names = []
    for statement in function_statements():
        spark.sql(statement)
        names.append(statement.split("FUNCTION", 1)[1].split("(", 1)[0].strip())
    return names
