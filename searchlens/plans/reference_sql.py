"""Flat DuckDB statements of the report's queries, used to test them.

Each query's final ``SELECT`` lives in ``sql/<query>.sql``; most build on
``sql/report_base.sql``, which states the report's rules over unnested hits
with window functions and joins.  :func:`reference_sql` puts the session
rows to use (``src``) in front.  Files marked ``-- standalone`` are complete
statements of their own.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from pathlib import Path

from searchlens.plans.queries import HOSTNAME, NETWORK, RUN_DATE

SQL_DIR = Path(__file__).with_name("sql")

_SHARD_DAY = "CASE WHEN regexp_matches(shard_name, '.*_([0-9]+)') THEN regexp_extract(shard_name, '.*_([0-9]+)', 1) END"
_SHARD_DAY_AT_END = "CASE WHEN regexp_matches(shard_name, '.*_([0-9]+)$') THEN regexp_extract(shard_name, '.*_([0-9]+)$', 1) END"

#: Queries over the kept sessions of one run date; the rest use every row.
KEPT_QUERIES = {"search_kpis", "top_search_terms", "session_search_funnel", "search_refinements", "search_no_click_terms", "parameterized_sql", "search_kpis_by_visitor", "search_data_flat", "search_term_day_totals", "day_kpi_totals"}

#: Queries over the sessions of every day that pass the host and network filters.
FILTERED_QUERIES = {"search_relevance_judgments", "evaluate_click_ranking", "similar_searches"}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def kept_sessions_sql(run_date: str = RUN_DATE, hostname: str = HOSTNAME, network: str = NETWORK) -> str:
    """Session rows of a run date's shards that pass both filters."""
    return (
        "SELECT * FROM web_sessions WHERE "
        f"{_SHARD_DAY} = {_quote(run_date)} "
        f"AND list_bool_or(list_transform(hits, lambda x: regexp_matches(x.page.hostname, {_quote(hostname)}))) "
        f"AND NOT regexp_matches(lower(geonetwork.networklocation), {_quote(network)})"
    )


def filtered_sessions_sql(hostname: str = HOSTNAME, network: str = NETWORK) -> str:
    """Session rows of any shard that pass both filters."""
    return (
        "SELECT * FROM web_sessions WHERE "
        f"list_bool_or(list_transform(hits, lambda x: regexp_matches(x.page.hostname, {_quote(hostname)}))) "
        f"AND NOT regexp_matches(lower(geonetwork.networklocation), {_quote(network)})"
    )


def trailing_sessions_sql(today: str = "20260525", hostname: str = HOSTNAME, network: str = NETWORK) -> str:
    """Session rows of the seven shard days before ``today`` that pass both filters."""
    t = date(int(today[:4]), int(today[4:6]), int(today[6:8]))
    lo, hi = ((t - timedelta(days=n)).strftime("%Y%m%d") for n in (7, 1))
    return (
        "SELECT * FROM web_sessions WHERE "
        f"{_SHARD_DAY_AT_END} BETWEEN {_quote(lo)} AND {_quote(hi)} "
        f"AND list_bool_or(list_transform(hits, lambda x: regexp_matches(x.page.hostname, {_quote(hostname)}))) "
        f"AND NOT regexp_matches(lower(geonetwork.networklocation), {_quote(network)})"
    )


def every_shard_day_sql(hostname: str = HOSTNAME, network: str = NETWORK) -> str:
    """Session rows of every shard day that pass both filters, keyed by the day."""
    return (
        f"SELECT * REPLACE ({_SHARD_DAY} || '|' || fullvisitorid AS fullvisitorid) FROM web_sessions WHERE "
        f"{_SHARD_DAY} IS NOT NULL "
        f"AND list_bool_or(list_transform(hits, lambda x: regexp_matches(x.page.hostname, {_quote(hostname)}))) "
        f"AND NOT regexp_matches(lower(geonetwork.networklocation), {_quote(network)})"
    )


def available() -> list[str]:
    """Names of the queries with a reference statement."""
    names = [p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "report_base"]
    return sorted(names + ["trailing_week_kpis"])


_REPORT_OF_DAY = re.compile(r"\{report ([0-9]{8})\}")


def reference_sql(name: str, src: str | None = None) -> str:
    """The DuckDB statement of query ``name`` over views named like the tables.

    ``-- dated`` files state a report table after a job; ``{report D}`` in
    them stands for the report of run date ``D`` with the default patterns.
    """
    final_name = "search_kpis" if name == "trailing_week_kpis" else name
    final = (SQL_DIR / f"{final_name}.sql").read_text()
    if final.startswith("-- standalone"):
        return final
    if final.startswith("-- dated"):
        return _REPORT_OF_DAY.sub(lambda m: reference_sql("search_kpis", kept_sessions_sql(m.group(1))), final)
    if final.startswith("-- every shard day") and src is None:
        src = every_shard_day_sql()
    if src is None:
        if name == "trailing_week_kpis":
            src = trailing_sessions_sql()
        elif name in KEPT_QUERIES:
            src = kept_sessions_sql()
        elif name in FILTERED_QUERIES:
            src = filtered_sessions_sql()
        else:
            src = "SELECT * FROM web_sessions"
    base = (SQL_DIR / "report_base.sql").read_text()
    return f"WITH src AS ({src}),\n{base}\n{final}"
