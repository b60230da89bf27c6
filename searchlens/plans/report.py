"""The daily search report, from session rows to visitor-day KPI rows.

``search_kpis`` is the flagship: for one run date, per visitor and day, which
terms were searched, clicked, bounced from and bought, with revenue flags.
Everything before the rollup is local to a session row; the rollup shuffles
only per-term summaries (see :mod:`searchlens.operators.rollup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators import rollup
from searchlens.operators.sessions import session_revenue, session_search_of
from searchlens.schema import KPI_FIELDS
from searchlens.sources.sessions import exclude_network, filter_hostname, scan_shard_date

#: Columns that identify where a session row came from; copied to per-row views.
SESSION_COLUMNS = ["fullvisitorid", "visitid", "date", "shard_name"]
#: Report columns with the results fields at top level.
FLAT_REPORT_COLUMNS = ["date", "user_revenue", "search_data", *KPI_FIELDS]


def kept_sessions(sessions: DataFrame, run_date: str, hostname: str, network: str) -> DataFrame:
    """Sessions of the run date's shards that pass the hostname and network filters."""
    return exclude_network(filter_hostname(scan_shard_date(sessions, run_date), hostname), network)


def session_summaries(sessions: DataFrame, keys: list[str] | None = None, *, full: bool = False) -> DataFrame:
    """Per session row: ``keys``, ``revenue``, ``hits``, ``purchases`` and ``entries``.

    The per-session struct is computed once and then split into columns.
    Unless ``full``, ``hits`` has only those that the entries depend on.
    """
    keys = keys if keys is not None else SESSION_COLUMNS
    s = session_search_of("hits", full=full)
    return sessions.select(*keys, session_revenue().alias("revenue"), s.alias("_s")).select(
        *keys, "revenue", "_s.hits", "_s.purchases", "_s.entries"
    )


def visitor_day_terms(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per visitor-day (or ``keys``) and term: the first rollup stage."""
    keys = keys or rollup.VISITOR_DAY
    summaries = session_summaries(sessions, keys)
    return rollup.visitor_day_terms(rollup.term_rows(summaries, keys), keys)


def search_kpis_by_visitor(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (fullvisitorid, date) of ``sessions`` with revenue and KPIs.

    Columns: the keys, ``user_revenue``, ``search_data`` (sorted by term) and
    the seven KPI columns.  A visitor-day without searches gets an empty
    ``search_data``; repeated session rows count as often as they occur.
    """
    keys = keys or rollup.VISITOR_DAY
    return rollup.visitor_days(visitor_day_terms(sessions, keys), keys)


def search_kpis(
    sessions: DataFrame,
    run_date: str,
    hostname: str,
    network: str,
    *,
    with_visitor: bool = False,
    flat: bool = True,
) -> DataFrame:
    """The daily report of ``run_date`` over ``sessions``.

    Kept sessions are those of the run date's shards with a hit on a matching
    hostname and a network not matching ``network``.  One row per visitor and
    ``date``; the visitor id is left out unless ``with_visitor``.  With
    ``flat=False`` the KPIs are packed into the stored ``results`` struct.
    """
    rows = search_kpis_by_visitor(kept_sessions(sessions, run_date, hostname, network))
    lead = ["fullvisitorid"] if with_visitor else []
    if flat:
        return rows.select(*lead, *FLAT_REPORT_COLUMNS)
    return rows.select(*lead, "date", "user_revenue", rollup.results_struct(rows))
