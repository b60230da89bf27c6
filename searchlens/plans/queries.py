"""Ready-to-run queries over a folder (or catalog database) of tables.

Every function takes a Spark session and ``source``, the folder holding the
``web_sessions``, ``search_kpi_history``, ``run_requests`` and
``job_settings`` tables (see :func:`searchlens.sources.read_table`), and
returns a DataFrame.  Parameters default to the shop's daily job: run date
``20260517``, hostname pattern ``vendamais\\.example`` and excluded networks
``office|cloud host``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from searchlens.plans import report, views
from searchlens.schema import sessions_schema_with
from searchlens.sources import sessions as src
from searchlens.sources.sessions import read_sessions, read_table

#: The shop's daily job settings, used as defaults.
RUN_DATE = "20260517"
HOSTNAME = r"vendamais\.example"
NETWORK = "office|cloud host"


def sessions_table(
    spark: SparkSession, source: str, *, narrow: bool = True, hit_fields: Sequence[str] = ()
) -> DataFrame:
    """The session table of ``source``, read with its declared schema.

    ``hit_fields`` names the only fields of a hit to read, such as
    ``product.isClick``; Spark cannot find that out by itself through an
    exploded or transformed array.
    """
    if source.startswith("catalog:"):
        return read_table(spark, source, "web_sessions")
    schema = sessions_schema_with(hit_fields) if hit_fields else None
    return read_sessions(spark, f"{source.rstrip('/')}/web_sessions.parquet", narrow=narrow, schema=schema)


def filtered_sessions(
    spark: SparkSession, source: str, hostname: str, network: str, *, hit_fields: Sequence[str] = ()
) -> DataFrame:
    """The sessions of every day that pass the hostname and network filters (``hit_fields`` as in :func:`sessions_table`)."""
    sessions = sessions_table(spark, source, hit_fields=hit_fields)
    return src.exclude_network(src.filter_hostname(sessions, hostname), network)


# --- scans and session filters ------------------------------------------------
#
# Each returns whole session rows (every declared column), so they can feed
# any later step.  Filters are plain ``where`` clauses over the scan, so Spark
# pushes the ``shard_name`` tests down to the Parquet reader.


def scan_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Every session row of the table, read with the declared session schema."""
    return sessions_table(spark, source, narrow=False)


def scan_shard_date(spark: SparkSession, source: str, run_date: str = RUN_DATE) -> DataFrame:
    """The session rows of every shard (daily and intraday) of ``run_date``."""
    return src.scan_shard_date(scan_sessions(spark, source), run_date)


def scan_trailing_days(spark: SparkSession, source: str, today: str = "20260525", days: int = 7) -> DataFrame:
    """The session rows of the ``days`` shard days before ``today``."""
    return src.scan_trailing_days(scan_sessions(spark, source), today, days)


def filter_hostname(spark: SparkSession, source: str, hostname: str = HOSTNAME) -> DataFrame:
    """Every session with at least one hit on a host matching ``hostname``."""
    return src.filter_hostname(scan_sessions(spark, source), hostname)


def exclude_network(spark: SparkSession, source: str, network: str = NETWORK) -> DataFrame:
    """Every session whose lowercased network name does not match ``network``."""
    return src.exclude_network(scan_sessions(spark, source), network)


def union_sessions(spark: SparkSession, source: str) -> DataFrame:
    """The daily-export shards and the intraday shards, stacked as two inputs.

    Exports keep a day's finished sessions and its intraday sessions in
    separately named shards; a report over both reads them as one table.
    Repeated rows stay repeated.
    """
    rows = scan_sessions(spark, source)
    intraday = F.col("shard_name").contains("_intraday_")
    return src.union_sessions(rows.where(~intraday), rows.where(intraday))


# --- the report -------------------------------------------------------------


def search_kpis(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The daily search report of ``run_date``, without the visitor id."""
    return report.search_kpis(sessions_table(spark, source), run_date, hostname, network)


def search_kpis_by_visitor(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                           hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The daily search report of ``run_date`` with the visitor id kept."""
    return report.search_kpis(sessions_table(spark, source), run_date, hostname, network, with_visitor=True)


def trailing_week_kpis(spark: SparkSession, source: str, today: str = "20260525",
                       hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The search report over the seven shard days before ``today``."""
    s = src.scan_trailing_days(sessions_table(spark, source), today)
    rows = report.search_kpis_by_visitor(src.exclude_network(src.filter_hostname(s, hostname), network))
    return rows.select(*report.FLAT_REPORT_COLUMNS)


def _kept_terms(spark, source, run_date, hostname, network) -> DataFrame:
    kept = report.kept_sessions(sessions_table(spark, source), run_date, hostname, network)
    return report.visitor_day_terms(kept)


def search_data_flat(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                     hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The report's per-term elements as rows, for dashboards."""
    return views.search_data_flat(_kept_terms(spark, source, run_date, hostname, network))


def search_term_day_totals(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                           hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Each search term's totals over all visitors of the report."""
    return views.search_term_day_totals(_kept_terms(spark, source, run_date, hostname, network))


def approx_term_visitors(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                         hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Estimated distinct searching visitors per day and term of the report."""
    kept = report.kept_sessions(sessions_table(spark, source), run_date, hostname, network)
    return views.approx_term_visitors(kept)


def top_search_terms(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                     hostname: str = HOSTNAME, network: str = NETWORK, k: int = 10) -> DataFrame:
    """The ``k`` most-visited search terms of each date of the report."""
    return views.top_search_terms(_kept_terms(spark, source, run_date, hostname, network), k)


def session_search_funnel(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                          hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Per date of the run's kept sessions: sessions at each step from search to purchase."""
    kept = report.kept_sessions(sessions_table(spark, source), run_date, hostname, network)
    return views.session_search_funnel(kept)


def search_refinements(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                        hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Per date of the run's kept sessions: searches followed by a different search."""
    kept = report.kept_sessions(sessions_table(spark, source), run_date, hostname, network)
    return views.search_refinements(kept)


def search_no_click_terms(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                          hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """Per date and term of the run's kept sessions: searching sessions without a result click."""
    kept = report.kept_sessions(sessions_table(spark, source), run_date, hostname, network)
    return views.search_no_click_terms(kept)


def search_term_trend(spark: SparkSession, source: str, days: int = 7) -> DataFrame:
    """Per run date and term of the stored report history, with a running visitor total."""
    return views.search_term_trend(read_table(spark, source, "search_kpi_history"), days)


def day_kpi_totals(spark: SparkSession, source: str, run_date: str = RUN_DATE,
                   hostname: str = HOSTNAME, network: str = NETWORK) -> DataFrame:
    """The report summed per date."""
    kept = report.kept_sessions(sessions_table(spark, source), run_date, hostname, network)
    return views.day_kpi_totals(report.search_kpis_by_visitor(kept))


# --- visitor-day KPIs over the whole table ------------------------------------


def _by_visitor_all(spark, source) -> DataFrame:
    return report.search_kpis_by_visitor(sessions_table(spark, source))


def kpi_results_struct(spark: SparkSession, source: str) -> DataFrame:
    """Per visitor-day of the whole table: search data and the seven KPIs."""
    return views.kpi_results(_by_visitor_all(spark, source))


def _kpi(name: str):
    def query(spark: SparkSession, source: str) -> DataFrame:
        return views.visitor_day_kpis(sessions_table(spark, source)).select("fullvisitorid", "date", name)

    query.__name__ = f"kpi_{name}"
    query.__doc__ = f"Per visitor-day of the whole table: ``{name}``."
    return query


kpi_search_flg = _kpi("search_flg")
kpi_net_search_flg = _kpi("net_search_flg")
kpi_search_rvn = _kpi("search_rvn")
kpi_net_search_rvn = _kpi("net_search_rvn")
kpi_u_search_conversion = _kpi("u_search_conversion")
kpi_net_clicks = _kpi("net_clicks")


def kpi_u_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Per visitor-day of the whole table: ``u_conversion``, from revenue alone."""
    return views.visitor_day_conversion(sessions_table(spark, source))


def visitor_day_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Summed session revenue per visitor and day."""
    return views.visitor_day_revenue(sessions_table(spark, source))


def visitor_day_searches(spark: SparkSession, source: str) -> DataFrame:
    """Every session entry of each visitor-day."""
    return views.visitor_day_searches(sessions_table(spark, source))


def search_term_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Session entries rolled up per visitor, day and term."""
    return views.search_term_rollup(sessions_table(spark, source))


def sku_day_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Purchased revenue per day and configurable SKU."""
    return views.sku_day_revenue(sessions_table(spark, source))


# --- per-session and per-hit steps ------------------------------------------


def _over_sessions(view, *hit_fields: str):
    def query(spark: SparkSession, source: str) -> DataFrame:
        return view(sessions_table(spark, source, hit_fields=hit_fields))

    query.__name__ = view.__name__.removesuffix("_view")
    query.__doc__ = view.__doc__
    return query


session_revenue = _over_sessions(views.session_revenue_view)
session_last_hit = _over_sessions(views.session_last_hit, "hitNumber")
project_hits = _over_sessions(views.project_hits)
session_search_stats = _over_sessions(views.session_search_stats)
attribute_revenue = _over_sessions(views.attribute_revenue)
clicked_sku_sets = _over_sessions(views.clicked_sku_sets)
clicked_purchases = _over_sessions(views.clicked_purchases)
purchases_by_sku = _over_sessions(views.purchases_by_sku)
search_labels = _over_sessions(views.search_labels, "hitNumber", "eventInfo.eventCategory", "eventInfo.eventLabel")
hits_with_click = _over_sessions(views.hits_with_click, "hitNumber", "product.isClick")
purchase_hits = _over_sessions(views.purchase_hits)
unnest_hit_products = _over_sessions(views.unnest_hit_products, "hitNumber", "ecommerceAction", "product")
search_segments = _over_sessions(views.search_segments)
search_carry_forward = _over_sessions(views.search_carry_forward)
searched_hits = _over_sessions(views.searched_hits)
search_clicks = _over_sessions(views.search_clicks)
search_bounces = _over_sessions(views.search_bounces)
hit_search_annotations = _over_sessions(views.hit_search_annotations)
search_segments_window = _over_sessions(views.search_segments_window)
remove_accents = _over_sessions(views.remove_accents_view, "eventInfo.eventLabel")
slugify = _over_sessions(views.slugify_view, "eventInfo.eventCategory", "eventInfo.eventLabel")
config_sku = _over_sessions(views.config_sku_view, "product.productSku")
is_search_url = _over_sessions(
    views.is_search_url_view, "hitNumber", "page.pagePath", "eventInfo.eventCategory", "eventInfo.eventLabel"
)


# --- run requests -------------------------------------------------------------
