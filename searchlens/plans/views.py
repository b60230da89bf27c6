"""Views of the report's intermediate steps over a session table.

Each function takes a session DataFrame and returns one step of the report as
rows: per session, per hit, per product line or per distinct value.  They
share the per-session computation of :mod:`searchlens.operators.sessions`, so
each view shows exactly what the report uses.  Session tables have no unique
key, so per-session and per-hit rows carry the session's identifying columns
and repeated session rows give repeated output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.arrays import explode_computed, let, null_sum_of
from searchlens.functions.text import config_sku, is_search_url, remove_accents, slugify
from searchlens.operators.rollup import VISITOR_DAY, kpi_columns
from searchlens.operators.sessions import SEARCH_CATEGORY, PURCHASE_ACTION, built, hit_view, session_revenue
from searchlens.plans.report import SESSION_COLUMNS, session_summaries, visitor_day_terms
from searchlens.schema import KPI_FIELDS

S = SESSION_COLUMNS


def _annotated_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit with the full per-hit annotation in column ``a``."""
    annotated = sessions.select(*S, built("hits", full=True).alias("hits"))
    return explode_computed(annotated, "hits", "a", *S)


def _raw_hits(sessions: DataFrame) -> DataFrame:
    return sessions.select(*S, F.explode("hits").alias("h"))


def _entries(sessions: DataFrame) -> DataFrame:
    return explode_computed(session_summaries(sessions, S), "entries", "e", *S)


# --- per session row -------------------------------------------------------


def session_revenue_view(sessions: DataFrame) -> DataFrame:
    """Visitor, date and transaction revenue in whole units, per session row."""
    return sessions.select("fullvisitorid", "date", session_revenue().alias("revenue"))


def session_last_hit(sessions: DataFrame) -> DataFrame:
    """Each session's highest non-NULL hit number (NULL for no hits)."""
    return sessions.select(*S, F.array_max(F.transform("hits", lambda h: h["hitNumber"])).alias("last_hit"))


def project_hits(sessions: DataFrame) -> DataFrame:
    """Each session's hits reshaped to the fields the report reads.

    ``hits`` elements are ``(hn, pp, cat, act_type, product)`` with products
    trimmed to SKU, click flag, quantity and price; NULL lists become empty.
    """
    def product(p):
        return F.struct(p["productSku"], p["isClick"], p["productQuantity"], p["productPrice"])

    def hit(h):
        return F.struct(
            h["hitNumber"].alias("hn"),
            h["page"]["pagePath"].alias("pp"),
            h["eventInfo"]["eventCategory"].alias("cat"),
            h["ecommerceAction"]["action_type"].alias("act_type"),
            F.coalesce(F.transform(h["product"], product), F.array()).alias("product"),
        )

    return sessions.select(*S, F.coalesce(F.transform("hits", hit), F.array()).alias("hits"))


def session_search_stats(sessions: DataFrame) -> DataFrame:
    """Per session row and search term: freq (1), click, attributed revenue, bounce."""
    e = F.col("e")
    return _entries(sessions).select(
        *S,
        e["search"].alias("search"),
        e["freq"].alias("freq"),
        e["click"].alias("click"),
        e["net_revenue"].alias("net_revenue"),
        e["bounce"].alias("bounce"),
    )


def attribute_revenue(sessions: DataFrame) -> DataFrame:
    """Per session row and term: revenue of purchased SKUs clicked under it."""
    return _entries(sessions).select(*S, F.col("e.search").alias("search"), F.col("e.net_revenue").alias("net_revenue"))


def clicked_sku_sets(sessions: DataFrame) -> DataFrame:
    """Per session row and term with a credited click: its distinct clicked SKUs."""
    return (
        _entries(sessions)
        .where(F.size("e.skus") > 0)
        .select(*S, F.col("e.search").alias("search"), F.col("e.skus").alias("skus"))
    )


def clicked_purchases(sessions: DataFrame) -> DataFrame:
    """Per session row, term and purchased configurable SKU that was clicked under it."""
    e = _entries(sessions).select(*S, F.col("e.search").alias("search"), F.col("e.matched").alias("matched"))
    return explode_computed(e, "matched", "m", *S, "search").select(
        *S, "search", F.col("m.sku").alias("sku"), F.col("m.revenue").alias("revenue")
    )


def purchases_by_sku(sessions: DataFrame) -> DataFrame:
    """Per session row and configurable SKU: purchased revenue in whole units."""
    bought = sessions.select(*S, built("purchases").alias("purchases"))
    p = explode_computed(bought, "purchases", "p", *S)
    return p.select(*S, F.col("p.sku").alias("sku"), F.col("p.revenue").alias("revenue"))


# --- per hit -----------------------------------------------------------------


def search_labels(sessions: DataFrame) -> DataFrame:
    """Every search event hit with its label unchanged."""
    h = F.col("h")
    return (
        _raw_hits(sessions)
        .where(h["eventInfo"]["eventCategory"] == SEARCH_CATEGORY)
        .select(*S, h["hitNumber"].alias("hitNumber"), h["eventInfo"]["eventLabel"].alias("label"))
    )


def hits_with_click(sessions: DataFrame) -> DataFrame:
    """Every hit with whether its product list carries a click (never NULL)."""
    h = F.col("h")
    has_click = F.coalesce(F.exists(h["product"], lambda p: p["isClick"]), F.lit(False))
    return _raw_hits(sessions).select(*S, h["hitNumber"].alias("hitNumber"), has_click.alias("has_click"))


def purchase_hits(sessions: DataFrame) -> DataFrame:
    """Purchase hits with their page path and product lines as stored."""
    h = F.col("h")
    return (
        _raw_hits(sessions)
        .where(h["ecommerceAction"]["action_type"] == PURCHASE_ACTION)
        .select(*S, h["hitNumber"].alias("hitNumber"), h["page"]["pagePath"].alias("pagePath"), h["product"].alias("product"))
    )


def unnest_hit_products(sessions: DataFrame) -> DataFrame:
    """One row per product element of each hit, with the hit's number and action."""
    h = F.col("h")
    return (
        _raw_hits(sessions)
        .select(*S, h["hitNumber"].alias("hitNumber"), h["ecommerceAction"]["action_type"].alias("action_type"),
                F.explode(h["product"]).alias("p"))
        .select(*S, "hitNumber", "action_type", "p.productSku", "p.isClick", "p.productQuantity", "p.productPrice")
    )


def search_segments(sessions: DataFrame) -> DataFrame:
    """Every hit with its segment: search hits at or before it in hit-number order."""
    return _annotated_hits(sessions).select(*S, F.col("a.hn").alias("hitNumber"), F.col("a.segment").alias("segment"))


def search_carry_forward(sessions: DataFrame) -> DataFrame:
    """Every hit with the phrase and slug of the search that opened its segment."""
    a = F.col("a")
    return _annotated_hits(sessions).select(
        *S, a["hn"].alias("hitNumber"), a["segment"].alias("segment"), a["phrase"].alias("phrase"), a["search"].alias("search")
    )


def searched_hits(sessions: DataFrame) -> DataFrame:
    """Hits that belong to a labelled search segment, with its slug."""
    a = F.col("a")
    return _annotated_hits(sessions).where(a["phrase"].isNotNull()).select(
        *S, a["hn"].alias("hitNumber"), a["search"].alias("search")
    )


def search_clicks(sessions: DataFrame) -> DataFrame:
    """Clicks on a results page of the hit's own search, with the credited SKU."""
    a = F.col("a")
    return _annotated_hits(sessions).where(a["click_hit"]).select(
        *S, a["hn"].alias("hitNumber"), a["search"].alias("search"), a["sku_clicked"].alias("sku_clicked")
    )


def search_bounces(sessions: DataFrame) -> DataFrame:
    """Last hits of a session that are a results page of their own search."""
    a = F.col("a")
    return _annotated_hits(sessions).where(a["bounce"] == 1).select(
        *S, a["hn"].alias("hitNumber"), a["search"].alias("search"), a["bounce"].alias("bounce")
    )


def hit_search_annotations(sessions: DataFrame) -> DataFrame:
    """Every hit with segment, slug, results-page, credited-click and bounce marks."""
    a = F.col("a")
    return _annotated_hits(sessions).select(
        *S,
        a["hn"].alias("hitNumber"),
        a["segment"].alias("segment"),
        a["search"].alias("search"),
        a["is_results"].alias("is_results"),
        a["sku_clicked"].alias("sku_clicked"),
        a["bounce"].alias("bounce"),
    )


def search_segments_window(sessions: DataFrame) -> DataFrame:
    """Every hit's segment, phrase and slug, by window functions over flat hits."""
    from searchlens.operators.hits import flat_hits, segment_hits

    seg = segment_hits(flat_hits(sessions, S))
    return seg.select(*S, "hitNumber", "segment", "phrase", "search")


# --- per distinct value ------------------------------------------------------


def _hit_values(sessions: DataFrame, value, where=None) -> DataFrame:
    hits = sessions.select(F.explode("hits").alias("h"))
    if where is not None:
        hits = hits.where(where(F.col("h")))
    return hits.select(value(F.col("h")).alias("v")).where(F.col("v").isNotNull()).distinct()


def remove_accents_view(sessions: DataFrame) -> DataFrame:
    """Every distinct event label (any category) and its accent-folded form."""
    labels = _hit_values(sessions, lambda h: h["eventInfo"]["eventLabel"])
    return labels.select(F.col("v").alias("label"), remove_accents("v").alias("folded"))


def search_label_values(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL labels of search hits, as column ``v``."""
    return _hit_values(
        sessions,
        lambda h: h["eventInfo"]["eventLabel"],
        lambda h: h["eventInfo"]["eventCategory"] == SEARCH_CATEGORY,
    )


def slugify_view(sessions: DataFrame) -> DataFrame:
    """Every distinct search label and its slug."""
    return search_label_values(sessions).select(F.col("v").alias("label"), slugify("v").alias("slug"))


def config_sku_view(sessions: DataFrame) -> DataFrame:
    """Every distinct product SKU of any hit and its configurable SKU."""
    skus = sessions.select(F.explode("hits").alias("h")).select(F.explode("h.product").alias("p"))
    skus = skus.select(F.col("p.productSku").alias("productSku")).where(F.col("productSku").isNotNull()).distinct()
    return skus.select("productSku", config_sku("productSku").alias("config"))


def is_search_url_view(sessions: DataFrame) -> DataFrame:
    """Every distinct (segment phrase, page path) of the table and whether they match."""
    pages = explode_computed(sessions.select(built("pages").alias("pages")), "pages", "p")
    pairs = pages.select(F.col("p.phrase").alias("phrase"), F.col("p.pp").alias("pagePath")).distinct()
    return pairs.select("phrase", "pagePath", is_search_url("phrase", "pagePath").alias("matched"))


# --- per visitor-day and term -----------------------------------------------


def visitor_day_revenue(sessions: DataFrame) -> DataFrame:
    """Summed session revenue per visitor and day; NULL only if every value is."""
    return sessions.groupBy(*VISITOR_DAY).agg(F.sum(session_revenue()).alias("user_revenue"))


def visitor_day_kpis(sessions: DataFrame) -> DataFrame:
    """Per visitor and day: the seven KPIs, without the per-term search data.

    Each session is reduced to five numbers in its own row; one aggregation,
    combined before its shuffle, adds them up.
    """
    one = F.lit(1).cast("bigint")

    def numbers(entries):
        earned = F.filter(entries, lambda e: e["net_revenue"] > 0)
        net_clicks = F.transform(F.filter(earned, lambda e: e["freq"] > 0), lambda e: e["click"])
        return F.struct(
            F.when(F.exists(entries, lambda e: e["freq"] > 0), one).alias("searched"),
            F.when(F.size(earned) > 0, one).alias("net_flag"),
            null_sum_of(F.transform(entries, lambda e: e["net_revenue"])).alias("net_rvn"),
            null_sum_of(net_clicks, "bigint").alias("net_clicks"),
        )

    per_session = session_summaries(sessions, VISITOR_DAY).select(
        *VISITOR_DAY, "revenue", let(F.col("entries"), numbers).alias("n")
    )
    totals = per_session.groupBy(*VISITOR_DAY).agg(
        F.sum("revenue").alias("rvn"),
        F.max("n.searched").alias("searched"),
        F.max("n.net_flag").alias("net_flag"),
        F.sum("n.net_rvn").alias("net_rvn"),
        F.sum("n.net_clicks").alias("net_clicks"),
    )
    return totals.select(*VISITOR_DAY, *kpi_columns(*map(F.col, totals.columns[len(VISITOR_DAY):])))


def visitor_day_conversion(sessions: DataFrame) -> DataFrame:
    """Per visitor and day: ``u_conversion``, 1 if the day's revenue is positive, else NULL."""
    bought = F.when(F.col("user_revenue") > 0, F.lit(1).cast("bigint"))
    return visitor_day_revenue(sessions).select(*VISITOR_DAY, bought.alias("u_conversion"))


def visitor_day_searches(sessions: DataFrame) -> DataFrame:
    """All session entries of each visitor-day, one element per session and term.

    A visitor-day is one row of the result, so all its entries have to fit
    one task: a crawler's day is as large as the crawler made it.
    """
    entry = "struct<search:string,freq:bigint,click:bigint,net_revenue:double,bounce:bigint>"
    slim = F.transform("entries", lambda e: F.struct(e["search"], e["freq"], e["click"], e["net_revenue"], e["bounce"]))
    return (
        session_summaries(sessions, VISITOR_DAY)
        .select(*VISITOR_DAY, slim.cast(f"array<{entry}>").alias("entries"))
        .groupBy(*VISITOR_DAY)
        .agg(F.flatten(F.collect_list("entries")).alias("entries"))
    )


def search_term_rollup(sessions: DataFrame) -> DataFrame:
    """Per visitor, day and term: summed freq, clicks, revenue and bounces."""
    return (
        visitor_day_terms(sessions)
        .where(F.col("search").isNotNull())
        .select(*VISITOR_DAY, "search", "freq", "clicks", "net_revenue", "bounce")
    )


def search_data_flat(terms: DataFrame) -> DataFrame:
    """The report's per-term elements as rows, without the visitor."""
    return terms.where(F.col("search").isNotNull()).select("date", "search", "freq", "clicks", "net_revenue", "bounce")


def search_term_day_totals(terms: DataFrame) -> DataFrame:
    """Per date and term over all visitors: visitors, freq, clicks, revenue, bounces."""
    return (
        terms.where(F.col("search").isNotNull())
        .groupBy("date", "search")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.sum("freq").alias("freq"),
            F.sum("clicks").alias("clicks"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("bounce").alias("bounce"),
        )
    )


def approx_term_visitors(sessions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per date and term: an estimate of distinct searching visitors (HyperLogLog++).

    Sketched straight from the session entries: tasks send one sketch of
    fixed size per date and term, however many visitors search it.
    """
    entries = explode_computed(session_summaries(sessions, VISITOR_DAY), "entries", "e", *VISITOR_DAY)
    return entries.groupBy("date", F.col("e.search").alias("search")).agg(
        F.approx_count_distinct("fullvisitorid", rsd).alias("visitors")
    )


def top_search_terms(terms: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most-visited terms of each date, by visitors then term.

    Ranked in two steps so no task holds every term of a day: the top ``k``
    of each of ``buckets`` hash buckets of terms, then the top ``k`` of those.
    The order is total, so the result is exact.
    """
    totals = search_term_day_totals(terms).withColumn("bucket", F.pmod(F.hash("search"), F.lit(buckets)))
    order = [F.col("visitors").desc(), F.col("search").asc()]
    first = totals.withColumn("r", F.row_number().over(Window.partitionBy("date", "bucket").orderBy(*order)))
    best = first.where(F.col("r") <= k).drop("r", "bucket")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "search", "visitors", "freq", "clicks", "net_revenue", "bounce")


#: Action type of an add-to-cart hit.
ADD_TO_CART_ACTION = "3"


def session_search_funnel(sessions: DataFrame) -> DataFrame:
    """Per date: how many sessions searched, clicked a result, carted and bought.

    ``searched`` sessions have a labelled search; ``clicked`` ones a click on a
    search's results page; ``added_to_cart`` ones an add-to-cart hit;
    ``bought`` ones a purchase hit; ``search_bought`` ones bought a product
    they clicked under a search.  Each step is a per-session flag counted in
    one aggregation on ``date``, combined before the shuffle.
    """
    def any_action(code: str):
        return F.coalesce(F.exists("hits", lambda h: h["ecommerceAction"]["action_type"] == code), F.lit(False))

    flagged = sessions.select("date", "totals", "hits", any_action(ADD_TO_CART_ACTION).alias("carted"),
                              any_action(PURCHASE_ACTION).alias("bought"))
    per_session = session_summaries(flagged, ["date", "carted", "bought"])

    def n(cond):
        return F.count(F.when(cond, 1))

    entries = F.col("entries")
    return per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        n(F.size(entries) > 0).alias("searched"),
        n(F.exists(entries, lambda e: e["click"] == 1)).alias("clicked"),
        n(F.col("carted")).alias("added_to_cart"),
        n(F.col("bought")).alias("bought"),
        n(F.exists(entries, lambda e: e["net_revenue"] > 0)).alias("search_bought"),
    )


def search_refinements(sessions: DataFrame) -> DataFrame:
    """Per date: how often one search term is followed by a different one.

    Within a session, the labelled searches are taken in hit order (hit
    number, missing numbers first, then position) and each is paired with
    the next; a pair whose two slugs differ is a refinement.  Per date and
    ``(from_search, to_search)``: ``refinements`` counts the pairs and
    ``sessions`` the session rows with at least one.

    Everything up to the pairs happens inside the session's row; the pairs
    are sorted so each session's first copy of a pair can be marked, and one
    aggregation, combined before its shuffle, counts both.
    """
    def ordered(hv):
        searches = F.filter(hv, lambda x: x["is_search"] & x["label"].isNotNull())
        return F.sort_array(F.transform(searches, lambda x: F.struct(
            x["hn"].alias("hn"), x["pos"].alias("pos"), slugify(x["label"]).alias("slug"))))

    def pairs(seq):
        steps = F.transform(seq, lambda e, i: F.when(i > 0, F.struct(
            seq[i - 1]["slug"].alias("from_search"), e["slug"].alias("to_search"))))
        return F.sort_array(F.filter(steps, lambda p: p.isNotNull() & (p["from_search"] != p["to_search"])))

    def marked(ps):
        return F.transform(ps, lambda p, i: F.struct(
            p["from_search"].alias("from_search"), p["to_search"].alias("to_search"),
            ((i == 0) | ~ps[i - 1].eqNullSafe(p)).alias("first")))

    per_session = let(let(let(hit_view(F.col("hits")), ordered), pairs), marked)
    rows = explode_computed(sessions.select("date", per_session.alias("r")), "r", "p", "date")
    pair = [F.col("p.from_search").alias("from_search"), F.col("p.to_search").alias("to_search")]
    return rows.groupBy("date", *pair).agg(
        F.count(F.lit(1)).alias("refinements"),
        F.count(F.when(F.col("p.first"), 1)).alias("sessions"),
    )


def search_no_click_terms(sessions: DataFrame) -> DataFrame:
    """Per date and term: sessions that searched it and those that never clicked a result.

    ``sessions`` counts session rows with the term; ``no_click`` those whose
    entry for it has no click on its results page; ``no_click_rate`` their
    share.  A high share marks a term whose results do not match what
    shoppers look for.  One aggregation of per-session entries, combined
    before its shuffle.
    """
    entries = explode_computed(session_summaries(sessions, ["date"]), "entries", "e", "date")
    counts = entries.groupBy("date", F.col("e.search").alias("search")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("e.click") == 0, 1)).alias("no_click"),
    )
    return counts.withColumn("no_click_rate", F.col("no_click") / F.col("sessions"))


def search_term_trend(history: DataFrame, days: int = 7) -> DataFrame:
    """Per run date and term of the stored report: visitors, measures and a running total.

    ``visitors`` counts report rows (visitor-days) listing the term, once per
    row even if the row lists it twice; ``freq``, ``clicks``,
    ``net_revenue`` and ``bounce`` are summed.  ``visitors_{days}d`` sums the
    term's visitors over the run dates of the ``days`` days ending at the row.

    A row's terms are sorted so repeats sit side by side and the first of
    each is marked, which counts a term once per row without a row key or a
    second aggregation.  The running total is a window over the aggregated
    rows, one per run date and term, so its partitions stay as small as the
    retained history however many visitors a term has.
    """
    sd = F.array_sort(F.col("results.search_data"))

    def marked(arr):
        return F.transform(arr, lambda e, i: F.struct(
            e["search"].alias("search"), e["freq"].alias("freq"), e["clicks"].alias("clicks"),
            e["net_revenue"].alias("net_revenue"), e["bounce"].alias("bounce"),
            ((i == 0) | ~arr[i - 1]["search"].eqNullSafe(e["search"])).alias("first"),
        ))

    elements = explode_computed(history.select("run_date", marked(sd).alias("m")), "m", "e", "run_date")
    totals = elements.groupBy("run_date", F.col("e.search").alias("search")).agg(
        F.count(F.when(F.col("e.first"), 1)).alias("visitors"),
        F.sum("e.freq").alias("freq"),
        F.sum("e.clicks").alias("clicks"),
        F.sum("e.net_revenue").alias("net_revenue"),
        F.sum("e.bounce").alias("bounce"),
    )
    day = F.datediff(F.to_date("run_date", "yyyyMMdd"), F.lit("1970-01-01").cast("date"))
    running = Window.partitionBy("search").orderBy(day).rangeBetween(-(days - 1), 0)
    return totals.withColumn(f"visitors_{days}d", F.sum("visitors").over(running))


def day_kpi_totals(report_by_visitor: DataFrame) -> DataFrame:
    """Per date of the report: visitor-days, searchers, converters and revenues."""
    def ones(c: str):
        return F.count(F.when(F.col(c) == 1, F.lit(1)))

    return report_by_visitor.groupBy("date").agg(
        F.count(F.lit(1)).alias("visitor_days"),
        ones("search_flg").alias("searchers"),
        ones("net_search_flg").alias("net_searchers"),
        ones("u_conversion").alias("converters"),
        ones("u_search_conversion").alias("search_converters"),
        F.sum("user_revenue").alias("revenue"),
        F.sum("search_rvn").alias("search_revenue"),
        F.sum("net_search_rvn").alias("net_search_revenue"),
    )


def sku_day_revenue(sessions: DataFrame) -> DataFrame:
    """Per date and configurable SKU: purchasing session rows and revenue."""
    return (
        purchases_by_sku(sessions)
        .where(F.col("sku").isNotNull())
        .groupBy("date", "sku")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("revenue").alias("revenue"))
    )


def kpi_results(report_by_visitor: DataFrame) -> DataFrame:
    """Visitor, date, search data and the seven KPIs of a by-visitor report."""
    return report_by_visitor.select(*VISITOR_DAY, "search_data", *KPI_FIELDS)
