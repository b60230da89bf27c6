"""Per-session search logic, computed inside each session row.

A session row carries its whole clickstream, so everything up to the session's
per-term summary is local to the row: no shuffle, no session key and no
explode is needed.  The steps, all as higher-order array expressions:

1. **Hit view** – each hit reduced to what the report reads, with its array
   position.
2. **Openers** – search hits in hit order (hit number ascending, NULL lowest,
   then array position); the first search of each distinct hit number opens a
   segment.  Its label is the segment's phrase and its slug the search term.
3. **Ranking** – each hit finds the last opener whose hit number is not above
   its own by sorting hits and openers together; the count of openers sorted
   before a hit is its rank.  This is O(n log n) per session, where a lookup
   per hit would cost hits × searches on long crawler sessions.
4. **Marks** – results-page clicks (the first product's SKU is credited) and
   bounces (the session's last hit is a results page of its own search).
5. **Purchases** – purchased lines grouped by configurable SKU.
6. **Entries** – one entry per distinct search term of the session: searched
   (freq 1), clicked, attributed revenue and bounced.  Groups are formed by
   sorting, never by pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.arrays import let, null_sum_of
from searchlens.functions.text import config_sku, search_tokens, slugify, url_has_tokens

#: Event category that marks a search hit (exact, case-sensitive).
SEARCH_CATEGORY = "search"
#: Ecommerce action type of a purchase hit.
PURCHASE_ACTION = "6"
#: Money in the session table is stored in millionths of the currency unit.
MONEY_SCALE = 1e6


def hit_view(hits: Column, *fields: str) -> Column:
    """Each hit as ``struct<pos, hn, pp, is_search, label, act_type, product>``, or only ``fields`` of it.

    A NULL hits array becomes an empty one.  ``label`` is the event label of a
    search hit and NULL for every other hit.
    """
    def is_search(h: Column) -> Column:
        return F.coalesce(h["eventInfo"]["eventCategory"] == SEARCH_CATEGORY, F.lit(False))

    made = {
        "pos": lambda h, i: i,
        "hn": lambda h, i: h["hitNumber"],
        "pp": lambda h, i: h["page"]["pagePath"],
        "is_search": lambda h, i: is_search(h),
        "label": lambda h, i: F.when(is_search(h), h["eventInfo"]["eventLabel"]),
        "act_type": lambda h, i: h["ecommerceAction"]["action_type"],
        "product": lambda h, i: h["product"],
    }

    def view(h: Column, i: Column) -> Column:
        return F.struct(*(made[f](h, i).alias(f) for f in fields or made))

    return F.transform(F.coalesce(hits, F.array()), view)


def telling_hits(hits: Column) -> Column:
    """The hits that a session's entries depend on: searches, purchases, clicks and the last hits.

    Most hits are mere page views, which need not be sorted and marked.
    """
    def tells(h: Column, last: Column) -> Column:
        return (
            (h["eventInfo"]["eventCategory"] == SEARCH_CATEGORY)
            | (h["ecommerceAction"]["action_type"] == PURCHASE_ACTION)
            | (h["hitNumber"] == last)
            | F.exists(h["product"], lambda p: p["isClick"])
        )

    return let(F.array_max(hits["hitNumber"]), lambda last: F.filter(hits, lambda h: tells(h, last)))


def grouped(
    sorted_arr: Column,
    key: Callable[[Column], Column],
    make: Callable[[Column, Column], Column],
) -> Column:
    """One ``make(key, members)`` per run of equal keys in a key-sorted array.

    Runs are found by comparing each element with its predecessor, then each
    run is cut out with ``slice``: linear after the sort.
    """
    def starts(a: Column) -> Column:
        marked = F.transform(
            a,
            lambda x, j: F.struct(
                key(x).alias("k"),
                j.alias("j"),
                ((j == 0) | ~key(x).eqNullSafe(key(F.get(a, j - 1)))).alias("first"),
            ),
        )
        return F.filter(marked, lambda g: g["first"])

    return let(
        sorted_arr,
        lambda a: let(
            starts(a),
            lambda gs: F.transform(
                gs,
                lambda g, n: make(
                    g["k"],
                    F.slice(a, g["j"] + 1, F.coalesce(F.get(gs, n + 1)["j"], F.size(a)) - g["j"]),
                ),
            ),
        ),
    )


def openers(hv: Column) -> Column:
    """The segment-opening searches of a hit view, in hit order.

    ``struct<hn, label, slug, tokens, cum>``: ``cum`` is the number of search
    hits whose hit number is at most the opener's, which is the segment number
    of every hit the opener covers.  Slug and URL tokens are computed here
    once per search, not once per hit.
    """
    searches = F.sort_array(
        F.transform(
            F.filter(hv, lambda x: x["is_search"]),
            lambda x: F.struct(x["hn"].alias("hn"), x["pos"].alias("pos"), x["label"].alias("label")),
        )
    )

    def firsts(s_arr: Column) -> Column:
        marked = F.transform(
            s_arr,
            lambda s, j: F.struct(
                s["hn"].alias("hn"),
                s["label"].alias("label"),
                j.alias("j"),
                ((j == 0) | ~s["hn"].eqNullSafe(F.get(s_arr, j - 1)["hn"])).alias("first"),
            ),
        )
        return F.filter(marked, lambda x: x["first"])

    return let(
        searches,
        lambda s_arr: let(
            firsts(s_arr),
            lambda o_arr: F.transform(
                o_arr,
                lambda o, k: F.struct(
                    o["hn"].alias("hn"),
                    o["label"].alias("label"),
                    slugify(o["label"]).alias("slug"),
                    search_tokens(o["label"]).alias("tokens"),
                    F.coalesce(F.get(o_arr, k + 1)["j"], F.size(s_arr)).cast("bigint").alias("cum"),
                ),
            ),
        ),
    )


def ranks(hv: Column, ops: Column) -> Column:
    """For each hit, ``struct<pos, rank>``: how many openers precede it.

    Openers sort before hits of the same hit number, so a hit's rank counts
    the openers whose hit number is at most its own.  Output is in hit order.
    """
    merged = F.sort_array(
        F.concat(
            F.transform(ops, lambda o: F.struct(o["hn"].alias("hn"), F.lit(0).alias("kind"), F.lit(-1).alias("pos"))),
            F.transform(hv, lambda h: F.struct(h["hn"].alias("hn"), F.lit(1).alias("kind"), h["pos"].alias("pos"))),
        )
    )
    hits_only = F.filter(
        F.transform(merged, lambda x, m: F.struct(x["kind"].alias("kind"), x["pos"].alias("pos"), m.alias("m"))),
        lambda x: x["kind"] == 1,
    )
    return F.transform(hits_only, lambda x, j: F.struct(x["pos"].alias("pos"), (x["m"] - j).alias("rank")))


def annotate(hv: Column, ops: Column, *, full: bool) -> Column:
    """Each hit with its segment, phrase, search slug and results-page marks.

    ``struct<pos, hn, pp, is_search, label, act_type, product, segment, phrase,
    search, has_click, is_last, is_results, click_hit, sku_clicked, bounce>``.

    With ``full=False`` the results-page test runs only for hits where it can
    matter (a click, or the session's last hit); ``is_results`` is then NULL
    elsewhere.  The report uses that lean form.
    """
    def with_last(last_hn: Column) -> Column:
        def first_pass(r: Column) -> Column:
            return let(
                F.struct(F.get(hv, r["pos"]).alias("h"), F.get(ops, r["rank"] - 1).alias("op")),
                lambda v: _marks(v["h"], v["op"], last_hn, full),
            )

        return F.transform(F.transform(ranks(hv, ops), first_pass), _credit)

    return let(F.array_max(F.transform(hv, lambda h: h["hn"])), with_last)


def _marks(h: Column, op: Column, last_hn: Column, full: bool) -> Column:
    has_click = F.coalesce(F.exists(h["product"], lambda p: p["isClick"]), F.lit(False))
    is_last = F.coalesce(h["hn"] == last_hn, F.lit(False))
    phrase = op["label"]
    test = url_has_tokens(op["tokens"], h["pp"])
    if full:
        is_results = F.when(phrase.isNull(), F.lit(False)).otherwise(test)
    else:
        is_results = F.when((has_click | is_last) & phrase.isNotNull(), test)
    return F.struct(
        h["pos"].alias("pos"),
        h["hn"].alias("hn"),
        h["pp"].alias("pp"),
        h["is_search"].alias("is_search"),
        h["label"].alias("label"),
        h["act_type"].alias("act_type"),
        h["product"].alias("product"),
        F.coalesce(op["cum"], F.lit(0).cast("bigint")).alias("segment"),
        phrase.alias("phrase"),
        op["slug"].alias("search"),
        has_click.alias("has_click"),
        is_last.alias("is_last"),
        is_results.alias("is_results"),
    )


def _credit(a: Column) -> Column:
    click_hit = F.coalesce(a["is_results"] & a["has_click"], F.lit(False))
    bounce = F.when(F.coalesce(a["is_results"] & a["is_last"], F.lit(False)), F.lit(1).cast("bigint"))
    return F.struct(
        *[a[f].alias(f) for f in (
            "pos", "hn", "pp", "is_search", "label", "act_type", "product", "segment",
            "phrase", "search", "has_click", "is_last", "is_results",
        )],
        click_hit.alias("click_hit"),
        F.when(click_hit, F.get(a["product"], 0)["productSku"]).alias("sku_clicked"),
        bounce.alias("bounce"),
    )


def purchases(hv: Column) -> Column:
    """Purchased revenue of a session per configurable SKU.

    ``array<struct<sku, revenue>>`` over the product lines of purchase hits;
    a NULL SKU forms one group, and revenue is NULL when no line has both a
    quantity and a price.
    """
    lines = F.flatten(
        F.transform(
            F.filter(hv, lambda x: (x["act_type"] == PURCHASE_ACTION) & x["product"].isNotNull()),
            lambda x: x["product"],
        )
    )
    priced = F.transform(
        lines,
        lambda p: F.struct(
            config_sku(p["productSku"]).alias("sku"),
            (p["productQuantity"] * p["productPrice"] / MONEY_SCALE).alias("revenue"),
        ),
    )
    return grouped(
        F.sort_array(priced),
        lambda x: x["sku"],
        lambda k, m: F.struct(
            k.alias("sku"),
            null_sum_of(F.transform(m, lambda x: x["revenue"])).alias("revenue"),
        ),
    )


def entries(ops: Column, ann: Column, purch: Column) -> Column:
    """The session's per-term entries.

    ``array<struct<search, freq, click, net_revenue, bounce, skus, matched>>``:
    one entry per distinct non-NULL slug; segments sharing a slug merge.
    ``skus`` are the distinct non-NULL SKUs credited by results-page clicks of
    the term, and ``click`` is 1 when there is one.  ``matched`` are the
    session's purchase groups whose configurable SKU equals a clicked SKU
    exactly; ``net_revenue`` sums their revenue (NULL when none), so repeat
    clicks count a SKU once and a SKU clicked under two terms counts for both.
    ``bounce`` is 1 or NULL.
    """
    term_marks = F.transform(
        F.filter(ops, lambda o: o["label"].isNotNull()),
        lambda o: F.struct(
            o["slug"].alias("search"),
            F.lit(None).cast("string").alias("sku"),
            F.lit(None).cast("bigint").alias("bounce"),
        ),
    )
    hit_marks = F.transform(
        F.filter(
            ann,
            lambda a: a["search"].isNotNull() & (a["sku_clicked"].isNotNull() | a["bounce"].isNotNull()),
        ),
        lambda a: F.struct(a["search"].alias("search"), a["sku_clicked"].alias("sku"), a["bounce"].alias("bounce")),
    )

    def entry(term: Column, m: Column) -> Column:
        skus = F.array_distinct(F.filter(F.transform(m, lambda x: x["sku"]), lambda s: s.isNotNull()))
        return let(
            F.struct(skus.alias("ks")),
            lambda v: let(
                F.struct(
                    v["ks"].alias("ks"),
                    F.filter(purch, lambda p: F.array_contains(v["ks"], p["sku"])).alias("matched"),
                ),
                lambda w: F.struct(
                    term.alias("search"),
                    F.lit(1).cast("bigint").alias("freq"),
                    F.when(F.size(w["ks"]) > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("click"),
                    null_sum_of(F.transform(w["matched"], lambda p: p["revenue"])).alias("net_revenue"),
                    F.when(F.exists(m, lambda x: x["bounce"] == 1), F.lit(1)).cast("bigint").alias("bounce"),
                    w["ks"].alias("skus"),
                    w["matched"].alias("matched"),
                ),
            ),
        )

    return grouped(F.sort_array(F.concat(term_marks, hit_marks)), lambda x: x["search"], entry)


def session_search(hits: Column, *, full: bool = False) -> Column:
    """All per-session results as one struct, each array computed once.

    ``struct<hits, purchases, entries>`` with ``hits`` the annotated hits (see
    :func:`annotate`), ``purchases`` from :func:`purchases` and ``entries``
    from :func:`entries`.  With ``full=False``, ``hits`` has only the
    :func:`telling_hits`.
    """
    return let(
        hit_view(hits if full else telling_hits(hits)),
        lambda hv: let(
            openers(hv),
            lambda ops: let(
                F.struct(annotate(hv, ops, full=full).alias("a"), purchases(hv).alias("p")),
                lambda v: F.struct(
                    v["a"].alias("hits"),
                    v["p"].alias("purchases"),
                    entries(ops, v["a"], v["p"]).alias("entries"),
                ),
            ),
        ),
    )


_BUILT: dict[tuple[str, str, str, bool], Column] = {}


def annotated_hits(hits: Column, *, full: bool = True) -> Column:
    """Only the annotated hits of a session (see :func:`annotate`)."""
    return let(hit_view(hits), lambda hv: let(openers(hv), lambda ops: annotate(hv, ops, full=full)))


def session_searches(hits: Column) -> Column:
    """Only the segment-opening searches of a session (see :func:`openers`)."""
    searches = F.filter(hits, lambda h: h["eventInfo"]["eventCategory"] == SEARCH_CATEGORY)
    return let(hit_view(searches, "pos", "hn", "is_search", "label"), openers)


def phrase_pages(hits: Column) -> Column:
    """``struct<phrase, pp>`` of each hit in a labelled segment: the segment's phrase and the hit's page path."""
    def pages(hv: Column, ops: Column) -> Column:
        found = F.transform(ranks(hv, ops), lambda r: F.struct(
            F.get(ops, r["rank"] - 1)["label"].alias("phrase"), F.get(hv, r["pos"])["pp"].alias("pp")))
        return F.filter(found, lambda x: x["phrase"].isNotNull() & x["pp"].isNotNull())

    hv = hit_view(hits, "pos", "hn", "pp", "is_search", "label")
    return let(hv, lambda hv: let(openers(hv), lambda ops: pages(hv, ops)))


def session_purchases(hits: Column) -> Column:
    """Only the purchases of a session (see :func:`purchases`)."""
    return let(hit_view(hits), purchases)


_BUILDERS = {
    "search": lambda c, full: session_search(c, full=full),
    "hits": lambda c, full: annotated_hits(c, full=full),
    "purchases": lambda c, full: session_purchases(c),
    "searches": lambda c, full: session_searches(c),
    "pages": lambda c, full: phrase_pages(c),
}


def built(kind: str, hits: str = "hits", *, full: bool = False) -> Column:
    """A per-session expression over column ``hits``, built once per application.

    ``kind`` is ``search`` (:func:`session_search`), ``hits``
    (:func:`annotated_hits`), ``purchases`` (:func:`session_purchases`),
    ``searches`` (:func:`session_searches`) or ``pages`` (:func:`phrase_pages`).
    The expressions are large and building one issues many calls from Python
    to the JVM; they reference the column by name only, so one built copy
    serves every DataFrame of the same Spark application.
    """
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else "", kind, hits, full)
    if key not in _BUILT:
        _BUILT[key] = _BUILDERS[kind](F.col(hits), full)
    return _BUILT[key]


def session_search_of(hits: str = "hits", *, full: bool = False) -> Column:
    """:func:`session_search` over column ``hits``, built once (see :func:`built`)."""
    return built("search", hits, full=full)


def session_revenue(totals: Column | str = "totals") -> Column:
    """Session transaction revenue in whole currency units."""
    t = F.col(totals) if isinstance(totals, str) else totals
    return t["totalTransactionRevenue"] / MONEY_SCALE
