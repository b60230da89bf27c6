"""Schemas of the session input and of the search report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [
        T.StructField("productSku", T.StringType()),
        T.StructField("isClick", T.BooleanType()),
        T.StructField("productQuantity", T.LongType()),
        T.StructField("productPrice", T.DoubleType()),
    ]
)

HIT = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField(
            "page",
            T.StructType(
                [
                    T.StructField("pagePath", T.StringType()),
                    T.StructField("hostname", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerceAction",
            T.StructType([T.StructField("action_type", T.StringType())]),
        ),
        T.StructField(
            "eventInfo",
            T.StructType(
                [
                    T.StructField("eventCategory", T.StringType()),
                    T.StructField("eventAction", T.StringType()),
                    T.StructField("eventLabel", T.StringType()),
                ]
            ),
        ),
        T.StructField("product", T.ArrayType(PRODUCT)),
    ]
)

#: One row per visit with its whole clickstream nested in ``hits``.  Money is
#: stored in millionths of the currency unit.
SESSIONS = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitid", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField(
            "totals",
            T.StructType([T.StructField("totalTransactionRevenue", T.DoubleType())]),
        ),
        T.StructField(
            "geonetwork",
            T.StructType([T.StructField("networklocation", T.StringType())]),
        ),
        T.StructField("hits", T.ArrayType(HIT)),
        T.StructField("shard_name", T.StringType()),
    ]
)

#: The same table without the fields the report never reads (``eventAction``).
#: Reading with this schema keeps Parquet from decoding unused nested columns,
#: which Spark cannot prune by itself through higher-order functions.
REPORT_HIT = T.StructType(
    [
        HIT["hitNumber"],
        HIT["page"],
        HIT["ecommerceAction"],
        T.StructField(
            "eventInfo",
            T.StructType(
                [
                    T.StructField("eventCategory", T.StringType()),
                    T.StructField("eventLabel", T.StringType()),
                ]
            ),
        ),
        HIT["product"],
    ]
)

SEARCH_ENTRY = T.StructType(
    [
        T.StructField("search", T.StringType()),
        T.StructField("freq", T.LongType()),
        T.StructField("click", T.LongType()),
        T.StructField("net_revenue", T.DoubleType()),
        T.StructField("bounce", T.LongType()),
    ]
)

SEARCH_DATA = T.ArrayType(
    T.StructType(
        [
            T.StructField("search", T.StringType()),
            T.StructField("freq", T.LongType()),
            T.StructField("clicks", T.LongType()),
            T.StructField("net_revenue", T.DoubleType()),
            T.StructField("bounce", T.LongType()),
        ]
    )
)

#: Names of the KPI fields that follow ``search_data`` in the results struct.
KPI_FIELDS = [
    "search_flg",
    "net_search_flg",
    "search_rvn",
    "net_search_rvn",
    "u_conversion",
    "u_search_conversion",
    "net_clicks",
]

RESULTS = T.StructType(
    [
        T.StructField("search_data", SEARCH_DATA),
        T.StructField("search_flg", T.LongType()),
        T.StructField("net_search_flg", T.LongType()),
        T.StructField("search_rvn", T.DoubleType()),
        T.StructField("net_search_rvn", T.DoubleType()),
        T.StructField("u_conversion", T.LongType()),
        T.StructField("u_search_conversion", T.LongType()),
        T.StructField("net_clicks", T.LongType()),
    ]
)

#: The stored daily report: one row per visitor and day, results as a struct.
REPORT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_revenue", T.DoubleType()),
        T.StructField("results", RESULTS),
    ]
)

#: The dated report table: the report plus the run date it belongs to.
REPORT_TABLE = T.StructType(
    [T.StructField("run_date", T.StringType())] + list(REPORT.fields)
)


def report_sessions_schema() -> T.StructType:
    """Session schema narrowed to what the search report reads."""
    return T.StructType(
        [
            SESSIONS["fullvisitorid"],
            SESSIONS["visitid"],
            SESSIONS["date"],
            SESSIONS["totals"],
            SESSIONS["geonetwork"],
            T.StructField("hits", T.ArrayType(REPORT_HIT)),
            SESSIONS["shard_name"],
        ]
    )


def _pick(struct: T.StructType, names: Sequence[str]) -> T.StructType:
    """The named fields of a struct, in its order; ``a.b`` is field b inside a."""
    fields = []
    for field in struct.fields:
        inner = [name[len(field.name) + 1 :] for name in names if name.startswith(field.name + ".")]
        if field.name in names:
            fields.append(field)
        elif inner and isinstance(field.dataType, T.ArrayType):
            fields.append(T.StructField(field.name, T.ArrayType(_pick(field.dataType.elementType, inner))))
        elif inner:
            fields.append(T.StructField(field.name, _pick(field.dataType, inner)))
    return T.StructType(fields)


def sessions_schema_with(hit_fields: Sequence[str]) -> T.StructType:
    """Session schema whose hits have only the named fields, such as ``page.pagePath``."""
    hits = T.StructField("hits", T.ArrayType(_pick(HIT, hit_fields)))
    return T.StructType([hits if field.name == "hits" else field for field in SESSIONS.fields])
