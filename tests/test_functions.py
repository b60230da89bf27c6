"""Column functions on hand-picked inputs, including NULL and odd text."""

import pytest
from pyspark.sql import functions as F

from searchlens.functions import (
    config_sku,
    is_search_url,
    remove_accents,
    slugify,
)


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_remove_accents(spark):
    got = _map(spark, remove_accents, ["ação", "Éø", "ý", "àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ", None, "é"])
    assert got == ["acao", "Éo", "ý", "aaaaaaeeeeeiiiiioooooouuuuucyn", None, "é"]


def test_slugify(spark):
    got = _map(spark, slugify, [
        "Cama & Mesa", "P&B", "50% off!", "a_b", "straße", "!!!", None,
        "  Tênis\tCorrida  ", "a\u000bb", "--x--", "Sêãrchí CrÃzĩ Éstrìng",
    ])
    assert got == ["cama-e-mesa", "p-e-b", "50-off", "a_b", "strae", "", None,
                   "tenis-corrida", "ab", "x", "searchi-crazi-estring"]


def test_slugify_is_idempotent(spark):
    values = ["Cama & Mesa", "  ÁÉ  ç&x ", "a--b", "x_y-z"]
    once = _map(spark, slugify, values)
    assert _map(spark, slugify, once) == once


def test_is_search_url(spark):
    pairs = [
        ("Calça", "/?q=CALCA", True),
        ("out", "/checkout", True),
        ("", "/", True),
        ("calca", "/?q=calça", False),
        ("Calça", "/?q=calça", False),
        ("calça", "/?q=cal%C3%A7a", False),
        ("a  b", "/?q=a+b", True),
        (None, "/", None),
        ("x", None, None),
    ]
    df = spark.createDataFrame([(p, u) for p, u, _ in pairs], "p string, u string")
    got = [r[0] for r in df.select(is_search_url("p", "u")).collect()]
    assert got == [w for _, _, w in pairs]


def test_config_sku(spark):
    values = ["sku0-000", "A-B-C-1", "A-B-C-d", "A-1x", "-A", "a-b", "sku0", "A-B-C", "A-B-C-D-1", "", None, "KV2041-m"]
    want = ["sku0", "A-B-C", "A-B", "A", "", None, "sku0", "A-B-C", "A-B-C-D-1", "", None, None]
    assert _map(spark, config_sku, values) == want
