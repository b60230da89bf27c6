"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

The Hamming distances from every fingerprint to a fixed set of reference
fingerprints are computed once. Two fingerprints at most ``max_bits`` apart
have distances to every reference that differ by no more than that, so other
pairs are discarded without comparing them. The references come in families,
each differing from the family's first in one block of bits only: a changed
bit disturbs the distance profile of one family, and two close fingerprints
must agree on the whole profile of the other families. Those profiles are
join keys, so close pairs meet without comparing all pairs.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import connected_components
from searchlens.llm.texts import map_texts
from searchlens.runtime import shared_dir

BITS = 64
SEED = 42
#: References in each family, besides the one that all families share.
FAMILY_SIZE = 8
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    Words end at white space; only A to Z are lower-cased. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], ends[: len(ends) - last - 1] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[last:].tolist(), strict=True)]
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), _HASHES_AT_ONCE):
        part = np.array(hashes[k : k + _HASHES_AT_ONCE], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(
    df: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id and the ``fingerprint`` of its whole text; null counts as empty."""

    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())]

    return map_texts(df, id_column, text_column, compute, "fingerprint long")


def reference_families(max_bits: int) -> list[list[int]]:
    """Families of reference fingerprints, one for each block of bits.

    With two more blocks than bits may differ, at least two stay untouched.
    The first reference of every family is the same.
    """
    blocks, choose = max_bits + 2, random.Random(3)
    common = choose.getrandbits(BITS)
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    families = []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        masks = [choose.getrandbits(high - low) | 1 for _ in range(FAMILY_SIZE)]
        families.append([common, *(common ^ (mask << low) for mask in masks)])
    return families


def _distance(column: Column, reference: int) -> Column:
    signed = reference - (1 << BITS) if reference >> (BITS - 1) else reference
    return F.bit_count(column.bitwiseXOR(F.lit(signed)))


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Every such pair is found, some of them more than once.
    """
    families = reference_families(max_bits)
    distances = F.array(*(_distance(F.col("fingerprint"), ref).cast("byte") for family in families for ref in family))
    table = distinct.select("fingerprint", distances.alias("distances"))
    size = FAMILY_SIZE + 1
    profiles = [
        [F.col("distances")[k * size + j] - F.col("distances")[k * size] for j in range(1, size)]
        for k in range(len(families))
    ]
    keys = [
        F.xxhash64(F.lit(f"{first} {second}"), *profiles[first], *profiles[second])
        for first, second in combinations(range(len(families)), 2)
    ]
    keyed = table.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "distances")
    left = keyed.withColumnsRenamed({"fingerprint": "a", "distances": "from_a"})
    right = keyed.withColumnsRenamed({"fingerprint": "b", "distances": "from_b"})
    apart = F.zip_with("from_a", "from_b", lambda x, y: F.abs(x - y))
    return (
        left.join(right, "key")
        .where("a < b")
        .where(F.array_max(apart) <= max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )


def near_duplicates(
    df: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id, ``fingerprint`` (long) and ``component_id``.

    Fingerprints at most ``max_bits`` bits apart are linked; ``component_id``
    is the smallest id reachable over links. Texts without words share
    fingerprint 0 and are linked like any other. Equal fingerprints are one
    node, so large groups of copies add no pairs. A component whose rows all
    lack an id has a null ``component_id``; repeated rows are answered each.
    """
    shared_dir(df.sparkSession)
    rows = fingerprints(df, shingle_words, id_column, text_column).checkpoint()  # read several times below
    nodes = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    components = connected_components(close_pairs(nodes.select("fingerprint"), max_bits))
    named = nodes.join(components, nodes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(answers, "fingerprint").select(id_column, "fingerprint", "component_id")
