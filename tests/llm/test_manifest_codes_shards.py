"""The manifest, vector codes and shards against plain Python versions, on small rows with odd ones among them."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm.merkle import fold_proof, proof_siblings, prove_rows, record_digest
from searchlens.llm.ordering import with_total_before
from searchlens.llm.sharding import shard_rows
from searchlens.llm.vector_codes import decode_vector, encode_vectors, learn_codebooks, nearest_entries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


# --- places in an order -------------------------------------------------------------


def test_running_totals_per_group(spark):
    rows = [(g, i % 7, i, i % 5) for i, g in enumerate(["a"] * 40 + [None] * 9 + ["b"])]
    df = spark.createDataFrame(rows, "row string, before long, part long, first long").repartition(5)
    for weight in (None, "first"):
        found = with_total_before(df, ["row"], ["before", "part"], "total", weight).collect()
        assert len(found) == len(rows)
        for r in found:
            earlier = [x for x in rows if x[0] == r["row"] and x[1:3] < (r["before"], r["part"])]
            assert r["total"] == sum(x[3] if weight else 1 for x in earlier)


# --- manifest ---------------------------------------------------------------------------


def manifest_by_hand(rows, fanout):
    """(group, id, leaf) → (subroot, root, siblings), level by level in plain lists."""

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            below = levels[-1]
            levels.append([sha("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)])
        return levels

    def siblings(levels, i):
        found = ""
        for nodes in levels[:-1]:
            first = i - i % fanout
            found += "".join(nodes[j] for j in range(first, min(first + fanout, len(nodes))) if j != i)
            i //= fanout
        return found

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2]) if r[1] is not None else (False, 0, r[2])):
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    return {
        row: (trees[g][-1][0], top[-1][0], siblings(trees[g], i) + siblings(top, place))
        for place, g in enumerate(names)
        for i, row in enumerate(groups[g])
    }


@pytest.mark.parametrize("fanout, block_levels", [(2, 2), (3, 1), (2, 12)])
def test_every_proof_leads_to_the_root(spark, fanout, block_levels):
    long_text = "ü" * 300_000
    rows = [(g, i, None if i % 5 else f"text {i}") for i, g in enumerate([None, "de", "é", "de", "z"] * 9)]
    rows += [("alone", None, long_text), ("de", 1, ""), ("de", 1, "")]  # a null id, and one row twice
    df = spark.createDataFrame(rows, "root string, proof long, leaves string").repartition(3)
    df = df.withColumn("digest", record_digest(*map(F.col, df.columns)))
    found = prove_rows(df, "digest", group="root", order="proof", fanout=fanout, block_levels=block_levels)
    found = found.select("*", proof_siblings(F.col("proof")).alias("told"), fold_proof(F.col("row.digest"), F.col("proof")).alias("again"))
    want = manifest_by_hand([(g, i, sha("".join(map(field, (g, i, t))))) for g, i, t in rows], fanout)
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        subroot, root, told = want[r.row.root, r.row.proof, r.row.digest]
        assert (r.subroot, r.root, r.again) == (subroot, root, root)
        if (r.row.root, r.row.proof) != ("de", 1):  # copies prove the same digest from two places
            assert r.told == told


def test_manifest_shows_a_changed_row_and_takes_an_empty_table(spark):
    df = spark.range(20).select("id", (F.col("id") % 2).alias("kind"), record_digest(F.col("id")).alias("leaf"))
    changed = F.when(F.col("row.id") == 7, record_digest(F.lit(8))).otherwise(F.col("row.leaf"))
    found = prove_rows(df, "leaf", "kind", "id").select("row.id", fold_proof(changed, F.col("proof")).alias("told"), "root")
    assert [r.id for r in found.where("told != root").collect()] == [7]
    assert prove_rows(df.limit(0), "leaf", "kind", "id").count() == 0


# --- vector codes -----------------------------------------------------------------------


def test_search_finds_the_nearest_entry_and_the_lowest_of_equals():
    rng = np.random.default_rng(3)
    for count in (1, 2, 16, 40):
        entries = rng.integers(-6, 6, (count, 3))
        points = rng.integers(-8, 8, (3000, 3))
        distances = ((points[:, None] - entries) ** 2).sum(2)
        nearest, squared = nearest_entries(points, entries)
        assert (nearest == distances.argmin(1)).all() and (squared == distances.min(1)).all()


def codes_by_hand(rows, parts, entries, rounds):
    whole = {i: [int(np.floor(float(x) * 4096)) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    coded = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in c], sum(d for d, _ in c)) for i, c in coded.items()}, books


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(rng.normal(i % 4, 0.3, 8))]) for i in range(120)]
    rows[5:9] = [(i, rows[4][1]) for i in range(5, 9)]  # copies among the first entries
    odd = [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, [float("inf")] + [0.0] * 7)]
    df = spark.createDataFrame(rows + odd, "id long, code array<float>").repartition(4)
    books = learn_codebooks(df, "id", "code", parts=4, entries=6, rounds=3)
    want, want_books = codes_by_hand(rows, 4, 6, 3)
    assert books.entries.tolist() == want_books
    found = {r.id: (r.code, r.error) for r in encode_vectors(df, books, "id", "code").collect()}
    assert found == want
    for i, vector in rows:
        lost = np.floor(np.array(vector) * 4096) - decode_vector(found[i][0], books) * 4096
        assert (lost**2).sum() == found[i][1]


def test_codes_of_odd_tables(spark):
    columns = "vec_id long, embedding array<double>"
    mixed = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0]), (2, []), (3, [1e300] * 3)], columns)
    books = learn_codebooks(mixed, parts=2)
    assert books.width == 4
    assert [r.error for r in encode_vectors(mixed, books).collect()] == [0] * 4
    for rows in ([], [(1, None)]):
        none = spark.createDataFrame(rows, columns)
        assert encode_vectors(none, learn_codebooks(none)).count() == 0


# --- shards ---------------------------------------------------------------------------


def shards_of(placed):
    rows = placed.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows, Counter(r["shard"] for r in rows)


def test_linked_rows_share_a_shard_and_counts_are_even(spark):
    # 30 groups of two to nine copies, one that a third of all rows hold, rows without a value and single ones
    groups = [f"g{k}" for k in range(30) for _ in range(2 + k % 8)]
    values = groups + ["hot"] * 200 + [None] * 60 + [f"single {i}" for i in range(180)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "shard string, id long").repartition(4)
    rows, counts = shards_of(shard_rows(df, ["shard"], shards=8))
    assert len(rows) == len(values)
    assert sorted(r["row"]["id"] for r in rows) == list(range(len(values)))
    assert len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1
    where = defaultdict(set)
    for r in rows:
        where[r["row"]["shard"]].add(r["shard"])
    assert sum(len(where[g]) > 1 for g in set(groups)) <= 1
    assert len(where["hot"]) <= 5  # it fills at least two and a half shards


def test_links_through_several_columns_gather_communities(spark):
    # ten communities; two rows of one share a page or an author, hardly ever both
    rows = [(i, f"page {i % 10}-{i // 10 % 6}", f"author {i % 10}-{i // 10 % 5}") for i in range(600)]
    df = spark.createDataFrame(rows, "id long, page string, author string")
    found, counts = shards_of(shard_rows(df, ["page", "author"], shards=4))
    assert max(counts.values()) - min(counts.values()) <= 1
    shard = {r["row"]["id"]: r["shard"] for r in found}

    def cut(label):
        pairs = [(a, b) for a in range(600) for b in range(a) if rows[a][1] == rows[b][1] or rows[a][2] == rows[b][2]]
        return sum(label(a) != label(b) for a, b in pairs) / len(pairs)

    assert cut(shard.get) < 0.7 * cut(lambda i: i // 10 % 4)


def test_weights_are_even_and_odd_tables_work(spark):
    rows = [(i, i % 13, None if i % 11 == 0 else i % 17) for i in range(400)] + [(1, 1, 1)] * 3
    df = spark.createDataFrame(rows, "id long, kind long, size long")
    found, _ = shards_of(shard_rows(df, ["kind"], shards=5, weight="size"))
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["row"]["size"] or 0
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 2 * 16
    assert shard_rows(df.limit(0), ["kind"]).count() == 0
    assert shards_of(shard_rows(df.limit(3), ["kind"], shards=16))[1].total() == 3
