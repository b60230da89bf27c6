"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation turns vectors into balanced binary codes. Each Hamming table
is keyed by some bits of the code; vectors that share a bucket of any table and
whose codes are close are compared with their original numbers. The more
vectors there are, the more bits a key has, so buckets keep their size while the
table grows; the number of tables is the least that finds simulated links.

Only codes are shuffled for every table. The numbers of a vector follow just for
buckets in which it has a close code. Equal vectors are one entry of the index
with a number of copies, so a group of copies costs no more than one vector; a
large bucket of different vectors is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import connected_components
from searchlens.runtime import stored

#: At most this many vectors of a length teach its rotations; all vectors are indexed.
ROTATION_ROWS = 20_000
ROTATION_ROUNDS = 30
CODE_BITS = 64
#: Keys are as long as it takes for a bucket to hold about this many vectors.
BUCKET = 64
#: Share of simulated links, all of the least allowed cosine, that the tables must find.
RECALL = 0.98
MOST_TABLES = 48
#: Vectors of one bucket that a task compares with each other at once.
BLOCK = 1024


class Index(NamedTuple):
    """How vectors of one length are coded and which codes are compared."""

    centre: np.ndarray
    axes: np.ndarray
    #: The code bits that make up the key of each table.
    masks: np.ndarray
    #: Codes that differ in more bits are not compared.
    most_bits: int


def learn_rotation(sample: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The centre of the sample, and the projection whose signs are the codes.

    The projection is on the principal axes, followed by the rotation that
    brings the result closest to the corners of a cube: in turns, the corners
    are fixed for the rotation and the rotation for the corners.
    """
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh(
        np.atleast_2d(np.cov(sample - centre, rowvar=False)) if len(sample) > 1 else np.eye(sample.shape[1])
    )
    axes = axes[:, ::-1][:, :CODE_BITS]
    reduced = (sample - centre) @ axes
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(ROTATION_ROUNDS):
        left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return centre, axes @ rotation


def to_codes(units: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The codes of unit vectors, as unsigned 64-bit numbers."""
    bits = np.zeros((len(units), CODE_BITS), dtype=np.uint8)
    bits[:, : axes.shape[1]] = (units - centre) @ axes >= 0
    return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)


def learn_index(sample: np.ndarray, vectors: int, least: float) -> Index:
    """An index for ``vectors`` vectors that may link, learned from a sample of unit vectors.

    Short vectors get the bits of their code from several rotations. Each
    vector of the sample gets a made-up partner at exactly the cosine
    ``least``; keys get shorter, if need be, until the tables bring enough of
    these pairs together. So few vectors as fit a bucket are all compared.
    """
    random = np.random.default_rng(7)
    rotations = [learn_rotation(sample, seed) for seed in range(5, 5 + -(-CODE_BITS // sample.shape[1]))]
    centre, axes = rotations[0][0], np.concatenate([axes for _, axes in rotations], axis=1)[:, :CODE_BITS]
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partners = least * sample + np.sqrt(max(0.0, 1 - least * least)) * aside
    apart = to_codes(sample, centre, axes) ^ to_codes(partners, centre, axes)
    for key_bits in range(min(CODE_BITS, int(np.ceil(np.log2(max(1, vectors / BUCKET))))), 0, -1):
        masks, missed = [], np.ones(len(apart), dtype=bool)
        while len(masks) < MOST_TABLES and missed.mean() > 1 - RECALL:
            places = random.choice(CODE_BITS, key_bits, replace=False)
            masks.append(sum(1 << int(place) for place in places))
            missed &= (apart & np.uint64(masks[-1])) != 0
        if missed.mean() <= 1 - RECALL:
            return Index(centre, axes, np.array(masks, dtype=np.uint64), int(np.bitwise_count(apart).max()))
    return Index(centre, axes, np.zeros(1, dtype=np.uint64), CODE_BITS)


def _with_digests(df: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Rows of (id, label, vector, spread, digest); equal vectors of one label share both digests.

    ``digest`` is null for a row that cannot have links: it lacks an id, a
    label, or a vector of finite numbers that are not all zero. ``spread``
    then comes from the id, so that many such rows do not meet in one task.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = df.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    valid = F.col("label").isNotNull() & F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    return rows.withColumns({
        "spread": F.when(valid, F.xxhash64("label", "vector")).otherwise(F.xxhash64("id")),
        "digest": F.when(valid, F.xxhash64("vector", "label")),
    })


def _to_matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def first_meetings(codes: np.ndarray, blocks: np.ndarray, table: int, index: Index) -> np.ndarray:
    """Which vectors of a bucket to compare with which, as a square of yes and no.

    Left out are pairs whose codes are far apart and pairs that an earlier
    table brings together. With two blocks, only pairs between them are
    compared.
    """
    apart = codes[:, None] ^ codes[None, :]
    pairs = np.bitwise_count(apart) <= index.most_bits
    np.fill_diagonal(pairs, False)
    if blocks.min() != blocks.max():
        pairs &= blocks[:, None] != blocks[None, :]
    for mask in index.masks[:table]:
        pairs &= (apart & mask) != 0
    return pairs


def _links(pairs: np.ndarray, rows: pa.Table, least: float) -> pa.Table:
    """For each vector with links among ``pairs``: how many, copies included, and the smallest node it reaches here."""
    units = _to_matrix(rows["vector"].combine_chunks())
    nodes = rows["node"].to_numpy()
    close = pairs & (units @ units.T >= least)
    reach = nodes.copy()
    a, b = np.nonzero(close)
    while len(a):
        before = reach.copy()
        np.minimum.at(reach, a, reach[b])
        if (before == reach).all():
            break
    some = close.any(axis=1)
    links = close[some] @ rows["copies"].to_numpy()
    return pa.table({"node": nodes[some], "links": links.astype(np.int64), "reach": reach[some]})


def _by_bucket(
    batches: Iterator[pa.RecordBatch], indexes: dict[int, Index], answer: Callable[[np.ndarray, pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Calls ``answer`` with the pairs to compare and the rows of each bucket that has such pairs.

    Rows arrive sorted by bucket and pair of blocks.
    """
    rest: pa.Table | None = None

    def answers(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        rows = rows.combine_chunks()
        keys = np.stack([rows[c].to_numpy() for c in ("bucket", "first", "second")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
        blocks, tables, lengths = (rows[c].to_numpy() for c in ("block", "table", "length"))
        codes = rows["code"].to_numpy().view(np.uint64)
        found = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end - start > 1:
                part = slice(start, end)
                pairs = first_meetings(codes[part], blocks[part], int(tables[start]), indexes[int(lengths[start])])
                if pairs.any():
                    found.append(answer(pairs, rows.slice(start, end - start)))
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        keys = np.stack([rows[c].to_numpy() for c in ("bucket", "first", "second")])
        whole = int(np.argmax((keys == keys[:, -1:]).all(axis=0)))  # the last bucket may go on in the next batch
        yield from answers(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None:
        yield from answers(rest)


def _learn_indexes(distinct: DataFrame, least: float) -> dict[int, Index]:
    """An index for each length of vector."""
    sizes = distinct.groupBy("length", "label").count().groupBy("length").agg(F.max("count").alias("most")).collect()
    indexes = {}
    for length, most in sizes:
        sample = distinct.where(F.col("length") == length).orderBy(F.xxhash64("node"), "node").limit(ROTATION_ROWS)
        units = _to_matrix(sample.select("vector").toArrow()["vector"].combine_chunks())
        indexes[length] = learn_index(units, most, least)
    return indexes


def _keyed(distinct: DataFrame, indexes: dict[int, Index]) -> DataFrame:
    """A row per vector and Hamming table, with the code and the bucket but without the vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths = batch.column(1).to_numpy()
                codes = np.zeros(batch.num_rows, dtype=np.uint64)
                for length in np.unique(lengths).tolist():
                    at = np.flatnonzero(lengths == length)
                    units = _to_matrix(batch.column(3).take(pa.array(at)))
                    codes[at] = to_codes(units, indexes[length].centre, indexes[length].axes)
                columns = [*batch.columns[:3], pa.array(codes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "length", "label", "code"])

    label_type = distinct.schema["label"].dataType.simpleString()
    coded = distinct.select("node", "length", "label", "vector").mapInArrow(
        encode, f"node long, length int, label {label_type}, code long"
    )
    masks = F.create_map(*(
        part for length, index in indexes.items()
        for part in (F.lit(length), F.array(*(F.lit(int(mask)) for mask in index.masks.view(np.int64))))
    ))
    tables = coded.select("*", F.posexplode(masks[F.col("length")]).alias("table", "mask"))
    key = F.col("code").bitwiseAND(F.col("mask"))
    return tables.select("node", "length", "code", "table", F.xxhash64("label", "length", "table", key).alias("bucket"))


def near_duplicate_vectors(
    df: DataFrame,
    least_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label and length are linked when found with a cosine of at least
    ``least_cosine``. ``component_id`` is the smallest id reachable over
    links. A row links with nothing, and stays, if its label or id is null or
    its vector is null, empty, all zero, or has a null or non-finite entry.
    Ids are whole numbers. Rows that repeat an id get one answer each: equal
    vectors count as copies, different ones link on their own.
    """
    rows = _with_digests(df, id_column, vector_column, label_column)
    groups = rows.where("digest IS NOT NULL").groupBy("spread", "digest", "label", "vector").agg(
        F.min("id").cast("long").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    # the numbers of the nodes stay the same once they are written
    numbered = groups.withColumns({"length": F.size("vector"), "node": F.monotonically_increasing_id()})
    distinct = stored(numbered, "distinct-vectors")
    indexes = _learn_indexes(distinct, least_cosine)
    if not indexes:
        return rows.select(
            F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
            F.col("id").alias("component_id"), F.lit(True).alias("kept"),
        )
    keyed = stored(_keyed(distinct, indexes), "vector-codes")
    # a large bucket is cut into blocks, and every pair of blocks compared on its own
    sizes = keyed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n"))
    placed = keyed.join(sizes.where("n > 1"), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("node", F.lit(9)), F.col("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    meeting = ["bucket", "first", "second"]
    narrow = placed.withColumn("other", other).select(
        "bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "block", "table", "length", "node", "code",
    )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _by_bucket(batches, indexes, lambda pairs, rows: rows.filter(pa.array(pairs.any(axis=1))))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _by_bucket(batches, indexes, lambda pairs, rows: _links(pairs, rows, least_cosine))

    close = narrow.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(candidates, narrow.schema)
    wide = close.join(distinct.select("node", "copies", "vector"), "node")
    found = stored(
        wide.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(links, "node long, links long, reach long"),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("reach").alias("b")))
    linked = distinct.select("node", "id", "spread", "digest", "copies").join(counts, "node", "left").join(
        components, "node", "left"
    )
    names = components.join(distinct.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("name"))
    answers = linked.join(names, "component", "left").select(
        "spread", "digest",
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("name", F.col("id")).alias("component"),
    )
    component = F.coalesce("component", "id")
    return (
        rows.select("id", "spread", "digest")
        .join(answers, ["spread", "digest"], "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
