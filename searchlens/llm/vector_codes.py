"""Compresses vectors to short codes: each part of a vector becomes the index of a typical part.

Vectors are cut into equal parts, and every part position has a codebook of
typical parts, learned by k-means in whole numbers, so that results are the
same however the rows are spread. The nearest entry is found by Orchard's
search: every entry keeps a list of the others by distance; the search walks
the list of the best entry so far, moves to the list of any better one, skips
entries it has seen, and stops where the list is more than twice as far from
its entry as the vector is, since no entry beyond can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Vectors become whole numbers in units of 1 / SCALE.
SCALE = 4096


class Codebooks(NamedTuple):
    """``entries[part, index]`` is a typical part, in whole numbers."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        """Components of a vector, its parts together."""
        return self.entries.shape[0] * self.entries.shape[2]


def complete_vectors(df: DataFrame, vector_column: str) -> DataFrame:
    """The rows whose vector is there and holds neither nulls nor non-finite components."""
    vector = F.col(f"`{vector_column}`")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(vector.isNotNull() & ~broken)


def whole_parts(vectors: pa.ListArray, parts: int, part_width: int) -> np.ndarray:
    """Vectors in whole numbers, as (row, part, component).

    Shorter vectors are filled up with zeros, which changes no distance.
    Components so large that a squared distance would not fit 64 bits count as
    the largest that fits.
    """
    width = parts * part_width
    most = int((2**60 / max(width, 1)) ** 0.5 / 2)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < sizes[:, None]] = np.clip(np.floor(values * SCALE), -most, most)
    return out.reshape(len(vectors), parts, part_width)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the index of its nearest entry and the squared distance; ties go to the lower index."""
    count = len(entries)
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, lists, 1)
    at = np.zeros(len(points), dtype=np.int64)
    best = ((points - entries[0]) ** 2).sum(1)
    place = np.zeros_like(at)
    seen = np.zeros((len(points), count), dtype=bool)
    seen[:, 0] = True
    walking = np.arange(len(points))
    while True:
        here = place[walking]
        within = here < count
        within[within] = gaps[at[walking[within]], here[within]] <= 4 * best[walking[within]]
        walking = walking[within]
        if not len(walking):
            return at, best
        tried = lists[at[walking], place[walking]]
        place[walking] += 1
        new = ~seen[walking, tried]
        rows, tried = walking[new], tried[new]
        seen[rows, tried] = True
        distance = ((points[rows] - entries[tried]) ** 2).sum(1)
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (tried < at[rows]))
        rows = rows[nearer]
        at[rows], best[rows], place[rows] = tried[nearer], distance[nearer], 0


def learn_codebooks(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> Codebooks:
    """Codebooks learned from all complete vectors.

    They start as the parts of the vectors with the smallest ids, fewer if
    there are fewer vectors; of an id on several rows the smallest vectors come
    first. Each round replaces every entry by the mean of the parts nearest to
    it, rounded down; an entry without parts stays. Only sums reach the driver.
    Without vectors the codebooks are empty.
    """
    vectors = complete_vectors(df, vector_column).select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector")
    )
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    part_width = -(-(longest or 0) // parts)
    first = [row.vector for row in vectors.orderBy("id", "vector").limit(entries).collect()]
    start = whole_parts(pa.array(first, pa.list_(pa.float64())), parts, part_width)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    if not books.size:
        return Codebooks(books)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(books)
        counts = np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            points = whole_parts(batch.column(0), parts, part_width)
            for part, book in enumerate(books):
                nearest, _ = nearest_entries(points[:, part], book)
                np.add.at(totals[part], nearest, points[:, part])
                counts[part] += np.bincount(nearest, minlength=len(book))
        places = np.indices(books.shape).reshape(3, -1)
        columns = [*places, totals.ravel(), np.repeat(counts.ravel(), part_width)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    names = ["part", "entry", "component", "total", "count"]
    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{name} long" for name in names))
        rows = found.groupBy(*names[:3]).agg(F.sum("total"), F.sum("count")).collect()
        books = books.copy()
        for part, entry, component, total, count in rows:
            if count:
                books[part, entry, component] = total // count
    return Codebooks(books)


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Per complete vector: its id, ``code`` (an index per part) and ``error``.

    ``error`` is the squared distance between the vector and what its code
    stands for, in whole numbers. Rows with an incomplete vector are left out,
    repeated rows stay. A vector longer than those learned from is an error.
    """
    books = codebooks.entries
    source = complete_vectors(df, vector_column).select(
        F.col(f"`{id_column}`").alias(id_column), F.col(f"`{vector_column}`").alias("vector")
    )
    fields = StructType([source.schema[0], *StructType.fromDDL("code array<int>, error long")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_parts(batch.column(1), books.shape[0], books.shape[2])
            found = [nearest_entries(points[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([nearest for nearest, _ in found], 1).astype(np.int32)
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1])
            columns = [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return source.mapInArrow(encode, fields)


def decode_vector(code: list[int], codebooks: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[index] for book, index in zip(codebooks.entries, code, strict=True)]) / SCALE
