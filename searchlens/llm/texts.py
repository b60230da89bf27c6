"""Helpers shared by operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_fold(id_column: str, folds: int) -> Column:
    """A stable fold number of a row, from its id alone."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


#: Bytes of text that a task turns into Python objects at once, save for a single longer text.
TEXT_BYTES = 8 << 20


def bounded(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size; ``text`` is the position of the text column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    id_column: str,
    text_column: str,
    compute: Callable[[list[str]], list[pa.Array]],
    schema: str,
) -> DataFrame:
    """Rows of (id, columns of ``schema``), computed from whole texts.

    ``compute`` gets the texts of a batch of rows and returns one array per
    column of ``schema``. A null text reaches it as an empty one. Only the id
    and the text travel to Python, so other columns can have any name.
    """
    source = df.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    fields = StructType([StructField(id_column, source.schema["id"].dataType), *StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            columns = compute(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=fields.names)

    return source.mapInArrow(run, fields)
