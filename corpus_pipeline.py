"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns it was given; the last returns packed pieces. Stages are
written as Parquet in the cluster's shared folder and read again, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.exact_dedup import drop_copies
from searchlens.llm.mixing import mix_sources
from searchlens.llm.packing import pack_documents
from searchlens.llm.queries import tokenizer_path
from searchlens.llm.simhash_dedup import near_duplicates
from searchlens.llm.texts import read_table
from searchlens.llm.toxicity import learn_toxicity, score_toxicity
from searchlens.runtime import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the folder's ``labels`` does not call toxic."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    scored = score_toxicity(docs.select(row.alias("row"), "text"), model, "row")
    return scored.where("predicted = 0").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text, white space aside."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with close fingerprints: the one with the smallest id.

    A document is known by its id and its text, so different texts that share
    an id are judged apart. A missing id counts as the smallest.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    keyed = docs.select(row.alias("row"), key.alias("key"), "text")
    found = near_duplicates(keyed, id_column="key")
    dropped = found.where("key != component_id").select("key").distinct()
    return keyed.join(dropped, "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a mix by source weights; one that the mix repeats is there as often."""
    taken = mix_sources(docs).where("mix_copies > 0")
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_copies")))
    return taken.withColumn("mix_copies", each).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources to weights", mix_to_weights),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's ``documents`` table on."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        written = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
