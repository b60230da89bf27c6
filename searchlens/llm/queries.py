"""Ready-to-run queries over a folder of corpus tables, one per operator."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import chat_format
from searchlens.llm.embedding_dedup import near_duplicate_vectors
from searchlens.llm.exact_dedup import copy_groups
from searchlens.llm.language_id import identify_language, learn_profiles
from searchlens.llm.merkle import fold_proof, proof_siblings, prove_rows, record_digest
from searchlens.llm.mixing import mix_sources
from searchlens.llm.packing import pack_documents
from searchlens.llm.quality import learn_quality, score_quality
from searchlens.llm.sharding import shard_rows
from searchlens.llm.simhash_dedup import near_duplicates
from searchlens.llm.texts import id_fold, read_table
from searchlens.llm.token_counts import count_prefix_tokens, total_tokens
from searchlens.llm.toxicity import learn_toxicity, score_toxicity
from searchlens.llm.vector_codes import encode_vectors, learn_codebooks

#: Longest document, in tokens, that fits the context of the model trained on.
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from profiles of two thirds of those whose language is known.

    ``held_out`` marks the third that taught nothing.
    """
    documents = read_table(spark, folder, "documents")
    held_out = id_fold("doc_id", 3) == 1
    profiles = learn_profiles(documents.where(~held_out), "text", "lang")
    found = identify_language(documents, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays for its text and how many copies there are."""
    return copy_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from two thirds of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_fold("doc_id", 3) == 1
    model = learn_quality(documents, labels.where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_fold("doc_id", 5) == 0
    model = learn_toxicity(documents.where(~held_out), labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "term")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    documents = read_table(spark, folder, "documents").select(
        F.struct("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")).alias("row"),
        "text",
    )
    counts = count_prefix_tokens(documents, tokenizer_path("word_bpe_49k.json"), "row")
    return counts.select("row.*", total_tokens(F.col("prefix_tokens")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, how many near duplicates it has and which vector stands for its group."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and the document that stands for its near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences, with a checksum of its tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and describes each one by what can be read back from the result."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ends = np.cumsum(pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))[:-1]
            tokens = [np.split(c.flatten().to_numpy(zero_copy_only=False), ends) for c in batch.columns[2:]]
            for formatted, *spans in zip(batch.column(1).to_pylist(), *tokens, strict=False):
                turns = chat_format.read_turns(formatted)
                learned = chat_format.masked_text(formatted, *spans)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), digest(told), len(learned), digest(learned), len(formatted)))
            if rows:
                columns = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = chat_format.format_conversations(conversations, tokenizer_path("byte_bpe_50k.tiktoken"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss").mapInArrow(
        read_back,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document still belongs to the manifest after some of them were tampered with.

    The tampering adds 1 to the length that every seventh document, by the
    checksum of its id, says it has; its proof then leads to another root.
    """
    documents = read_table(spark, folder, "documents")

    def digest(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    original = digest(F.col("n_chars"))
    tampered = F.when(id_fold("doc_id", 7) == 0, digest(F.col("n_chars") + 1)).otherwise(original)
    leaves = documents.select("doc_id", "lang", original.alias("leaf"), tampered.alias("presented"))
    folded = fold_proof(F.col("row.presented"), F.col("proof"))
    proven = prove_rows(leaves, "leaf", group="lang", order="doc_id")
    return proven.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        F.sha2(proof_siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every complete vector, what it loses, and how much its label loses together."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.entries.ravel().tolist())).encode()).hexdigest()
    rows = vectors.select(F.struct("vec_id", "label").alias("row"), "embedding")
    coded = encode_vectors(rows, codebooks, "row")
    labels = coded.groupBy(F.col("row.label").alias("label")).agg(F.try_sum("error").alias("label_error"))
    hex_code = F.array_join(F.transform("code", lambda index: F.lpad(F.lower(F.hex(index)), 2, "0")), "")
    return coded.join(labels, F.col("row.label").eqNullSafe(F.col("label"))).select(
        "row.vec_id", hex_code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: equally many in each, with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("content"),
    )
    placed = shard_rows(documents, links=["content"])
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown
    )
