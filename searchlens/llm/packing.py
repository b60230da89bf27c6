"""Packing tokenised documents into training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full sequences. What
remains of the documents, longest first, goes to the open sequence with the
least room that still holds it; a segment tree over remaining room finds it.
Every task packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.texts import bounded

#: How the vocabulary's tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, as the pattern understands it, in a run too long for it.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
END_OF_TEXT = "<|endoftext|>"
#: Ends every document.
SEPARATOR = 0
#: Remainders of so many documents are packed together, which bounds a task's memory.
PACKED_TOGETHER = 16_384


def load_encoding(ranks_file: str, markers: tuple[str, ...] = ()) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of merge ranks, with ``markers`` as tokens of their own."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {token: len(ranks) + k for k, token in enumerate((END_OF_TEXT, *markers))}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes whole texts of any length as :func:`load_encoding`'s tokenizer does.

    That tokenizer fails on very long runs of white space, since its pattern
    keeps a way back for each character. Such runs are found here and
    encoded as what the pattern makes of them: one piece, which leaves the last
    character to a word that follows.
    """

    def __init__(self, ranks_file: str, markers: tuple[str, ...] = ()) -> None:
        self.encoding = load_encoding(ranks_file, markers)
        self.piece = tiktoken.Encoding(
            "piece", pat_str="(?s:.+)", mergeable_ranks=self.encoding._mergeable_ranks, special_tokens={}
        )
        self.markers = tuple(self.encoding.special_tokens_set)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; markers in it are tokens of their own."""
        parts, done = [], 0
        for run in LONG_BLANK.finditer(text):
            start, end = run.span()
            end -= end < len(text) and not text.startswith(self.markers, end)
            parts += [self._encode(text[done:start]), self.piece.encode_to_numpy(text[start:end])]
            done = end
        return np.concatenate([*parts, self._encode(text[done:])]) if parts else self._encode(text)

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


class OpenSequences:
    """Open sequences by remaining room: a segment tree whose leaf r holds those with room r."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += change
            node //= 2

    def add(self, sequence: int, room: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the tightest sequence with room for ``length``, and its room."""
        node = length + self.width
        while not self.counts[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.width
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """For each length, its sequence and offset there; and the number of sequences."""
    sequences, offsets, used = [0] * len(lengths), [0] * len(lengths), 0
    tree = OpenSequences(capacity)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = tree.take(lengths[k])
        sequence, room = found or (used, capacity)
        used += found is None
        sequences[k], offsets[k] = sequence, capacity - room
        if room > lengths[k]:
            tree.add(sequence, room - lengths[k])
    return sequences, offsets, used


def pack_documents(
    df: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
) -> DataFrame:
    """Per piece of a document: its id, ``start`` and ``length`` in tokens, the ``tokens``
    (little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every document ends with ``SEPARATOR``, so a null or empty text is one
    piece of one token. Pieces fill a sequence from 0 without gaps. Repeated
    rows are packed each. ``sequence_id`` is unique over the whole result;
    it depends on how the input is split into partitions.
    """
    source = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    names = [id_column, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks_file)
        arrow_type, next_sequence = None, TaskContext.get().partitionId() << 32
        waiting: list[list] = []

        def rows(pieces: list[list]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            types = [arrow_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            sequences, offsets, used = best_fit([piece[2] for piece in waiting], capacity)
            for piece, sequence, offset in zip(waiting, sequences, offsets, strict=True):
                piece += [next_sequence + sequence, offset]
            next_sequence += used
            if waiting:
                yield rows(waiting)
                waiting.clear()

        for batch in bounded(batches, 1):
            arrow_type, full = batch.column(0).type, []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = np.append(encoder.encode(text), SEPARATOR).astype("<u4")
                whole = len(tokens) // capacity * capacity
                for start in range(0, whole, capacity):
                    piece = tokens[start : start + capacity].tobytes()
                    full.append([key, start, capacity, piece, len(tokens), next_sequence, 0])
                    next_sequence += 1
                if whole < len(tokens):
                    waiting.append([key, whole, len(tokens) - whole, tokens[whole:].tobytes(), len(tokens)])
            if full:
                yield rows(full)
            if len(waiting) >= PACKED_TOGETHER:
                yield from pack()
        yield from pack()

    return source.mapInArrow(
        run,
        f"`{id_column}` {id_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long",
    )
