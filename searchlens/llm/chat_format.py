"""Chat formatting with a loss mask aligned by character offsets.

A conversation is rendered as one text and encoded once. The sorted spans of
the turns to learn from are then matched with the sorted spans of the tokens
by binary search. Markers are tokens of their own, so no token reaches over
the edge of a turn's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.packing import TextEncoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """The text without anything that could be read as a marker."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\([\\|])", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where in it each turn's text begins and ends."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, _, text = part.removesuffix(END).partition(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The original text under the masked tokens; bytes of one character count it once."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    # tokens that touch or share a character are one stretch of text
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    first, last = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(starts) - 1]
    return unescape("".join(formatted[starts[a] : ends[b]] for a, b in zip(first, last, strict=True)))


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the sorted spans."""
    mask = np.zeros(len(starts), dtype=bool)
    for start, end in spans:
        mask[np.searchsorted(starts, start) : np.searchsorted(ends, end, side="right")] |= end > start
    return mask


def token_sizes(encoding: tiktoken.Encoding) -> np.ndarray:
    """How many bytes each token stands for."""
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def token_offsets(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``text`` each token begins and ends, in characters, from the tokens' sizes in bytes.

    Tokens that share the bytes of one character all cover that character.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    encoded = np.frombuffer(text.encode(), dtype=np.uint8)
    if len(encoded) > len(text):
        character = np.cumsum(encoded & 0xC0 != 0x80)
        starts, ends = character[starts] - 1, character[ends - 1]
    return starts.astype(np.int32), ends.astype(np.int32)


def format_conversations(df: DataFrame, ranks_file: str) -> DataFrame:
    """Per conversation of a (conv_id, turn, role, text) table: ``conv_id``, ``formatted``, and
    per token ``token_ids``, ``token_starts``, ``token_ends`` and ``loss``.

    Turns stand in order of ``turn``, null first; equal ones by role and
    text, so repeated rows stand next to each other. Null roles and texts
    count as empty. Texts keep every character: what looks like a marker is
    escaped, and :func:`read_turns` gives the turns back. Rows with a null
    ``conv_id`` are one conversation. A conversation is one row of the
    result, so it has to fit a task's memory.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    conversations = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    id_type = df.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss"]
    kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks_file, (TURN, TEXT, END))
        sizes = token_sizes(encoder.encoding)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = []
                for turns in part.column(1).to_pylist():
                    pairs = [(t["role"], t["text"]) for t in turns]
                    formatted, spans = render(pairs)
                    ids = encoder.encode(formatted).astype(np.int32)
                    starts, ends = token_offsets(formatted, sizes[ids])
                    learned = [s for s, (role, _) in zip(spans, pairs, strict=True) if role == LEARNED_ROLE]
                    rows.append((formatted, ids, starts, ends, loss_mask(starts, ends, learned)))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    return conversations.mapInArrow(
        run,
        f"conv_id {id_type}, formatted string, token_ids array<int>, token_starts array<int>, "
        "token_ends array<int>, loss array<boolean>",
    )
