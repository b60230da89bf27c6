"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams in order of
frequency. A document gets the language whose order differs least from its
own: the sum, over the document's most frequent n-grams, of how far out of
place each one is in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.texts import bounded, map_texts

#: Length of a profile, and the distance of an n-gram that a profile lacks.
PROFILE_SIZE = 300
LONGEST_GRAM = 4
UNDETERMINED = "und"

#: An odd 64-bit number that tells n-grams apart; two of them share a key once in many billions.
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A task adds up its counts whenever it holds so many.
_COUNTS_HELD = 1 << 21
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter, built once per worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit keys of a text's n-grams, ascending, and how often each occurs.

    Letters are lower-cased; a word is padded with one blank on either side,
    and no n-gram spans two words.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _is_letter()[codes]
    codes = (codes * letters + 1).astype(np.uint64)
    # one letter; two characters with a letter; longer ones with letters inside
    valid = [letters, letters[:-1] | letters[1:], letters[1:-1]]
    grams, found = codes, [codes[letters]]
    for n in range(2, LONGEST_GRAM + 1):
        grams = grams[:-1] * _STEP + codes[n - 1 :]
        if n > len(valid):
            valid.append(valid[-1][:-1] & letters[n - 2 : -1])
        found.append(grams[valid[n - 1]])
    return np.unique(np.concatenate(found).view(np.int64), return_counts=True)


def top_grams(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent of ascending n-gram keys, most frequent first, ties by key."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several counts of n-grams as one."""
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def learn_profiles(df: DataFrame, text_column: str, lang_column: str) -> dict[str, list[int]]:
    """The profile of each language, counted over every row that names one.

    Counting is distributed: a task adds up the n-grams it meets before it
    sends them. The profiles returned hold at most ``PROFILE_SIZE`` keys each.
    Rows with a null text or language are skipped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list] = {}
        held = 0

        def emit() -> Iterator[pa.RecordBatch]:
            for lang, found in parts.items():
                grams, counts = _added_up(found)
                langs = pa.array([lang] * len(grams), pa.string())
                yield pa.RecordBatch.from_arrays([langs, pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])
            parts.clear()

        for batch in bounded(batches, 1):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.setdefault(lang, []).append(gram_counts(text))
                held += len(parts[lang][-1][0])
                if held > _COUNTS_HELD:
                    parts = {lang: [_added_up(found)] for lang, found in parts.items()}
                    held = sum(len(found[0][0]) for found in parts.values())
                    if held > _COUNTS_HELD // 2:
                        yield from emit()
                        held = 0
        yield from emit()

    source = df.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    counts = source.dropna().mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= PROFILE_SIZE)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_language(
    df: DataFrame, profiles: dict[str, list[int]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id, ``lang_pred`` and ``score`` (1: the profile's very order).

    A text without a letter, empty or null, is ``und`` with score 0, as is
    every text when no language was learned. Equal distances go to the
    language first in name order. Repeated rows are answered each.
    """
    langs = sorted(profiles)

    def compute(texts: list[str]) -> list[pa.Array]:
        known = np.unique(np.array([gram for lang in langs for gram in profiles[lang]], dtype=np.int64))
        places = np.full((len(langs), len(known)), -1, dtype=np.int64)
        for k, lang in enumerate(langs):
            places[k, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))
        found, scores = [], []
        for text in texts:
            grams = top_grams(*gram_counts(text))
            if not len(grams) or not langs:
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            there = np.where(known[at] == grams, places[:, at], -1)
            moved = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(grams))))
            distance = moved.sum(axis=1)
            best = int(distance.argmin())
            found.append(langs[best])
            scores.append(1.0 - float(distance[best]) / (PROFILE_SIZE * len(grams)))
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(df, id_column, text_column, compute, "lang_pred string, score double")
