"""Text quality from random-indexing word vectors and a small neural network.

Every word has a random index vector. A word's own vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike have
like vectors. Words are told apart down to one in ``RAREST_WORD`` of all
words; rarer ones have too few neighbours to learn from and count as
"a rare word", whose share of a text says something too. A document is the mean and the spread of its words'
vectors, which a two-layer network turns into the chance of good quality;
a temperature fitted on held-back rows calibrates that chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from searchlens.llm.texts import bounded, map_texts
from searchlens.runtime import stored

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: A word has a vector of its own if it makes up at least one in so many of the corpus; so there are at most so many.
RAREST_WORD = 400_000
DIMENSIONS = 32
#: Entries of +1 or -1 in an index vector; the others are 0.
INDEX_ENTRIES = 4
WINDOW = 2
#: At most this many labelled rows train the network.
TRAINING_ROWS = 20_000
HIDDEN = 32
_CACHED_WORDS = 400_000


def word_key(word: str) -> int:
    """A word's 64-bit key."""
    return xxh64_intdigest(word.encode("utf-8", "replace")) - (1 << 63)


class WordIds(dict):
    """The place of each word's key among ``keys``, remembered for the words met last.

    All other words share the place after the last key.
    """

    def __init__(self, keys: np.ndarray) -> None:
        super().__init__()
        self.keys = keys
        self.places = {key: place for place, key in enumerate(keys.tolist())}

    def __reduce__(self):
        return WordIds, (self.keys,)

    def __missing__(self, word: str) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        self[word] = found = self.places.get(word_key(word), len(self.keys))
        return found


def index_vectors(words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of each word's index vector, the same everywhere.

    The last one, with signs 0, stands for the gap between texts.
    """
    random = np.random.default_rng(20)
    positions = random.integers(0, DIMENSIONS, (words + 1, INDEX_ENTRIES))
    signs = random.choice([-1.0, 1.0], (words + 1, INDEX_ENTRIES))
    signs[words] = 0
    return positions, signs


def word_ids(text: str, ids: WordIds) -> np.ndarray:
    """The ids of a text's words and runs of punctuation, in order."""
    words = TOKEN.findall(text)
    return np.fromiter(map(ids.__getitem__, words), np.int64, len(words))


def common_words(df: DataFrame, text_column: str = "text") -> np.ndarray:
    """The keys, ascending, of all words that make up at least one in ``RAREST_WORD`` of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()

        def emit() -> pa.RecordBatch:
            keys = pa.array(map(word_key, words), pa.int64())
            return pa.RecordBatch.from_arrays([keys, pa.array(words.values(), pa.int64())], names=["word", "n"])

        for batch in bounded(batches, 0):
            for text in batch.column(0).to_pylist():
                words.update(TOKEN.findall(text))
            if len(words) > _CACHED_WORDS:
                yield emit()
                words.clear()
        yield emit()

    texts = df.select(F.col(text_column).alias("text")).dropna()
    counts = stored(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    whole = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * RAREST_WORD >= whole).select("word").toArrow()
    return np.sort(found["word"].to_numpy())


def learn_word_vectors(df: DataFrame, keys: np.ndarray, text_column: str = "text") -> np.ndarray:
    """A unit vector per word of ``keys`` and one for all others, from the neighbours of every word of every text.

    Tasks add up whole matrices and shuffle their rows once.
    """
    words_known = len(keys) + 1
    columns = [f"v{k}" for k in range(DIMENSIONS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, signs = index_vectors(words_known)
        ids = WordIds(keys)
        size = (words_known + 1) * DIMENSIONS
        total = np.zeros(size)
        gap = np.full(WINDOW, words_known)
        for batch in bounded(batches, 0):
            texts = [part for text in batch.column(0).to_pylist() for part in (word_ids(text, ids), gap)]
            words = np.concatenate(texts)
            for away in range(1, WINDOW + 1):
                for word, near in ((words[:-away], words[away:]), (words[away:], words[:-away])):
                    for k in range(INDEX_ENTRIES):
                        total += np.bincount(word * DIMENSIONS + positions[near, k], signs[near, k], size)
        sums = total.reshape(-1, DIMENSIONS)[:words_known].astype(np.int64)
        met = np.flatnonzero(np.abs(sums).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, sums[met].T)], names=["word", *columns])

    rows = df.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    parts = rows.mapInArrow(add_up, "word long, " + ", ".join(f"{c} long" for c in columns))
    table = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    vectors = np.zeros((words_known, DIMENSIONS))
    if table.num_rows:
        vectors[table["word"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(length, 1e-9)).astype(np.float32)


def pool(text: str, vectors: np.ndarray, ids: WordIds) -> np.ndarray:
    """What the network sees of a text: its words' mean vector, their spread, and two lengths."""
    words = word_ids(text, ids)
    if not len(words):
        return np.zeros(2 * DIMENSIONS + 2, dtype=np.float32)
    met, times = np.unique(words, return_counts=True)
    share = (times / len(words)).astype(np.float32)
    mean = share @ vectors[met]
    spread = np.sqrt(np.maximum(share @ vectors[met] ** 2 - mean**2, 0))
    return np.concatenate([mean, spread, [np.log1p(len(words)) / 5, np.log(len(met) / len(words))]])


@dataclass
class QualityModel:
    """The words known by their keys, their vectors, the network's weights, and its temperature."""

    keys: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray] | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    temperature: float = 1.0

    def chances(self, inputs: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(inputs), 0.5)
        logits = _forward((inputs - self.centre) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _forward(inputs: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    first, first_bias, second, second_bias = layers
    hidden = np.tanh(inputs @ first + first_bias)
    return hidden, hidden @ second + second_bias[0]


def fit_network(model: QualityModel, inputs: np.ndarray, good: np.ndarray, steps: int = 1500) -> None:
    """Train the network by Adam on five sixths of the rows, and its temperature on the rest.

    Without rows of both kinds the model keeps answering 0.5.
    """
    if not 0 < good.sum() < len(good):
        return
    random = np.random.default_rng(7)
    model.centre, model.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    scaled, held = (inputs - model.centre) / model.scale, random.random(len(good)) < 1 / 6
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(good), dtype=bool)
    width = scaled.shape[1]
    layers = [
        random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    rows = np.flatnonzero(~held)
    for step in range(1, steps + 1):
        some = random.choice(rows, min(len(rows), 512))
        x, y = scaled[some], good[some]
        hidden, logits = _forward(x, layers)
        wrong = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
        back = np.outer(wrong, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ wrong, np.array([wrong.sum()])]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * layers[k]
            mean, square = moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            unbiased = mean / (1 - 0.9**step), np.sqrt(square / (1 - 0.99**step))
            layers[k] = layers[k] - 0.01 * (1 - step / (steps + 1)) * unbiased[0] / (unbiased[1] + 1e-8)
    model.layers = layers
    if held.any():
        logits = _forward(scaled[held], layers)[1]
        sign = np.where(good[held] == 1, 1, -1)
        temperatures = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, -sign * logits / t).mean() for t in temperatures]
        model.temperature = float(temperatures[int(np.argmin(losses))])


def learn_quality(
    df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Word vectors from every text of ``df``; the network from rows that ``labels`` marks 1 or 0.

    At most ``TRAINING_ROWS`` labelled rows train it, chosen by a hash of the
    id. Rows with a null id or label teach the network nothing.
    """
    keys = common_words(df, text_column)
    model = QualityModel(keys, learn_word_vectors(df, keys, text_column))
    marks = labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).cast("int").alias("good"))
    chosen = marks.dropna().orderBy(F.xxhash64("id", F.lit(1)), "id").limit(TRAINING_ROWS)
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    vectors, ids = model.vectors, WordIds(keys)

    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array([pool(text, vectors, ids).tolist() for text in texts], pa.list_(pa.float32()))]

    pooled = map_texts(rows.select("good", "text"), "good", "text", compute, "inputs array<float>").toArrow()
    if pooled.num_rows:
        inputs = np.array(pooled["inputs"].to_pylist(), dtype=np.float64)
        order = np.lexsort(inputs.T)  # tasks end in any order
        fit_network(model, inputs[order], pooled["good"].to_numpy()[order])
    return model


def score_quality(
    df: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id, ``score`` (the chance of good quality) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without words. Repeated rows
    are answered each.
    """
    ids = WordIds(model.keys)

    def compute(texts: list[str]) -> list[pa.Array]:
        inputs = np.stack([pool(text, model.vectors, ids) for text in texts])
        return [pa.array(model.chances(inputs), pa.float64())]

    scored = map_texts(df, id_column, text_column, compute, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
