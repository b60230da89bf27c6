"""Toxicity scoring with class-conditional Kneser-Ney letter models.

Two language models, one of toxic and one of ordinary documents, predict each
letter of a word from the four before it. They share the lowest level of
their backoff, so letters that neither class has seen in a context are
equally likely to both. Letters rather than words let the models recognise
forms they never saw.

A document's score compares its log-likelihoods as a toxic and as an ordinary
one, both normalised by its number of words. Toxic documents are mostly made of
ordinary words, so each of their words comes from the toxic model with a small
chance and from the ordinary model otherwise. A word that suits the toxic model
better then counts in full, while one that does not costs next to nothing: an
insult is not outweighed by the ordinary words around it.

The models hold every n-gram counted and stay in tables. Each distinct n-gram
of the texts is weighed once by joins; tasks then look up common n-grams in
memory, and the evidence of rare ones is joined to the words that hold them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.ordering import with_total_before
from searchlens.llm.texts import bounded, map_texts
from searchlens.runtime import fresh_dir, stored

WORD = re.compile(r"[^\W\d_]+")
#: Letters predicted from the ones before them: n-grams of this length.
ORDER = 5
#: Bits of one letter in a packed n-gram.
LETTER_BITS = 12
#: Letters from this code point on, such as those of Chinese and Korean, take two places of an n-gram.
FIRST_WIDE = 1984
DISCOUNT = 0.75
#: At most this many n-grams are looked up in memory; rarer ones are joined.
COMMON_GRAMS = 1 << 20
#: One labelled row in this many is left out of the counts for calibration.
CALIBRATION_FOLDS = 6
#: The share of a toxic document's words that the toxic model speaks for.
TOXIC_SHARE = 0.03
#: A longer word counts as one of this many letters that is as telling per letter.
WORD_LETTERS = 12
#: Added to a document's number of words, so that short texts need as much evidence.
WORDS_PRIOR = 200
#: How fast the score rises with the evidence.
STEEPNESS = 400.0
_CACHED_WORDS = 400_000
_WORDS_BETWEEN_EMITS = 500_000


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram ending at each letter and at each word's end, and the word it is in."""
    text = "\0".join(words) + "\0"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    wide = codes >= FIRST_WIDE
    if wide.any():
        # the upper part of the code point, then its last ten bits, in ranges that nothing else uses
        whole = np.repeat(codes, 1 + wide)
        second = np.concatenate([[False], np.diff(np.repeat(np.arange(len(codes)), 1 + wide)) == 0])
        upper = FIRST_WIDE + (whole >> 10)
        lower = FIRST_WIDE + (0x110000 >> 10) + (whole & 1023)
        codes = np.where(whole < FIRST_WIDE, whole, np.where(second, lower, upper))
    padded = np.concatenate([np.zeros(ORDER - 1, dtype=np.int64), codes])
    grams = codes.copy()
    inside = np.ones(len(codes), dtype=bool)
    for back in range(1, ORDER):
        before = np.where(inside, padded[ORDER - 1 - back : len(padded) - back], 0)
        inside = before > 0
        grams |= before << (LETTER_BITS * back)
    ends = codes == 0
    return grams, np.cumsum(ends) - ends


def _last(letters: int) -> Column:
    """The end of a packed n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << LETTER_BITS * letters) - 1))


def gram_evidence(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Log of how much likelier the last letter of each n-gram is in toxic text.

    Answers every n-gram of ``counts`` and of ``asked``. Those only asked for
    take part with a count of zero, which changes no other n-gram's answer.
    """
    classes = ("toxic", "ordinary")
    zero = F.lit(0).cast("long")
    level = counts.unionByName(asked.select("gram", *(zero.alias(c) for c in classes)))
    level = level.groupBy("gram").agg(*(F.sum(c).alias(c) for c in classes))
    levels = [level]
    for length in range(ORDER - 1, 0, -1):
        # a shorter n-gram counts once for each letter that it was seen after
        level = level.groupBy(_last(length).alias("gram")).agg(*(F.count_if(F.col(c) > 0).alias(c) for c in classes))
        levels.append(level)
    n = F.col("toxic") + F.col("ordinary")
    whole = level.agg((F.sum(n) + 0.5 * F.count_if(n > 0) + 1).alias("whole"))
    chance = level.crossJoin(F.broadcast(whole)).select(
        F.col("gram").alias("shorter"), *(((n + 0.5) / F.col("whole")).alias(f"{c}_chance") for c in classes)
    )
    context = Window.partitionBy(F.shiftright("gram", LETTER_BITS))
    for length, level in enumerate(reversed(levels[:-1]), start=2):
        seen = level.select(
            "*", _last(length - 1).alias("shorter"),
            *(F.sum(c).over(context).alias(f"{c}_total") for c in classes),
            *(F.count_if(F.col(c) > 0).over(context).alias(f"{c}_kinds") for c in classes),
        )
        chance = seen.join(chance, "shorter").select(
            F.col("gram").alias("shorter"),
            *(
                F.when(
                    F.col(f"{c}_total") > 0,
                    (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col(f"{c}_chance"))
                    / F.col(f"{c}_total"),
                ).otherwise(F.col(f"{c}_chance")).alias(f"{c}_chance")
                for c in classes
            ),
        )
    return chance.select(F.col("shorter").alias("gram"), F.log(F.col("toxic_chance") / F.col("ordinary_chance")).alias("evidence"))


@dataclass
class ToxicityModel:
    """The n-gram counts, and the evidence that makes a score of one half."""

    counts: DataFrame | None
    middle: float = 0.01


def count_grams(labelled: DataFrame) -> DataFrame:
    """Letter n-grams of (text, toxic) rows with their count in either class.

    Every row counts. Tasks add up what they meet before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: tuple[Counter, Counter] = (Counter(), Counter())

        def emit() -> Iterator[pa.RecordBatch]:
            for toxic, counter in enumerate(words):
                if counter:
                    grams, word = word_grams(list(counter))
                    distinct, where = np.unique(grams, return_inverse=True)
                    times = np.fromiter(counter.values(), float, len(counter))
                    n = np.bincount(where, times[word]).astype(np.int64)
                    both = [n, 0 * n] if toxic else [0 * n, n]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(distinct), *map(pa.array, both)], names=["gram", "toxic", "ordinary"]
                    )
                    counter.clear()

        for batch in bounded(batches, 0):
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words[toxic].update(WORD.findall(text.lower()))
            if sum(map(len, words)) > _WORDS_BETWEEN_EMITS:
                yield from emit()
        yield from emit()

    counted = labelled.mapInArrow(count, "gram long, toxic long, ordinary long")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def learn_toxicity(
    df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the rows of ``df`` that ``labels`` marks 1 (toxic) or 0.

    Every labelled row is used: one in ``CALIBRATION_FOLDS`` to set the middle
    of the score, all others for the letter counts. The middle needs rows that
    were not counted, since the model knows the words of those that were.
    Rows with a null id, text or label teach nothing. Without labelled rows of
    both classes there is nothing to compare, and every text scores alike.
    """
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    marks = labels.select(
        F.col(id_column).alias("id"), (F.col(label_column) > 0).cast("int").alias("toxic")
    ).dropna()
    fold = F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_FOLDS))

    def labelled(rows: Column) -> DataFrame:
        # labels grow with the texts, so they are never broadcast; hashing them spares sorting the texts
        return texts.where(rows).join(marks.where(rows).hint("shuffle_hash"), "id").select("toxic", "text")

    counts = stored(count_grams(labelled(fold != 0).select("text", "toxic")), "letter-counts")
    if not all(counts.agg(F.sum("toxic"), F.sum("ordinary")).first()):
        return ToxicityModel(None)
    model = ToxicityModel(counts)
    middle = best_cut(text_evidence(labelled(fold == 0), model, "toxic", "text").select("toxic", "evidence"))
    if middle and middle > 0:  # a text without a letter has no evidence and must stay below
        model.middle = middle
    return model


def best_cut(scored: DataFrame) -> float | None:
    """The cut of ``evidence`` with the fewest rows on its wrong side; None if a class is missing or no cut helps.

    Of equally good cuts, the one in the widest gap is taken.
    """
    values = scored.groupBy("evidence").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    values = stored(values.select("evidence", "toxic", (2 * F.col("toxic") - F.col("n")).alias("more")), "evidence")
    toxic, more = values.agg(F.sum("toxic"), F.sum("more")).first()
    if not toxic or toxic == more:
        return None
    placed = with_total_before(with_total_before(values, [], ["evidence"], "place"), [], ["evidence"], "before", "more")
    above = placed.select((F.col("place") - 1).alias("place"), F.col("evidence").alias("next"))
    # errors of a cut above each value: toxic rows up to it and ordinary rows beyond it
    wrong = F.col("before") + F.col("more") + F.lit(toxic - more)
    cuts = placed.join(above, "place").select("evidence", "next", wrong.alias("wrong"))
    best = cuts.orderBy("wrong", F.col("evidence") - F.col("next"), "evidence").first()
    return best.evidence + (best.next - best.evidence) / 2 if best and best.wrong < toxic else None


def weigh_grams(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct n-gram of the ``text`` column, how often it is there (``n``) and its ``evidence``."""
    spark = texts.sparkSession
    listed, weighed = fresh_dir(spark, "text-letters"), fresh_dir(spark, "letter-evidence")
    found = count_grams(texts.select("text", F.lit(0).alias("toxic")))
    found.select("gram", F.col("ordinary").alias("n")).write.parquet(listed)
    asked = spark.read.parquet(listed)
    asked.join(gram_evidence(counts, asked), "gram").write.parquet(weighed)
    return spark.read.parquet(weighed)


def _least_common(grams: DataFrame) -> int:
    """How often an n-gram must be there to count as common, so that at most ``COMMON_GRAMS`` do."""
    sizes = grams.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1))).orderBy(F.desc("power")).collect()
    common = 0
    for power, n in sizes:
        common += n
        if common > COMMON_GRAMS:
            return 2 ** (power + 1)
    return 0


@dataclass
class CommonGrams:
    """The evidence of common n-grams, sorted by n-gram."""

    grams: np.ndarray
    evidence: np.ndarray

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's evidence from common n-grams and its number of n-grams; each rare n-gram and the word it is in."""
        grams, word = word_grams(words)
        at = np.searchsorted(self.grams, grams)
        known = np.append(self.grams, -1)[at] == grams
        total = np.bincount(word, np.where(known, np.append(self.evidence, 0.0)[at], 0.0), len(words))
        return total, np.bincount(word, minlength=len(words)), grams[~known], word[~known]


def word_evidence(total: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log of how much likelier each word is in a toxic document.

    ``total`` is what its ``size`` n-grams add up to between the two models.
    """
    telling = total * np.minimum(1, WORD_LETTERS / size)
    return np.logaddexp(math.log(1 - TOXIC_SHARE), math.log(TOXIC_SHARE) + telling)


def _rare_evidence(keyed: DataFrame, common: CommonGrams, rare: DataFrame) -> DataFrame:
    """For each (digest, text) with words that hold rare n-grams: the most telling of these, and what they add."""

    def open_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            for k, text in enumerate(batch.column(1).to_pylist()):
                words = list(set(WORD.findall(text.lower())))
                total, size, grams, word = common.look_up(words)
                if len(grams):
                    columns = [batch.column(0).take(pa.array(np.full(len(grams), k))), pa.array(words, pa.string()).take(pa.array(word))]
                    numbers = map(pa.array, (total[word], size[word], grams, np.arange(len(grams)) - np.searchsorted(word, word)))
                    yield pa.RecordBatch.from_arrays([*columns, *numbers], names=["digest", "term", "known", "size", "gram", "place"])

    opened = keyed.mapInArrow(
        open_words, "digest binary, term string, known double, size long, gram long, place long"
    ).dropDuplicates(["digest", "term", "place"])
    total, size = F.first("known") + F.sum("evidence"), F.first("size")
    telling = total * F.least(F.lit(1.0), WORD_LETTERS / size)
    words = opened.join(rare.select("gram", "evidence"), "gram").groupBy("digest", "term").agg(
        F.log(1 - TOXIC_SHARE + TOXIC_SHARE * F.exp(telling)).alias("evidence")
    )
    return words.groupBy("digest").agg(
        F.max(F.struct("evidence", "term")).alias("rare_top"), F.sum("evidence").alias("rare_adds")
    )


def text_evidence(df: DataFrame, model: ToxicityModel, id_column: str, text_column: str) -> DataFrame:
    """Per row: its id, ``evidence`` and its most telling word (``term``).

    ``evidence`` is the difference of the text's two log-likelihoods over its
    distinct words, normalised by their number.
    """
    if model.counts is None:
        return df.select(id_column, F.lit(0.0).alias("evidence"), F.lit(None).cast("string").alias("term"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    weighed = weigh_grams(df.select(text.alias("text")), model.counts)
    least = _least_common(weighed)
    table = weighed.where(F.col("n") >= least).select("gram", "evidence").toArrow().sort_by("gram")
    common = CommonGrams(*(column.to_numpy() for column in table.columns))

    def make(cache: dict[str, float | None]):
        def learn(words: list[str]) -> None:
            total, size, _, rare = common.look_up(words)
            cache.update(zip(words, word_evidence(total, size).tolist(), strict=True))
            cache.update(dict.fromkeys(words[k] for k in np.unique(rare)))

        def compute(texts: list[str]) -> list[pa.Array]:
            most, terms, adds, sizes = [], [], [], []
            per_text = [set(WORD.findall(text.lower())) for text in texts]
            fresh = list(set().union(*per_text) - cache.keys())
            if len(cache) + len(fresh) > _CACHED_WORDS:
                cache.clear()
                fresh = list(set().union(*per_text))
            for k in range(0, len(fresh), 50_000):
                learn(fresh[k : k + 50_000])
            for words in per_text:
                whole = [word for word in words if cache[word] is not None] if least else words
                term = max(whole, key=lambda word: (cache[word], word), default=None)
                most.append(cache[term] if term else None)
                terms.append(term)
                adds.append(math.fsum(cache[word] for word in whole))
                sizes.append(len(words))
            return [pa.array(most, pa.float64()), pa.array(terms, pa.string()), pa.array(adds, pa.float64()), pa.array(sizes, pa.int64())]

        return compute

    schema = "most double, term string, adds double, words long"
    top, adds = F.when(F.col("term").isNotNull(), F.struct(F.col("most").alias("evidence"), "term")), F.col("adds")
    if least:
        # texts are told apart by a digest, since ids can be null or repeat
        digest = F.unhex(F.md5(text.cast("binary"))).alias("digest")
        written = fresh_dir(df.sparkSession, "rare-letters")
        rare = weighed.where(F.col("n") < least)
        _rare_evidence(df.select(digest, text.alias("text")), common, rare).write.parquet(written)
        keyed = df.select(F.struct(F.col(id_column).alias("id"), digest).alias("key"), text.alias("text"))
        found = map_texts(keyed, "key", "text", make({}), schema)
        found = found.join(df.sparkSession.read.parquet(written), F.col("key.digest") == F.col("digest"), "left")
        top, adds = F.greatest(top, "rare_top"), adds + F.coalesce("rare_adds", F.lit(0.0))
    else:
        keyed = df.select(F.struct(F.col(id_column).alias("id")).alias("key"), text.alias("text"))
        found = map_texts(keyed, "key", "text", make({}), schema)
    return found.select(
        F.col("key.id").alias(id_column),
        (adds / (F.col("words") + WORDS_PRIOR)).alias("evidence"),
        top["term"].alias("term"),
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and the telling ``term``.

    A text without a letter, empty or null, has no evidence either way and
    scores low. Repeated rows are answered each.
    """
    above = F.col("evidence") - F.lit(model.middle)
    scored = text_evidence(df, model, id_column, text_column).withColumn("score", 1 / (1 + F.exp(-STEEPNESS * above)))
    return scored.select(id_column, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "term")
