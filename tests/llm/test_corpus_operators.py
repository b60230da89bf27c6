"""The corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests. Every table holds nulls, empty texts and
repeated rows, and a column whose name an operator might use itself.
"""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm import chat_format, embedding_dedup, mixing, packing, quality, token_counts, toxicity
from searchlens.llm.components import connected_components
from searchlens.llm.embedding_dedup import near_duplicate_vectors
from searchlens.llm.exact_dedup import copy_groups, drop_copies
from searchlens.llm.language_id import gram_counts, identify_language, learn_profiles
from searchlens.llm.quality import learn_quality, score_quality
from searchlens.llm.simhash_dedup import close_pairs, fingerprint, near_duplicates
from searchlens.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def docs(spark, texts, **columns):
    lang, source = columns.get("lang", {}), columns.get("source", {})
    return spark.createDataFrame(
        [(i, t, lang.get(i), source.get(i), "clash") for i, t in enumerate(texts)], SCHEMA
    )


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def words(seed, n, syllables):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices(syllables, k=choose.randint(1, 3))) for _ in range(n))


LATIN, NORDIC = ["ta", "ri", "mo", "que", "sal"], ["kj", "øy", "and", "ste", "ald"]


def brute_profile(texts):
    """The n-grams of some texts as strings, most frequent first, with their counts."""
    found = Counter()
    for text in texts:
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            padded = f" {word} "
            found.update(padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
                         if padded[i : i + n].strip())
    return found


def test_ngrams_are_counted_apart():
    text = "Ação 東京都に東京 x1y, ДОМ-дома " + words(3, 500, NORDIC)
    grams, counts = gram_counts(text)
    expected = brute_profile([text])
    assert sorted(counts.tolist()) == sorted(expected.values()) and len(grams) == len(expected)


def test_languages_without_shared_letters_and_odd_tables(spark):
    known = docs(spark, ["東京都に住む", "서울에 살다", "東に", None], lang={0: "ja", 1: "ko", 2: "ja", 3: "ko"})
    profiles = learn_profiles(known, "text", "lang")
    rows = identify_language(docs(spark, ["東 東京 " * 100_000, "에"]), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["ja", "ko"]
    assert learn_profiles(known.limit(0), "text", "lang") == {}
    assert identify_language(known.limit(0), profiles).count() == 0


def test_wide_letters_have_places_of_their_own():
    letters = [chr(c) for c in [*range(97, 123), *range(1900, 2100), *range(0x4E00, 0x5200), *range(0xAC00, 0xAE00)]]
    whole = [toxicity.word_grams([letter])[0].tolist() for letter in letters]
    assert len({tuple(grams) for grams in whole}) == len(letters)
    grams, word = toxicity.word_grams(["東京", "ab", "é"])
    assert np.bincount(word).tolist() == [5, 3, 2]


def test_language_on_held_out_texts(spark):
    known = docs(spark, [words(i, 60, LATIN if i % 2 else NORDIC) for i in range(20)],
                 lang={i: "la" if i % 2 else "no" for i in range(20)})
    profiles = learn_profiles(known, "text", "lang")
    fresh = [words(100, 40, LATIN), words(101, 40, NORDIC), None, "", "12 + 3", words(100, 40, LATIN)]
    rows = identify_language(docs(spark, fresh), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["la", "no", "und", "und", "und", "la"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert identify_language(docs(spark, ["abc"]), {}).first().lang_pred == "und"


ODD = ["a b", "ab", "a  b ", None, "", " \n", "x" * 50_000, "ab", "b a", " ab"]


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text)])
def test_copies_against_brute_force_also_when_hashes_collide(spark, content_hash):
    groups = {}
    for i, text in enumerate(ODD):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    rows = {r.doc_id: r for r in copy_groups(docs(spark, ODD), content_hash=content_hash).collect()}
    assert len(rows) == len(ODD)
    for bare, members in groups.items():
        for _, i in members:
            assert (rows[i].keep_id, rows[i].group_size) == (min(members)[1], len(members))
            assert rows[i].kept == (i == min(members)[1])
            assert rows[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
    table = docs(spark, ODD)
    kept = drop_copies(table.union(table), content_hash=content_hash)  # every id twice
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(m)[1] for m in groups.values())
    assert drop_copies(table.limit(0)).count() == 0 == copy_groups(table.limit(0)).count()


def test_common_words_have_vectors_of_their_own(spark, monkeypatch):
    texts = [" ".join(f"w{i}" for i in range(5000)), "w1 w2 w3 東京 !? " * 200_000, None, ""]
    table = docs(spark, texts)
    monkeypatch.setattr(quality, "RAREST_WORD", 1_010_000)  # every word is common enough
    ids = quality.WordIds(quality.common_words(table))
    assert sorted(ids[w] for w in {*texts[0].split(), "東京", "!?"}) == list(range(5002))
    monkeypatch.setattr(quality, "RAREST_WORD", 10)
    keys = quality.common_words(table)
    ids = quality.WordIds(keys)
    assert {ids[w] for w in ("w1", "w2", "w3", "東京", "!?")} == set(range(5)) and ids["w4"] == ids["new"] == 5
    assert quality.learn_word_vectors(table, keys).shape == (6, quality.DIMENSIONS)
    assert not len(quality.common_words(table.limit(0)))


def test_quality_on_held_out_texts(spark):
    good = [words(i, 40, LATIN) + "." for i in range(150)]
    bad = [" | ".join(words(i, 30, LATIN).split()) + " ***" for i in range(150)]
    table = docs(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, quality int")
    rows = score_quality(table, learn_quality(table, labels)).collect()
    held = [r for r in rows if r.doc_id < 300 and r.doc_id % 3 == 0]
    assert sum(r.predicted == (r.doc_id < 150) for r in held) >= 0.95 * len(held)
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(table, learn_quality(table, labels.limit(0))).first().score == 0.5


def test_toxicity_on_held_out_texts(spark):
    texts = [words(i, 60, LATIN) for i in range(300)]
    texts[::5] = [f"{t} grumbeast{t[:2]} {words(k, 40, LATIN)}" for k, t in enumerate(texts[::5])]  # an invented insult
    table = docs(spark, [*texts, None, "", "123"])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300) if i % 4], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(table, learn_toxicity(table, labels)).collect()}
    assert all(rows[i].predicted == (i % 5 == 0) for i in range(0, 300, 4))
    assert [rows[i].predicted for i in (300, 301, 302)] == [0, 0, 0]
    unlearned = score_toxicity(table, learn_toxicity(table, labels.limit(0)))
    assert unlearned.select("score").distinct().count() == 1


def test_many_slightly_telling_words_make_a_text_toxic(spark):
    choose = random.Random(8)

    def text(i, insults):  # an invented insult with many endings, which ordinary texts hold once in a while
        found = [f"grumbe{''.join(choose.choices(LATIN, k=2))}" for _ in range(insults)]
        mixed = [*words(i, 200, LATIN).split(), *found]
        choose.shuffle(mixed)
        return " ".join(mixed)

    table = docs(spark, [text(i, 8 if i % 5 == 0 else int(i % 4 == 1)) for i in range(1000)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000) if i % 3], "doc_id long, toxic int")
    rows = score_toxicity(table, learn_toxicity(table, labels)).where("doc_id % 3 = 0").collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in rows) >= 0.97 * len(rows)


def brute_evidence(counted):
    """Tells a text's evidence by Kneser-Ney models in plain dictionaries; ``counted`` has (text, toxic) rows."""

    def grams(word):
        padded = "^" * (toxicity.ORDER - 1) + word + "$"
        return [padded[k : k + toxicity.ORDER] for k in range(len(word) + 1)]

    levels = [({}, {})]
    for text, toxic in counted:
        for gram in itertools.chain.from_iterable(map(grams, text.split())):
            levels[0][1 - toxic][gram] = levels[0][1 - toxic].get(gram, 0) + 1
    for _ in range(toxicity.ORDER - 1):
        levels.append(tuple(dict(Counter(gram[1:] for gram in found)) for found in levels[-1]))
    contexts = [tuple({} for _ in found) for found in levels]
    for level, of_level in zip(levels, contexts, strict=True):
        for found, into in zip(level, of_level, strict=True):
            for gram, n in found.items():
                into.setdefault(gram[:-1], []).append(n)
    letters = Counter(levels[-1][0]) + Counter(levels[-1][1])
    whole = sum(letters.values()) + 0.5 * len(letters) + 1

    def chance(gram, side, depth=0):
        if len(gram) == 1:
            return (letters[gram] + 0.5) / whole
        shorter, seen = chance(gram[1:], side, depth + 1), contexts[depth][side].get(gram[:-1])
        if not seen:
            return shorter
        share = max(levels[depth][side].get(gram, 0) - toxicity.DISCOUNT, 0)
        return (share + toxicity.DISCOUNT * len(seen) * shorter) / sum(seen)

    def evidence(text):
        found, words = 0, set(text.split())
        for word in words:
            per_letter = sum(math.log(chance(gram, 0) / chance(gram, 1)) for gram in grams(word)) / (len(word) + 1)
            ratio = math.exp(per_letter * min(len(word) + 1, toxicity.WORD_LETTERS))
            found += math.log(1 - toxicity.TOXIC_SHARE + toxicity.TOXIC_SHARE * ratio)
        return found / (len(words) + toxicity.WORDS_PRIOR)

    return evidence


def test_long_clean_texts_are_not_toxic_and_one_long_word_does_not_decide(spark):
    texts = [f"{words(i, 60, LATIN)} {'grumbeast vilewort' if i % 5 == 0 else ''}" for i in range(300)]  # invented insults
    odd = [words(7, 30_000, LATIN), words(8, 1, LATIN) * 100_000, "\n" * 200_000]
    table = docs(spark, [*texts, *odd])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = learn_toxicity(table, labels)
    rows = {r.doc_id: r.predicted for r in score_toxicity(table, model).collect()}
    assert [rows[i] for i in (0, 1, 300, 301, 302)] == [1, 0, 0, 0, 0]
    assert score_toxicity(table.limit(0), model).count() == 0
    one_class = score_toxicity(table, learn_toxicity(table, labels.where("toxic = 0")))
    assert one_class.select("score", "predicted").distinct().collect() == [(one_class.first().score, 0)]


def test_best_cut_against_trying_every_cut(spark):
    choose = random.Random(6)
    for n in (2, 40, 300):
        rows = [(int(choose.random() < 0.3) if i > 1 else i, round(choose.gauss(0, 1), 1)) for i in range(n)]
        rows = [(toxic, evidence + toxic) for toxic, evidence in rows]
        values = sorted({e for _, e in rows})
        wrong = {(a, b): sum(t != (e > a) for t, e in rows) for a, b in itertools.pairwise(values)}
        a, b = min(wrong, key=lambda cut: (wrong[cut], cut[0] - cut[1], cut[0]))
        found = toxicity.best_cut(spark.createDataFrame(rows, "toxic int, evidence double"))
        assert found == (pytest.approx((a + b) / 2) if wrong[a, b] < sum(t for t, _ in rows) else None)
    assert toxicity.best_cut(spark.createDataFrame([(1, 0.5), (1, 0.7)], "toxic int, evidence double")) is None


@pytest.mark.parametrize("common", [1 << 20, 9000])
def test_every_counted_letter_sequence_is_evidence(spark, monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON_GRAMS", common, raising=False)
    choose = random.Random(4)
    texts = [" ".join("".join(choose.choices("abcdefghijklmnopqrst", k=6)) for _ in range(30)) for _ in range(200)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(table, labels)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(toxicity.CALIBRATION_FOLDS))
    counted = [(r.text, r.doc_id % 2) for r in table.where(fold != 0).collect()]
    seen = sorted({word for text in texts for word in text.split()})
    asked = [*seen[:300], *seen[:9], "", "123", "".join(seen[:5]), *(" ".join(seen[k : k + 7] * 2) for k in range(0, 700, 7))]
    rows = toxicity.text_evidence(docs(spark, asked), model, "doc_id", "text").collect()
    assert len(rows) == len(asked)
    expected = brute_evidence(counted)
    for r in rows:
        assert r.evidence == pytest.approx(expected(asked[r.doc_id].replace("123", "")), abs=1e-9)


@pytest.mark.parametrize("seed", range(5))
def test_budget_is_filled_until_no_document_fits(seed):
    choose = random.Random(seed)
    sizes, counts = np.array(choose.sample(range(3, 40), 5)), np.array([choose.randint(1, 3) for _ in range(5)])
    budget = choose.randint(0, int((sizes * counts).sum()) + 5)
    taken = mixing.fit_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    left, rest = budget - int((sizes * taken).sum()), counts - taken
    assert left >= 0 and all(size > left for size in sizes[rest > 0])
    # brute force: no choice among the documents left beyond the shares comes closer
    shares = np.minimum(counts, mixing.even_share(sizes, counts, budget)) if budget < int((sizes * counts).sum()) else counts
    choices = itertools.product(*(range(a, b + 1) for a, b in zip(shares, counts, strict=True)))
    assert left == min(budget - sum(sizes * c) for c in choices if sum(sizes * c) <= budget)


def test_rare_lengths_are_taken_alike():
    sizes = np.arange(100, 2100)
    taken = mixing.fit_budget(sizes, np.ones(2000, dtype=np.int64), int(sizes.sum()) // 2)
    assert int((sizes * taken).sum()) == int(sizes.sum()) // 2
    assert all(90 <= part.sum() <= 110 for part in np.split(taken, 10))


def test_mix_keeps_columns_of_any_name(spark):
    table = docs(spark, [words(i, 1 + i % 9, LATIN) for i in range(50)] + [" " * 70_000 + "x " * 70_000])
    names = ["target", "quota", "mix_bin", "mix_order", "repeats", "source_size", "n", "mix_source", "taken", "a.b"]
    wide = table.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names))
    rows = mixing.mix_sources(wide).collect()
    assert rows[0].__fields__[: len(wide.columns)] == wide.columns and len(rows) == 51
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)
    assert {r.mix_size for r in rows if r.doc_id == 50} == {70_000}


def test_mix_meets_targets_and_reruns_agree(spark):
    texts = [words(i, 1 + i % 37, LATIN) for i in range(600)] + [None, "", " "]
    table = docs(spark, texts, source={i: None if i % 7 == 0 else f"s{i % 7 % 4}" for i in range(603)})
    rows = mixing.mix_sources(table).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert r.mix_size == len((texts[r.doc_id] or "").split()) and 0 <= r.mix_copies <= 3
    assert sum(group[0].mix_target for group in by_source.values()) == pytest.approx(sum(r.mix_size for r in rows))
    for group in by_source.values():
        assert abs(sum(r.mix_size * r.mix_copies for r in group) - group[0].mix_target) <= 2
    again = mixing.mix_sources(table.repartition(5)).collect()
    assert {(r.doc_id, r.mix_copies) for r in rows} == {(r.doc_id, r.mix_copies) for r in again}
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_long_white_space_is_encoded_as_the_library_does(monkeypatch):
    marker = "<|turn|>"
    encoder = packing.TextEncoder(tokenizer("byte_bpe_50k.tiktoken"), (marker,))
    for run in (" " * 5_000_000, "\n" * 5_000_000, "a" * 5_000_000, "\u3000\t" * 50_000):
        for text in (run, f"x{run}y", f"x{run}{marker}y{run}"):
            assert encoder.encoding.decode(encoder.encode(text)) == text
    # with a lower limit, runs that the library can take get its ids
    monkeypatch.setattr(packing, "LONG_BLANK", re.compile(packing.LONG_BLANK.pattern.replace("10000", "3")))
    choose = random.Random(12)
    for _ in range(2000):
        text = "".join(choose.choices([" ", "  ", "    ", "\n", "\t", "\x1c", "\xa0", "a", "é1", ".", "'s", marker], k=12))
        assert encoder.encode(text).tolist() == encoder.encoding.encode(text, allowed_special="all")


def test_prefix_counts_equal_encoding_each_prefix(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["It's 1999,\n\tisn't IT?  Né́e <|endoftext|>x", None, "", "  ", " a b c"]
    counted = token_counts.count_prefix_tokens(docs(spark, texts), path)
    within = token_counts.chars_within(F.col("prefix_chars"), F.col("prefix_tokens"), 4)
    for row in counted.withColumn("within", within).collect():
        text = texts[row.doc_id] or ""
        assert row.prefix_chars == list(range(1, len(text) + 1))
        for chars, tokens in zip(row.prefix_chars, row.prefix_tokens, strict=True):
            assert len(library.encode(text[:chars], add_special_tokens=False)) == tokens
        assert row.within == max([c for c, t in zip(row.prefix_chars, row.prefix_tokens, strict=True) if t <= 4], default=0)


def test_counts_inside_long_words_equal_encoding_each_prefix(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    choose = random.Random(3)
    parts = ["東京", "都", "。", "the", "ing", "a", "aaaa", "'", "'s", "!!", "1", "e\u0301", "\u0301", "İ", "ß", "😀", "한", "\u1112\u1161", "<|endoftext|>", "<|end", "\xa0"]
    texts = [" ".join("".join(choose.choices(parts, k=choose.randint(1, 60))) for _ in range(3)) for _ in range(300)]
    texts += ["".join(choose.choices("東京都中央区日本橋", k=3000)), "a" * 2000, "'" * 500 + "s" * 40, " " * 500 + "b" * 50]
    counted = token_counts.count_prefix_tokens(docs(spark, texts), path)
    within = token_counts.chars_within(F.col("prefix_chars"), F.col("prefix_tokens"), 30)
    for row in counted.withColumn("within", within).collect():
        text = texts[row.doc_id]
        assert row.prefix_chars == sorted(set(row.prefix_chars)) and row.prefix_chars[-1] == len(text)
        prefixes = library.encode_batch([text[:n] for n in row.prefix_chars], add_special_tokens=False)
        assert list(map(len, prefixes)) == row.prefix_tokens
        assert row.within == max([c for c, t in zip(row.prefix_chars, row.prefix_tokens, strict=True) if t <= 30], default=0)
        assert row.within > 0
    huge = token_counts.count_prefix_tokens(docs(spark, ["京" * 200_000, "\n" * 1_000_000]), path).collect()
    assert [len(r.prefix_chars) for r in huge] == [200_000, 1_000_000]
    counted = token_counts.count_prefix_tokens(docs(spark, ["a b " * 100_000]), path)
    assert counted.select(token_counts.chars_within(F.col("prefix_chars"), F.col("prefix_tokens"), 150_001)).first()[0] == 300_002
    assert token_counts.count_prefix_tokens(docs(spark, texts).limit(0), path).count() == 0


def test_every_prefix_of_mixed_scripts_is_counted(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    choose = random.Random(8)
    # made-up strings of letters that compose, grow or join a mark when normalised, and of special tokens
    parts = ["Straße", "İ", "Σας", "й", "и\u0306", "か\u3099", "가\u11a8", "東京。", "don't", "'re", "x-1.5", "½", "<|endoftext|>", "|>", " ", "\n"]
    texts = ["".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(300)]
    for row in token_counts.count_prefix_tokens(docs(spark, texts), path).collect():
        text = texts[row.doc_id]
        prefixes = library.encode_batch([text[: n + 1] for n in range(len(text))], add_special_tokens=False)
        assert list(map(len, prefixes)) == row.prefix_tokens


def brute_components(nodes, pairs):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 4), (129, 128)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == brute_components({n for pair in pairs for n in pair}, pairs)
    assert connected_components(edges.limit(0)).count() == 0


def test_vectors_against_brute_force(spark):
    random_numbers = np.random.default_rng(1)
    base = random_numbers.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + random_numbers.normal(scale=0.02, size=(30, 16)), base[:5]])
    rows = [(i, v.tolist(), i % 3 if i < 60 else (i - 60) % 3, "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    rows += [(200 + i, v, 0, "clash") for i, v in enumerate(odd)] + [(300, vectors[0].tolist(), None, "clash")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, bucket string")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:95]])
    close = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(95, dtype=bool)
    component = brute_components(range(95), list(zip(*np.nonzero(close), strict=True)))
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in range(95)) >= 0.9 * close.sum() > 0
    assert all(found[i].n_links <= close[i].sum() for i in range(95))
    assert np.mean([found[i].component_id == component[i] for i in range(95)]) >= 0.9
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 200)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_equal_vectors(spark):
    near, far = [1.0, 0.01, 0.0], [0.0, 0.0, 1.0]
    rows = [(i, [1.0, 0.0, 0.0], 1) for i in range(10, 3010)] + [(5, near, 1), (4, far, 1), (3, [1.0, 0.0, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (3000, 5) for i in range(5, 3010) if i == 5 or i >= 10} | {4: (0, 4), 3: (0, 3)}


def test_links_are_found_over_many_buckets_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET", 8)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    random_numbers = np.random.default_rng(2)
    base = random_numbers.normal(size=(900, 24))
    crowd = base[0] + random_numbers.normal(scale=0.05, size=(60, 24))
    vectors = np.concatenate([base, base[:300] + random_numbers.normal(scale=0.12, size=(300, 24)), crowd])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (units @ units.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert all(found[i] <= close[i].sum() for i in found)
    assert sum(found.values()) >= 0.95 * close.sum() > 3000


def test_vectors_compared_stay_few_as_the_table_grows():
    random_numbers = np.random.default_rng(3)
    units = random_numbers.normal(size=(4000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)

    def compared(vectors):
        index = embedding_dedup.learn_index(units, vectors, 0.98)
        codes = embedding_dedup.to_codes(units, index.centre, index.axes)
        apart = codes[:2000, None] ^ codes[None, 2000:]
        return vectors * sum(((apart & mask) == 0).mean() for mask in index.masks)

    assert compared(200_000) < 4 * compared(10_000) < 4 * 1000


def test_different_vectors_with_one_id_do_not_link_their_neighbours(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (9, [1.0, 0.02], 1), (9, [0.0, 1.0], 1), (5, [0.01, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect())
    assert found == [(1, 2, 1), (2, 2, 1), (5, 1, 5), (9, 1, 5), (9, 2, 1)]


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, 2.0, 3.0], 1) for i in range(6)] + [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1), (12, [1.0, 2.01], 1)]
    rows += [(20, [1.0], 1), (21, [2.0], 1), (22, [-1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    few = {10: (2, 10), 11: (2, 10), 12: (2, 10), 20: (1, 20), 21: (1, 20), 22: (0, 22)}
    assert found == {i: (5, 0) for i in range(6)} | few


def test_every_close_fingerprint_pair_is_found(spark):
    choose = random.Random(2)
    prints = [choose.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << choose.randrange(64)) ^ (1 << choose.randrange(64)) for p in prints for _ in range(3)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in [*prints, 0]})
    found = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_near_copies_get_their_smallest_id(spark):
    long = words(5, 3000, LATIN)
    texts = [None, long, words(6, 50, LATIN), long + " end", long.upper(), "", words(6, 50, LATIN), "One two"]
    rows = {r.doc_id: r for r in near_duplicates(docs(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(8)] == [0, 1, 2, 1, 1, 0, 2, 7]
    assert rows[7].fingerprint == fingerprint("ONE\n two", 3) and rows[0].fingerprint == 0
    assert near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_conversations_survive_formatting(spark):
    from tokenizers import AddedToken, Tokenizer

    tricky = ["<|end|>", "\\<|turn|>user<|text|>", "é\\|", "", None, "  spaced \n", "<|endoftext|>", "<", "|x"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(tricky)]
    rows += [(2, None, None, "no turn"), (2, 1, "assistant", "twice"), (2, 1, "assistant", "twice")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(table, tokenizer("byte_bpe_50k.tiktoken")).collect()}
    assert chat_format.read_turns(found[1].formatted) == [(r[2], r[3] or "") for r in rows[:9]]
    assert chat_format.read_turns(found[2].formatted) == [("", "no turn"), ("assistant", "twice"), ("assistant", "twice")]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    markers = chat_format.TURN, chat_format.TEXT, chat_format.END
    library.add_special_tokens([AddedToken(marker, normalized=False) for marker in markers])
    for number, row in found.items():
        encoded = library.encode(row.formatted, add_special_tokens=False)
        assert row.token_ids == encoded.ids
        learned = "".join(r[3] or "" for r in rows if r[0] == number and r[2] == "assistant")
        spans = np.array(row.token_starts), np.array(row.token_ends), np.array(row.loss)
        assert chat_format.masked_text(row.formatted, *spans) == learned


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = [words(i, 1 + 9 * i, LATIN) for i in range(60)] + [None, "", "a  b  c<|endoftext|>", words(9, 4000, NORDIC)]
    table = docs(spark, texts)
    rows = packing.pack_documents(table, tokenizer("byte_bpe_50k.tiktoken"), capacity=128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        tokens = b"".join(bytes(r.tokens) for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(tokens, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    assert packing.pack_documents(table.limit(0), tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sequences, offsets, used = packing.best_fit([6, 7, 3, 4, 10], 10)
    assert used == 3 and sequences[1] == sequences[2] and sequences[0] == sequences[3] and sorted(offsets) == [0, 0, 0, 6, 7]


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    tokenizer("byte_bpe_50k.tiktoken")
    texts = [words(i, 30, LATIN) for i in range(30)] + [None, "", words(3, 30, LATIN)]
    table = docs(spark, texts, source={i: f"s{i % 3}" for i in range(20)})
    table.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 0) for i in range(10)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == table.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len({r.doc_id for r in packed}) <= 31
    assert zlib.crc32(packed[0].tokens) >= 0


def test_near_copies_with_a_repeated_or_missing_id(spark):
    import corpus_pipeline

    text, other = "Ten words that two documents share but for their capitals", "a text of its own about boats and harbours"
    rows = [(1, text, "x"), (2, text.lower(), "x"), (2, other, "x"), (None, other.upper(), "x"), (4, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, text), (None, other.upper()), (4, None)}
