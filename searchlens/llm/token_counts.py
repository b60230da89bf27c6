"""Exact token counts of all prefixes of a text, one for every character.

The tokenizer never merges across white space, so the count of a prefix is that
of the words before plus that of the last word's part. Words are kept as steps:
by how much each of their letters changes the count. The steps of a text, summed
up, are its counts. How many tokens a prefix has, or how much of a text fits a
budget, is then a lookup without encoding again.

All prefixes of a short word are encoded. Those of a long one, such as a whole
sentence of a script without spaces, have the word's own tokens save for the
last few, which are found by encoding the letters just before the prefix ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sized
from functools import lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlens.llm.texts import map_texts

BLANK = " \t\n\v\f\r"
#: Letters that stay apart from each other when a tokenizer normalises them: Latin, Greek, Cyrillic,
#: kana, Chinese characters and Korean syllables.
LETTERS = (
    "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ"
    "ぁ-ゖァ-ヺ一-龥가-힣"
)
#: Words of such letters, digits and marks. The marks of contractions and special tokens are left out.
PLAIN = re.compile(rf"[{LETTERS}0-9!\"#$%&()*+,\-./:;=?@\[\\\]^_`{{}}~、。「」（）！？]+")
STRETCH = re.compile(rf"[{LETTERS}]+|[^ {LETTERS}]+")
#: Prefixes of longer words are not encoded from the beginning.
LONG_WORD = 32
_CACHED_LETTERS = 6_000_000
_AT_ONCE = 20_000


class WordSteps(dict):
    """The steps of the words met so far, as the bytes of 32-bit numbers."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.file, self.tokenizer, self.letters = tokenizer_file, None, 0

    def __reduce__(self):
        return WordSteps, (self.file,)

    def load(self) -> None:
        """Read the tokenizer from its file, once per task."""
        self.tokenizer = Tokenizer.from_file(self.file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.forms = self.tokenizer.model, {}
        # whether letters reach the model one by one, and apart from digits and marks
        self.apart = (
            self.tokenizer.normalizer is not None
            and self.tokenizer.pre_tokenizer is not None
            and self.pieces("Aéя京-b1Σ") == ["".join(map(self.form, part)) for part in ("Aéя京", "-", "b", "1", "Σ")]
            and all("<" in token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        )

    def pieces(self, text: str) -> list[str]:
        """What the model gets to encode for a text."""
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def form(self, letter: str) -> str:
        """What the model gets for a letter."""
        if letter not in self.forms:
            self.forms[letter] = "".join(self.pieces(letter))
        return self.forms[letter]

    def learn(self, words: set[str]) -> None:
        """Make sure that every word given is there."""
        if self.tokenizer is None:
            self.load()
        if self.letters > _CACHED_LETTERS:
            self.clear()
            self.letters = 0
        fresh = [word for word in words if word not in self]
        plain = [word for word in fresh if PLAIN.fullmatch(word)] if self.apart else []
        stretches = {part for part in STRETCH.findall(" ".join(plain)) if part not in self}
        letters = {part for part in stretches if part[0].isalpha()}
        # the model alone takes a third of the tokenizer's time
        self.add(letters, self.form, partial(map, self.model.tokenize), Tokenizer(self.model))
        others = (stretches - letters).union(set(fresh).difference(plain))
        self.add(others, str, partial(self.tokenizer.encode_batch_fast, add_special_tokens=False), self.tokenizer)
        for word in plain:
            if word not in self:
                self[word] = b"".join([self[part] for part in STRETCH.findall(word)])
        self.letters += sum(map(len, fresh))

    def add(
        self,
        words: set[str],
        form: Callable[[str], str],
        encode: Callable[[list[str]], Iterable[Sized]],
        tokenizer: Tokenizer,
    ) -> None:
        """Find the steps of words whose letters are encoded in the given form."""
        # neighbours in this order share most of their prefixes
        short = sorted(word for word in words if len(word) <= LONG_WORD)
        for k in range(0, len(short), _AT_ONCE):
            part = short[k : k + _AT_ONCE]
            prefixes = list(chain.from_iterable(accumulate(map(form, word)) for word in part))
            distinct = list(set(prefixes))
            tokens = dict(zip(distinct, map(len, encode(distinct)), strict=True))
            counts = np.fromiter(map(tokens.__getitem__, prefixes), np.int32, len(prefixes))
            ends = np.cumsum(list(map(len, part))).tolist()
            steps = np.diff(counts, prepend=np.int32(0))
            firsts = [end - len(word) for word, end in zip(part, ends, strict=True) if word]
            steps[firsts] = counts[firsts]
            stored = steps.tobytes()
            self.update((word, stored[4 * (end - len(word)) : 4 * end]) for word, end in zip(part, ends, strict=True))
        # the last letters of many long words are the same
        ids = lru_cache(1 << 16)(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)
        for word in words:
            if len(word) > LONG_WORD:
                counts = long_word_counts(list(map(form, word)), tokenizer, ids)
                self[word] = np.diff(counts, prepend=np.int32(0)).tobytes()


def long_word_counts(letters: list[str], tokenizer: Tokenizer, ids_of: Callable[[str], list[int]]) -> np.ndarray:
    """How many tokens each prefix of a long word has.

    Encoding starts a few tokens before the prefix ends. It is right if starting
    one token earlier gives that token and then the same ones; otherwise
    it starts further back, at the word's beginning in the end.
    """
    word, cuts = "".join(letters), np.cumsum(list(map(len, letters)))
    whole = tokenizer.encode(word, add_special_tokens=False)
    ids, spans = whole.ids, np.array(whole.offsets, dtype=np.int64).reshape(-1, 2)
    # tokens that share no letter with the one before, and where they start
    apart = np.flatnonzero(np.append(True, spans[1:, 0] == spans[:-1, 1]))
    starts = np.append(0, spans[apart[1:], 0])
    last = (np.searchsorted(starts, cuts) - 1).tolist()
    apart, starts = apart.tolist(), starts.tolist()
    counts = np.zeros(len(cuts), dtype=np.int32)
    for k, cut in enumerate(cuts.tolist()):
        back, right = 1, False
        while not right:
            first = max(last[k] - back, 0)
            before = max(first - 1, 0)
            found = ids_of(word[starts[first] : cut])
            right = ids_of(word[starts[before] : cut]) == ids[apart[before] : apart[first]] + found
            back *= 4
        counts[k] = apart[first] + len(found)
    return counts


def split_words(text: str) -> list[str]:
    """The words between single white space characters; some are empty."""
    for blank in BLANK[1:]:
        text = text.replace(blank, " ")
    return text.split(" ")


def count_prefix_tokens(
    df: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id, ``prefix_tokens`` and ``prefix_chars``.

    ``prefix_tokens`` says how many tokens each prefix of the text has, from
    that of one character to the whole text, and ``prefix_chars`` how many
    characters. Only for tokenizers that drop white space. A null or empty
    text has two empty arrays. Repeated rows are answered each.
    """
    known = WordSteps(tokenizer_file)

    def compute(texts: list[str]) -> list[pa.Array]:
        spaced = [split_words(text) for text in texts]
        known.learn(set(chain.from_iterable(spaced)))
        # white space is a step of zero
        steps = b"".join([bytes(4).join(map(known.__getitem__, words)) for words in spaced])
        counts = np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.append(0, np.cumsum(sizes))
        counts -= np.repeat(np.append(np.int32(0), counts)[ends[:-1]], sizes)
        return [pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(counts))]

    counted = map_texts(df, id_column, text_column, compute, "prefix_tokens array<int>")
    return counted.withColumn("prefix_chars", F.transform("prefix_tokens", lambda _, k: (k + 1).cast("long")))


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def chars_within(prefix_chars: Column, prefix_tokens: Column, budget: int) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens.

    Inside a word, a longer prefix can have fewer tokens than a shorter one.
    """
    fitting = F.zip_with(prefix_chars, prefix_tokens, lambda chars, n: F.when(n <= budget, chars))
    return F.coalesce(F.array_max(fitting), F.lit(0))
