"""Text functions: accent folding, slugs, search-URL matching and SKUs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.arrays import let

# The accented lowercase letters the report folds (thirty in all), grouped by
# the plain letter each one becomes.  Uppercase and other accented letters
# stay as they are.
ACCENT_FOLDS = {
    "a": "àáâäåã",
    "e": "èéêëẽ",
    "i": "ìíîïĩ",
    "o": "òóôöøõ",
    "u": "ùúûüũ",
    "c": "ç",
    "y": "ÿ",
    "n": "ñ",
}

_ACCENTED = "".join(ACCENT_FOLDS.values())
_PLAIN = "".join(base * len(letters) for base, letters in ACCENT_FOLDS.items())

# White space that separates words of a slug: space, tab, newline, carriage
# return and form feed (not vertical tab, which Java's \s would include).
_WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"
# Characters a slug keeps: ASCII letters and digits, '_' and '-'.
_NOT_SLUG_CHAR_RUN = "[^0-9A-Za-z_-]+"
# A configurable SKU is what precedes the last '-' that is followed by an
# ASCII digit or uppercase letter.
_CONFIG_SKU = "(.*)-[0-9A-Z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_accents(phrase: Column | str) -> Column:
    """Fold the thirty accented lowercase letters to plain ones, one for one."""
    return F.translate(_col(phrase), _ACCENTED, _PLAIN)


def slugify(phrase: Column | str) -> Column:
    """The URL-safe slug that identifies a search term.

    In order: lowercase, fold accents, white-space runs to '-', '&' to '-e-',
    drop every character but ASCII letters, digits, '_' and '-', collapse runs
    of '-', and trim '-' at both ends.  The slug may be empty.
    """
    s = remove_accents(F.lower(_col(phrase)))
    s = F.regexp_replace(s, _WHITESPACE_RUN, "-")
    s = F.regexp_replace(s, "&", "-e-")
    s = F.regexp_replace(s, _NOT_SLUG_CHAR_RUN, "")
    s = F.regexp_replace(s, "--+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")


def search_tokens(phrase: Column | str) -> Column:
    """A phrase's space-separated tokens, each with its folded form.

    Returns ``array<struct<raw, folded>>``; empty tokens are kept.  Computing
    this once per search lets :func:`url_has_tokens` test many pages cheaply.
    """
    return F.transform(
        F.split(_col(phrase), " "),
        lambda t: F.struct(t.alias("raw"), remove_accents(F.lower(t)).alias("folded")),
    )


def url_has_tokens(tokens: Column, url: Column | str) -> Column:
    """True if every token is in the URL, verbatim or folded in the lowercased URL."""
    u = _col(url)
    return let(
        F.struct(u.alias("u"), F.lower(u).alias("lu")),
        lambda p: F.forall(
            tokens,
            lambda t: p["u"].contains(t["raw"]) | p["lu"].contains(t["folded"]),
        ),
    )


def is_search_url(phrase: Column | str, url: Column | str) -> Column:
    """Whether ``url`` is the results page of ``phrase``, token by token.

    Each token of the phrase (split at single spaces) must be a substring of
    the URL, or its lowercased, accent-folded form a substring of the
    lowercased URL.  The URL itself is never folded or percent-decoded.  An
    empty token always matches; a NULL phrase or URL gives NULL.
    """
    return url_has_tokens(search_tokens(phrase), url)


def config_sku(sku: Column | str) -> Column:
    """Strip a product variant suffix so purchased variants match clicked SKUs.

    A SKU with exactly one or three '-' becomes the text before the last '-'
    that is followed by an ASCII digit or uppercase letter (NULL if there is
    none); any other SKU is returned unchanged.
    """
    s = _col(sku)
    dashes = F.length(s) - F.length(F.translate(s, "-", ""))
    return F.when(
        dashes.isin(1, 3),
        F.when(s.rlike(_CONFIG_SKU), F.regexp_extract(s, _CONFIG_SKU, 1)),
    ).otherwise(s)
