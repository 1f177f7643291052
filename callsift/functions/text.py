"""Cleaning, tokenising and comparing texts with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    coalesce,
    concat,
    decode,
    levenshtein,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
    unhex,
    when,
)

from callsift.functions.arrays import bind

# White space: Unicode's, plus the separators U+001C to U+001F. Java's own \s knows only ASCII.
WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
TOKEN = f"[^{WHITESPACE_CHARS}]+"
# Markup that cleaning removes, and the start of markup that must not survive it.
TAG = r"<[^>]+>"
TAG_START = r"<[a-zA-Z/]"
# What counts as a word for the classifiers, for the offline fallback and for word error rates.
MODEL_WORD = r"[\p{L}\p{N}_]{2,}"
FALLBACK_WORD = "[a-zà-ž']+"
SPOKEN_WORD = "[a-z0-9àáâäçèéêëìíîïñòóôöùúûü]+"

# Code points from here on include no surrogates, which leaves room for a million symbols.
_FIRST_SYMBOL = 0x10000


def clean_text(text: Column) -> Column:
    """Replace tags with a space, collapse white space and trim. Entities and case stay."""
    # Passing over the gaps that are a single plain space already halves the cost.
    untidy_gap = f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))"
    return trim(regexp_replace(regexp_replace(text, TAG, " "), untidy_gap, " "))


def strip_whitespace(text: Column) -> Column:
    """Remove white space of any kind from both ends."""
    return regexp_replace(
        text,
        rf"\A[{WHITESPACE_CHARS}]+|(?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]+\z",
        "",
    )


def token_count(text: Column) -> Column:
    """Count the runs between white space; blank text has none."""
    return regexp_count(text, lit(TOKEN))


def words(text: Column, pattern: str = MODEL_WORD) -> Column:
    """Return the lower-cased words of a text, in order. Null text has none."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def terms(text: Column, ngram_max: int = 2) -> Column:
    """Return a text's words and, for an ``ngram_max`` of 2, each two neighbouring words."""
    if ngram_max not in (1, 2):
        raise ValueError(f"ngram_max must be 1 or 2, not {ngram_max}")
    if ngram_max == 1:
        return words(text)

    def with_pairs(found: Column) -> Column:
        followers = F.slice(found, 2, size(found))
        pairs = transform(followers, lambda word, i: concat(found[i], lit(" "), word))
        return concat(found, pairs)

    return bind(words(text), with_pairs)


def word_edit_distance(said: Column, heard: Column) -> Column:
    """Return the edit distance between two arrays of words.

    Each array is spelled with one character per word, for the built-in ``levenshtein``. A word
    that the other side lacks can never match, so each side needs only one character for those.
    """

    def spell(side: Column, shared: Column, unmatched: Column) -> Column:
        places = transform(side, lambda word: array_position(shared, word))
        symbols = transform(
            places, lambda place: when(place > 0, place).otherwise(unmatched)
        )
        digits = transform(
            symbols, lambda symbol: lpad(F.hex(symbol + _FIRST_SYMBOL), 8, "0")
        )
        return decode(unhex(array_join(digits, "")), "UTF-32")

    distance = bind(
        array_intersect(said, heard),
        lambda shared: levenshtein(
            spell(said, shared, lit(0)), spell(heard, shared, size(shared) + 1)
        ),
    )
    return when(said == heard, 0).otherwise(distance)
