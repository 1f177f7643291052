"""Detect licence notices and SPDX tags, so that a corpus can be filtered by licence category."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from callsift.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    extract_leading_expression,
    terms_of,
)
from callsift.llm.texts import map_text

# Maps each licence notice phrase to its label.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license v2": "gpl-2",
    "gplv2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v3": "gpl-3",
    "gplv3": "gpl-3",
    "gnu general public license as published": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# Confidence that a document declares its licence, by match type.
CONFIDENCE = {"tag": 1.0, "notice": 0.8, "malformed tag": 0.4, "nothing": 0.0}

_FINDINGS_SCHEMA = """
    n_words bigint,
    notices array<struct<word: bigint, phrase: string, label: string>>,
    tags array<struct<word: bigint, expression: string, terms: string>>,
    labels array<string>,
    terms string,
    confidence double
"""
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Matches the rest of the line after a tag, up to the end of a comment or the next tag.
_TAG_VALUE = re.compile(
    rb"[ \t]*:?((?:(?!-->|spdx.license)[\w.,/:+() \t-])*)", re.IGNORECASE
)


def _pad_words(words: list[bytes]) -> str:
    """Surround every word with single spaces, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _Scanner:
    def __init__(self, notices: Mapping[str, str]):
        self._labels = notices
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            words = phrase.encode().translate(_NORMALIZE_TABLE).split()
            self._automaton.add_word(_pad_words(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        padded = _pad_words(words)
        prev_end = 0
        word_count = 0
        for end, (phrase, length) in self._automaton.iter(padded):
            word_count += padded.count(" ", prev_end, end)
            prev_end = end
            yield word_count - length, phrase

    def __call__(self, text: str) -> tuple:
        raw = text.encode()
        normalized = raw.translate(_NORMALIZE_TABLE)
        words = normalized.split()
        matches = list(self._matches(words))
        notices = [
            (pos, phrase, self._labels[phrase])
            for pos, phrase in matches
            if phrase != TAG
        ]
        tags, grants = [], []
        for pos, expression in _extract_tag_values(
            raw, normalized, [pos for pos, p in matches if p == TAG]
        ):
            try:
                grants.append(evaluate(expression))
                tags.append((pos, expression, grants[-1].terms.name.lower()))
            except ValueError:
                tags.append((pos, expression, None))

        tag_labels = set().union(*(grant.labels for grant in grants))
        notice_labels = {label for *_, label in notices} - tag_labels
        categories = {grant.terms for grant in grants} | set(
            map(terms_of, notice_labels)
        )
        if len(grants) < len(tags):
            categories.add(LicenseCategory.UNKNOWN)
        category = (
            max(categories - {LicenseCategory.RESERVED} or categories).name.lower()
            if categories
            else None
        )
        match_type = (
            "tag"
            if grants
            else "notice" if notices else "malformed tag" if tags else "nothing"
        )
        return (
            len(words),
            notices,
            tags,
            sorted(tag_labels | notice_labels),
            category,
            CONFIDENCE[match_type],
        )


def _extract_tag_values(
    raw: bytes, normalized: bytes, starts: list[int]
) -> Iterator[tuple[int, str]]:
    """Extract the expression after each tag from the raw text, which preserves punctuation."""
    if starts:
        in_word = np.frombuffer(normalized + b" ", np.uint8) != ord(" ")
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        for start in starts:
            value = _TAG_VALUE.match(raw, word_ends[start + TAG.count(" ")])[1]
            yield start, extract_leading_expression(value.decode())


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find every notice phrase and SPDX tag in one Aho-Corasick pass per text, with no shuffle.

    Words are runs of ASCII alphanumerics and non-ASCII characters, so matching ignores case,
    punctuation and line breaks. Each input row, even a duplicate or one with a null id, yields:

    - ``n_words``, and all ``notices`` and ``tags`` with their zero-based starting word offsets. A
      malformed tag has null terms.
    - ``labels``: the detected licences, deduplicated and sorted.
    - ``terms``: the most restrictive ``LicenseCategory`` found, or null. A tag overrides notices
      for the licences it names, since it specifies how they combine. "All rights reserved" counts
      only when nothing else is found, as many free licences begin with it.
    - ``confidence``: see ``CONFIDENCE``.

    A null or empty text has no words and no findings.
    """
    findings = map_text("text", lambda: _Scanner(notices), _FINDINGS_SCHEMA)
    return docs.select("doc_id", findings.alias("found")).select("doc_id", "found.*")
