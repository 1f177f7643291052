"""Compression-based language identification: pick the language that compresses a text best.

Each language has a raw-content zstandard dictionary of its most frequent words. A word list works
better than running text, where a quoted passage would bias all its copies towards one language.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from callsift.llm.texts import map_text
from callsift.runtime import (
    collect_bounded,
    materialize_lookup_table,
    materialize,
    scratch_scope,
)

UNDETERMINED = "und"
MIN_MARGIN = 0.01
SAMPLE_PER_LANGUAGE = 1_000
DICTIONARY_BYTES = 192 << 10
MAX_LANGUAGES = 500

# In a longer chunk, matches against the text's own earlier words would outweigh the dictionary.
_CHUNK_BYTES = 512
# Zstandard stores a chunk uncompressed if the gain is small, which would make all short texts tie.
_PADDING = b" " * 48
_LEVEL, _SHORTEST_MATCH = 7, 5
_MAX_ENTRY_LENGTH = 64
_SAMPLE_HASH_RANGE = 1 << 53
_KEEP_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_PREDICTION_SCHEMA = "lang string, margin double, rejected boolean"


def _distinct_words(text: str) -> list[bytes]:
    """Return distinct lowercase words, as case, symbols and repeats carry no language signal."""
    return list(dict.fromkeys(text.lower().encode().translate(_KEEP_LETTERS).split()))


def _entries(text: str) -> list[bytes]:
    """Return dictionary entries, splitting the very long words of scripts without spaces."""
    return [
        word[start : start + _MAX_ENTRY_LENGTH]
        for word in _distinct_words(text)
        for start in range(0, len(word), _MAX_ENTRY_LENGTH)
    ]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=max(len(content), 1 << 18),
        window_log=max(20, (len(content) + _CHUNK_BYTES).bit_length()),
        min_match=_SHORTEST_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._compress = {
            lang: _compressor(words).compress for lang, words in dictionaries.items()
        }
        self._min_margin = min_margin

    def __call__(self, text: str) -> tuple[str, float, bool]:
        if not self._compress or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        words = b" ".join(_distinct_words(text))
        starts = range(0, len(words), _CHUNK_BYTES)
        chunks = [
            b" " + words[start : start + _CHUNK_BYTES] + _PADDING for start in starts
        ]
        (best_size, lang), *others = sorted(
            (sum(map(len, map(compress, chunks))), lang)
            for lang, compress in self._compress.items()
        )
        margin = 1 - best_size / others[0][0] if others else 1.0
        return lang, margin, margin < self._min_margin


def _sample_per_language(labelled: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample distinct texts by hash, prefiltering each language before ranking it in one task."""
    hashed = labelled.withColumn(
        "draw", pmod(xxhash64("text", lit(seed)), lit(_SAMPLE_HASH_RANGE))
    )
    text_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    is_candidate = (
        col("draw") / _SAMPLE_HASH_RANGE * col("n_texts") < 2 * sample_size + 20
    )
    candidates = materialize(
        hashed.join(materialize_lookup_table(text_counts), "lang")
        .filter(is_candidate)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys = candidates.select("lang", "draw", rank.alias("rank")).filter(
        col("rank") <= sample_size
    )
    return candidates.join(
        materialize_lookup_table(sample_keys), ["lang", "draw"], "left_semi"
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_per_language: int = SAMPLE_PER_LANGUAGE,
        dictionary_bytes: int = DICTIONARY_BYTES,
        seed: int = 0,
    ) -> Self:
        """Train on up to ``sample_per_language`` distinct ``text`` values for each ``lang``.

        Rows with no language or no letters are ignored. The most frequent words go last in each
        dictionary, where back-references to them are cheapest.
        """
        labelled = (
            docs.select("lang", "text").dropna().filter(col("text").rlike(r"\p{L}"))
        )
        with scratch_scope():
            words = _sample_per_language(labelled, sample_per_language, seed).select(
                "lang",
                explode(map_text("text", lambda: _entries, "array<binary>")).alias(
                    "word"
                ),
            )
            window = Window.partitionBy("lang").orderBy(desc("count"), xxhash64("word"))
            cumulative_bytes = F.sum(length("word") + 1).over(window).alias("depth")
            entries = (
                words.groupBy("lang", "word")
                .count()
                .select("lang", cumulative_bytes, "word")
            )
            rarest_first = sort_array(collect_list(struct("depth", "word")), asc=False)
            top_entries = entries.filter(col("depth") <= dictionary_bytes)
            word_lists = top_entries.groupBy("lang").agg(rarest_first["word"])
            rows = collect_bounded(word_lists, MAX_LANGUAGES, "languages")
        return cls(
            {lang: b" ".join([b"", *words, b""]).rjust(8) for lang, words in rows}
        )

    def identify(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Return a struct of ``lang``, ``margin`` and ``rejected``, computed on each full text.

        ``margin`` is the fraction of bytes the best language saves over the second best; the text
        is rejected if it is below ``min_margin``. Ties go to the language that sorts first, with
        margin 0; a single-language model gives margin 1. If the text is null or has no letters, or
        the model is empty, the result is ``UNDETERMINED``, with margin 0, and rejected.
        """
        dictionaries = self.dictionaries
        return map_text(
            text, lambda: _Classifier(dictionaries, min_margin), _PREDICTION_SCHEMA
        )

    def accepted(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Return the rows whose prediction is not rejected, unchanged and without a shuffle."""
        return docs.filter(~self.identify("text", min_margin)["rejected"])
