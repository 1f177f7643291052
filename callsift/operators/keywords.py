"""Keyword matching of texts against a lexicon of ``(entry_id, kind, phrase)`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    length,
    lower,
    monotonically_increasing_id,
    pmod,
    sort_array,
    split,
    struct,
    transform,
)

from callsift.functions.arrays import array_literal, bind
from callsift.runtime import collect_bounded, materialize_lookup_table, materialize

KEYWORD_KINDS = ("urgency", "medication")
# Lexicons up to this size are inlined in the query plan as a literal. Larger ones are joined.
MAX_INLINE_PHRASES = 2_000
MAX_PHRASE_LENGTHS = 100_000
# Number of salt buckets in the lexicon join, to reduce skew from common substrings.
SALTS = 16

ENTRY_TYPE = "struct<entry_id: bigint, kind: string, phrase: string>"


class KeywordMatcher:
    """Tags texts with every lexicon entry whose phrase is a substring of the lowercased text."""

    def __init__(self, lexicon: DataFrame, kinds: Sequence[str] = KEYWORD_KINDS):
        filtered_df = lexicon.filter(col("kind").isin(*kinds))
        self._entries = filtered_df.select("entry_id", "kind", "phrase")
        head = self._entries.limit(MAX_INLINE_PHRASES + 1).collect()
        self._inline = sorted(head) if len(head) <= MAX_INLINE_PHRASES else None

    @property
    def works_within_rows(self) -> bool:
        """Whether tagging runs without a join and therefore supports streaming DataFrames."""
        return self._inline is not None

    def tag(self, rows: DataFrame, text: Column, name: str = "keywords") -> DataFrame:
        """Add an array of matching entries in lexicon order. Null text yields an empty array."""
        if self._inline is None:
            return self._tag_by_join(rows, lower(text), name)
        entries = array_literal([entry.asDict() for entry in self._inline], ENTRY_TYPE)
        matches = bind(
            lower(text),
            lambda lower_text: F.filter(
                entries, lambda entry: lower_text.contains(entry.phrase)
            ),
        )
        return rows.withColumn(name, matches)

    def _tag_by_join(self, rows: DataFrame, lower_text: Column, name: str) -> DataFrame:
        """Join the lexicon on each text's character n-grams, for every distinct phrase length.

        Matches are joined back on a unique row ID, so duplicate texts do not skew the join.
        """
        lengths = self._entries.select(length("phrase")).distinct()
        lengths = [
            row[0]
            for row in collect_bounded(lengths, MAX_PHRASE_LENGTHS, "phrase lengths")
        ]
        indexed_df = materialize(rows.withColumn("_row", monotonically_increasing_id()))
        salted_df = self._entries.withColumn(
            "salt", explode(array_literal(range(SALTS), "int"))
        )
        salt = pmod(F.hash("_row"), SALTS).alias("salt")
        ngrams = transform(
            "letters",
            lambda _, index: array_join(F.slice("letters", index + 1, "length"), ""),
        )
        matches_df = (
            indexed_df.select("_row", split(lower_text, "").alias("letters"))
            .withColumn("length", explode(array_literal(lengths, "int")))
            .select("_row", salt, explode(array_distinct(ngrams)).alias("phrase"))
            .join(materialize_lookup_table(salted_df), ["phrase", "salt"])
            .groupBy("_row")
            .agg(
                sort_array(collect_set(struct(*self._entries.columns))).alias("_found")
            )
        )
        matches = coalesce("_found", array_literal([], ENTRY_TYPE))
        return indexed_df.join(
            materialize_lookup_table(matches_df), "_row", "left"
        ).select(*rows.columns, matches.alias(name))


def format_keywords(keywords: Column) -> Column:
    """Format matched entries as a pipe-delimited string of "kind:phrase" pairs."""
    tags = transform(keywords, lambda entry: concat_ws(":", entry.kind, entry.phrase))
    return array_join(tags, "|")


def keyword_tags(requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per distinct request and matching entry, with a 1-based index in ``place``."""
    tagged_df = KeywordMatcher(lexicon).tag(requests, col("text"))
    indexed_tags = transform(
        "keywords", lambda entry, index: entry.withField("place", index + 1)
    )
    return tagged_df.select("request_id", inline(indexed_tags)).distinct()
