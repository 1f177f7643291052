"""Cleaning and deduplication of raw reviews ``(review_id, text, label, source_file)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    create_map,
    explode,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)

from callsift.functions.text import clean_text

RAW_COLUMNS = ("review_id", "text", "label", "source_file")
# Among rows with the same cleaned text, keep the first in ascending order of these columns.
DEDUP_ORDER = ("review_id", "source_file", "label", "text")


def has_binary_label() -> Column:
    """Return a predicate that is true if the label is 0 or 1, and false (never null) otherwise."""
    return col("label").isNotNull() & col("label").isin(0, 1)


def origin_split() -> Column:
    """Return a review's original split: the ``source_file`` path up to the first slash."""
    return substring_index("source_file", "/", 1)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Add ``text_clean`` and the original ``split`` to rows with non-empty text and a binary label.

    Other rows are dropped. The transformation is stateless, so batch and streaming jobs share it.
    """
    # Drop empty texts with explode: predicate pushdown would make a filter clean each text twice.
    non_empty_text = explode(array_remove(array(clean_text(col("text"))), ""))
    return raw.filter(has_binary_label() & col("text").isNotNull()).select(
        *RAW_COLUMNS, non_empty_text.alias("text_clean"), origin_split().alias("split")
    )


def deduplicate_texts(cleaned: DataFrame, key: str = "text_clean") -> DataFrame:
    """Keep one row per cleaned text, chosen deterministically regardless of input order.

    Map-side aggregation handles skew: even a text that makes up a third of the corpus shuffles
    only one row per task.
    """
    order_cols = [name for name in DEDUP_ORDER if name in cleaned.columns]
    other_cols = [name for name in cleaned.columns if name not in (*order_cols, key)]
    deduplicated = cleaned.groupBy(key).agg(
        F.min(struct(*order_cols, *other_cols)).alias("row")
    )
    return deduplicated.select(key, "row.*").select(*cleaned.columns)


def deduplicate_by_text_hash(cleaned: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_texts``, without the text columns.

    Shuffles a SHA-256 hash of each cleaned text instead of the text itself.
    """
    hashed = cleaned.withColumn("digest", sha2("text_clean", 256)).drop(
        "text", "text_clean"
    )
    return deduplicate_texts(hashed, "digest").drop("digest")


def count_cleaning_outcomes(raw: DataFrame) -> DataFrame:
    """Count rows by original split and cleaning outcome (kept, or the reason for dropping)."""
    drop_reason = (
        when(~has_binary_label(), "bad_label")
        .when(col("text").isNull(), "null_text")
        .when(clean_text(col("text")) == "", "empty_text")
        .otherwise("duplicate")
    )
    initial_counts = raw.select(
        origin_split().alias("origin_split"),
        drop_reason.alias("outcome"),
        lit(1).alias("n_rows"),
    )
    # All valid rows start as "duplicate"; each retained row moves one count over to "kept".
    count_deltas = create_map(lit("kept"), lit(1), lit("duplicate"), lit(-1))
    deduplicated = deduplicate_by_text_hash(clean_reviews(raw))
    adjustments = deduplicated.select(
        origin_split().alias("origin_split"),
        explode(count_deltas).alias("outcome", "n_rows"),
    )
    return (
        initial_counts.unionByName(adjustments)
        .groupBy("origin_split", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") > 0)
    )
