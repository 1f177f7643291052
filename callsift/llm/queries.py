"""Queries that run each operator on its full standard table, given ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    size,
    sort_array,
)

from callsift.llm import licenses, mixing, packing, quality
from callsift.llm.exact_dedup import DuplicateIndex
from callsift.llm.jaccard_join import near_duplicate_components
from callsift.llm.language import LanguageModel
from callsift.llm.main_text import main_text
from callsift.llm.neighbours import NeighbourIndex
from callsift.llm.texts import word_count
from callsift.llm.token_store import TokenStore
from callsift.runtime import materialize_with_cleanup, create_scratch_dir
from callsift.sources.tables import read_parquet, table_path

# Licence notices whose word positions are reported.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
QUERY_EVERY = 100


def _read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), spread=spread)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the word count, with cyclic weights 5, 2, 1 and at most two epochs."""
    sizes = mixing.compute_doc_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.MixPlan.plan(sizes, weights, MIX_SHARE, MAX_EPOCHS)


def pack_words(docs: DataFrame) -> DataFrame:
    """Pack documents by word count plus one end token, so empty documents are packed too."""
    return packing.pack(docs.select("doc_id", (word_count("text") + 1).alias("length")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, positions of common notices, and licence terms."""
    scanned = licenses.scan_licenses(_read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_labels(col("base.label")).alias("base_labels"),
        _join_labels(col("labels")).alias("labels"),
        col("confidence").alias("score"),
        "terms",
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = _read_table(spark, data_dir, "documents", spread=False)
    store = TokenStore.write(
        docs, f"{create_scratch_dir(spark)}/tokens", tokenizer_path, END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four of five folds and predict each document's language; ``score`` is the margin."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = LanguageModel.fit(docs.filter(~held_out))
    return docs.select("doc_id", model.identify().alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        col("verdict.margin").alias("score"),
        "verdict.rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two of three label folds and score each document's quality."""
    held_out = _in_fold(1, 3)
    labels = _read_table(spark, data_dir, "labels", spread=False).filter(~held_out)
    return quality.score_quality(
        _read_table(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("keep").cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return materialize_with_cleanup(
        spark, lambda: DuplicateIndex.build(docs, create_scratch_dir(spark)).verdicts()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = _read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_components(_read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 words."""
    return pack_words(_read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_standard_mix(_read_table(spark, data_dir, "documents")).usage()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of every hundredth vector."""
    vectors = _read_table(spark, data_dir, "embeddings", spread=False)
    index = NeighbourIndex.build(vectors, f"{create_scratch_dir(spark)}/index")
    neighbours = index.search(vectors.filter(col("vec_id") % QUERY_EVERY == 0))
    return neighbours.withColumnRenamed("distance", "score")
