"""Queries that build, validate and split the review corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from callsift.functions import text
from callsift.operators import cleaning, lengths, quality, splitting
from callsift.plans import audit
from callsift.plans.corpus import CorpusLayers, build_summary
from callsift.runtime import materialize_lookup_table, materialize
from callsift.sources.file_tree import Delivery, unpack_files
from callsift.sources.tables import read_table, table_path
from callsift.sources.workspace import Workspace
from callsift.streaming.cleaning import CleaningStream
from callsift.streaming.replay import replay


def unpack_delivery(workspace: Workspace, data_dir: str) -> Delivery:
    """Unpack the ``review_files`` table into a directory tree."""
    files = read_table(workspace.spark, data_dir, "review_files", spread=True)
    file_tree = Delivery(workspace.path("delivery"), listing=files.select("file_path"))
    unpack_files(files, file_tree.root)
    return file_tree


def _layers_from_raw_reviews(spark: SparkSession, data_dir: str) -> CorpusLayers:
    return CorpusLayers(
        Workspace.scratch(spark), raw_path=table_path(data_dir, "raw_reviews")
    )


def _build_ungated_layers(spark: SparkSession, data_dir: str) -> CorpusLayers:
    layers = _layers_from_raw_reviews(spark, data_dir)
    layers.write_clean()
    layers.write_train_ready()
    return layers


def _load_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(
        read_table(spark, data_dir, "raw_reviews", spread=True)
    )


def _load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.build_training_examples(
        read_table(spark, data_dir, "labelled_reviews"),
        read_table(spark, data_dir, "domain_sentences"),
    )


def layered_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw, clean and train-ready layers from source files, each with a quality gate."""
    workspace = Workspace.scratch(spark)
    return build_summary(
        spark, CorpusLayers(workspace).build(unpack_delivery(workspace, data_dir))
    )


def ingest_text_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled review files into the raw layer; fail if there are none."""
    layers = CorpusLayers(Workspace.scratch(spark))
    layers.write_raw(unpack_delivery(layers.workspace, data_dir))
    layers.gate("raw").require()
    return layers.read("raw")


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the clean layer, returning its rows even if the quality gate fails."""
    layers = _layers_from_raw_reviews(spark, data_dir)
    layers.build(layers=["clean"])
    return layers.read("clean")


def build_train_ready_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the train-ready layer: a stratified 80/10/10 split with token counts."""
    layers = _build_ungated_layers(spark, data_dir)
    layers.gate("train_ready")
    return layers.read("train_ready")


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reviews as a stream, without deduplication."""
    workspace = Workspace.scratch(spark)
    raw = read_table(spark, data_dir, "raw_reviews", spread=True)
    return replay(
        raw, F.hash("source_file"), CleaningStream(workspace, workspace.path("inbox"))
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, columns, label counts and checksum of each stored layer."""
    return audit.write_manifest(_build_ungated_layers(spark, data_dir)).drop("path")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's validation status, errors, class balance and text lengths."""
    return audit.write_validation_report(_build_ungated_layers(spark, data_dir))


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per data quality check across all three layers."""
    return audit.check_layers(_build_ungated_layers(spark, data_dir))


def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw layer is non-empty and has the required columns and valid labels."""
    return quality.run_checks(
        read_table(spark, data_dir, "raw_reviews"), quality.RAW_GATE
    )


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean layer's quality checks without writing any data."""
    deduplicated = cleaning.deduplicate_texts(_load_cleaned_reviews(spark, data_dir))
    return quality.run_checks(deduplicated, quality.CLEAN_GATE)


def validate_train_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the train-ready layer has the required columns and exactly the three splits."""
    train_ready = _build_ungated_layers(spark, data_dir).table("train_ready").read()
    return quality.run_checks(train_ready, quality.TRAIN_READY_GATE)


def profile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, class balance and text lengths of the prepared corpus."""
    table_name = "labelled_reviews"
    return quality.profile_layers(
        {table_name: read_table(spark, data_dir, table_name, spread=True)}
    )


def parquet_layer_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer to a workspace and read it back unchanged."""
    raw_table = CorpusLayers(Workspace.scratch(spark)).table("raw")
    return raw_table.replace(read_table(spark, data_dir, "raw_reviews"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and normalize whitespace in each raw text, keeping all rows."""
    raw = read_table(spark, data_dir, "raw_reviews", spread=True)
    return raw.select("review_id", text.clean_text(col("text")).alias("text_clean"))


def origin_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source folder of each raw review as its ``split``."""
    raw = read_table(spark, data_dir, "raw_reviews")
    return raw.select(
        "review_id", "source_file", cleaning.origin_split().alias("split")
    )


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reviews that have text and a binary label, including duplicates."""
    return _load_cleaned_reviews(spark, data_dir)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reviews, keeping one per distinct cleaned text."""
    deduplicated = cleaning.deduplicate_texts(
        _load_cleaned_reviews(spark, data_dir).drop("text", "split")
    )
    return deduplicated.select("text_clean", "review_id", "label")


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by source folder and cleaning outcome (kept, or the drop reason)."""
    return cleaning.count_cleaning_outcomes(
        read_table(spark, data_dir, "raw_reviews", spread=True)
    )


def label_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean token count per label for deduplicated clean reviews."""
    token_counts = lengths.with_token_count(
        _load_cleaned_reviews(spark, data_dir), "text_clean"
    )
    deduplicated = cleaning.deduplicate_by_text_hash(token_counts)
    return deduplicated.groupBy("label").agg(
        count("*").alias("n_rows"), avg("token_count").alias("mean_tokens")
    )


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whitespace-separated tokens in each prepared review."""
    corpus = read_table(spark, data_dir, "labelled_reviews", spread=True)
    return lengths.with_token_count(corpus).select("review_id", "token_count")


def select_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews in the train, val and test splits; fail if any split is empty."""
    corpus = read_table(spark, data_dir, "labelled_reviews")
    splits = splitting.require_splits(corpus)
    return corpus.filter(col("split").isin(*splits)).select(
        "split", "review_id", "label"
    )


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of each split."""
    return splitting.split_label_counts(read_table(spark, data_dir, "labelled_reviews"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the prepared corpus exactly 80/10/10, stratified by label."""
    corpus = read_table(spark, data_dir, "labelled_reviews").select(
        "review_id", "label"
    )
    return splitting.stratified_split(corpus, ["review_id"])


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prepared corpus roughly 80/10/10 without stratification, adding split sizes."""
    new_split = splitting.random_split(["review_id"]).alias("new_split")
    assignments = read_table(spark, data_dir, "labelled_reviews").select(
        "review_id", "label", new_split
    )
    split_sizes = materialize_lookup_table(
        assignments.groupBy("new_split").agg(count("*").alias("split_rows"))
    )
    return assignments.join(split_sizes, "new_split").select(
        *assignments.columns, "split_rows"
    )


def oversample_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oversampled training set: train reviews plus 100 copies per domain sentence."""
    oversampled = splitting.explode_copies(_load_training_examples(spark, data_dir))
    return oversampled.select("origin", "source_id", "copy_no", "text", "label")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training examples to five stratified folds."""
    return splitting.assign_folds(
        _load_training_examples(spark, data_dir).drop("text", "copies")
    )


def shard_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the oversampled training set into three equal shards."""
    oversampled = oversample_union(spark, data_dir).drop("text")
    return splitting.assign_shards(oversampled, ["origin", "source_id", "copy_no"])


def quantile_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bottom quartile of each split by token count, including ties."""
    corpus = read_table(spark, data_dir, "labelled_reviews", spread=True)
    token_counts = lengths.with_token_count(corpus).select(
        "review_id", "split", "token_count"
    )
    cohort = lengths.filter_shortest_quartile(materialize(token_counts), ["split"])
    return cohort.select(*token_counts.columns, "quartile", "strictly_below")
