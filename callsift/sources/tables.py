"""The standard input tables, each stored as ``NAME.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsift.sources import filesystem

SCHEMAS = {
    "review_files": "file_path string, content string",
    "raw_reviews": "review_id string, text string, label bigint, source_file string",
    "labelled_reviews": (
        "review_id string, text string, label bigint, split string, site_name string"
    ),
    "domain_sentences": "sentence_id bigint, kind string, text string, label bigint",
    "lexicon": "entry_id bigint, kind string, phrase string",
    "model_exports": "model_name string, payload string",
    "call_texts": "request_id bigint, instance_name string, ts timestamp, text string",
    "request_log": (
        "event_id bigint, instance_name string, ts timestamp, logged_at timestamp, "
        "latency_ms double, is_error boolean, prediction int, confidence double, token_count int"
    ),
    "eval_predictions": (
        "example_id bigint, run_date date, model_name string, split string, fold int, "
        "label bigint, prediction bigint, score double, token_count int"
    ),
    "speech_templates": "template_id bigint, template_text string",
    "audio_clips": "file_path string, content binary, transcript string",
    "transcript_pairs": (
        "clip_id bigint, model_name string, ref_text string, hyp_text string, "
        "decode_s double, audio_s double"
    ),
    "speech_model": "token_id bigint, symbol string, weights array<double>, bias double",
    "spoken_clips": "clip_id bigint, file_path string, content binary, transcript string",
    "call_recordings": "call_id bigint, ts timestamp, content binary",
}

# Spark's minimum input split size. A row group is never split across scan tasks.
_MIN_SPLIT_BYTES = 4 << 20
# Inputs with more files than this are assumed to have enough parallelism.
_MAX_FILES_TO_INSPECT = 16


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema; see ``read_parquet`` for ``spread``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema if none is given.

    Set ``spread`` before expensive per-row work. The input is then repartitioned across all cores,
    but only if its file layout would leave at least half of them idle.
    """
    df = spark.read.load(path, "parquet", schema)
    if schema:
        df = df.select(*StructType.fromDDL(schema).names)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if spread and _has_at_most_n_splits(df, path, cores // 2)
        else df
    )


def _has_at_most_n_splits(df: DataFrame, path: str, n_splits: int) -> bool:
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) > min(n_splits, _MAX_FILES_TO_INSPECT):
        return False
    return (
        filesystem.size_in_bytes(spark, path) <= n_splits * _MIN_SPLIT_BYTES
        or sum(filesystem.count_row_groups(spark, file) for file in files) <= n_splits
    )
