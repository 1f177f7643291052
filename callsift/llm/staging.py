"""Run a pipeline of checkpointed stages, so an interrupted job loses at most one stage."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from callsift.runtime import local_frame, scratch_scope
from callsift.sources.tables import read_parquet, table_path
from callsift.sources.workspace import Workspace

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")
_REPORT_SCHEMA = "stage string, rows_in bigint, rows_out bigint, reused boolean"


def _fingerprint_table(spark: SparkSession, path: str) -> dict[str, int | None]:
    """Count a table's rows and fingerprint its files, without reading any data columns."""
    df = spark.read.parquet(path)
    metadata_cols = (
        df.metadataColumn("_metadata")[name] for name in _FILE_METADATA_COLUMNS
    )
    rows_per_file = df.groupBy(xxhash64(*metadata_cols).alias("file")).count()
    n_rows, fingerprint = rows_per_file.agg(
        zeroifnull(F.sum("count")), bit_xor("file")
    ).first()
    return {"rows": n_rows, "files": fingerprint}


def run_stages(
    workspace: Workspace, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on the ``documents`` in ``data_dir``, saving each as a workspace table.

    Returns ``stage, rows_in, rows_out, reused``. A stage is reused only if its input and output
    files match the recorded fingerprints, so new input never yields a stale result. Changes to a
    stage's code or settings are not detected and require a new workspace. Empty input produces
    empty tables.
    """
    spark = workspace.spark
    input_path = table_path(data_dir, "documents")
    input_fingerprint = _fingerprint_table(spark, input_path)
    report = []
    for name, stage in stages:
        table = workspace.table(name)
        checkpoint = workspace.document(f"records/{name}")
        output_fingerprint = (
            _fingerprint_table(spark, table.path) if table.exists() else None
        )
        reused = bool(checkpoint.files()) and checkpoint.read() == {
            "input": input_fingerprint,
            "output": output_fingerprint,
        }
        if not reused:
            with scratch_scope():
                table.replace(
                    stage(spark, read_parquet(spark, input_path, spread=True), data_dir)
                )
            output_fingerprint = _fingerprint_table(spark, table.path)
            checkpoint.write({"input": input_fingerprint, "output": output_fingerprint})
        report.append(
            (name, input_fingerprint["rows"], output_fingerprint["rows"], reused)
        )
        input_path = table.path
        input_fingerprint = output_fingerprint
    return local_frame(spark, report, _REPORT_SCHEMA)
