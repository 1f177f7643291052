"""Data lineage and data quality reports for the stored corpus layers."""

import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from callsift import __version__
from callsift.operators import quality
from callsift.plans.corpus import LAYERS, CorpusLayers
from callsift.runtime import run_in_parallel, local_frame, union_all
from callsift.sources.workspace import StoredTable

_MANIFEST_SCHEMA = (
    "layer string, path string, status string, n_rows bigint, column_names string, "
    "label_counts string, n_files bigint, size_bytes bigint, checksum string"
)


def _describe_table(table: StoredTable) -> tuple:
    path = table.path
    if table.exists():
        # This reads only file metadata, not file contents.
        files_df = table.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        n_files, size_bytes = files_df.agg(count("*"), F.sum("length")).first()
        if n_files:
            n_rows, columns, label_counts, checksum = quality.compute_fingerprint(
                table.read()
            ).first()
            return (
                path,
                "present",
                n_rows,
                columns,
                label_counts,
                n_files,
                size_bytes,
                checksum,
            )
    return path, "missing", None, None, None, None, None, None


def write_manifest(layers: CorpusLayers) -> DataFrame:
    """Record each layer's path, size, columns, label counts and checksum, along with the seed."""
    spark = layers.workspace.spark
    entries = run_in_parallel(
        spark, lambda layer: (layer, *_describe_table(layers.table(layer))), LAYERS
    )
    return layers.workspace.report(
        "manifest",
        local_frame(spark, entries, _MANIFEST_SCHEMA),
        seed=layers.seed,
        versions={"callsift": __version__, "pyspark": pyspark.__version__},
    )


def read_stored_layers(layers: CorpusLayers) -> dict[str, DataFrame]:
    """Read each layer with its stored schema rather than the declared one."""
    return {layer: layers.table(layer).read() for layer in LAYERS}


def check_layers(layers: CorpusLayers) -> DataFrame:
    """Run all quality checks on every layer without stopping at failed checks."""
    layer_dfs = read_stored_layers(layers)
    return union_all(
        quality.run_checks(layer_dfs[layer], quality.GATES[layer]) for layer in LAYERS
    )


def write_validation_report(layers: CorpusLayers) -> DataFrame:
    """Record each layer's validation result, errors, class balance and text lengths."""
    return layers.workspace.report(
        "validation", quality.build_validation_report(read_stored_layers(layers))
    )
