"""Pack many small records into arrays to avoid Spark's per-row shuffle overhead."""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsift.llm.shingles import run_starts
from callsift.runtime import get_shuffle_partitions


def packed_schema(names: Sequence[str]) -> str:
    """Return the Spark schema of the output of ``pack``."""
    return ", ".join(["bucket int", *(f"{name} array<bigint>" for name in names)])


def pack(
    columns: Mapping[str, np.ndarray], buckets: np.ndarray, names: Sequence[str]
) -> pa.RecordBatch:
    """Build one row per bucket with an array for each of ``names``; missing columns are null."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_starts(buckets[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    arrays = dict.fromkeys(names, pa.nulls(len(starts), pa.list_(pa.int64())))
    for name, values in columns.items():
        arrays[name] = pa.ListArray.from_arrays(
            offsets, values[order].astype(np.int64, copy=False)
        )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **arrays}
    )


def unpack(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named array column of a bucket into a single NumPy array."""
    return [rows[name].combine_chunks().flatten().to_numpy() for name in names]


def count_buckets(spark: SparkSession, min_buckets: float) -> int:
    """Round a positive bucket count up so that it divides evenly among the shuffle partitions."""
    return get_shuffle_partitions(spark) * math.ceil(
        min_buckets / get_shuffle_partitions(spark)
    )


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str | StructType
) -> DataFrame:
    """Distribute buckets round-robin across partitions and apply ``func`` to each bucket."""

    def apply(bucket: pa.Table) -> pa.Table:
        return func(bucket)

    partitioned = df.repartitionById(get_shuffle_partitions(df.sparkSession), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(apply, schema)
