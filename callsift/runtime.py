"""Utilities for running jobs safely on a cluster: scratch space, checkpointing and size checks."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    to_json,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from callsift.sources.filesystem import TemporaryDir, size_in_bytes

MAX_BROADCAST_BYTES = 32 << 20
MAX_TOP_CANDIDATES = 2_000_000
PARALLEL_JOBS = 6

# Per-row hash table overhead, excluding the column values.
_ROW_OVERHEAD_BYTES = 32
# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_IDS_PER_TASK = 1 << 33
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that session gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callsift-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch directories this thread creates in a ``with`` block and delete them on exit."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when its scope or the application exits."""
    temp_dir = TemporaryDir(spark, get_shared_dir(spark))
    scope = _SCOPE.get()
    return temp_dir.path if scope is None else scope.enter_context(temp_dir)


def _write_and_read_back(
    rows: DataFrame, scratch_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared scratch space and reading it back.

    Unlike a cache, the copy survives executor loss, so non-deterministic values (partition IDs,
    approximate quantiles) are never recomputed.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch directories."""
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope():
        return _write_and_read_back(compute(), scratch_dir)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    spark = rows.sparkSession
    with TemporaryDir(spark, get_shared_dir(spark)) as scratch_dir:
        yield _write_and_read_back(rows, scratch_dir, partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory or on disk for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return collected


def _top_rows_per_partition(
    rows: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    row_index = monotonically_increasing_id() % _IDS_PER_TASK
    ranked = rows.sortWithinPartitions(*order_by).withColumn("_place", row_index)
    return ranked.where(col("_place") < limit).drop("_place")


def _prune_range_partitions(
    rows: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    # Spark collects a sample per range partition, so use only as many as the row count requires.
    n_partitions = math.ceil(rows.count() / MAX_TOP_CANDIDATES)
    if n_partitions <= 1:
        return rows
    partitioned = rows.repartitionByRange(n_partitions, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    row_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("_range").count().withColumn("before", row_offset)
    )
    last_partition_id = (
        partition_offsets.where(col("before") < limit).agg(F.max("_range")).first()[0]
    )
    return partitioned.where(col("_range") <= last_partition_id).drop("_range")


def top_rows(
    rows: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``.

    Each partition contributes its own top rows. If there are too many candidates to merge in one
    task, they are range-partitioned and the partitions beyond the limit are pruned. Either way,
    the input is scanned once in parallel, and collecting the result fetches at most ``limit`` rows.
    The input should be materialized or cached, since its partitions are counted first.
    """
    if rows.rdd.getNumPartitions() * limit > MAX_TOP_CANDIDATES:
        rows = _prune_range_partitions(
            materialize(_top_rows_per_partition(rows, order_by, limit)), order_by, limit
        )
    # Collecting a plan that ends in a limit would merge every partition's candidates on the driver.
    return (
        rows.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot coalesce at run time.

    Uses ``spark.sql.shuffle.partitions``. If unset, local mode gets one partition per core.
    """
    fallback = spark.sparkContext.defaultParallelism if _is_local_mode(spark) else 200
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(fallback)))


def coalesce_for_quantiles(rows: DataFrame) -> DataFrame:
    """Coalesce small scan partitions, since a single task merges all their quantile sketches.

    Keeps several partitions per core so that the scan still uses the whole cluster.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns))
    for index, field in enumerate(rows.schema):
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(rows[index]))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += zeroifnull(octet_length(to_json(rows[index])))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if it is small enough."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    lookup_table = _write_and_read_back(rows, scratch_dir)
    can_broadcast = (
        size_in_bytes(spark, scratch_dir) <= MAX_BROADCAST_BYTES
        and _estimate_size_bytes(lookup_table) <= MAX_BROADCAST_BYTES
    )
    return broadcast(lookup_table) if can_broadcast else lookup_table


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by a numeric key, without a shuffle.

    Streaming deduplication and sorting have no map-side combine, so without this a retry storm
    would shuffle every duplicate of a row to the same task. The rows should be narrow.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples. Reading it does not require a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def run_in_parallel[T, R](
    spark: SparkSession,
    work: Callable[[T], R],
    items: Iterable[T],
    at_once: int = PARALLEL_JOBS,
) -> list[R]:
    """Run independent Spark jobs concurrently to make use of otherwise idle executors."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
