"""Backfilling a streaming job from a stored table."""

import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from callsift.operators.ordering import quantile_slice_id
from callsift.runtime import materialize, scratch_scope, get_shuffle_partitions
from callsift.sources import filesystem
from callsift.streaming.job import StreamJob

MIN_REPLAY_BATCHES = 3
# Default limit on the rows that one micro-batch adds to each state store partition.
MAX_ROWS_PER_PARTITION = 2_000_000


def _exclude_delivered_rows(df: DataFrame, inbox: str) -> DataFrame:
    """Exclude rows already in the inbox, using a multiset difference to preserve duplicates."""
    delivered_df = df.sparkSession.read.schema(df.schema).parquet(
        inbox, recursiveFileLookup=True
    )
    return materialize(df.exceptAll(delivered_df)) if delivered_df.inputFiles() else df


def replay(
    df: DataFrame, order_by: Column, job: StreamJob, rows_per_batch: int | None = None
) -> DataFrame:
    """Replay rows through a job, ordered by the numeric ``order_by``, and return its result.

    Rows are split in one pass into batches of roughly equal size. Each batch is moved into the
    inbox atomically once the previous one is processed. Rerunning after an interruption, or on a
    table that has grown, delivers exactly the missing rows, regardless of their ``order_by`` value.
    """
    spark = df.sparkSession
    max_batch_rows = rows_per_batch or MAX_ROWS_PER_PARTITION * get_shuffle_partitions(
        spark
    )
    # Spark ignores names that start with an underscore, so the job does not read staged files.
    with filesystem.TemporaryDir(spark, f"{job.inbox}/_staging") as staging_dir:
        with scratch_scope():
            pending_df = _exclude_delivered_rows(df, job.inbox)
            n_batches = max(
                MIN_REPLAY_BATCHES, math.ceil(pending_df.count() / max_batch_rows)
            )
            batch_index_col = quantile_slice_id(
                pending_df, order_by.cast("double"), n_batches
            )
            batched_df = pending_df.withColumn("delivery", batch_index_col)
            batched_df.write.partitionBy("delivery").parquet(f"{staging_dir}/rows")
        with job.running(every="50 milliseconds") as queries:
            for batch_index in range(n_batches):
                batch_path = f"{staging_dir}/rows/delivery={batch_index}"
                if filesystem.exists(spark, batch_path):
                    filesystem.move(
                        spark, batch_path, f"{job.inbox}/backfill-{uuid4().hex}"
                    )
                for query in queries:
                    query.processAllAvailable()
    return job.result()
