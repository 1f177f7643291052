"""Base class for streaming jobs with a file source, a checkpoint and exactly-once output.

No job sets a watermark, because Spark would then drop rows whose files arrive out of order.
Job state is kept in Spark's state store, on the executors' disks and in the checkpoint.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsift.runtime import (
    scratch_scope,
    get_shuffle_partitions,
    deduplicate_within_batches,
)
from callsift.sources import filesystem
from callsift.sources.tables import SCHEMAS
from callsift.sources.workspace import StoredLog, Workspace

# Defaults that the session config can override. State is kept on disk, as it can outgrow the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_INTERVAL_SECONDS = 5
_QUERY_START_LOCK = Lock()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults temporarily, since a query copies the session config at startup."""
    defaults = {
        **STREAM_SETTINGS,
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a numeric key, however late duplicates arrive. State holds only the keys."""
    return deduplicate_within_batches(df, key).dropDuplicates([key])


@dataclass
class StreamJob(ABC):
    """Processes each Parquet file that appears under ``inbox`` exactly once.

    The checkpoint and output are stored in the workspace under the job's name, so a job restarted
    on the same workspace resumes where it stopped. Micro-batches are stored by batch ID, which
    makes retries after a crash idempotent.
    """

    name: ClassVar[str]
    source_table: ClassVar[str]
    output_name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    workspace: Workspace
    inbox: str
    max_files_per_batch: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into the output stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. It must be consumed exactly once, and in full."""
        self.output.append(batch_df, batch_id)

    def chain(self) -> Sequence["StreamJob"]:
        """Return this job followed by any downstream jobs."""
        return [self]

    @property
    def home(self) -> Workspace:
        """This job's subdirectory of the workspace."""
        return Workspace(self.workspace.spark, self.workspace.path(self.name))

    @property
    def output(self) -> StoredLog:
        """The stream's sink table."""
        return self.home.log(self.output_name)

    @cached_property
    def stream(self) -> DataFrame:
        """The transformed stream, read from ``inbox`` with the source table's schema."""
        filesystem.make_dirs(self.workspace.spark, self.inbox)
        reader = self.workspace.spark.readStream.schema(SCHEMAS[self.source_table])
        # By default, Spark ignores files more than a week older than the latest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return self.transform(reader.parquet(self.inbox, recursiveFileLookup=True))

    def drain(self) -> None:
        """Process all available input, then stop."""
        for job in self.chain():
            job._start(availableNow=True).awaitTermination()

    def run(self, every: str) -> None:
        """Run with a trigger interval such as "1 minute" until a query stops or fails."""
        with self.running(every) as queries:
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                continue

    @contextmanager
    def running(self, every: str) -> Iterator[list[StreamingQuery]]:
        """Run the job in the background during a ``with`` block and yield its queries."""
        with ExitStack() as stack:
            queries = []
            for job in self.chain():
                queries.append(job._start(processingTime=every))
                stack.callback(queries[-1].stop)
            yield queries

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.workspace.spark
        checkpoint = self.home.path("checkpoint")
        if not filesystem.exists(spark, checkpoint) and self.output.next_batch_id():
            raise RuntimeError(
                f"{self.output.path} holds batches, but their checkpoint is lost"
            )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(scratch_scope()(self.store))
        )
        with _QUERY_START_LOCK, _stream_settings(spark):
            return writer.start()
