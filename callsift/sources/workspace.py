"""Job output storage: tables, append-only logs and JSON documents under one root.

Tables and logs are plain directories that any reader can open. Rows are written to a staging
directory and renamed into place once complete, so a failed job never exposes partial output. Data
from earlier runs is never deleted.
"""

import json
import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from callsift.runtime import collect_bounded, local_frame, create_scratch_dir
from callsift.sources import filesystem

logger = logging.getLogger(__name__)

MAX_REPORT_ROWS = 10_000

_EXACT_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
# Read and write options that make each format round-trip losslessly.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_EXACT_TIME, "ignoreNullFields": "false"},
    "csv": {
        **_EXACT_TIME,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class _BaseStoredTable:
    spark: SparkSession
    path: str
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        """Read the table. If a schema is given, a missing path returns an empty DataFrame."""
        return self._load(self.path, schema)

    def _load(self, path: str, schema: str | StructType | None) -> DataFrame:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if filesystem.exists(self.spark, path):
            df = self.spark.read.load(
                path, self.format, schema, **_FORMAT_OPTIONS[self.format]
            )
            return df.select(*schema.names) if schema else df
        if schema is None:
            raise FileNotFoundError(f"nothing is stored at {path}")
        return local_frame(self.spark, [], schema)

    def _beside(self, name: str) -> str:
        return posixpath.join(posixpath.dirname(self.path), name)

    @contextmanager
    def _draft(self, writer: DataFrameWriter) -> Iterator[str]:
        with filesystem.TemporaryDir(
            self.spark, self._beside("_drafts")
        ) as staging_dir:
            writer.save(
                f"{staging_dir}/rows", self.format, **_FORMAT_OPTIONS[self.format]
            )
            yield f"{staging_dir}/rows"


class StoredTable(_BaseStoredTable):
    """A table that is fully overwritten by each write."""

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage.

        The previous version is moved to the sibling ``_replaced`` directory to allow a rollback.
        """
        with self._draft(
            rows.write.partitionBy(*partition_by).options(**options or {})
        ) as staged:
            if self.exists():
                name = f"{posixpath.basename(self.path)}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
                filesystem.move(
                    self.spark, self.path, self._beside(f"_replaced/{name}")
                )
            filesystem.move(self.spark, staged, self.path)
        return self.read(rows.schema)


class StoredLog(_BaseStoredTable):
    """An append-only table, partitioned by batch ID in the ``batch`` column."""

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append a batch atomically and return it as stored, without scanning earlier batches.

        The write is idempotent per batch ID. A retried batch is still computed, because streaming
        state only advances when its rows are consumed.
        """
        with self._draft(rows.write.partitionBy(*partition_by)) as staged:
            if not filesystem.exists(self.spark, self._folder(batch_id)):
                filesystem.move(self.spark, staged, self._folder(batch_id))
        return self.read_batch(batch_id, rows.schema)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows with new keys as the next batch and return the full log."""
        new_df = rows.join(self.read(rows.schema), list(keys), "left_anti")
        self.append(new_df.select(*rows.columns), self.next_batch_id())
        return self.read(rows.schema)

    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one, or 0 if there are no batches."""
        names = filesystem.child_names(self.spark, self.path, r"batch=\d+")
        return max((int(name.removeprefix("batch=")) + 1 for name in names), default=0)

    def read_batch(self, batch_id: int, schema: StructType | None = None) -> DataFrame:
        """Read the rows of one batch."""
        return self._load(self._folder(batch_id), schema)

    def current(self, keys: Sequence[str], schema: StructType) -> DataFrame:
        """Return the latest row per key, treating the batches as a series of upserts."""
        df = self.read(StructType([*schema]).add("batch", "long"))
        latest_row = max_by(struct(*schema.names), "batch").alias("row")
        return df.groupBy(*keys).agg(latest_row).select("row.*")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class StoredDocument:
    """A small versioned JSON document. The highest-numbered file is the current version."""

    spark: SparkSession
    path: str

    def files(self) -> list[str]:
        """List the version files, oldest first."""
        names = filesystem.child_names(self.spark, self.path, r"\d{10}\.json")
        return [f"{self.path}/{name}" for name in names]

    def write(self, content: dict[str, Any]) -> str:
        """Write a new version atomically and return its path."""
        versions = (
            int(posixpath.basename(file).removesuffix(".json")) for file in self.files()
        )
        path = f"{self.path}/{max(versions, default=0) + 1:010d}.json"
        staging_path = f"{self.path}/_draft-{uuid4().hex}"
        filesystem.write_text(
            self.spark, staging_path, json.dumps(content, default=str)
        )
        filesystem.move(self.spark, staging_path, path)
        return path

    def text(self) -> DataFrame:
        """Return the current version as one row with the column ``value``."""
        files = self.files()
        if not files:
            raise FileNotFoundError(f"no document at {self.path}")
        return self.spark.read.text(files[-1], wholetext=True)

    def read(self) -> dict[str, Any]:
        """Parse and return the current version."""
        return json.loads(self.text().first().value)


@dataclass(frozen=True)
class Workspace:
    """The output root of a job: a local path, or an HDFS or object-store URI."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a workspace in shared scratch space that is deleted when the application ends."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, format: str = "parquet") -> StoredTable:
        return StoredTable(self.spark, self.path(name), format)

    def log(self, name: str, format: str = "parquet") -> StoredLog:
        return StoredLog(self.spark, self.path(name), format)

    def document(self, name: str) -> StoredDocument:
        return StoredDocument(self.spark, self.path(name))

    def record(self, name: str, /, **fields: Any) -> None:
        """Append a timestamped entry to the audit trail ``records/NAME``."""
        entry = {"recorded_at": datetime.now(UTC).isoformat(), **fields}
        logger.info("%s: %s", self.document(f"records/{name}").write(entry), fields)

    def report(self, name: str, rows: DataFrame, /, **fields: Any) -> DataFrame:
        """Add a small DataFrame to the audit trail under ``rows`` and return the recorded rows."""
        collected = collect_bounded(
            rows, MAX_REPORT_ROWS, f"rows in the report {name!r}"
        )
        self.record(
            name, **fields, rows=[row.asDict(recursive=True) for row in collected]
        )
        return local_frame(self.spark, collected, rows.schema)

    def records(self, name: str) -> DataFrame:
        """Return every entry of an audit trail, for instance to compare past training runs."""
        return self.log(f"records/{name}", "json").read()

    def last_record(self, name: str) -> dict[str, Any]:
        """Return the latest entry of an audit trail."""
        return self.document(f"records/{name}").read()
