"""Distributed reads and writes for directory trees of many small files."""

import io
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    split,
    substr,
    translate,
)

from callsift.runtime import local_frame
from callsift.sources import filesystem

# Subdirectories of a review dataset that contain labelled text files.
REVIEW_FOLDERS = ("train/pos", "train/neg", "test/pos", "test/neg")
_REVIEW_PATH = rf"\A({'|'.join(REVIEW_FOLDERS)})/[^/._][^/]*\.txt\z"
_FILE_SCHEMA = "file_path string, content binary"
# Source files have no Hadoop checksums, and the checksum lookup fails on file names with a colon.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _is_safe_relative_path(path: str) -> bool:
    return "\0" not in path and not {"", ".", ".."}.intersection(path.split("/"))


def unpack_files(files: DataFrame, root: str) -> int:
    """Write each ``(file_path, content)`` row as a file under ``root`` and return the file count.

    Rows with null content or a path that could escape the root are skipped. Each file is renamed
    into place once fully written, so failed or duplicate task attempts never expose a partial file.
    """
    root = filesystem.qualify_path(files.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = filesystem.for_tasks(root)
        for batch in batches:
            batch = batch.filter(
                list(map(_is_safe_relative_path, batch["file_path"].to_pylist()))
            )
            paths = [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
            for directory in set(map(posixpath.dirname, paths)):
                arrow_fs.create_dir(directory)
            for path, content in zip(paths, batch["content"], strict=True):
                with filesystem.whole_file(arrow_fs, path) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"n_files": pa.array([len(paths)], pa.int64())})

    contents = files.select("file_path", col("content").cast("binary")).dropna()
    file_counts = contents.mapInArrow(write_files, "n_files bigint")
    return file_counts.agg(F.sum("n_files")).first()[0] or 0


def open_files(root: str, paths: Iterable[str]) -> Iterator[BinaryIO]:
    """Open each listed file under a qualified root on an executor. Missing files read as empty."""
    arrow_fs, base_path = filesystem.for_tasks(root)
    for path in paths:
        if (
            _is_safe_relative_path(path)
            and arrow_fs.get_file_info(f"{base_path}/{path}").is_file
        ):
            with arrow_fs.open_input_file(f"{base_path}/{path}") as stream:
                yield stream
        else:
            yield io.BytesIO()


def _read_listed_files(listing: DataFrame, root: str) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [
                file.read() for file in open_files(root, batch["file_path"].to_pylist())
            ]
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    return listing.select("file_path").mapInArrow(read_files, _FILE_SCHEMA)


def _read_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    review_dirs = [f"{root}/{subdir}" for subdir in REVIEW_FOLDERS]
    existing_dirs = [
        directory for directory in review_dirs if filesystem.exists(spark, directory)
    ]
    if not existing_dirs:
        return local_frame(spark, [], _FILE_SCHEMA)
    reader = spark.read.options(**_WITHOUT_CHECKSUMS)
    files = reader.load(
        existing_dirs, "binaryFile", pathGlobFilter="*.txt", recursiveFileLookup=True
    )
    return files.select(
        substr("path", lit(len(root) + 2)).alias("file_path"), "content"
    )


@dataclass(frozen=True)
class Delivery:
    """A directory tree with one ``.txt`` file per review, directly under its label directory.

    Spark's file discovery holds all file names on the driver. For millions of files, pass a
    ``listing`` of relative ``file_path`` values so that the executors open them directly.
    """

    root: str
    listing: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return raw reviews, skipping empty files and names that start with "." or "_"."""
        root = filesystem.qualify_path(spark, self.root).rstrip("/")
        is_review = col("file_path").rlike(_REVIEW_PATH)
        if self.listing is None:
            files = _read_files_recursively(spark, root).filter(is_review)
        else:
            files = _read_listed_files(self.listing.filter(is_review), root)
        stem = regexp_replace("file_path", r"\.txt\z", "")
        return files.filter(length("content") > 0).select(
            translate(stem, "/", "_").alias("review_id"),
            col("content").cast("string").alias("text"),
            (split("file_path", "/")[1] == "pos").cast("bigint").alias("label"),
            col("file_path").alias("source_file"),
        )
