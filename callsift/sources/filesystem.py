"""File system utilities for any URI that Spark can read."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file readers report it."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def child_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names of a directory's direct children that match a regular expression."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.isDirectory(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid a Py4J call per entry.
    children = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        hadoop_fs.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    return sorted(re.findall(rf"/({pattern})[,}}]", listing))


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    _, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system. Fails if the target exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, source)
    make_dirs(spark, posixpath.dirname(target))
    if exists(spark, target) or not hadoop_fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def for_tasks(root: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system and path for use in tasks, which have no JVM access.

    ``root`` must be fully qualified, as returned by ``qualify_path``.
    """
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


@contextmanager
def whole_file(system: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file, then rename it, so a failed task never exposes a partial file."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
    with system.open_output_stream(temp_path) as stream:
        yield stream
    system.move(temp_path, path)


class TemporaryDir:
    """A new, randomly named directory, deleted after a ``with`` block or on application exit.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._system, self._location = _resolve_hadoop_path(
            spark, f"{parent}/callsift-{uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path: str = self._system.makeQualified(self._location).toString()

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
