"""Parquet row lookups by file path and row index, to regroup large rows without shuffling them."""

import posixpath
from collections.abc import Sequence
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql.functions import struct

from callsift.sources import filesystem

# Parquet writer options for point lookups: fetching a row reads only that row and a small footer.
SINGLE_ROW_GROUPS = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled": "false",
    "maxRecordsPerFile": "64",
}


def address() -> Column:
    """Return a ``(file_path, row_index)`` struct for rows read directly from Parquet files."""
    return struct("_metadata.file_path", "_metadata.row_index")


def _read_row(
    parquet_file: pq.ParquetFile, row_index: int, columns: Sequence[str]
) -> pa.Table:
    row_group = 0
    while row_index >= (n_rows := parquet_file.metadata.row_group(row_group).num_rows):
        row_group = row_group + 1
        row_index = row_index - n_rows
    return parquet_file.read_row_group(row_group, columns, use_threads=False).take(
        [row_index]
    )


def fetch_rows(addresses: pa.ChunkedArray, columns: Sequence[str]) -> pa.Table:
    """Read ``columns`` from the rows at ``addresses``, preserving order. Runs on executors."""
    get_filesystem = cache(filesystem.for_tasks)
    rows = []
    for row_address in addresses.to_pylist():
        directory, file_name = posixpath.split(unquote(row_address["file_path"]))
        arrow_fs, base_path = get_filesystem(directory)
        with arrow_fs.open_input_file(f"{base_path}/{file_name}") as stream:
            rows.append(
                _read_row(pq.ParquetFile(stream), row_address["row_index"], columns)
            )
    return pa.concat_tables(rows)
