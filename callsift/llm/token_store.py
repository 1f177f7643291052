"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each file is a sequence of Zstandard frames, each holding the token ids of a few whole documents.
Its metadata frame holds the document index, and its seek table locates the frames. Decompressed in
filename order, the files form one little-endian array of all token ids: 16-bit if the vocabulary
fits, otherwise 32-bit.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    get,
    pmod,
    sort_array,
    xxhash64,
)

from callsift.functions.arrays import array_literal, count_leading
from callsift.llm.rows import deduplicate_by_id
from callsift.llm.seekable import FrameReader, FrameWriter
from callsift.llm.texts import (
    BATCH_BYTES,
    lengths_to_offsets,
    null_to_empty,
    batch_slices,
)
from callsift.llm.tokenizing import shared_encoder
from callsift.runtime import (
    materialize_lookup_table,
    materialize,
    materialized,
    get_shuffle_partitions,
)
from callsift.sources import filesystem

FRAME_BYTES = 32 << 10
FILE_BYTES = 256 << 20
LEVEL = 3
# A request for more than this many document ids from one file is split into several reads.
IDS_PER_READ = 500_000

# Memory overhead of a document's index entry, which is held until its file is finished.
_LISTING_BYTES = 128
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("frame", "<u4")])
_FILES_SCHEMA = "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint"
_TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_file(
    stream: BinaryIO,
    documents: Iterable[tuple[int, bytes]],
    id_bytes: int,
    frame_bytes: int,
) -> np.ndarray:
    """Write ``(doc_id, token_ids)`` pairs, flushing each full frame; return the document index."""
    writer = FrameWriter(stream, LEVEL)
    index_entries = []
    buffer = bytearray()
    for doc_id, token_ids in documents:
        index_entries.append((doc_id, len(token_ids) // id_bytes, len(writer)))
        buffer += token_ids
        if len(buffer) >= frame_bytes:
            writer.add(buffer)
            buffer = bytearray()
    if buffer:
        writer.add(buffer)
    doc_index = np.array(index_entries, _DOCUMENT_DTYPE)
    writer.finish(bytes([id_bytes]) + doc_index.tobytes())
    return doc_index


def read_file(
    stream: BinaryIO, doc_ids: Iterable[int] | None = None
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(doc_id, token offset in file, token_ids)``, decompressing only the needed frames."""
    reader = FrameReader(stream)
    metadata = reader.note()
    doc_index = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=1)
    offsets = lengths_to_offsets(doc_index["n_tokens"])
    is_requested = (
        np.ones(len(doc_index), bool)
        if doc_ids is None
        else np.isin(doc_index["doc_id"], doc_ids)
    )
    frame_bounds = np.flatnonzero(
        np.diff(doc_index["frame"].astype(np.int64), prepend=-1, append=-1)
    )
    for frame in np.unique(doc_index["frame"][is_requested]):
        token_ids = np.frombuffer(reader.frame(frame), f"<u{metadata[0]}")
        start_row, stop_row = frame_bounds[frame : frame + 2]
        for row in start_row + np.flatnonzero(is_requested[start_row:stop_row]):
            begin, end = offsets[row : row + 2] - offsets[start_row]
            yield int(doc_index["doc_id"][row]), int(offsets[row]), token_ids[begin:end]


def _take_file_batch(
    documents: Iterator[tuple[int, bytes]], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield documents until ``file_bytes`` is reached, leaving the rest in the iterator."""
    for doc_id, token_ids in documents:
        yield doc_id, token_ids
        file_bytes -= len(token_ids) + _LISTING_BYTES
        if file_bytes <= 0:
            return


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = filesystem.for_tasks(root)
    rows, buffered_bytes = [], 0
    for request in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        with fs.open_input_file(f"{directory}/{request['file']}") as stream:
            for doc_id, start, token_ids in read_file(stream, request.get("wanted")):
                start, uint32_bytes = (
                    request["start"] + start,
                    token_ids.astype("<u4").tobytes(),
                )
                rows.append(
                    {
                        "doc_id": doc_id,
                        "start": start,
                        "n_tokens": len(token_ids),
                        "ids": uint32_bytes,
                    }
                )
                buffered_bytes += len(uint32_bytes)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


@dataclass(frozen=True)
class TokenStore:
    """A directory of token files, with a manifest that lists them and marks the store complete."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        frame_bytes: int = FRAME_BYTES,
        file_bytes: int = FILE_BYTES,
    ) -> Self:
        """Tokenize whole texts and write them to a new directory, sorted by ``doc_id``.

        A task rolls over to a new file after about ``file_bytes`` of uncompressed token ids. This
        bounds the indexes that writers and readers hold in memory, regardless of the task count.

        Every document ends with ``end_id``, so a null or empty text is stored as just that token.
        Documents never span frames; ``frame_bytes=1`` gives one frame per document. Rows are
        deduplicated by ``doc_id``, and rows with a null id are dropped. Empty input produces a
        store with no token files.
        """
        spark = docs.sparkSession
        if filesystem.exists(spark, path):
            raise FileExistsError(path)
        root = filesystem.qualify_path(spark, path)
        texts = deduplicate_by_id(
            docs.select("doc_id", null_to_empty("text").alias("text")).dropna()
        )

        def encode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            dtype = encoder.dtype.newbyteorder("<")
            end_token = np.array(end_id, dtype).tobytes()
            for chunk in (
                batch[rows] for batch in batches for rows in batch_slices(batch["text"])
            ):
                token_ids = (
                    ids.astype(dtype).tobytes() + end_token
                    for ids in encoder.encode(chunk["text"])
                )
                yield from zip(chunk["doc_id"].to_pylist(), token_ids, strict=True)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            documents = encode_documents(batches)
            for file_number, first_doc in enumerate(documents):
                file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_number:06d}.zst"
                fs, directory = filesystem.for_tasks(root)
                fs.create_dir(directory)
                with filesystem.whole_file(fs, f"{directory}/{file_name}") as stream:
                    file_docs = _take_file_batch(
                        chain([first_doc], documents), file_bytes
                    )
                    doc_index = write_file(
                        stream, file_docs, encoder.dtype.itemsize, frame_bytes
                    )
                counts = {
                    "n_docs": [len(doc_index)],
                    "n_tokens": [int(doc_index["n_tokens"].sum())],
                }
                yield pa.record_batch(
                    {"file": [file_name], "first_doc_id": [first_doc[0]], **counts}
                )

        with shared_encoder(spark, tokenizer_file, end_id) as encoder:
            partitioned = texts.repartitionByRange(
                get_shuffle_partitions(spark), "doc_id"
            )
            file_stats = partitioned.sortWithinPartitions("doc_id").mapInArrow(
                write_partition, _FILES_SCHEMA
            )
            with materialized(file_stats) as files:
                start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col(
                    "n_tokens"
                )
                files.withColumn("start", start_offset).write.parquet(
                    f"{root}/manifest"
                )
        return cls(spark, root)

    def manifest(self) -> DataFrame:
        """Return one row per file with its first document id, counts and global token offset."""
        return self.spark.read.schema(f"{_FILES_SCHEMA}, start bigint").parquet(
            f"{self.path}/manifest"
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read all documents, or those whose ``doc_id`` is in ``doc_ids``; unknown ids are ignored.

        ``start`` is the document's global token offset, and ``ids`` holds its token ids as
        little-endian 32-bit integers. A frame checksum mismatch fails the job.
        """
        files = self.manifest()
        root = filesystem.qualify_path(self.spark, self.path)
        requests = (
            files
            if doc_ids is None
            else files.join(self._by_file(doc_ids), "first_doc_id")
        )
        # Each row is tiny but expensive to process, so Spark would otherwise use too few tasks.
        repartitioned = requests.repartition(max(1, files.count()))
        return repartitioned.mapInArrow(
            lambda batches: _read_files(root, batches), _TOKENS_SCHEMA
        )

    def _by_file(self, doc_ids: DataFrame) -> DataFrame:
        """Group document ids into bounded lists per file, by binary search on ``first_doc_id``."""
        first_ids = sorted(
            row[0] for row in self.manifest().select("first_doc_id").collect()
        )
        bounds = array_literal(first_ids, "bigint")
        insertion_point = count_leading(
            bounds, lambda bound: bound <= col("doc_id"), len(first_ids)
        )
        file_key = get(bounds, insertion_point - 1).alias("first_doc_id")
        ids_with_file = materialize(
            doc_ids.select("doc_id").distinct().select("doc_id", file_key)
        )
        n_parts = ceil(count("*") / IDS_PER_READ).alias("n_parts")
        part_counts = materialize_lookup_table(
            ids_with_file.groupBy("first_doc_id").agg(n_parts)
        )
        part = pmod(xxhash64("doc_id"), "n_parts").alias("part")
        by_part = ids_with_file.join(part_counts, "first_doc_id").groupBy(
            "first_doc_id", part
        )
        return by_part.agg(sort_array(collect_list("doc_id")).alias("wanted"))
