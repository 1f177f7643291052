"""Exact deduplication using an extendible hash index stored in shared Parquet files.

The leading bits of a text's hash select a directory entry, which points to a bucket. Each partition
holds a range of buckets. Its task chains texts with the same hash, resolves collisions by comparing
bytes and writes the range as a file. Everything runs in the JVM, and the texts are shuffled once.

Splitting a bucket cannot separate duplicates of one text. A skewed hash that exceeds the bucket
capacity is spread across partitions as overflow pages; one entry per page is compared afterwards.

The directory is persisted too, so lookups for later batches read only the relevant buckets.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    first,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callsift.functions.arrays import array_literal
from callsift.llm.texts import WHITE_SPACE, null_to_empty
from callsift.runtime import (
    materialize_lookup_table,
    materialize,
    scratch_scope,
    get_shuffle_partitions,
)

BUCKETS_PER_OWNER = 4
# Use the shuffle partition count, or more if a partition would exceed this many bytes of text.
OWNER_BYTES = 512 << 20
MIN_BUCKET_BYTES = 16 << 10
# The directory has at most 2 ** MAX_DEPTH entries, regardless of corpus size.
MAX_DEPTH = 20

_ROW_BYTES = 128
# A lookup that needs more buckets than this falls back to a full scan.
_FEW_BUCKETS = 1_000
_SLOT = ["hash", "page", "slot"]


def comparison_key(text: Column | str) -> Column:
    """Return the deduplication key: the text with its ASCII whitespace removed."""
    key = null_to_empty(text)
    for character in reversed(WHITE_SPACE):
        key = replace(key, lit(character))
    return key


def build_hash_directory(prefix_sizes: Sequence[int], capacity: int) -> list[int]:
    """Split buckets that exceed ``capacity``, doubling the directory for each extra prefix bit.

    ``prefix_sizes`` holds the bytes per hash prefix at the maximum depth. The result maps each
    prefix at the final depth to a bucket id, which is the bucket's own prefix with a leading 1 bit.
    """
    tree = [0] * len(prefix_sizes) + list(prefix_sizes)
    for bucket in reversed(range(1, len(prefix_sizes))):
        tree[bucket] = tree[2 * bucket] + tree[2 * bucket + 1]
    directory = [1]
    while len(directory) < len(prefix_sizes) and any(
        tree[bucket] > capacity for bucket in directory
    ):
        directory = [
            2 * bucket + bit if tree[bucket] > capacity else bucket
            for bucket in directory
            for bit in (0, 1)
        ]
    return directory


def assign_partitions(
    directory: Sequence[int], prefix_sizes: Sequence[int], n_partitions: int
) -> list[int]:
    """Map directory entries to partitions, in ranges of whole buckets of roughly equal size."""
    offsets = [0, *accumulate(prefix_sizes)]
    step = len(prefix_sizes) // len(directory)
    partitions: dict[int, int] = {}
    for entry, bucket in enumerate(directory):
        partitions.setdefault(
            bucket, offsets[entry * step] * n_partitions // (offsets[-1] + 1)
        )
    return [partitions[bucket] for bucket in directory]


def _hash_prefix(depth: int) -> Column:
    return shiftrightunsigned("hash", 64 - depth).cast("int") if depth else lit(0)


def _partition_by_hash(hashed: DataFrame) -> tuple[list[int], DataFrame]:
    """Build the directory from per-hash sizes and return it with the repartitioned rows."""
    row_bytes = octet_length(null_to_empty("record.text")) + _ROW_BYTES
    hash_sizes = materialize(hashed.groupBy("hash").agg(F.sum(row_bytes).alias("load")))
    total_bytes = hash_sizes.agg(F.sum("load")).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(hashed.sparkSession),
        math.ceil(total_bytes / OWNER_BYTES),
    )
    capacity = max(MIN_BUCKET_BYTES, total_bytes // (BUCKETS_PER_OWNER * n_partitions))
    depth = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 3)
    is_skewed = col("load") > capacity

    size_by_prefix = dict(
        hash_sizes.filter(~is_skewed).groupBy(_hash_prefix(depth)).sum("load").collect()
    )
    prefix_sizes = [size_by_prefix.get(prefix, 0) for prefix in range(1 << depth)]
    directory = build_hash_directory(prefix_sizes, capacity)
    entry = _hash_prefix(len(directory).bit_length() - 1)
    partition_id = array_literal(
        assign_partitions(directory, prefix_sizes, n_partitions), "int"
    )[entry]

    n_pages = ceil(col("load") / capacity).alias("n_pages")
    page_counts = materialize_lookup_table(
        hash_sizes.filter(is_skewed).select("hash", n_pages)
    )
    page = pmod(xxhash64("record.doc_id"), "n_pages").cast("int")
    assigned = hashed.join(page_counts, "hash", "left").select(
        "hash",
        "record",
        array_literal(directory, "int")[entry].alias("bucket"),
        page.alias("page"),
        ((partition_id + zeroifnull(page)) % n_partitions).alias("owner"),
    )
    return directory, assigned.repartitionById(n_partitions, "owner")


def _dedup_order() -> list[Column]:
    return [desc("n_chars"), asc_nulls_last("doc_id")]


def _assign_chain_slots(partitioned: DataFrame) -> DataFrame:
    """Within each partition, assign every distinct text a slot in its hash's collision chain."""
    keyed = partitioned.withColumns(
        {
            "doc_id": col("record.doc_id"),
            "key": comparison_key("record.text").cast("binary"),
            "n_chars": length(null_to_empty("record.text")),
        }
    )
    key_window = Window.partitionBy("hash", "owner", "page", "key").orderBy(
        *_dedup_order()
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = keyed.withColumns(
        {
            "kept": row_number().over(key_window) == 1,
            "keep_id": first("doc_id").over(full_window),
            "group_size": count("*").over(full_window),
        }
    )
    chain_window = Window.partitionBy("hash", "owner", "page").orderBy("key")
    return ranked.withColumn("slot", dense_rank().over(chain_window)).select(
        *("bucket", *_SLOT, "doc_id", "n_chars", "keep_id", "group_size", "kept"),
        sha2("key", 256).alias("text_sha256"),
        when(col("kept"), col("record")).alias("record"),
    )


def _merge_overflow_pages(buckets: DataFrame) -> DataFrame:
    """Deduplicate the entries of each skewed hash across its overflow pages, comparing bytes."""
    entries = buckets.filter(col("page").isNotNull() & col("kept"))
    key_window = Window.partitionBy(
        "hash", comparison_key("record.text").cast("binary")
    )
    ordered_window = key_window.orderBy(*_dedup_order())
    merged = struct(
        first("doc_id").over(ordered_window).alias("keep_id"),
        F.sum("group_size").over(key_window).alias("group_size"),
        (row_number().over(ordered_window) == 1).alias("kept"),
    )
    return entries.select(*_SLOT, merged.alias("merged"))


@dataclass(frozen=True)
class DuplicateIndex:
    """A persisted index with a narrow row per document and the full record of each retained one.

    To reopen an index, pass its path, plus its ``hash_of`` if it was built with a custom hash.
    """

    spark: SparkSession
    path: str
    hash_of: Callable[[Column], Column] = xxhash64

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, hash_of: Callable[[Column], Column] = xxhash64
    ) -> Self:
        """Index all rows in a new folder. The 64-bit ``hash_of`` only distributes the work.

        For each ``comparison_key``, retain the text with the most code points, breaking ties by
        smallest id (nulls last). Null, empty and blank texts are all equal. Repeated rows are
        treated like any other duplicates. Empty input produces an empty index.
        """
        index = cls(docs.sparkSession, path, hash_of)
        hashed = docs.select(
            hash_of(comparison_key("text")).alias("hash"), struct("*").alias("record")
        )
        with scratch_scope():
            directory, partitioned = _partition_by_hash(hashed)
            _assign_chain_slots(partitioned).write.parquet(f"{path}/buckets")
        entries = posexplode(array_literal(directory, "int")).alias("entry", "bucket")
        index.spark.range(1, numPartitions=1).select(entries).write.parquet(
            f"{path}/directory"
        )
        _merge_overflow_pages(index._read("buckets")).write.parquet(f"{path}/overflow")
        return index

    def verdicts(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each indexed row."""
        return self._resolved().drop("bucket", "hash", "record")

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all their columns."""
        return self._resolved().filter("kept").select("record.*")

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id, is_known`` and the ``keep_id`` of its indexed match, if any.

        Each distinct text is compared bytewise with its hash's collision chain once. Null and blank
        texts match the empty string. Duplicate rows and rows with a null id also get a result.
        """
        key = comparison_key("text")
        queries = docs.select(
            self.hash_of(key).alias("hash"), key.cast("binary").alias("key")
        )
        indexed = self._resolved().filter(col("kept") & self._in_buckets_of(queries))
        chains = indexed.withColumn("key", comparison_key("record.text").cast("binary"))
        matches = chains.join(queries.distinct(), ["hash", "key"]).withColumn(
            "is_known", lit(True)
        )
        lookup = materialize_lookup_table(
            matches.select("text_sha256", "is_known", "keep_id")
        )
        digests = docs.select("doc_id", sha2(key, 256).alias("text_sha256"))
        result = digests.join(lookup, "text_sha256", "left").fillna(False, "is_known")
        return result.select("doc_id", "is_known", "keep_id")

    def _in_buckets_of(self, hashed: DataFrame) -> Column:
        """Build a filter on the buckets of the given hashes, for Parquet predicate pushdown."""
        directory = self._read("directory")
        entries = hashed.select(
            _hash_prefix(directory.count().bit_length() - 1).alias("entry")
        )
        buckets = (
            directory.join(entries.distinct(), "entry").select("bucket").distinct()
        )
        bucket_ids = [row.bucket for row in buckets.take(_FEW_BUCKETS + 1)]
        return (
            col("bucket").isin(bucket_ids)
            if len(bucket_ids) <= _FEW_BUCKETS
            else lit(True)
        )

    def _read(self, subdir: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{subdir}")

    def _resolved(self) -> DataFrame:
        rows = self._read("buckets").join(
            materialize_lookup_table(self._read("overflow")), _SLOT, "left"
        )
        return rows.select(
            "doc_id",
            coalesce("merged.keep_id", "keep_id").alias("keep_id"),
            coalesce("merged.group_size", "group_size").alias("group_size"),
            (col("kept") & coalesce("merged.kept", lit(True))).alias("kept"),
            *("text_sha256", "bucket", "hash", "record"),
        )
