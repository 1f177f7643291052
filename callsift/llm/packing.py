"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    floor,
    format_string,
    least,
    lit,
    pmod,
    raise_error,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from callsift.llm.rows import replicate_rows
from callsift.runtime import materialize

# Cost of each sequence length, in tokens: fixed overhead + token count + quadratic attention term.
COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
# Large enough to fill nearly every gap, and small enough for a single task.
CHUNKS_PER_SHARD = 10_000

_ID_BYTES = 4
_CHUNK_COLUMNS = ["doc_id", "copy", "doc_offset", "length"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, doc_offset bigint, length bigint, "
    "sequence_id bigint, sequence_length bigint, sequence_offset bigint"
)


class Placement(NamedTuple):
    """The position of a chunk within a packed sequence."""

    sequence: int
    sequence_length: int
    offset: int


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> list[Placement]:
    """Place each chunk in the smallest gap that fits it. ``lengths`` should be sorted descending.

    If no gap fits, open a new sequence of the length with the lowest cost per remaining token it
    can hold. Finally, shrink each sequence to the cheapest length that fits its contents.
    """
    gaps: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    placements, remaining = [], sum(lengths)
    for length in lengths:
        gap_index = bisect_left(gaps, (length, 0))
        if gap_index < len(gaps):
            capacity, sequence = gaps.pop(gap_index)
        else:
            _, capacity = min(
                (cost / min(n, remaining), n)
                for n, cost in costs.items()
                if n >= length
            )
            sequence = len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += length
        remaining -= length
        if capacity > length:
            insort(gaps, (capacity - length, sequence))
    final_lengths = [
        min((cost, n) for n, cost in costs.items() if n >= used)[1]
        for used in used_tokens
    ]
    return [
        Placement(sequence, final_lengths[sequence], offset)
        for sequence, offset in placements
    ]


def pack(
    documents: DataFrame,
    costs: Mapping[int, float] = COSTS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Pack ``doc_id, length`` rows into sequences whose lengths are the keys of ``costs``.

    Only documents that exceed the maximum sequence length are split. Chunks are assigned by a
    seeded hash to shards of bounded size, each packed by one task, so the result is independent of
    the input partitioning. The output has one row per chunk, mapping ``length`` tokens starting at
    ``doc_offset`` to ``sequence_offset`` in sequence ``sequence_id`` of size ``sequence_length``.

    Duplicate rows are packed separately with increasing ``copy`` numbers, which is how a mix
    upsamples a document. Rows with a null or zero length produce no chunks. Null ids are packed
    like any other. Ties in length are broken by id.
    """
    max_length, length = max(costs), col("length")
    doc_lengths = documents.select(col("doc_id").cast("bigint"), length.cast("bigint"))
    # Filter after materializing, or predicate pushdown would compute every text's length twice.
    doc_counts = materialize(doc_lengths.groupBy("doc_id", "length").count()).filter(
        length > 0
    )
    chunks_per_copy = ceil(length / max_length)
    n_chunks = doc_counts.agg(F.sum(chunks_per_copy * col("count"))).first()[0] or 1
    doc_offset = col("number") % chunks_per_copy * max_length
    chunks = replicate_rows(
        doc_counts, chunks_per_copy * col("count"), "number"
    ).select(
        "doc_id",
        floor(col("number") / chunks_per_copy).alias("copy"),
        doc_offset.alias("doc_offset"),
        least(length - doc_offset, lit(max_length)).alias("length"),
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in _CHUNK_COLUMNS[:3]),
        ]
        shard = shard.select(_CHUNK_COLUMNS).sort_by(sort_keys)
        sequences, sizes, offsets = np.array(
            best_fit(shard["length"].to_pylist(), costs)
        ).T
        return (
            shard.append_column("sequence_id", [(key[0].as_py() << 32) + sequences])
            .append_column("sequence_length", [sizes])
            .append_column("sequence_offset", [offsets])
        )

    chunk_hash = xxhash64(*_CHUNK_COLUMNS, lit(seed))
    sharded = chunks.withColumn(
        "shard", pmod(chunk_hash, math.ceil(n_chunks / pieces_per_shard))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def fill_sequences(placements: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Assemble token ids into one row per training sequence, using the placements from ``pack``.

    ``tokens`` has one ``doc_id, ids`` row per document, as returned by ``TokenStore.read``. The
    output ``ids`` use the same encoding, padded to ``sequence_length``. For attention masks,
    ``doc_ids`` and ``starts`` mark where each chunk begins and ``n_tokens`` where the last ends.

    The job fails if a chunk's token ids are missing or too short, since every later chunk would be
    misaligned. Empty input gives no sequences.
    """
    n_bytes = col("length") * _ID_BYTES
    chunk_ids = substring("ids", col("doc_offset") * _ID_BYTES + 1, n_bytes)
    error_message = format_string(
        "document %s has fewer ids than were packed", "doc_id"
    )
    validated_ids = when(F.length(chunk_ids) == n_bytes, chunk_ids).otherwise(
        raise_error(error_message)
    )
    with_ids = placements.join(tokens.select("doc_id", "ids"), "doc_id", "left")
    sorted_chunks = sort_array(collect_list(struct("sequence_offset", "doc_id")))
    content = expr("listagg(ids) WITHIN GROUP (ORDER BY sequence_offset)")
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    sequences = with_ids.withColumn("ids", validated_ids).groupBy(
        "sequence_id", "sequence_length"
    )
    return sequences.agg(
        F.sum("length").alias("n_tokens"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["sequence_offset"].alias("starts"),
        rpad(content, col("sequence_length") * _ID_BYTES, padding).alias("ids"),
    )
