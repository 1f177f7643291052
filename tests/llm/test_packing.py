"""Sequence packing assigns every token exactly once, with minimal padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from callsift.llm import queries
from callsift.llm.packing import COSTS, best_fit, fill_sequences, pack
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import dataset_path, collect_sorted_tuples

LENGTHS_SCHEMA = (
    "doc_id bigint, length bigint, count string, number string, shard string"
)
SMALL_COSTS = {4: 6.0, 10: 11.0, 16: 24.0}


def brute_force_packing(lengths: list[int], costs: dict[int, float]) -> list[tuple]:
    capacities, used, placements = [], [], []
    for index, length in enumerate(lengths):
        candidates = [
            (size - used[n], n)
            for n, size in enumerate(capacities)
            if size - used[n] >= length
        ]
        if not candidates:
            remaining, sizes = sum(lengths[index:]), [
                size for size in costs if size >= length
            ]
            capacities.append(
                min(sizes, key=lambda size: costs[size] / min(size, remaining))
            )
            used.append(0)
        sequence_id = min(candidates)[1] if candidates else len(capacities) - 1
        placements.append((sequence_id, used[sequence_id]))
        used[sequence_id] += length
    return [
        (n, min(size for size in costs if size >= used[n]), offset)
        for n, offset in placements
    ]


def test_best_fit_matches_hand_computed_placements():
    # 12 needs a size-16 sequence. 7 opens size 10 (cheapest per token), the first 3's best fit.
    assert best_fit([12, 7, 3, 3, 2], SMALL_COSTS) == [
        *[(0, 16, 0), (1, 10, 0), (1, 10, 7), (0, 16, 12)],
        (2, 4, 0),
    ]
    # Each 6 opens a size-10 sequence, which shrinks to size 7 because nothing else fits in it.
    assert best_fit([6, 6, 6], {7: 9.0, 10: 10.0}) == [(0, 7, 0), (1, 7, 0), (2, 7, 0)]


@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_brute_force(lengths):
    assert best_fit(lengths, SMALL_COSTS) == brute_force_packing(lengths, SMALL_COSTS)


def check_contiguous_spans(spans: list[tuple[int, int]]) -> int:
    """Assert that spans start at 0 with no gaps or overlaps, and return the end offset."""
    end = 0
    for start, length in sorted(spans):
        assert start == end
        end += length
    return end


def test_pack_assigns_each_token_once_regardless_of_partitioning(frame, many_slices):
    rng = random.Random(0)
    doc_lengths = [(n, int(rng.lognormvariate(5.5, 1.2)) + 1) for n in range(3_000)]
    doc_lengths += [
        (-1, 8_192),
        (-2, 8_193),
        (-3, 10_000_000),
        (None, 5),
        *[(-4, 100)] * 1_500,
    ]
    df = frame(
        [(*row, "", "", "") for row in [*doc_lengths, (-5, 0), (-6, None)]],
        LENGTHS_SCHEMA,
    )
    packed = pack(df, pieces_per_shard=1_000)
    assert collect_sorted_tuples(packed) == collect_sorted_tuples(
        pack(df.repartition(5), pieces_per_shard=1_000)
    )

    doc_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for (
        doc_id,
        copy,
        doc_offset,
        length,
        sequence_id,
        size,
        offset,
    ) in collect_sorted_tuples(packed):
        doc_spans[doc_id, copy].append((doc_offset, length))
        sequence_spans[sequence_id, size].append((offset, length))
    assert Counter(
        (key[0], check_contiguous_spans(spans)) for key, spans in doc_spans.items()
    ) == Counter(doc_lengths)
    assert all(
        len(spans) == -(-check_contiguous_spans(spans) // 8_192)
        for spans in doc_spans.values()
    )
    for (_, size), spans in sequence_spans.items():
        assert size == min(
            capacity for capacity in COSTS if capacity >= check_contiguous_spans(spans)
        )
    assert sum(length for _, length in doc_lengths) > 0.99 * sum(
        size for _, size in sequence_spans
    )
    shard_counts = packed.groupBy(shiftright("sequence_id", 32)).count()
    assert shard_counts.agg(F.max("count")).first()[0] < 1_200


def test_fill_sequences_writes_each_piece_at_its_offset(frame, many_slices):
    rng, pad_id = np.random.default_rng(0), 70_001
    ids_by_doc = {
        n: rng.integers(0, 70_000, rng.integers(1, 40), "<u4") for n in range(100)
    }
    rows = [(n, ids.tobytes(), len(ids)) for n, ids in ids_by_doc.items()]
    tokens = frame(rows, "doc_id bigint, ids binary, length bigint")
    packed = pack(
        tokens.union(tokens.filter("doc_id < 30")), SMALL_COSTS, pieces_per_shard=50
    )
    pieces_by_sequence = defaultdict(list)
    for row in packed.orderBy("sequence_offset").collect():
        pieces_by_sequence[row.sequence_id].append(row)

    sequences = fill_sequences(packed, tokens, pad_id).collect()
    assert sorted(row.sequence_id for row in sequences) == sorted(pieces_by_sequence)
    for sequence in sequences:
        pieces = pieces_by_sequence[sequence.sequence_id]
        content = [
            token_id
            for row in pieces
            for token_id in ids_by_doc[row.doc_id][row.doc_offset :][: row.length]
        ]
        padding = [pad_id] * (sequence.sequence_length - sequence.n_tokens)
        assert np.frombuffer(sequence.ids, "<u4").tolist() == content + padding
        assert sequence.doc_ids == [row.doc_id for row in pieces]
        assert sequence.starts == [row.sequence_offset for row in pieces]

    assert fill_sequences(packed.limit(0), tokens, pad_id).isEmpty()
    with pytest.raises(SparkRuntimeException, match="document 7 has fewer ids"):
        fill_sequences(packed, tokens.filter("doc_id != 7"), pad_id).collect()


def test_pack_words_handles_edge_cases_and_empty_input(documents):
    packed = (
        queries.pack_words(documents(enumerate(EDGE_CASE_TEXTS)))
        .groupBy("doc_id")
        .sum("length")
    )
    assert [total for _, total in sorted(packed.collect())] == [
        1,
        1,
        1,
        4,
        2,
        3,
        2,
        700_001,
    ]
    assert queries.pack_words(documents([])).isEmpty()


def test_packed_sequences_query_includes_all_documents(spark):
    packed = queries.packed_sequences(spark, dataset_path("sf0.01"))
    docs = spark.read.parquet(f"{dataset_path('sf0.01')}/documents.parquet")
    assert collect_sorted_tuples(
        packed.filter("doc_offset = 0"), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")
