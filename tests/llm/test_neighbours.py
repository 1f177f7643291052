"""Tests for the nearest-neighbour index against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from callsift.llm import neighbours, queries
from callsift.llm.hnsw import NO_NODE, HnswGraph
from callsift.llm.neighbours import (
    BUILD_BEAM,
    DEGREE,
    ROWS_PER_SHARD,
    SEARCH_BEAM,
    NeighbourIndex,
)
from tests.support import dataset_path, session_settings, collect_sorted_tuples

VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<double>, shard string, dimension string"
)


@pytest.fixture
def embeddings(frame):
    return lambda rows: frame(
        [(*row, "clash", "clash") for row in rows], VECTORS_SCHEMA
    )


def brute_force_knn(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> set[tuple[int, int]]:
    pairs = set()
    for query_id in query_ids:
        order = np.linalg.norm(vectors - vectors[query_id], axis=1).argsort(
            kind="stable"
        )
        pairs |= {(query_id, int(vec_id)) for vec_id in order[order != query_id][:k]}
    return pairs


def test_full_shard_of_random_vectors_meets_recall_target():
    points = (
        np.random.default_rng(0).normal(size=(ROWS_PER_SHARD, 64)).astype(np.float32)
    )
    graph = HnswGraph.build(points, DEGREE, BUILD_BEAM)
    assert [layer.shape for layer in graph.layers] == [
        (8_192, 32),
        (512, 16),
        (32, 16),
        (2, 16),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            links = [link for link in row if link != NO_NODE]
            assert (
                links
                and len({node, *links}) == len(links) + 1
                and max(links) < len(layer)
            )
    query_ids = range(0, len(points), 50)
    results = graph.search(points[query_ids], SEARCH_BEAM)[:, :11]
    pairs = {
        (query_id, int(vec_id))
        for query_id, row in zip(query_ids, results)
        for vec_id in row
    }
    ground_truth = brute_force_knn(points, query_ids)
    assert len(pairs & ground_truth) > 0.93 * len(ground_truth)


def test_merges_shard_results_with_duplicates_and_dense_cluster(
    embeddings, folder, many_slices
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 16)) + 1e6
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 1e-3 * rng.normal(size=(500, 16))
    vectors_df = embeddings(enumerate(vectors.tolist()))
    index = NeighbourIndex.build(vectors_df, folder, rows_per_shard=700)
    query_df = vectors_df.filter("vec_id < 300")
    ground_truth = brute_force_knn(vectors, range(300))
    results = index.search(query_df).collect()
    recall = len({(row.query_id, row.vec_id) for row in results} & ground_truth) / len(
        ground_truth
    )
    assert recall > 0.97 and index.recall(query_df) == pytest.approx(recall)
    assert (
        set(
            collect_sorted_tuples(
                index.search(query_df, beam_width=None), "query_id", "vec_id"
            )
        )
        == ground_truth
    )
    for row in results:
        assert row.distance == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


@pytest.mark.parametrize("slab_bytes", [1, 5_000, 1 << 30])
def test_results_are_independent_of_chunk_size(
    spark, embeddings, folder, monkeypatch, slab_bytes
):
    monkeypatch.setattr(neighbours, "SLAB_BYTES", slab_bytes)
    vectors = np.random.default_rng(2).integers(1, 4, size=(60, 3)).astype(float)
    vectors_df = embeddings([*enumerate(vectors.tolist()), (60, [1.0]), (61, [2.0])])
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        results = NeighbourIndex.build(vectors_df, folder, rows_per_shard=2).search(
            vectors_df
        )
        pairs = collect_sorted_tuples(results, "query_id", "vec_id")
    assert pairs == sorted(brute_force_knn(vectors, range(60)) | {(60, 61), (61, 60)})


def test_invalid_vectors_ties_and_fewer_than_k_neighbours(embeddings, folder):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (4, [1e38, 1.0]),
        (5, [7.0]),
    ]
    vectors_df = embeddings(
        [
            *valid_rows,
            valid_rows[1],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ]
    )
    results = collect_sorted_tuples(
        NeighbourIndex.build(vectors_df, folder).search(vectors_df)
    )
    assert results[:3] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 1e38)]
    assert [row[0] for row in results] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


def test_empty_input(embeddings, folder):
    index = NeighbourIndex.build(embeddings([]), folder)
    query_df = embeddings([(1, [1.0])])
    assert index.search(query_df).isEmpty() and index.recall(query_df) == 1


def test_query_meets_recall_target(spark):
    table = pq.read_table(f"{dataset_path('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist())
    ground_truth = brute_force_knn(vectors, range(0, len(vectors), 100))
    results = collect_sorted_tuples(
        queries.nearest_neighbours(spark, dataset_path("sf0.1")), "query_id", "vec_id"
    )
    assert len(results) == len(ground_truth) and len(
        ground_truth.intersection(results)
    ) > 0.95 * len(ground_truth)
