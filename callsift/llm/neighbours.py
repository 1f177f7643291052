"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clustered data causes no skew.
Each shard is stored as one row of flat arrays. To search, a task loads a group of shards (the
``slab`` column) and streams blocks of queries through it. The top-k results of each shard are
merged within the group and then per query, so queries and results are shuffled once per shard group
rather than once per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from callsift.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from callsift.llm.rows import deduplicate_by_id
from callsift.llm.texts import lengths_to_offsets
from callsift.runtime import (
    materialize_lookup_table,
    scratch_scope,
    get_shuffle_partitions,
)

ROWS_PER_SHARD = 8_192
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128
SLAB_BYTES = 192 << 20

# In memory, a row holds each component in both double and single precision, plus its id and edges.
_COMPONENT_BYTES, _ROW_BYTES = 12, 160
_SHARD = (
    "dimension int, shard int, vectors array<double>, ids array<bigint>, id_starts array<bigint>, "
    "layer_sizes array<bigint>, neighbours array<array<int>>"
)
_FOUND = "query_id bigint, vec_id bigint, distance double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = vectors.filter(is_finite & exists(embedding, lambda x: x != 0))
    rows = valid.select(
        col("vec_id").cast("bigint"), embedding, F.size(embedding).alias("dimension")
    )
    return deduplicate_by_id(rows.dropna(), "vec_id")


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int, name: str
) -> DataFrame:
    """Add a hash partition id column that splits each dimension's vectors roughly evenly."""
    n_partitions = ceil(count("*") / rows_per_partition).alias("n_parts")
    with_counts = vectors.join(
        materialize_lookup_table(vectors.groupBy("dimension").agg(n_partitions)),
        "dimension",
    )
    return with_counts.withColumn(name, pmod(xxhash64("vec_id"), "n_parts").cast("int"))


def _normalize_vectors(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale vectors so that single precision is sufficient for graph traversal."""
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip((vectors - centre) / scale, -1e15, 1e15).astype(np.float32)


def _build_shard(rows: pa.Table, degree: int, beam_width: int, seed: int) -> pa.Table:
    """Build a shard's HNSW graph and serialize it as a single row.

    Duplicate vectors share a node, since a cluster of duplicates would trap the search.
    """
    rows = rows.sort_by("vec_id")
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    distinct, inverse = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(seed).permutation(len(distinct))
    distinct = distinct[permutation]
    nodes = permutation.argsort()[inverse.ravel()]
    graph = HnswGraph.build(_normalize_vectors(distinct, distinct), degree, beam_width)
    return pa.table(
        {
            "dimension": rows["dimension"][:1],
            "shard": rows["shard"][:1],
            "vectors": [distinct.ravel()],
            "ids": [rows["vec_id"].to_numpy()[nodes.argsort(kind="stable")]],
            "id_starts": [lengths_to_offsets(np.bincount(nodes))],
            "layer_sizes": [list(map(len, graph.layers))],
            "neighbours": [[layer.ravel() for layer in graph.layers]],
        }
    )


class _Shard:
    def __init__(self, row: pa.StructScalar):
        self._vectors = (
            row["vectors"].values.to_numpy().reshape(-1, row["dimension"].as_py())
        )
        self._ids = row["ids"].values.to_numpy()
        self._id_starts = row["id_starts"].values.to_numpy()
        layers = zip(row["neighbours"].values, row["layer_sizes"].as_py(), strict=True)
        self._graph = HnswGraph(
            _normalize_vectors(self._vectors, self._vectors),
            [edges.values.to_numpy().reshape(size, -1) for edges, size in layers],
        )

    def answer(
        self, block: pa.StructScalar, k: int, beam_width: int | None
    ) -> pa.RecordBatch:
        """Return this shard's top ``k`` per query, by brute force if ``beam_width`` is ``None``."""
        query_ids = block["ids"].values.to_numpy()
        queries = block["vectors"].values.to_numpy().reshape(len(query_ids), -1)
        if beam_width is None:
            candidates = [np.arange(len(self._vectors))] * len(queries)
        else:
            normalized = _normalize_vectors(queries, self._vectors)
            candidates = self._graph.search(normalized, max(beam_width, k + 1))
        ids, distances = zip(
            *map(partial(self._nearest, k), query_ids, queries, candidates)
        )
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        columns = [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)]
        return pa.record_batch(columns, names=["query_id", "vec_id", "distance"])

    def _nearest(
        self, k: int, query_id: int, query: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = nodes[nodes != NO_NODE]
        starts = self._id_starts[nodes]
        counts = np.minimum(self._id_starts[nodes + 1] - starts, k + 1)
        ids = self._ids[
            np.repeat(starts - lengths_to_offsets(counts)[:-1], counts)
            + range(counts.sum())
        ]
        distances = np.repeat(
            np.linalg.norm(self._vectors[nodes] - query, axis=1), counts
        )
        order = np.lexsort((ids, distances))
        top_k = order[ids[order] != query_id][:k]
        return ids[top_k], distances[top_k]


def _merge_top_k(shard_results: list[pa.RecordBatch], k: int) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("query_id", "distance", "vec_id")]
    candidates = pa.Table.from_batches(shard_results).sort_by(sort_keys)
    query_ids = candidates["query_id"].to_numpy()
    return candidates.filter(
        np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
    )


def _search_query_blocks(
    k: int, beam_width: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard group's top ``k`` per query. Shard rows must precede their query blocks."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group_rows in groupby(
        rows, lambda row: (row["slab"].as_py(), row["dimension"].as_py())
    ):
        shards = []
        for row in group_rows:
            if not row["block"].is_valid:
                shards.append(_Shard(row))
            elif shards:
                shard_results = [shard.answer(row, k, beam_width) for shard in shards]
                yield from _merge_top_k(shard_results, k).to_batches()


def _count_shard_groups(shards: DataFrame) -> DataFrame:
    """Return ``n_slabs`` per dimension: enough shard groups to fit in memory and use every task."""
    row_bytes = col("dimension").cast("bigint") * _COMPONENT_BYTES + _ROW_BYTES
    min_groups = ceil(F.sum(F.size("ids") * row_bytes) / SLAB_BYTES)
    target_groups = greatest(
        min_groups, lit(get_shuffle_partitions(shards.sparkSession))
    )
    n_groups = least(target_groups, F.max("shard") + 1).cast("int")
    return materialize_lookup_table(
        shards.groupBy("dimension").agg(n_groups.alias("n_slabs"))
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A persisted nearest neighbour index over ``vec_id, embedding`` rows.

    Vectors that are null, empty or all zero, have a null or non-finite component, or have a null id
    are dropped from both the index and the queries. Rows are deduplicated by id. Only vectors of
    the same dimension are compared.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        rows_per_shard: int = ROWS_PER_SHARD,
        degree: int = DEGREE,
        beam_width: int = BUILD_BEAM,
        seed: int = 0,
    ) -> Self:
        """Index all valid vectors in a new directory. Empty input gives an empty index."""

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, degree, beam_width, seed)

        spark = vectors.sparkSession
        with scratch_scope():
            sharded = _assign_partitions(
                _filter_valid_vectors(vectors), rows_per_shard, "shard"
            )
            partitioned = sharded.repartitionById(
                get_shuffle_partitions(spark), "shard"
            )
            shards = partitioned.groupBy("shard", "dimension").applyInArrow(
                build_shard, _SHARD
            )
            # Write one large shard row per file, since Parquet buffers and reads many rows at once.
            shards.write.option("maxRecordsPerFile", 1).parquet(path)
        return cls(spark, path)

    def search(
        self, queries: DataFrame, k: int = 10, beam_width: int | None = SEARCH_BEAM
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, distance`` for each query's ``k`` nearest neighbours.

        Self-matches are excluded. Distances are exact, in double precision, and ties are broken by
        the smaller id. A wider beam improves recall; ``beam_width=None`` runs a brute-force search.
        """
        shards = self.spark.read.schema(_SHARD).parquet(self.path)
        block_rows = collect_list(struct("vec_id", "embedding"))
        query_blocks = (
            _assign_partitions(
                _filter_valid_vectors(queries), SEARCH_BATCH_SIZE, "block"
            )
            .groupBy("dimension", "block")
            .agg(
                block_rows["vec_id"].alias("ids"),
                flatten(block_rows["embedding"]).alias("vectors"),
            )
        )
        group_counts = _count_shard_groups(shards)
        grouped_shards = shards.join(group_counts, "dimension").withColumn(
            "slab", pmod("shard", "n_slabs")
        )
        group_ids = explode(sequence(lit(0), col("n_slabs") - 1))
        replicated_queries = query_blocks.join(group_counts, "dimension").withColumn(
            "slab", group_ids
        )
        candidates = (
            grouped_shards.unionByName(replicated_queries, allowMissingColumns=True)
            .repartitionById(get_shuffle_partitions(self.spark), "slab")
            .sortWithinPartitions("slab", "dimension", asc_nulls_first("block"))
            .mapInArrow(partial(_search_query_blocks, k, beam_width), _FOUND)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.filter(col("rank") <= k)

    def recall(
        self, queries: DataFrame, k: int = 10, beam_width: int = SEARCH_BEAM
    ) -> float:
        """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k, beam_width).withColumn("is_found", lit(1))
        ground_truth = self.search(queries, k, None).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            coalesce(avg(zeroifnull("is_found")), lit(1.0))
        ).first()[0]
