"""Final stage of the Jaccard join: verify candidate groups by exact shingle comparison.

The unit of work is a tile: one block of a group compared with itself or with another block. Each
tile emits only enough edges to connect the matches it finds. A small group is a single tile. A
large group is first hash-partitioned into blocks twice, which connects most of it at linear cost;
then only the members outside its largest component are compared with the rest.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from callsift.functions.numeric import integer_divide
from callsift.llm.components import connected_components
from callsift.llm.pigeonhole import Similarity
from callsift.llm.shingles import Shingles
from callsift.runtime import (
    materialize_lookup_table,
    materialize,
    get_shuffle_partitions,
)

# Approximate upper limits on the number of shingles and documents per block.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_000
# When spare parallelism is available, blocks shrink to as few as this many documents.
MIN_BLOCK_DOCUMENTS = 100

_COLUMNS_AT_ONCE = 4_096


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left/right pair of sets by binary matrix products."""
    shingles = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    set_indices = set_indices[shared_mask]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _COLUMNS_AT_ONCE):
        in_chunk = (start <= columns) & (columns < start + _COLUMNS_AT_ONCE)
        matrix = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, n_columns - start)), np.float32
        )
        matrix[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps


def compare_tile(
    tile: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, and a boolean matrix of matching pairs."""
    sets = Shingles.of(tile["text"].combine_chunks(), similarity.width).exact_sets()
    sizes = np.array(list(map(len, sets)))
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_row", "in_column")
    )
    is_match = similarity.holds(
        intersection_sizes(sets, left, right), sizes[left, None] + sizes[right]
    )
    return left, right, is_match


def _find_tile_components(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by("doc_id")
    left, right, is_match = compare_tile(tile, similarity)
    roots = np.arange(len(tile))
    for row in np.flatnonzero(is_match.any(axis=1)):
        roots_to_merge = roots[np.append(right[is_match[row]], left[row])]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    doc_ids = tile["doc_id"].to_numpy()
    return pa.table({"node": doc_ids, "other": doc_ids[roots]}).filter(
        doc_ids != doc_ids[roots]
    )


def apply_per_tile(
    tiles: DataFrame,
    candidates: DataFrame,
    step: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to each tile, assigning tiles to partitions round-robin.

    Each member's text is joined once, then replicated to all of its ``tiles``.
    """

    def apply(tile: pa.Table) -> pa.Table:
        return step(tile)

    passthrough_cols = tiles.drop("tiles").columns
    exploded = tiles.join(candidates, "doc_id").select(
        *passthrough_cols, "text", inline("tiles")
    )
    n_partitions = get_shuffle_partitions(exploded.sparkSession)
    column = col("column")
    round_robin_key = (
        F.hash("group") + integer_divide(column * (column + 1), 2) + col("row")
    )
    assigned = exploded.withColumn(
        "task", pmod(round_robin_key, n_partitions).cast("int")
    )
    by_tile = assigned.repartitionById(n_partitions, "task").groupBy(
        "task", "group", "row", "column"
    )
    return by_tile.applyInArrow(apply, schema)


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    find_edges = partial(_find_tile_components, similarity=similarity)
    return apply_per_tile(tiles, candidates, find_edges, "node bigint, other bigint")


def _tile_struct(
    row: Column, column: Column, in_row: Column, in_column: Column
) -> Column:
    fields = {"row": row, "column": column, "in_row": in_row, "in_column": in_column}
    return struct(*(value.alias(name) for name, value in fields.items()))


def tiles_for_block(block: Column, start: Column, stop: Column) -> Column:
    """Return the tiles that pair ``block`` with each block in ``[start, stop)``."""
    return transform(
        sequence(start, stop - 1),
        lambda other: _tile_struct(
            least(block, other), greatest(block, other), block <= other, block >= other
        ),
    )


def count_blocks(members: DataFrame, counted: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the members matching ``counted``."""
    weight = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    blocks_for_capacity = ceil(F.sum(when(counted, least(weight, lit(1.0)))))
    blocks_for_all_tasks = math.isqrt(2 * get_shuffle_partitions(members.sparkSession))
    blocks_for_parallelism = least(
        ceil(count_if(counted) / MIN_BLOCK_DOCUMENTS), lit(blocks_for_all_tasks)
    )
    return greatest(blocks_for_capacity, blocks_for_parallelism)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    def build_tile(salt: Column) -> Column:
        block = pmod(xxhash64("doc_id", salt), "n_blocks")
        return _tile_struct(2 * block + salt, lit(0), lit(True), lit(True))

    salts = sequence(lit(1), least("n_blocks", lit(2)))
    return members.select(
        "group", "doc_id", transform(salts, build_tile).alias("tiles")
    )


def _tiles_across_blocks(
    members: DataFrame, initial_components: DataFrame
) -> DataFrame:
    """Tile the pairs that include a probe and a member outside the group's largest component.

    Blocks are ordered by category: 0 inside and index-only, 1 inside and probing, 2 outside and
    probing, 3 outside and index-only. Each category is then compared with one contiguous range of
    blocks.
    """
    labeled = members.join(
        initial_components.toDF("doc_id", "component"), "doc_id", "left"
    )
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "doc_id"))
    )
    component_sizes = labeled.groupBy("group", "component").count()
    largest = max_by("component", struct("count", "component")).alias("core")
    largest_components = materialize_lookup_table(
        component_sizes.groupBy("group").agg(largest)
    )
    probe_flag = col("probes").cast("int")
    category = when(col("component") == col("core"), probe_flag).otherwise(
        3 - probe_flag
    )
    labeled = labeled.join(largest_components, "group").withColumn("kind", category)

    block_counts = [count_blocks(labeled, col("kind") == i) for i in range(4)]
    bounds = array(*(sum(block_counts[:i], lit(0)) for i in range(5))).alias("bounds")
    labeled = labeled.join(
        materialize_lookup_table(labeled.groupBy("group").agg(bounds)), "group"
    )

    def get_bound(*index_by_category: int) -> Column:
        return col("bounds")[lit(list(index_by_category))[col("kind")]]

    block = get_bound(0, 1, 2, 3) + pmod(
        xxhash64("doc_id"), get_bound(1, 2, 3, 4) - get_bound(0, 1, 2, 3)
    )
    start = get_bound(2, 2, 0, 1)
    stop = get_bound(3, 4, 4, 3)
    tiles = tiles_for_block(block, start, stop)
    return labeled.filter(start < stop).select("group", "doc_id", tiles.alias("tiles"))


def verified_components(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``connected_components`` of all verified matches within the groups."""
    members = materialize(members.join(candidates.select("doc_id", "size"), "doc_id"))
    block_counts = members.groupBy("group").agg(
        count_blocks(members, lit(True)).alias("n_blocks")
    )
    members = members.join(materialize_lookup_table(block_counts), "group")
    initial_components = connected_components(
        _find_verified_links(_tiles_within_blocks(members), candidates, similarity)
    )
    multi_block_members = members.filter(col("n_blocks") > 1)
    if multi_block_members.isEmpty():
        return initial_components
    return connected_components(
        initial_components.union(
            _find_verified_links(
                _tiles_across_blocks(multi_block_members, initial_components),
                candidates,
                similarity,
            )
        )
    )
