"""Count each document's near-duplicate links exactly, without materializing the pairs.

Components need only enough links to connect a group. Counts need them all, so each probe block is
compared with every block in its group. A pair sharing several groups is counted in the first only.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, when, xxhash64

from callsift.llm.pigeonhole import Similarity
from callsift.llm.verification import (
    compare_tile,
    count_blocks,
    intersection_sizes,
    apply_per_tile,
    tiles_for_block,
)
from callsift.runtime import materialize_lookup_table, materialize


def _shares_earlier_group(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share an earlier group in which either side is a probe."""
    group_lists = pa.concat_arrays(
        [*tile["probed_in"].chunks, *tile["member_of"].chunks]
    )
    codes = group_lists.flatten().dictionary_encode().indices.to_numpy()
    groups = np.split(codes, np.cumsum(group_lists.value_lengths().to_numpy()))[:-1]
    return (
        intersection_sizes(groups, left, right + len(tile))
        + intersection_sizes(groups, left + len(tile), right)
        > 0
    )


def _count_tile_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    left, right, linked = compare_tile(tile, similarity)
    linked &= ~_shares_earlier_group(tile, left, right)
    if tile["row"][0] == tile["column"][0]:
        linked = np.triu(linked, 1)
    copy_counts = tile["n_copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += linked @ copy_counts[right]
    link_counts[right] += copy_counts[left] @ linked
    return pa.table({"doc_id": tile["doc_id"], "n_others": link_counts}).filter(
        link_counts > 0
    )


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs with at least one probe. Probe blocks are numbered first."""
    is_probe = col("probes")
    n_probe_blocks = col("n_probing")
    n_index_blocks = col("n_listed")
    block_counts = members.groupBy("group").agg(
        count_blocks(members, is_probe).alias("n_probing"),
        count_blocks(members, ~is_probe).alias("n_listed"),
    )
    offset = when(is_probe, 0).otherwise(n_probe_blocks)
    n_blocks = when(is_probe, n_probe_blocks)
    block_id = offset + pmod(xxhash64("doc_id"), n_blocks.otherwise(n_index_blocks))
    tiles = tiles_for_block(
        block_id, lit(0), n_probe_blocks + when(is_probe, n_index_blocks).otherwise(0)
    )
    return members.join(materialize_lookup_table(block_counts), "group").select(
        "group", "doc_id", "n_copies", "member_of", "probed_in", tiles.alias("tiles")
    )


def count_links(
    members: DataFrame,
    candidates: DataFrame,
    copy_counts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return ``doc_id, n_others``, counting linked documents that have a different shingle set.

    ``copy_counts`` has ``doc_id, size, n_copies``: the number of documents each member represents.
    Members with no links are omitted.
    """
    window = Window.partitionBy("doc_id").orderBy("group")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_groups = {
        "member_of": collect_list("group").over(preceding),
        "probed_in": collect_list(when(col("probes"), col("group"))).over(preceding),
    }
    tiles = _build_all_tiles(
        materialize(members.join(copy_counts, "doc_id").withColumns(prior_groups))
    )
    count_fn = partial(_count_tile_links, similarity=similarity)
    partial_counts = apply_per_tile(
        tiles, candidates, count_fn, "doc_id bigint, n_others bigint"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n_others").alias("n_others"))
