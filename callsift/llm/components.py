"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014).

A node's edges are only combined in a partially aggregated minimum and a join that Spark can split,
so a very large component never overloads one task. Iterations are logarithmic in component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from callsift.runtime import materialize


def _compute_neighbour_stats(edges_df: DataFrame) -> DataFrame:
    """Compute and materialize each node's minimum neighbour and degree."""
    symmetric_df = edges_df.union(edges_df.select("other", "node"))
    agg_exprs = F.min("other").alias("smallest"), count("*").alias("n_links")
    return materialize(
        symmetric_df.groupBy(col("node").alias("centre")).agg(*agg_exprs)
    )


def _large_star(edges_df: DataFrame, neighbour_stats_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(neighbour_stats_df, col("other") == col("centre"))
    return joined_df.select("node", least("centre", "smallest").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        edges_df.join(min_neighbour_df, "node")
        .select("other", "smallest")
        .union(min_neighbour_df)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum ID (``other``).

    The minimum node of a component has no output row. Each iteration is materialized to shared
    scratch storage. There is no limit on node degree.
    """
    while True:
        oriented_df = edges_df.toDF("a", "b").select(
            greatest("a", "b"), least("a", "b")
        )
        edges_df = materialize(
            oriented_df.toDF("node", "other").filter("node > other").distinct()
        )
        neighbour_stats_df = _compute_neighbour_stats(edges_df)
        if neighbour_stats_df.filter("smallest < centre AND n_links > 1").isEmpty():
            return edges_df
        edges_df = _small_star(_large_star(edges_df, neighbour_stats_df))
