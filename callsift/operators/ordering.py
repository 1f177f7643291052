"""Row numbers and running totals over groups too large for one task.

A window partitioned by label or by model runs in only a few tasks. These operators instead
range-partition the rows into slices of roughly equal size, process each slice independently, and
compute the starting offsets from one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from callsift.functions.arrays import array_literal, count_leading
from callsift.runtime import (
    coalesce_for_quantiles,
    materialize_lookup_table,
    materialize,
    get_shuffle_partitions,
)

SLICE = "_slice"
POSITION = "_position"
MAX_VALUE_SLICES = 10_000


def hash_prefixed_sort_key(*columns: str) -> list[str | Column]:
    """Prefix grouping columns with their hash. Use only when group order does not matter.

    Spark sorts fastest when keys differ in their first eight bytes, which is not the case for
    strings with a long common prefix.
    """
    return [xxhash64(*columns), *columns]


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str | Column], distinct: bool = False
) -> DataFrame:
    """Range-partition and sort the rows, adding ``SLICE`` and a consecutive ``POSITION`` within it.

    Spark samples the range boundaries, so the result is materialized to keep them stable.
    Duplicates share a slice, so ``distinct`` adds no shuffle when ordering by plain columns.
    """
    sliced_df = df.repartitionByRange(*order_by)
    sorted_df = (sliced_df.distinct() if distinct else sliced_df).sortWithinPartitions(
        *order_by
    )
    return materialize(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
        )
    )


def quantile_slice_id(
    df: DataFrame, value: Column, n_slices: int | None = None
) -> Column:
    """Bucket a numeric value by its approximate quantiles, returning a non-decreasing slice ID.

    The boundaries become literals in the query plan, so no materialization is needed. They affect
    only how the work is partitioned, never the final result.
    """
    n_slices = n_slices or min(
        4 * get_shuffle_partitions(df.sparkSession), MAX_VALUE_SLICES
    )
    probabilities = [i / n_slices for i in range(1, n_slices)]
    values_df = coalesce_for_quantiles(df.select(value.alias("value")))
    bounds = values_df.approxQuantile("value", probabilities, min(0.01, 0.5 / n_slices))
    return count_leading(
        array_literal(bounds, "double"), lambda bound: bound < value, n_slices
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group. ``order_by`` should have no ties."""
    sliced_df = assign_range_slices(df, [*by, *order_by]).withColumn(
        "_span", struct(*by, SLICE)
    )
    spans_df = sliced_df.groupBy("_span").agg(
        count("*").alias("size"), F.min(POSITION).alias("first")
    )
    window = Window.partitionBy(*(f"_span.{key}" for key in by)).orderBy(
        f"_span.{SLICE}"
    )
    offset = F.sum("size").over(window) - col("size") - col("first")
    offsets_df = materialize_lookup_table(
        spans_df.select("_span", offset.alias("_shift"))
    )
    row_number = col(POSITION) + col("_shift")
    return sliced_df.join(offsets_df, "_span").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_totals(
    sliced_df: DataFrame, by: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running sum) and ``<col>_total`` per group for each column.

    The input requires a ``SLICE`` that is non-decreasing along ``order_by``. To avoid a join, each
    slice is prepended with an offset row holding the sum of the preceding slices.
    """
    sums_df = sliced_df.groupBy(*by, SLICE).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    window = Window.partitionBy(*by)
    offsets = {
        name: F.sum(name).over(window.orderBy(SLICE)) - col(name) for name in columns
    }
    group_totals = {f"{name}_total": F.sum(name).over(window) for name in columns}
    offsets_df = (
        sums_df.withColumns(group_totals)
        .withColumns(offsets)
        .withColumn("_opens", lit(True))
    )
    running_window = (
        Window.partitionBy(*by, SLICE)
        .orderBy(asc_nulls_last("_opens"), order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_through": F.sum(name).over(running_window) for name in columns
    }
    totals = {name: first(name).over(running_window) for name in group_totals}
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter(col("_opens").isNull())
        .drop("_opens", SLICE)
    )
