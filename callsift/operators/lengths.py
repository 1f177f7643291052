"""Exact text length quantiles and shortest-quartile filtering.

Quantiles are computed from a histogram with one row per distinct length. A group with k distinct
lengths contains at least k(k-1)/2 tokens, so the histogram stays small relative to the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from callsift.functions.text import token_count
from callsift.runtime import materialize_lookup_table

FIRST_QUARTILE = 0.25


def with_token_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``token_count``, the number of whitespace-delimited tokens."""
    return df.withColumn("token_count", token_count(col(text_col)))


def length_histogram(
    df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and ``token_count`` as ``n_texts``, along with any extra aggregates.

    Null lengths keep their group in the histogram but are not counted in ``n_texts``.
    """
    return df.groupBy(*by, "token_count").agg(
        count("token_count").alias("n_texts"), *extra_aggs
    )


def with_quantile(
    histogram_df: DataFrame, by: Sequence[str], q: float, output_col: str
) -> DataFrame:
    """Add each group's exact, linearly interpolated ``q`` quantile to its histogram rows."""
    window = Window.partitionBy(*by)
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("n_texts").over(window.orderBy("token_count")),
            "_target": (F.sum("n_texts").over(window) - 1) * q,
        }
    )

    def length_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col("token_count"))).over(window)

    low = length_at(floor("_target"))
    high = length_at(ceil("_target"))
    quantile = low + (high - low) * (col("_target") - floor("_target"))
    return cumulative_df.withColumn(output_col, quantile).drop("_through", "_target")


def filter_shortest_quartile(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep rows at or below their group's first length ``quartile``; flag ``strictly_below``."""
    histogram_df = with_quantile(
        length_histogram(df, by), by, FIRST_QUARTILE, "quartile"
    )
    quartiles_df = materialize_lookup_table(
        histogram_df.select(*by, "quartile").distinct()
    )
    return (
        df.join(quartiles_df, list(by))
        .filter(col("token_count") <= col("quartile"))
        .withColumn("strictly_below", col("token_count") < col("quartile"))
    )
