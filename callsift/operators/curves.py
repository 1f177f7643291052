"""ROC and calibration curves over scored rows ``(label, score)``, per group.

Exact curves count rows per distinct score and compute running totals partitioned by score range,
so no group has to fit in a single task. Approximate curves take their thresholds from a quantile
sketch and shuffle only counts; the values reported at those thresholds are still exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from callsift.functions.arrays import array_literal, count_leading
from callsift.functions.numeric import integer_divide
from callsift.operators.ordering import SLICE, with_running_totals, quantile_slice_id
from callsift.runtime import coalesce_for_quantiles, materialize_lookup_table

N_BINS = 10
N_ROC_STEPS = 100
# The rank error of an approximate quantile is at most the group's row count / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(col("label").isin(0, 1) & col("score").isNotNull())


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per score, with running totals by descending score."""
    valid_scores = _filter_valid_scores(scored)
    score_counts = valid_scores.groupBy(*by, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    sliced = score_counts.withColumn(
        SLICE, -quantile_slice_id(valid_scores, col("score"))
    )
    return with_running_totals(sliced, by, desc("score"), ["positives", "negatives"])


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return true and false positive counts and rates at every distinct score."""
    return _cumulative_counts_by_score(scored, by).select(
        *by,
        col("score").alias("threshold"),
        col("positives_through").alias("true_positives"),
        col("negatives_through").alias("false_positives"),
        try_divide("positives_through", "positives_total").alias("tpr"),
        try_divide("negatives_through", "negatives_total").alias("fpr"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ROC AUC: the probability that a positive ranks above a negative (ties count 0.5)."""
    positives_above = col("positives_through") - col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        _cumulative_counts_by_score(scored, by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            try_divide(F.sum(col("negatives") * positives_above), n_pairs).alias(
                "roc_auc"
            ),
        )
    )


def calibration_curve(
    scored: DataFrame, by: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Return the mean score and fraction of positives in exact, right-closed quantile bins.

    Edge k is below a score if and only if its position k(n - 1) / n_bins is less than the number
    of lower-scoring rows. Bins are therefore assigned by integer arithmetic, without interpolation.
    """
    n_rows, cum_rows, total_rows = (
        col(f"positives{suffix}") + col(f"negatives{suffix}")
        for suffix in ("", "_through", "_total")
    )
    n_lower = total_rows - cum_rows
    bin_no = when(
        n_lower > 0, integer_divide(n_lower * n_bins - 1, total_rows - 1)
    ).otherwise(0)
    return (
        _cumulative_counts_by_score(scored, by)
        .groupBy(*by, bin_no.cast("int").alias("bin_no"))
        .agg(
            F.sum(n_rows).alias("n_rows"),
            (F.sum(n_rows * col("score")) / F.sum(n_rows)).alias("mean_score"),
            (F.sum("positives") / F.sum(n_rows)).alias("positive_share"),
        )
    )


def _approx_quantile_bins(
    scored: DataFrame,
    by: Sequence[str],
    quantiles: Sequence[float],
    assign_bin: Callable[[Column], Column],
) -> DataFrame:
    """Return label counts and the mean score per group and approximate quantile ``edge``.

    ``assign_bin`` takes the group's array of edges and returns each row's bin index.
    """
    valid_scores = _filter_valid_scores(scored)
    edges = percentile_approx(
        "score", array_literal(quantiles, "double"), SKETCH_ACCURACY
    )
    group_edges = materialize_lookup_table(
        coalesce_for_quantiles(valid_scores.select(*by, "score"))
        .groupBy(*by)
        .agg(count("*").alias("group_rows"), edges.alias("edges"))
    )
    binned = valid_scores.join(group_edges, list(by)).select(
        *by, assign_bin(col("edges")).alias("number"), "score", "label"
    )
    all_bins = group_edges.select(
        *by, "group_rows", posexplode("edges").alias("number", "edge")
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*by, "number")
        .agg(
            F.max("group_rows").alias("group_rows"),
            F.max("edge").alias("edge"),
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            avg("score").alias("mean_score"),
        )
    )


def approx_calibration_curve(
    scored: DataFrame, by: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Return a calibration curve whose bins end at approximate quantiles, including empty bins."""
    bins = _approx_quantile_bins(
        scored,
        by,
        [(i + 1) / n_bins for i in range(n_bins)],
        lambda edges: count_leading(edges, lambda edge: edge < col("score"), n_bins),
    )
    n_rows = col("positives") + col("negatives")
    return bins.select(
        *by,
        col("number").alias("bin_no"),
        "group_rows",
        col("edge").alias("upper_edge"),
        n_rows.alias("n_rows"),
        "mean_score",
        try_divide("positives", n_rows).alias("positive_share"),
    )


def approx_roc_curve(
    scored: DataFrame, by: Sequence[str], n_steps: int = N_ROC_STEPS
) -> DataFrame:
    """Return ``n_steps + 1`` ROC curve points, using approximate quantiles as thresholds."""
    points = _approx_quantile_bins(
        scored,
        by,
        [i / n_steps for i in range(n_steps + 1)],
        lambda edges: count_leading(
            edges, lambda edge: edge <= col("score"), n_steps + 1
        )
        - 1,
    )
    group_window = Window.partitionBy(*by)

    def cumulative_rate(count_col: str) -> Column:
        running_total = F.sum(count_col).over(group_window.orderBy(desc("number")))
        return try_divide(running_total, F.sum(count_col).over(group_window))

    return points.select(
        *by,
        col("number").alias("point_no"),
        "group_rows",
        col("edge").alias("threshold"),
        cumulative_rate("positives").alias("tpr"),
        cumulative_rate("negatives").alias("fpr"),
    )
