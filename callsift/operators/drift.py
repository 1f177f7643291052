"""Input drift detection: compare text length distributions against the training baseline.

PSI and the KS test both take length histograms (see ``lengths.length_histogram``). The baseline
histogram is fitted once and embedded in each query plan as literals, which avoids a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from callsift.functions.arrays import array_literal, array_sum, count_leading
from callsift.operators.alerts import MODEL_DRIFT
from callsift.operators.lengths import length_histogram, with_token_count
from callsift.operators.monitoring import INSTANCE
from callsift.runtime import collect_bounded

PSI_BINS = 10
# Added to every bin proportion so the logarithm is defined for empty bins.
PSI_SMOOTHING = 1e-6
# PSI thresholds for slight drift (>=), significant drift (>=) and retraining (>).
SLIGHT_PSI = 0.1
SIGNIFICANT_PSI = 0.25
RETRAIN_PSI = 0.20
KS_SIGNIFICANCE = 0.05

# A corpus with more distinct lengths than this would contain texts of over a million words.
MAX_DISTINCT_LENGTHS = 1_000_000
# For z >= 0.2, further terms of the Kolmogorov series are below double precision.
_KS_TERMS = 25


@dataclass(frozen=True)
class Baseline:
    """Histogram of training text lengths: distinct lengths in ascending order and their counts."""

    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit on the non-null values of a ``token_count`` column."""
        histogram = length_histogram(df, []).filter(col("n_texts") > 0)
        pairs = sorted(
            collect_bounded(histogram, MAX_DISTINCT_LENGTHS, "distinct text lengths")
        )
        return cls(*np.array(pairs, np.int64).reshape(-1, 2).T)

    @classmethod
    def of_corpus(cls, corpus: DataFrame) -> Self:
        """Fit on the texts of a corpus's train split."""
        return cls.fit(with_token_count(corpus.filter(col("split") == "train")))

    @property
    def size(self) -> int:
        return int(self.counts.sum())

    def edges(self) -> list[float]:
        """Return the distinct interpolated deciles, from the minimum length to the maximum."""
        if not self.size:
            return []
        ranks, remainder = np.divmod(
            np.arange(PSI_BINS + 1) * (self.size - 1), PSI_BINS
        )
        cum_counts = np.cumsum(self.counts)
        low = self.lengths[np.searchsorted(cum_counts, ranks, "right")]
        high = self.lengths[
            np.searchsorted(cum_counts, ranks + (remainder > 0), "right")
        ]
        return np.unique(
            np.round(low + (high - low) * remainder / PSI_BINS, 9)
        ).tolist()

    def count_up_to(self, length: Column) -> Column:
        """Count the baseline texts that are no longer than ``length``."""
        baseline_lengths = array_literal(self.lengths.tolist(), "bigint")
        index = count_leading(
            baseline_lengths, lambda x: x <= length, len(self.lengths)
        )
        return array_literal([0, *np.cumsum(self.counts).tolist()], "bigint")[index]


def psi(histogram: DataFrame, by: Sequence[str], baseline: Baseline) -> DataFrame:
    """Return each group's ``n_current``, population stability index ``psi`` and ``verdict``.

    Lengths outside the baseline range are not binned but still count toward the denominator. This
    is a single aggregation, so it also supports streaming DataFrames.
    """
    edges = baseline.edges()
    length = col("token_count")
    total = F.sum("n_texts")
    psi_value = lit(0.0 if baseline.size else None).cast("double")
    if len(edges) >= 3:
        shares = (
            np.histogram(baseline.lengths, edges, weights=baseline.counts)[0]
            / baseline.size
        )
        for (low, high), share in zip(pairwise(edges), shares.tolist(), strict=True):
            in_bin = (length >= low) & (
                length <= high if high == edges[-1] else length < high
            )
            bin_count = F.sum(when(in_bin, col("n_texts")).otherwise(0))
            expected = share + PSI_SMOOTHING
            actual = try_divide(bin_count, total) + PSI_SMOOTHING
            psi_value += (actual - expected) * F.log(actual / expected)
    psi_scores = histogram.groupBy(*by).agg(
        total.alias("n_current"), when(total > 0, psi_value).alias("psi")
    )
    verdict = (
        when(col("psi") >= SIGNIFICANT_PSI, "significant")
        .when(col("psi") >= SLIGHT_PSI, "slight")
        .when(col("psi").isNotNull(), "stable")
    )
    return psi_scores.withColumn("verdict", verdict)


def _kolmogorov_tail(z: Column) -> Column:
    terms = transform(
        sequence(lit(1), lit(_KS_TERMS)),
        lambda k: 2 * F.pow(-1, k - 1) * exp(-2 * k * k * z * z),
    )
    tail = array_sum(terms)
    return when((z < 0.2) | (tail > 1), 1.0).when(tail < 1e-300, 0.0).otherwise(tail)


def ks_test(histogram: DataFrame, by: Sequence[str], baseline: Baseline) -> DataFrame:
    """Return each group's exact Kolmogorov-Smirnov statistic and its asymptotic p-value.

    A sample's empirical CDF is constant between observed lengths, so the maximum distance occurs
    at or just before one of them. Lengths found only in the baseline need not be evaluated.
    """
    group_window = Window.partitionBy(*by)
    length = col("token_count")
    cum_histogram = histogram.withColumns(
        {
            "through": F.sum("n_texts").over(group_window.orderBy(length)),
            "n_current": F.sum("n_texts").over(group_window),
        }
    )

    def cdf_diff(sample_count: Column, max_length: Column) -> Column:
        baseline_cdf = try_divide(baseline.count_up_to(max_length), lit(baseline.size))
        return F.abs(try_divide(sample_count, "n_current") - baseline_cdf)

    cum_n = col("through")
    sample_size = col("n_current").cast("double")
    max_diff = greatest(
        cdf_diff(cum_n, length), cdf_diff(cum_n - col("n_texts"), length - 0.5)
    )
    effective_size = try_divide(
        sample_size * baseline.size, sample_size + baseline.size
    )
    return (
        cum_histogram.groupBy(*by, "n_current")
        .agg(F.max(max_diff).alias("ks_stat"))
        .withColumn("z", col("ks_stat") * sqrt(effective_size))
        .withColumn("ks_p", _kolmogorov_tail(col("z")))
        .withColumn("shifted", col("ks_p") < KS_SIGNIFICANCE)
        .drop("z")
    )


def instance_length_histogram(log: DataFrame) -> DataFrame:
    """Return the length histogram of each instance's deduplicated requests."""
    return length_histogram(
        log.select("event_id", INSTANCE, "token_count").distinct(), [INSTANCE]
    )


def input_has_drifted() -> Column:
    """Return a predicate that is true if ``psi`` exceeds ``RETRAIN_PSI``; null gives false."""
    return coalesce(col("psi") > RETRAIN_PSI, lit(False))


def recommend_retraining(snapshots: DataFrame, psi_scores: DataFrame) -> DataFrame:
    """Recommend retraining for instances whose predictions or input lengths have drifted."""
    output_drift = MODEL_DRIFT.fires()
    input_drift = input_has_drifted()
    reason = (
        when(output_drift & input_drift, "both")
        .when(output_drift, "output_drift")
        .when(input_drift, "input_drift")
        .otherwise("none")
    )
    return snapshots.join(psi_scores, INSTANCE, "left").select(
        INSTANCE,
        "drift_score",
        "psi",
        reason.alias("reason"),
        (output_drift | input_drift).alias("retrain_recommended"),
    )
