"""Classification metrics over predictions ``(label, prediction)``, per group.

One map-side aggregate reduces a group of any size to its four confusion cells, and every metric
is arithmetic on those. Rows whose label or prediction is not 0 or 1 are left out.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from callsift.functions.numeric import ratio_or_zero
from callsift.operators.lengths import FIRST_QUARTILE, length_histogram, with_quantile

URGENT = 0
MIN_URGENT_RECALL = 0.80

_CELLS = tuple(product((0, 1), repeat=2))

ClassMetric = Callable[[int], Column]


def confusion_cell(label: int, prediction: int) -> Column:
    """The number of rows with this label and prediction."""
    return col(f"n_{label}_as_{prediction}")


def support(label: int) -> Column:
    """The number of rows that truly belong to a class."""
    return confusion_cell(label, 0) + confusion_cell(label, 1)


def n_rows() -> Column:
    """The number of rows in all four cells."""
    return support(0) + support(1)


def accuracy() -> Column:
    """The share of rows that were predicted right."""
    return ratio_or_zero(confusion_cell(0, 0) + confusion_cell(1, 1), n_rows())


def precision(label: int) -> Column:
    """The share of a class's predictions that were right; 0 without any."""
    return ratio_or_zero(
        confusion_cell(label, label),
        confusion_cell(0, label) + confusion_cell(1, label),
    )


def recall(label: int) -> Column:
    """The share of a class's true rows that were found; 0 without any."""
    return ratio_or_zero(confusion_cell(label, label), support(label))


def f1(label: int) -> Column:
    """The harmonic mean of a class's precision and recall."""
    return ratio_or_zero(
        2 * confusion_cell(label, label),
        support(label) + confusion_cell(0, label) + confusion_cell(1, label),
    )


def weighted(metric: ClassMetric) -> Column:
    """Average a per-class metric, weighted by each class's true rows."""
    return ratio_or_zero(metric(0) * support(0) + metric(1) * support(1), n_rows())


def has_binary_label_and_prediction() -> Column:
    """True for rows that have both a binary label and a binary prediction."""
    return col("label").isin(0, 1) & col("prediction").isin(0, 1)


def cell_counts(weight: str | None = None) -> list[Column]:
    """The four aggregates that the metric expressions of this module read."""
    amount = col(weight) if weight else lit(1)
    return [
        F.sum(
            when(
                (col("label") == label) & (col("prediction") == guess), amount
            ).otherwise(0)
        ).alias(f"n_{label}_as_{guess}")
        for label, guess in _CELLS
    ]


def confusion_cells(
    predictions: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Reduce each group to one row of four cells."""
    return (
        predictions.filter(has_binary_label_and_prediction())
        .groupBy(*by)
        .agg(*cell_counts(weight))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(label, prediction, n_rows)`` four times per group, empty cells included."""
    entries = (
        struct(
            lit(label).cast("bigint").alias("label"),
            lit(guess).cast("bigint").alias("prediction"),
            confusion_cell(label, guess).alias("n_rows"),
        )
        for label, guess in _CELLS
    )
    return confusion_cells(predictions, by).select(*by, inline(array(*entries)))


def accuracy_f1(
    predictions: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``n_rows``, ``accuracy`` and the support-weighted F1 of each group."""
    return confusion_cells(predictions, by, weight).select(
        *by,
        n_rows().alias("n_rows"),
        accuracy().alias("accuracy"),
        weighted(f1).alias("weighted_f1"),
    )


def class_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per class, and their macro and weighted means."""

    def line(name: str, take: Callable[[ClassMetric], Column], size: Column) -> Column:
        figures = (
            take(metric).alias(metric.__name__) for metric in (precision, recall, f1)
        )
        return struct(lit(name).alias("class_name"), *figures, size.alias("support"))

    lines = array(
        line("negative", lambda metric: metric(0), support(0)),
        line("positive", lambda metric: metric(1), support(1)),
        line("macro", lambda metric: (metric(0) + metric(1)) / 2, n_rows()),
        line("weighted", weighted, n_rows()),
    )
    return confusion_cells(predictions, by).select(*by, inline(lines))


def majority_label(examples: DataFrame) -> int:
    """Return the commonest label of a training set, copies included. A tie gives 0."""
    lead = examples.agg(F.sum((2 * col("label") - 1) * col("copies"))).first()[0]
    return int((lead or 0) > 0)


def majority_baseline(
    labelled: DataFrame, by: Sequence[str], majority: int
) -> DataFrame:
    """Return the accuracy that always guessing one label has on each group: the bar to clear."""
    return labelled.groupBy(*by).agg(
        count("*").alias("n_rows"),
        lit(majority).alias("majority_label"),
        avg((col("label") == majority).cast("int")).alias("baseline_accuracy"),
    )


def compare_to_baseline(
    predictions: DataFrame, by: Sequence[str], majority: int
) -> DataFrame:
    """Set each group's figures against those of always guessing the majority label."""
    baseline = support(majority) / n_rows()
    return confusion_cells(predictions, by).select(
        *by,
        n_rows().alias("n_rows"),
        (confusion_cell(0, 1) + confusion_cell(1, 0)).alias("n_wrong"),
        accuracy().alias("accuracy"),
        weighted(f1).alias("weighted_f1"),
        precision(URGENT).alias("urgent_precision"),
        recall(URGENT).alias("urgent_recall"),
        lit(majority).alias("majority_label"),
        baseline.alias("baseline_accuracy"),
        (accuracy() - baseline).alias("lift"),
    )


def cohort_recall(
    predictions: DataFrame, by: Sequence[str], floor: float = MIN_URGENT_RECALL
) -> DataFrame:
    """Compare urgent recall on each group's shortest quarter with that on all its rows.

    Short texts are the most like real calls, so recall under ``floor`` there is a critical alert.
    """
    histogram = length_histogram(
        predictions.filter(has_binary_label_and_prediction()), by, *cell_counts()
    )

    def cohort_sum(amount: Column) -> Column:
        return F.sum(when(col("token_count") <= col("_quartile"), amount).otherwise(0))

    found = confusion_cell(URGENT, URGENT)
    urgent = support(URGENT)
    recalls = (
        with_quantile(histogram, by, FIRST_QUARTILE, "_quartile")
        .groupBy(*by)
        .agg(
            ratio_or_zero(F.sum(found), F.sum(urgent)).alias("baseline_recall"),
            F.max("_quartile").alias("quartile"),
            cohort_sum(col("n_texts")).alias("cohort_size"),
            ratio_or_zero(cohort_sum(found), cohort_sum(urgent)).alias("cohort_recall"),
        )
    )
    drops = col("cohort_recall") < floor
    return recalls.withColumns(
        {
            "alert_name": when(drops, "ModelQualityDrop"),
            "severity": when(drops, "critical"),
        }
    )
