"""Model comparison and promotion for each training run, based on stored predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from callsift.operators import evaluation
from callsift.operators.curves import roc_auc

CHAMPION = "logreg"
CHALLENGER = "tuned"
# Ties go to the model listed first.
TIE_BREAK_ORDER = [CHAMPION, "linear_svc", "naive_bayes"]
# Maximum drop in weighted F1 allowed for a challenger, on the test split and in cross-validation.
TEST_F1_TOLERANCE = 0.005
CV_F1_TOLERANCE = 0.01
# Scores are rounded to this many decimal places for ranking.
SCORE_DECIMALS = 4


def _value_for_model(model_name: str, value: Column) -> Column:
    return when(col("model_name") == model_name, value)


def build_leaderboard(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy, F1 and AUC per group and ``model_name``, and flag the best model by F1."""
    model_keys = [*by, "model_name"]
    priority = array_position(lit(TIE_BREAK_ORDER), col("model_name"))
    window = Window.partitionBy(*by).orderBy(
        F.round("weighted_f1", SCORE_DECIMALS).desc(),
        priority == 0,
        priority,
        "model_name",
    )
    return (
        evaluation.accuracy_f1(predictions, model_keys)
        .join(roc_auc(predictions, model_keys), model_keys, "left")
        .select(*model_keys, "n_rows", "accuracy", "weighted_f1", "roc_auc")
        .withColumn("is_best", row_number().over(window) == 1)
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Rank each run's models on the test split, with their accuracy relative to the champion's."""
    leaderboard_df = build_leaderboard(
        predictions.filter(col("split") == "test"), ["run_date"]
    )
    champion_accuracy = F.max(_value_for_model(CHAMPION, col("accuracy"))).over(
        Window.partitionBy("run_date")
    )
    return leaderboard_df.withColumn(
        "accuracy_ratio", try_divide("accuracy", champion_accuracy)
    ).drop("n_rows")


def _compute_f1_by(predictions: DataFrame, subset_key: Column) -> DataFrame:
    """Compute ``f1`` per run, model and subset key.

    Null keys get a null ``f1``, so runs with no matching rows remain in the output.
    """
    confusion_df = predictions.groupBy(
        "run_date", "model_name", subset_key.alias("part")
    ).agg(*evaluation.cell_counts())
    is_scorable = col("part").isNotNull() & (evaluation.n_rows() > 0)
    return confusion_df.withColumn(
        "f1", when(is_scorable, evaluation.weighted(evaluation.f1))
    )


def _is_within_tolerance(
    challenger_col: str, champion_col: str, tolerance: float
) -> Column:
    return coalesce(col(challenger_col) >= col(champion_col) - tolerance, lit(False))


def apply_promotion_gate(
    predictions: DataFrame, tolerance: float = TEST_F1_TOLERANCE
) -> DataFrame:
    """Decide for each run whether to promote the challenger, based on test F1."""
    return (
        _compute_f1_by(predictions, when(col("split") == "test", 0))
        .groupBy("run_date")
        .agg(
            F.max(_value_for_model(CHAMPION, col("f1"))).alias("champion_f1"),
            F.max(_value_for_model(CHALLENGER, col("f1"))).alias("challenger_f1"),
        )
        .withColumn(
            "promote", _is_within_tolerance("challenger_f1", "champion_f1", tolerance)
        )
        .withColumn(
            "selected_model", when(col("promote"), CHALLENGER).otherwise(CHAMPION)
        )
    )


def apply_cv_promotion_gate(
    predictions: DataFrame, tolerance: float = CV_F1_TOLERANCE
) -> DataFrame:
    """Decide for each run whether to promote the challenger, based on mean out-of-fold F1."""
    scores_df = _compute_f1_by(predictions, when(col("split") == "train", col("fold")))
    aggs = (
        agg_func(_value_for_model(model_name, col("f1"))).alias(
            f"{role}_{statistic}_f1"
        )
        for role, model_name in (("champion", CHAMPION), ("challenger", CHALLENGER))
        for statistic, agg_func in (("mean", avg), ("std", stddev_pop))
    )
    should_promote = _is_within_tolerance(
        "challenger_mean_f1", "champion_mean_f1", tolerance
    )
    return (
        scores_df.groupBy("run_date").agg(*aggs).withColumn("promote", should_promote)
    )
