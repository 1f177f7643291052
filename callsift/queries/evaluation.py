"""Queries that evaluate and compare the stored predictions of past training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callsift.operators import calibration, curves, evaluation, promotion
from callsift.plans import release
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace

MODEL_RUN = ("run_date", "model_name")
MODEL_SPLIT = (*MODEL_RUN, "split")


def _read_predictions(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "eval_predictions")
    return predictions_df.filter(col("split") == split) if split else predictions_df


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by true and predicted class for each model run and split."""
    return evaluation.confusion_matrix(_read_predictions(spark, data_dir), MODEL_SPLIT)


def accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted F1 for each model run and split."""
    return evaluation.accuracy_f1(_read_predictions(spark, data_dir), MODEL_SPLIT)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model run and split."""
    return evaluation.class_report(_read_predictions(spark, data_dir), MODEL_SPLIT)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at every threshold for each model run and split."""
    return curves.roc_curve(_read_predictions(spark, data_dir), MODEL_SPLIT)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model run and split."""
    return curves.roc_auc(_read_predictions(spark, data_dir), MODEL_SPLIT)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in exact decile bins."""
    return curves.calibration_curve(_read_predictions(spark, data_dir), MODEL_SPLIT)


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in approximate decile bins."""
    return curves.approx_calibration_curve(
        _read_predictions(spark, data_dir), MODEL_SPLIT
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 101 points, regardless of the number of predictions."""
    return curves.approx_roc_curve(_read_predictions(spark, data_dir), MODEL_SPLIT)


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model run's test scores with a sigmoid fitted on its validation scores."""
    test_df = (
        _read_predictions(spark, data_dir, "test")
        .select("example_id", *MODEL_RUN, "score")
        .dropna()
    )
    return calibration.calibrate(
        _read_predictions(spark, data_dir, "val"), test_df, MODEL_RUN
    )


def cohort_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on low urgent-class recall in the shortest quartile of test texts."""
    return evaluation.cohort_recall(
        _read_predictions(spark, data_dir, "test"), MODEL_RUN
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each run's best model on the test split and compare every model with the champion."""
    return promotion.compare_models(_read_predictions(spark, data_dir))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to promote each run's challenger based on test F1 and record the decision."""
    return release.record_promotions(
        Workspace.scratch(spark), _read_predictions(spark, data_dir)
    )


def cv_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to promote each run's challenger based on cross-validated F1."""
    return promotion.apply_cv_promotion_gate(_read_predictions(spark, data_dir))
