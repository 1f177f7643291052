"""Evaluate stored models against the release criteria."""

import logging
import operator
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from callsift.functions.numeric import round_half_up
from callsift.model import LinearModel
from callsift.operators import evaluation, promotion, transcripts
from callsift.operators.promotion import SCORE_DECIMALS
from callsift.operators.scoring import score
from callsift.operators.splitting import build_training_examples
from callsift.operators.transcripts import WER_DECIMALS
from callsift.plans.training import MIN_TEST_ACCURACY, MIN_VAL_ACCURACY, filter_splits
from callsift.runtime import run_in_parallel, local_frame, materialize
from callsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)

MUST_PASS = "must_pass"


def predict_held_out(
    corpus: DataFrame, sentences: DataFrame, model: LinearModel
) -> DataFrame:
    """Score the val and test reviews and the must-pass sentences, tagged by ``eval_set``."""
    reviews_df = filter_splits(corpus, "val", "test").select(
        col("split").alias("eval_set"),
        col("review_id").alias("source_id"),
        "text",
        "label",
    )
    must_pass_df = sentences.filter(col("kind") == MUST_PASS).select(
        col("kind").alias("eval_set"),
        col("sentence_id").cast("string").alias("source_id"),
        "text",
        "label",
    )
    return score(reviews_df.unionByName(must_pass_df), model)


def evaluate_model(
    workspace: Workspace, corpus: DataFrame, sentences: DataFrame, model: LinearModel
) -> DataFrame:
    """Evaluate a model on each held-out set against the majority-class baseline.

    Also records the test confusion matrix and classification report. Misclassified must-pass
    sentences are logged and written to the ``must_pass_warnings`` table.
    """
    is_must_pass = col("eval_set") == MUST_PASS
    scored_df = predict_held_out(corpus, sentences, model)
    predictions_df = workspace.table("predictions/evaluation").replace(
        scored_df.withColumn("sentence", when(is_must_pass, col("text"))).drop("text")
    )
    test_df = predictions_df.filter(col("eval_set") == "test")
    workspace.report(
        "evaluation/confusion_matrix",
        evaluation.confusion_matrix(test_df, ["eval_set"]),
    )
    workspace.report(
        "evaluation/class_report", evaluation.class_report(test_df, ["eval_set"])
    )
    failures_df = predictions_df.filter(
        is_must_pass & (col("prediction") != col("label"))
    )
    for row in (
        workspace.table("must_pass_warnings", "json")
        .replace(failures_df)
        .toLocalIterator()
    ):
        logger.warning(
            "must-pass sentence is not class %d: %s", row.label, row.sentence
        )
    majority_class = evaluation.majority_label(
        build_training_examples(corpus, sentences)
    )
    return evaluation.compare_to_baseline(predictions_df, ["eval_set"], majority_class)


def _build_check_row(
    name: str,
    observed: float | None,
    comparator: Callable[[float, float], bool],
    threshold: float | None,
    decimals: int | None = None,
    severity: str = "error",
) -> tuple:
    """Build a check's result row. The check fails if either value is None (no data)."""
    values = (observed, threshold)
    passed = None not in values and comparator(
        *(
            value if decimals is None else round_half_up(value, decimals)
            for value in values
        )
    )
    return name, severity, observed, threshold, passed


def run_acceptance_checks(
    corpus: DataFrame, sentences: DataFrame, model: LinearModel, pairs: DataFrame
) -> DataFrame:
    """Check the text model and the tuned speech model against their acceptance thresholds.

    ``release_ok`` requires every check with severity "error" to pass. Must-pass sentence failures
    are only warnings.
    """
    spark = corpus.sparkSession
    base = transcripts.BASE_MODEL_NAME
    tuned = transcripts.TUNED_MODEL_NAME
    confusion_df = evaluation.confusion_cells(
        predict_held_out(corpus, sentences, model), ["eval_set"]
    )
    n_errors = evaluation.confusion_cell(0, 1) + evaluation.confusion_cell(1, 0)
    observed = when(col("eval_set") == MUST_PASS, n_errors).otherwise(
        evaluation.accuracy()
    )
    clip_metrics_df = transcripts.compute_clip_metrics(
        pairs.filter(col("model_name").isin(base, tuned))
    )
    metric_dfs = (
        confusion_df.select("eval_set", observed),
        transcripts.summarise_by_model(clip_metrics_df).select(
            "model_name", "mean_wer"
        ),
    )
    text_metrics, wer = run_in_parallel(
        spark, lambda df: dict(df.collect()), metric_dfs
    )
    checks = [
        _build_check_row(
            "val_accuracy",
            text_metrics.get("val"),
            operator.ge,
            MIN_VAL_ACCURACY,
            SCORE_DECIMALS,
        ),
        _build_check_row(
            "test_accuracy", text_metrics.get("test"), operator.ge, MIN_TEST_ACCURACY
        ),
        _build_check_row(
            "must_pass_failures",
            text_metrics.get(MUST_PASS, 0),
            operator.le,
            0,
            severity="warning",
        ),
        _build_check_row(
            "wer_floor",
            wer.get(tuned),
            operator.lt,
            transcripts.MAX_MEAN_WER,
            WER_DECIMALS,
        ),
        _build_check_row(
            "wer_no_worse", wer.get(tuned), operator.le, wer.get(base), WER_DECIMALS
        ),
    ]
    release_ok = all(
        passed for _, severity, _, _, passed in checks if severity == "error"
    )
    return local_frame(
        spark,
        [(*check, release_ok) for check in checks],
        "check_name string, severity string, observed double, limit_value double, "
        "passed boolean, release_ok boolean",
    )


def record_promotions(workspace: Workspace, predictions: DataFrame) -> DataFrame:
    """Apply the test F1 gate to every run and append decisions for runs not already logged."""
    decisions_df = materialize(promotion.apply_promotion_gate(predictions))
    gate_rule = lit(f"challenger_f1 >= champion_f1 - {promotion.TEST_F1_TOLERANCE}")
    promotion_log = workspace.log("promotions", "json")
    promotion_log.append_new(decisions_df.withColumn("gate", gate_rule), ["run_date"])
    return decisions_df
