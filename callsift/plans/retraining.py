"""Retraining pipeline, from review ingestion to the model promotion decision."""

from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by
from pyspark.sql.types import StructType

from callsift.model import FULL_SETTINGS, LinearModel
from callsift.operators import drift, evaluation, monitoring, promotion
from callsift.operators.splitting import (
    N_FOLDS,
    SEED,
    assign_folds,
    require_splits,
    build_training_examples,
)
from callsift.operators.training import prepare
from callsift.plans.audit import write_manifest
from callsift.plans.corpus import CorpusLayers
from callsift.plans.selection import predict_out_of_fold, score_folds
from callsift.plans.training import (
    MIN_TEST_ACCURACY,
    MIN_VAL_ACCURACY,
    filter_splits,
    predict_reviews,
)
from callsift.runtime import local_frame
from callsift.sources.file_tree import Delivery
from callsift.sources.model_exports import IN_SERVICE, ModelStore
from callsift.sources.workspace import Workspace

TRIGGERS = ("schedule", "drift", "manual")
CANDIDATE = "candidate"


@dataclass(frozen=True)
class CandidateScores:
    """Metrics for a retrained model. All fields are None if the data failed a quality gate."""

    n_train: int | None = None
    n_val: int | None = None
    n_test: int | None = None
    val_accuracy: float | None = None
    test_accuracy: float | None = None
    cv_f1: float | None = None

    def decide(self, current_cv_f1: float | None) -> str:
        """Return the first reason to reject the candidate, or "promoted" if there is none."""
        if self.cv_f1 is None:
            return "bad_data"
        if (
            self.val_accuracy < MIN_VAL_ACCURACY
            or self.test_accuracy < MIN_TEST_ACCURACY
        ):
            return "below_floor"
        if (
            current_cv_f1 is not None
            and self.cv_f1 < current_cv_f1 - promotion.CV_F1_TOLERANCE
        ):
            return "regressed"
        return "promoted"


def get_latest_champion_cv_f1(predictions: DataFrame) -> float | None:
    """Return the champion's cross-validated F1 from the latest run, or None if unavailable."""
    runs_df = promotion.apply_cv_promotion_gate(predictions)
    return runs_df.agg(max_by("champion_mean_f1", "run_date")).first()[0]


def _train_candidate(
    workspace: Workspace, corpus: DataFrame, sentences: DataFrame
) -> tuple[LinearModel, CandidateScores]:
    split_sizes = require_splits(corpus)
    held_out = [None, *range(N_FOLDS)]
    with prepare(
        assign_folds(build_training_examples(corpus, sentences)),
        [FULL_SETTINGS],
        held_out,
    ) as trainer:
        fit = partial(trainer.logistic_regression, FULL_SETTINGS)
        model, *fold_models = trainer.fit_each(fit, held_out)
        out_of_fold_df = workspace.table(f"predictions/{CANDIDATE}_folds").replace(
            predict_out_of_fold(trainer, fold_models)
        )
    ModelStore(workspace).save(CANDIDATE, model)
    predictions_df = workspace.table(f"predictions/{CANDIDATE}").replace(
        predict_reviews(filter_splits(corpus, "val", "test"), [model])
    )
    split_metrics_df = evaluation.accuracy_f1(predictions_df, ["split"])
    accuracy = dict(split_metrics_df.select("split", "accuracy").collect())
    cv_f1 = fmean(score.weighted_f1 for score in score_folds(out_of_fold_df))
    return model, CandidateScores(
        *split_sizes.values(), accuracy["val"], accuracy["test"], cv_f1
    )


def retrain(
    workspace: Workspace,
    delivery: Delivery,
    sentences: DataFrame,
    current_cv_f1: float | None,
    trigger: str = "schedule",
    seed: int = SEED,
) -> DataFrame:
    """Build the layers, train and cross-validate a candidate, and promote it if all gates pass.

    Promotion is a single write after training and evaluation, so a run that fails or is interrupted
    before then leaves the serving model unchanged. ``trigger`` records what started the run.
    """
    if trigger not in TRIGGERS:
        raise ValueError(f"trigger must be one of {TRIGGERS}")
    layers = CorpusLayers(workspace, seed)
    gate_result = layers.build(delivery)[-1]
    model, scores = None, CandidateScores()
    if gate_result.passed:
        write_manifest(layers)
        corpus_df = layers.read("train_ready", spread=True).withColumn(
            "text", col("text_clean")
        )
        model, scores = _train_candidate(workspace, corpus_df, sentences)
    decision = scores.decide(current_cv_f1)
    if decision == "promoted":
        ModelStore(workspace).save(IN_SERVICE, model)
    workspace.record(
        "decisions/retraining",
        decision=decision,
        trigger=trigger,
        gate_errors=gate_result.errors,
        current_cv_f1=current_cv_f1,
        **asdict(scores),
    )
    return local_frame(
        workspace.spark,
        [(*astuple(scores), current_cv_f1, decision)],
        "n_train bigint, n_val bigint, n_test bigint, val_accuracy double, test_accuracy double, "
        "cv_f1 double, current_cv_f1 double, decision string",
    )


def urgent_recall_has_dropped(predictions: DataFrame) -> bool:
    """Return whether the latest run's champion has a recall alert on short urgent test texts."""
    latest_date = predictions.agg(F.max("run_date")).first()[0]
    is_current = (col("run_date") == latest_date) & (
        col("model_name") == promotion.CHAMPION
    )
    test_df = filter_splits(predictions, "test").filter(is_current)
    return (
        not evaluation.cohort_recall(test_df, ["run_date"])
        .dropna(subset="alert_name")
        .isEmpty()
    )


def retrain_on_drift(
    workspace: Workspace,
    log: DataFrame,
    baseline: drift.Baseline,
    predictions: DataFrame,
    fetch_delivery: Callable[[], Delivery],
    sentences: DataFrame,
    seed: int = SEED,
) -> DataFrame:
    """Run ``retrain`` once if any instance shows drift or urgent recall has dropped.

    Drift only triggers the run; promotion still depends on the gates. Every check is recorded, and
    per-instance signals are appended to the ``drift_checks`` log.
    """
    psi_df = drift.psi(
        drift.instance_length_histogram(log), [monitoring.INSTANCE], baseline
    )
    recommendations_df = drift.recommend_retraining(monitoring.snapshots(log), psi_df)
    drift_log = workspace.log("drift_checks")
    batch_id = drift_log.next_batch_id()
    counts_df = drift_log.append(recommendations_df, batch_id).agg(
        count("*").alias("n_instances"),
        *(
            count_if(col("reason").isin(drift_type, "both")).alias(f"n_{drift_type}")
            for drift_type in ("output_drift", "input_drift")
        ),
    )
    summary = counts_df.first().asDict() | {
        "quality_drop": urgent_recall_has_dropped(predictions)
    }
    triggered = any(
        summary[signal]
        for signal in ("n_output_drift", "n_input_drift", "quality_drop")
    )
    summary |= {
        "triggered": triggered,
        "decision": "failed" if triggered else "not_triggered",
    }
    try:
        if triggered:
            current_cv_f1 = get_latest_champion_cv_f1(predictions)
            result_df = retrain(
                workspace, fetch_delivery(), sentences, current_cv_f1, "drift", seed
            )
            summary |= result_df.first().asDict()
    finally:
        workspace.record("decisions/drift", check_no=batch_id, **summary)
    schema = StructType.fromDDL(
        "n_instances bigint, n_output_drift bigint, n_input_drift bigint, quality_drop boolean, "
        "triggered boolean, n_train bigint, val_accuracy double, test_accuracy double, "
        "cv_f1 double, current_cv_f1 double, decision string"
    )
    return local_frame(workspace.spark, [list(map(summary.get, schema.names))], schema)
