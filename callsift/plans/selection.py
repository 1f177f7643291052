"""Model selection: cross-validation, hyperparameter search and model family comparison."""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, astuple
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, posexplode_outer

from callsift.functions.numeric import round_half_up, sigmoid
from callsift.model import (
    COMPACT_SETTINGS,
    FULL_SETTINGS,
    LinearModel,
    TrainingSettings,
)
from callsift.operators import evaluation, promotion
from callsift.operators.scoring import with_prediction, with_margins
from callsift.operators.splitting import (
    N_FOLDS,
    SEED,
    assign_folds,
    assign_folds_by_similarity,
    require_splits,
    build_training_examples,
)
from callsift.operators.training import (
    SVC_FOLDS,
    Trainer,
    fit_logistic_regressions,
    mean_probability,
    prepare,
)
from callsift.plans.training import filter_splits
from callsift.runtime import local_frame
from callsift.sources.model_exports import IN_SERVICE, ModelStore
from callsift.sources.workspace import Workspace

# Default hyperparameter grid for the sweep.
PARAM_GRID = (
    TrainingSettings(ngram_max=1, max_features=1_000, c=0.5),
    TrainingSettings(ngram_max=1, max_features=5_000, c=1.0),
    TrainingSettings(ngram_max=2, max_features=5_000, c=1.0),
    TrainingSettings(ngram_max=2, max_features=10_000, c=0.5),
    TrainingSettings(ngram_max=2, max_features=10_000, c=2.0),
)
# Random search space; c is sampled log-uniformly.
N_TRIALS = 8
C_RANGE = (0.1, 5.0)
FEATURE_CHOICES = (2_000, 5_000, 10_000)
MIN_DF_RANGE = (1, 5)

_SETTINGS_SCHEMA = "ngram_max int, max_features int, min_df int, c double"


def predict_out_of_fold(trainer: Trainer, models: Sequence[LinearModel]) -> DataFrame:
    """Predict each example with the model that was fitted without its fold."""
    return with_prediction(trainer.out_of_fold(models), sigmoid(col("margin"))).drop(
        "margin"
    )


def score_folds(predictions: DataFrame) -> list[Row]:
    """Compute accuracy and F1 for each non-empty fold, weighting rows by ``copies``."""
    return sorted(evaluation.accuracy_f1(predictions, ["fold"], "copies").collect())


def cross_validate(
    corpus: DataFrame,
    sentences: DataFrame,
    settings: TrainingSettings = FULL_SETTINGS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return each fold's weighted F1, with vocabulary and model fitted on the other folds."""
    spark, folds = corpus.sparkSession, range(n_folds)
    examples = assign_folds(build_training_examples(corpus, sentences), n_folds)
    with prepare(examples, [settings], folds) as trainer:
        models = trainer.fit_each(partial(trainer.logistic_regression, settings), folds)
        scores = score_folds(predict_out_of_fold(trainer, models))
    f1_scores = [score.weighted_f1 for score in scores]
    rows = []
    for fold, n_held_out, _, f1 in scores:
        vocab = models[fold].vocabulary
        rows.append(
            (
                fold,
                vocab.n_texts,
                n_held_out,
                len(vocab.terms),
                f1,
                fmean(f1_scores),
                pstdev(f1_scores),
            )
        )
    return local_frame(
        spark,
        rows,
        "fold int, n_train bigint, n_held bigint, n_terms int, "
        "weighted_f1 double, mean_f1 double, std_f1 double",
    )


def _score_models_on_split(
    corpus: DataFrame, split: str, models: Sequence[LinearModel]
) -> list[Row]:
    """Evaluate all models in a single pass over a split."""
    margins = with_margins(filter_splits(corpus, split), models)
    per_model = margins.select(
        "label", posexplode_outer("margins").alias("model_no", "margin")
    )
    predictions = with_prediction(per_model, sigmoid(col("margin")))
    scores = sorted(evaluation.accuracy_f1(predictions, ["model_no"]).collect())
    if not scores:
        raise ValueError(f"the {split} split has no rows to score on")
    return scores


def run_sweep(
    workspace: Workspace,
    corpus: DataFrame,
    sentences: DataFrame,
    trials: Sequence[TrainingSettings] = PARAM_GRID,
) -> DataFrame:
    """Train one model per trial, rank the trials by validation F1 and record the results."""
    models = fit_logistic_regressions(
        build_training_examples(corpus, sentences), trials
    )
    scores = _score_models_on_split(corpus, "val", models)
    ranked = sorted(
        scores,
        key=lambda score: -round_half_up(score.weighted_f1, promotion.SCORE_DECIMALS),
    )
    rows = []
    for rank, (trial_idx, _, accuracy, f1) in enumerate(ranked, start=1):
        n_terms = len(models[trial_idx].coef)
        rows.append(
            (trial_idx + 1, *astuple(trials[trial_idx]), n_terms, accuracy, f1, rank)
        )
    result_schema = "n_terms int, accuracy double, weighted_f1 double, place int"
    schema = f"trial int, {_SETTINGS_SCHEMA}, {result_schema}"
    return workspace.report("runs/sweep", local_frame(workspace.spark, rows, schema))


def sample_trials(n_trials: int = N_TRIALS, seed: int = SEED) -> list[TrainingSettings]:
    """Sample random hyperparameters. Trials are independent, so they can train in parallel."""
    rng = random.Random(seed)
    return [
        TrainingSettings(
            c=math.exp(rng.uniform(*map(math.log, C_RANGE))),
            max_features=rng.choice(FEATURE_CHOICES),
            min_df=rng.randint(*MIN_DF_RANGE),
            ngram_max=rng.choice((1, 2)),
        )
        for _ in range(n_trials)
    ]


def tune_and_promote(
    workspace: Workspace,
    corpus: DataFrame,
    sentences: DataFrame,
    candidates: Sequence[TrainingSettings] | None = None,
    tolerance: float = promotion.TEST_F1_TOLERANCE,
) -> DataFrame:
    """Select a challenger by validation F1 and compare it with the champion (trial 0) on test.

    The challenger is promoted unless its test F1 is lower by more than ``tolerance``. In that case
    the serving model is unchanged, or the champion is deployed if the workspace has none yet.
    """
    require_splits(corpus)
    trials = [FULL_SETTINGS, *(candidates or sample_trials())]
    models = fit_logistic_regressions(
        build_training_examples(corpus, sentences), trials
    )
    val_f1 = [
        score.weighted_f1 for score in _score_models_on_split(corpus, "val", models)
    ]
    challenger = max(range(1, len(trials)), key=val_f1.__getitem__)
    champion_score, challenger_score = _score_models_on_split(
        corpus, "test", [models[0], models[challenger]]
    )
    test_f1 = {0: champion_score.weighted_f1, challenger: challenger_score.weighted_f1}
    promoted = test_f1[challenger] >= test_f1[0] - tolerance
    selected = challenger if promoted else 0

    store = ModelStore(workspace)
    if promoted or not store.has(IN_SERVICE):
        store.save(IN_SERVICE, models[selected])
    rows = [
        (
            trial,
            *astuple(settings),
            f1,
            test_f1.get(trial),
            trial == challenger,
            trial == selected,
        )
        for trial, (settings, f1) in enumerate(zip(trials, val_f1, strict=True))
    ]
    result_schema = (
        "val_f1 double, test_f1 double, is_challenger boolean, in_service boolean"
    )
    return workspace.report(
        "decisions/tuning",
        local_frame(
            workspace.spark, rows, f"trial int, {_SETTINGS_SCHEMA}, {result_schema}"
        ),
        gate=f"challenger test F1 >= champion test F1 - {tolerance}",
        promoted=promoted,
        chosen_settings=asdict(trials[selected]),
    )


def compare_families(
    workspace: Workspace,
    corpus: DataFrame,
    sentences: DataFrame,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Train logistic regression, a calibrated SVM and naive Bayes, and rank them on test data."""
    require_splits(corpus)
    examples = assign_folds_by_similarity(
        build_training_examples(corpus, sentences), SVC_FOLDS
    )
    with prepare(examples, [settings]) as trainer:
        fit_fns = (
            trainer.logistic_regression,
            trainer.naive_bayes,
            trainer.calibrated_svc,
        )
        logreg, bayes, svc_models = trainer.fit_each(lambda fit: fit(settings), fit_fns)
    margins_by_family = create_map(
        *(lit("logreg"), F.slice("margins", 1, 1)),
        *(lit("naive_bayes"), F.slice("margins", 2, 1)),
        *(lit("linear_svc"), F.slice("margins", 3, len(svc_models))),
    )
    per_family = with_margins(
        filter_splits(corpus, "test"), [logreg, bayes, *svc_models]
    ).select(
        "review_id",
        "split",
        "label",
        explode(margins_by_family).alias("model_name", "margins"),
    )
    predictions = workspace.table("predictions/families").replace(
        with_prediction(per_family, mean_probability(col("margins"))).drop("margins")
    )
    leaderboard = promotion.build_leaderboard(
        predictions.withColumnRenamed("probability", "score"), ["split"]
    )
    leaderboard = leaderboard.drop("split").withColumnRenamed("n_rows", "n_test")
    runs = leaderboard.collect()
    for run in runs:
        workspace.record(
            f"runs/{run.model_name}", settings=asdict(settings), **run.asDict()
        )
    return local_frame(workspace.spark, runs, leaderboard.schema)


def compact_tradeoff(
    workspace: Workspace, corpus: DataFrame, sentences: DataFrame
) -> DataFrame:
    """Train and save the full and compact models, and compare test accuracy and export size.

    ``accuracy_loss`` is relative to the full model. ``size_ratio`` is the full model's size divided
    by each model's size.
    """
    require_splits(corpus)
    trials = {"full": FULL_SETTINGS, "compact": COMPACT_SETTINGS}
    store = ModelStore(workspace)
    models = fit_logistic_regressions(
        build_training_examples(corpus, sentences), list(trials.values())
    )
    sizes = list(map(store.save, trials, models))
    scores = _score_models_on_split(corpus, "test", models)
    rows = []
    for name, model, size, (_, n_test, accuracy, _) in zip(
        trials, models, sizes, scores
    ):
        accuracy_loss = (
            1 - accuracy / scores[0].accuracy if scores[0].accuracy else None
        )
        rows.append(
            (
                name,
                len(model.coef),
                n_test,
                accuracy,
                size,
                accuracy_loss,
                sizes[0] / size,
            )
        )
    schema = (
        "model_name string, n_terms int, n_test bigint, accuracy double, size_bytes bigint, "
        "accuracy_loss double, size_ratio double"
    )
    return workspace.report(
        "runs/compact_tradeoff", local_frame(workspace.spark, rows, schema)
    )
