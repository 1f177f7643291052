"""Tests for model training against exact reference solutions, model selection and retraining."""

from dataclasses import replace
from datetime import date
from functools import cache
from itertools import product
from os.path import getsize
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from callsift.model import (
    COMPACT_SETTINGS,
    FULL_SETTINGS,
    LinearModel,
    TrainingSettings,
    Vocabulary,
)
from callsift.operators.drift import Baseline
from callsift.operators.splitting import (
    assign_folds_by_similarity,
    build_training_examples,
)
from callsift.operators.training import fit_classifier, prepare
from callsift.plans import retraining, selection, training
from callsift.plans.corpus import CorpusLayers
from callsift.queries import models
from callsift.runtime import materialize
from callsift.sources.model_exports import IN_SERVICE, ModelStore
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import ExactModel
from tests.support import (
    REVIEW_FILES,
    dataset_path,
    make_log_row,
    result_limit,
    session_settings,
    collect_sorted_tuples,
    write_review_tree,
)

OLD_MODEL = LinearModel(Vocabulary(("old",), (1.0,)), (1.0,), 0.0)


@pytest.fixture(scope="module")
def data_dir():
    return dataset_path("sf0.001")


@pytest.fixture(scope="module")
def reviews(data_dir):
    return brute_force.read(data_dir, "labelled_reviews")


@pytest.fixture(scope="module")
def exact(data_dir):
    return cache(
        lambda settings: ExactModel(brute_force.training_set(data_dir), settings)
    )


@pytest.fixture
def inputs(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("labelled_reviews", "domain_sentences")
    ]


@pytest.fixture
def made_up(table):
    """Build a synthetic corpus with identical splits from ``(text, label, site)`` tuples."""

    def build(rows):
        corpus = [
            (f"{split}{index}", text, label, split, site)
            for index, (text, label, site) in enumerate(rows)
            for split in ("train", "val", "test")
        ]
        return table("labelled_reviews", corpus), table("domain_sentences", [])

    return build


def assert_model_f1(model, rows, f1):
    min_f1, max_f1 = model.f1_range(rows)
    assert min_f1 <= f1 <= max_f1


def test_full_model_matches_reference_and_is_saved(workspace, inputs, reviews, exact):
    predictions = (
        training.train_full_model(workspace, *inputs).toPandas().merge(reviews)
    )
    assert len(predictions) == (reviews.split != "train").sum()
    expected = exact(FULL_SETTINGS).probabilities(predictions.text)
    np.testing.assert_allclose(predictions.probability, expected, rtol=2e-3)
    assert (
        list(ModelStore(workspace).load("full").vocabulary.terms)
        == exact(FULL_SETTINGS).terms
    )
    val = predictions.query("split == 'val'")
    record = workspace.last_record("runs/full")
    assert record["val"]["accuracy"] == pytest.approx(
        (val.label == val.prediction).mean()
    )


@pytest.mark.parametrize(
    ("query", "settings"),
    [
        (models.train_compact_model, COMPACT_SETTINGS),
        (models.train_logreg, FULL_SETTINGS),
    ],
)
def test_exported_weights_match_reference(spark, awkward_dir, query, settings):
    expected = ExactModel(brute_force.training_set(awkward_dir), settings)
    weights = query(spark, awkward_dir).toPandas().sort_values("term_index")
    assert list(weights.term) == expected.terms
    np.testing.assert_allclose(weights.idf, expected.idf)
    np.testing.assert_allclose(weights.coef, expected.coef, atol=5e-3)
    np.testing.assert_allclose(weights.bias, expected.bias, atol=5e-3)


def test_cross_validation_refits_vocabulary_and_model_per_fold(spark, data_dir):
    examples = brute_force.training_set(data_dir)
    folds = models.cross_validate(spark, data_dir).toPandas()
    assert sorted(folds.fold) == list(range(5))
    for row in folds.itertuples():
        train = examples[examples.fold != row.fold]
        holdout = examples[examples.fold == row.fold]
        model = ExactModel(train, FULL_SETTINGS)
        sizes = (train.copies.sum(), holdout.copies.sum(), len(model.terms))
        assert (row.n_train, row.n_held, row.n_terms) == sizes
        assert_model_f1(
            model, holdout.loc[holdout.index.repeat(holdout.copies)], row.weighted_f1
        )
    np.testing.assert_allclose(folds.mean_f1, folds.weighted_f1.mean())
    np.testing.assert_allclose(folds.std_f1, folds.weighted_f1.std(ddof=0))


def test_grid_sweep_scores_each_trial_with_its_own_vocabulary(
    spark, data_dir, reviews, exact
):
    trials = sorted(models.grid_sweep(spark, data_dir).collect())
    for trial, settings in zip(trials, selection.PARAM_GRID, strict=True):
        assert trial.n_terms == len(exact(settings).terms)
        assert_model_f1(
            exact(settings), reviews.query("split == 'val'"), trial.weighted_f1
        )
    ranked = sorted(
        trials, key=lambda trial: (-round(trial.weighted_f1, 4), trial.trial)
    )
    assert [trial.place for trial in ranked] == [1, 2, 3, 4, 5]


def test_tuning_matches_reference_and_only_baseline_and_challenger_use_test_split(
    spark, awkward_dir
):
    examples = brute_force.training_set(awkward_dir)
    reviews = brute_force.read(awkward_dir, "labelled_reviews")
    trials = sorted(models.tune_and_promote(spark, awkward_dir).collect())
    for trial, settings in zip(
        trials, [FULL_SETTINGS, *selection.sample_trials()], strict=True
    ):
        assert (
            TrainingSettings(trial.ngram_max, trial.max_features, trial.min_df, trial.c)
            == settings
        )
        model = ExactModel(examples, settings)
        assert_model_f1(model, reviews.query("split == 'val'"), trial.val_f1)
        if trial.trial == 0 or trial.is_challenger:
            assert_model_f1(model, reviews.query("split == 'test'"), trial.test_f1)
        else:
            assert trial.test_f1 is None
    assert max(trials[1:], key=lambda trial: trial.val_f1).is_challenger
    assert sum(trial.in_service for trial in trials) == 1


@pytest.mark.parametrize(("max_features", "promoted"), [(1, False), (9, True)])
def test_serving_model_changes_only_on_promotion(
    workspace, made_up, max_features, promoted
):
    store = ModelStore(workspace)
    store.save(IN_SERVICE, OLD_MODEL)
    inputs = made_up([("so good", 1, "a"), ("so bad", 0, "a")] * 3)
    selection.tune_and_promote(
        workspace, *inputs, [TrainingSettings(max_features=max_features)]
    )
    assert workspace.last_record("decisions/tuning")["promoted"] is promoted
    assert (store.load(IN_SERVICE) != OLD_MODEL) is promoted


@pytest.mark.parametrize(
    "entries_per_task", [0, 3_000, 10**9], ids=["large", "mixed", "small"]
)
def test_site_average_weights_sites_equally(
    spark, data_dir, reviews, monkeypatch, entries_per_task
):
    monkeypatch.setattr(
        "callsift.operators.sites.MAX_ENTRIES_PER_TASK", entries_per_task
    )
    train = reviews.query("split == 'train'").assign(copies=1)
    global_model = ExactModel(train, FULL_SETTINGS)
    solutions = [
        brute_force.fit_logistic_newton(
            global_model.features(site.text), site.label.to_numpy(), 1.0, 1.0
        )
        for _, site in train.groupby("site_name")
    ]
    *coef, bias = np.mean(solutions, axis=0)
    predictions = models.site_averaged_model(spark, data_dir).toPandas().merge(reviews)
    assert set(predictions.n_sites) == {len(solutions)}
    expected = brute_force.sigmoid(
        global_model.features(predictions.text) @ coef + bias
    )
    np.testing.assert_allclose(predictions.probability, expected, rtol=2e-3)


def test_solver_converges_with_rare_terms_in_long_texts(spark, monkeypatch, caplog):
    monkeypatch.setattr("callsift.operators.training.MAX_ITERATIONS", 50)
    monkeypatch.setattr("callsift.operators.sites.MAX_ENTRIES_PER_TASK", 0)
    models.site_averaged_model(spark, dataset_path("sf0.01"))
    assert "had not converged" not in caplog.text


@pytest.mark.parametrize("tasks_per_core", [1, 2])
def test_solver_uses_one_task_per_core_until_row_limit_is_exceeded(
    spark, inputs, exact, monkeypatch, tasks_per_core
):
    examples = build_training_examples(*inputs).repartition(32)
    sc = spark.sparkContext
    n_tasks = tasks_per_core * sc.defaultParallelism
    tracker = sc.statusTracker()
    rows_per_task = examples.count() // n_tasks + 1
    monkeypatch.setattr("callsift.operators.training.MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        "callsift.operators.training.CACHED_ROWS_PER_CORE", rows_per_task
    )
    task_per_file = session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"})
    with task_per_file, prepare(examples, [FULL_SETTINGS]) as trainer:
        prior_job_ids = set(tracker.getJobIdsForGroup())
        model = trainer.logistic_regression(FULL_SETTINGS)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(
            stage.numTasks
            for stage in stages
            if stage and "treeAggregate" in stage.name
        )
        == n_tasks
    )
    np.testing.assert_allclose(model.coef, exact(FULL_SETTINGS).coef, atol=5e-3)


def test_site_average_skips_single_class_sites(workspace, made_up):
    single_class_rows = [("so good", 1, "a"), ("so bad", 0, "b")]
    with pytest.raises(ValueError, match="no site"):
        training.train_site_average(workspace, made_up(single_class_rows)[0])
    corpus, _ = made_up([*single_class_rows, ("so good", 1, "b")])
    assert training.train_site_average(workspace, corpus).first().n_sites == 1
    class_counts = collect_sorted_tuples(
        workspace.table("sites").read(), "site_name", "negatives", "positives"
    )
    assert class_counts == [("a", 0, 1), ("b", 1, 1)]


def test_site_average_scales_to_thousands_of_sites(workspace, made_up):
    rows = [
        (*review, f"s{n}") for n in range(2_000) for review in (("no", 0), ("yes", 1))
    ]
    predictions = training.train_site_average(workspace, made_up(rows)[0]).where(
        "label = 1"
    )
    _, weight, bias = brute_force.fit_logistic_newton(
        np.eye(2), np.array([0, 1]), 1.0, 1.0
    )
    [actual] = collect_sorted_tuples(
        predictions.select("n_sites", "probability").distinct()
    )
    assert actual == (2_000, pytest.approx(brute_force.sigmoid(weight + bias)))


def test_calibrated_svm_is_comparable_to_logistic_regression(spark):
    data_dir = dataset_path("sf0.01")
    rows = models.train_calibrated_svc(spark, data_dir).toPandas()
    rows = rows.merge(brute_force.read(data_dir, "labelled_reviews"))
    logreg_probs = ExactModel(
        brute_force.training_set(data_dir), FULL_SETTINGS
    ).probabilities(rows.text)
    assert (rows.prediction == rows.label).mean() >= (
        (logreg_probs > 0.5) == rows.label
    ).mean() - 0.03
    assert (
        np.mean((rows.probability - rows.label) ** 2 - (logreg_probs - rows.label) ** 2)
        <= 0.02
    )


def test_svm_converges_and_stays_calibrated_on_near_duplicates(
    workspace, table, caplog
):
    # Create 20 near-duplicates of each review by appending a synthetic token.
    reviews = brute_force.read(dataset_path("sf0.01"), "labelled_reviews")
    rows = [
        (
            f"{row.review_id}/{copy}",
            f"{row.text} copy{copy}",
            row.label,
            row.split,
            row.site_name,
        )
        for row in reviews.itertuples()
        for copy in range(20)
    ]
    sentences = read_table(workspace.spark, dataset_path("sf0.01"), "domain_sentences")
    inputs = materialize(table("labelled_reviews", rows).repartition(4)), sentences
    caplog.set_level("INFO", "callsift")
    svm_preds = training.train_calibrated_svc(*inputs).toPandas()
    assert caplog.text.count("LinearSVC converged") == 3
    logreg_preds = training.train_full_model(workspace, *inputs).toPandas()
    tolerance = len(svm_preds) ** -0.5
    accuracies = [
        (preds.prediction == preds.label).mean() for preds in (svm_preds, logreg_preds)
    ]
    brier_scores = [
        ((preds.probability - preds.label) ** 2).mean()
        for preds in (svm_preds, logreg_preds)
    ]
    assert accuracies[0] >= accuracies[1] - 0.02 - tolerance
    assert brier_scores[0] <= brier_scores[1] + 0.01 + tolerance


def test_svm_non_convergence_is_logged(inputs, monkeypatch, caplog):
    monkeypatch.setattr("callsift.operators.training.SVC_ITERATIONS", 2)
    training.train_calibrated_svc(*inputs)
    assert "LinearSVC had not converged after 2 steps" in caplog.text


def test_every_fold_is_calibrated_despite_equal_margins_or_missing_class(made_up):
    examples = build_training_examples(
        *made_up([("so good", 1, "a")] * 5 + [("so good", 0, "a")])
    )
    with prepare(assign_folds_by_similarity(examples, 3), [FULL_SETTINGS]) as trainer:
        fold_models = trainer.calibrated_svc(FULL_SETTINGS)
    probs = [brute_force.sigmoid(model.bias) for model in fold_models]
    assert probs == pytest.approx([11 / 18, 3 / 4, 2 / 3])


def test_fit_classifier_accepts_arbitrary_classifier(made_up):
    corpus, sentences = made_up([("so good", 1, "a"), ("so bad", 0, "a")] * 3)
    predict = fit_classifier(
        build_training_examples(corpus, sentences),
        DecisionTreeClassifier(),
        FULL_SETTINGS,
    )
    assert set(collect_sorted_tuples(predict(corpus), "text", "prediction")) == {
        ("so good", 1),
        ("so bad", 0),
    }


def test_random_search_matches_reference_and_ranks_best_trial_first(
    spark, data_dir, reviews, exact
):
    trials = sorted(models.random_search(spark, data_dir).collect())
    for trial, settings in zip(trials, selection.sample_trials(), strict=True):
        assert TrainingSettings(*trial[1:5]) == settings and trial.n_terms == len(
            exact(settings).terms
        )
        assert_model_f1(
            exact(settings), reviews.query("split == 'val'"), trial.weighted_f1
        )
    assert max(trials, key=lambda trial: trial.weighted_f1).place == 1


def test_compact_tradeoff_compares_file_size_and_accuracy(
    workspace, inputs, reviews, exact
):
    full, compact = selection.compact_tradeoff(workspace, *inputs).collect()
    test = reviews.query("split == 'test'")
    for row, settings in ((full, FULL_SETTINGS), (compact, COMPACT_SETTINGS)):
        is_correct = (exact(settings).probabilities(test.text) > 0.5) == test.label
        [file] = workspace.document(f"models/{row.model_name}").files()
        assert row[1:5] == (
            len(exact(settings).terms),
            len(test),
            is_correct.mean(),
            getsize(file),
        )
    assert compact.accuracy_loss == pytest.approx(1 - compact.accuracy / full.accuracy)
    assert (full.size_ratio, compact.size_ratio) == (
        1,
        full.size_bytes / compact.size_bytes,
    )


def test_model_family_metrics_match_stored_predictions(
    workspace, inputs, reviews, exact
):
    leaderboard = (
        selection.compare_families(workspace, *inputs)
        .toPandas()
        .set_index("model_name")
    )
    predictions = (
        workspace.table("predictions/families").read().toPandas().merge(reviews)
    )
    assert leaderboard.is_best.sum() == 1
    assert leaderboard[leaderboard.is_best].weighted_f1.item() == pytest.approx(
        leaderboard.weighted_f1.max()
    )
    for name, rows in predictions.groupby("model_name"):
        labels = rows.label.to_numpy()
        probs = rows.probability.to_numpy()
        pairwise_signs = np.sign(
            np.subtract.outer(probs[labels == 1], probs[labels == 0])
        )
        assert leaderboard.roc_auc[name] == pytest.approx(
            (pairwise_signs.mean() + 1) / 2
        )
        f1 = brute_force.weighted_f1(labels, rows.prediction.to_numpy())
        assert workspace.last_record(f"runs/{name}")["weighted_f1"] == pytest.approx(f1)

    model = exact(FULL_SETTINGS)
    bayes_preds = predictions.query("model_name == 'naive_bayes'")
    log_joint = []
    for _, class_examples in model.examples.groupby("label"):
        smoothed = (
            class_examples.copies.to_numpy() @ model.features(class_examples.text) + 1
        )
        log_probs = np.log(smoothed / smoothed.sum())
        log_joint.append(
            np.log(class_examples.copies.sum())
            + model.features(bayes_preds.text) @ log_probs
        )
    np.testing.assert_allclose(
        bayes_preds.probability, brute_force.sigmoid(log_joint[1] - log_joint[0])
    )


def test_training_rejects_single_class_data(workspace, made_up):
    with pytest.raises(ValueError, match="both classes"):
        training.train_full_model(workspace, *made_up([("so good", 1, "a")] * 3))


def test_empty_vocabulary_yields_intercept_only_model_that_fails_quality_gate(
    workspace, made_up
):
    inputs = made_up([("one", 1, "a"), ("", 1, "a"), ("two", 0, "a")])
    predictions = training.train_full_model(workspace, *inputs).toPandas()
    np.testing.assert_allclose(predictions.probability, 2 / 3)
    assert workspace.last_record("runs/full")["status"] == "failed"


@pytest.mark.parametrize(
    ("changes", "current", "decision"),
    [
        ({"cv_f1": None}, 0.5, "bad_data"),
        ({"val_accuracy": 0.69}, 0.99, "below_floor"),
        ({"test_accuracy": 0.79}, None, "below_floor"),
        ({}, 0.92, "regressed"),
        ({}, 0.905, "promoted"),
        ({}, None, "promoted"),
    ],
)
def test_retraining_decisions(changes, current, decision):
    scores = retraining.CandidateScores(
        8, 1, 1, val_accuracy=0.7, test_accuracy=0.8, cv_f1=0.9
    )
    assert replace(scores, **changes).decide(current) == decision


def test_retraining_promotes_valid_model_and_keeps_it_on_bad_data(
    workspace, table, tmp_path
):
    store = ModelStore(workspace)
    sentences = table("domain_sentences", [])
    store.save(IN_SERVICE, OLD_MODEL)
    valid_source = write_review_tree(tmp_path, REVIEW_FILES)
    outcome = retraining.retrain(workspace, valid_source, sentences, 0.9, "drift")
    assert tuple(outcome.first()) == (16, 2, 2, 1.0, 1.0, 1.0, 0.9, "promoted")
    promoted = store.load(IN_SERVICE)
    assert promoted == store.load(retraining.CANDIDATE)
    assert workspace.table("predictions/candidate_folds").read().count() == 16
    paths = {entry["path"] for entry in workspace.last_record("manifest")["rows"]}
    assert CorpusLayers(workspace).table("train_ready").path in paths

    corrupt_source = write_review_tree(
        tmp_path, {"test/pos/cut.txt": "made up, and cut off <b"}
    )
    outcome = retraining.retrain(workspace, corrupt_source, sentences, 0.9, "manual")
    assert tuple(outcome.first()) == (*[None] * 6, 0.9, "bad_data")
    assert store.load(IN_SERVICE) == promoted
    assert workspace.last_record("decisions/retraining")["gate_errors"] == {
        "no_html": 1
    }


def test_scheduled_retraining_metrics_match_reference(workspace, tmp_path, monkeypatch):
    data_dir = dataset_path("sf0.01")
    monkeypatch.setattr(Workspace, "scratch", lambda spark: workspace)
    outcome = models.scheduled_retrain(workspace.spark, data_dir).first()

    layer = pd.read_parquet(workspace.path("layers/train_ready")).eval(
        "text = text_clean"
    )
    layer.to_parquet(tmp_path / "labelled_reviews.parquet")
    brute_force.read(data_dir, "domain_sentences").to_parquet(
        tmp_path / "domain_sentences.parquet"
    )
    examples = brute_force.training_set(str(tmp_path))
    probs = ExactModel(examples, FULL_SETTINGS).probabilities(layer.text)
    accuracy = ((probs > 0.5) == layer.label).groupby(layer.split, observed=True).mean()
    assert outcome[3:5] == pytest.approx((accuracy["val"], accuracy["test"]))
    f1_ranges = []
    for _, holdout in examples.groupby("fold"):
        model = ExactModel(examples.drop(holdout.index), FULL_SETTINGS)
        f1_ranges.append(
            model.f1_range(holdout.loc[holdout.index.repeat(holdout.copies)])
        )
    min_f1, max_f1 = np.mean(f1_ranges, axis=0)
    assert min_f1 <= outcome.cv_f1 <= max_f1 < 1

    eval_preds = brute_force.read(data_dir, "eval_predictions").dropna(
        subset=["label", "prediction"]
    )
    eval_preds = eval_preds[
        (eval_preds.run_date == eval_preds.run_date.max())
        & (eval_preds.model_name == "logreg")
    ]
    f1s = [
        brute_force.weighted_f1(rows.label, rows.prediction)
        for _, rows in eval_preds.groupby("fold")
    ]
    assert outcome.current_cv_f1 == pytest.approx(np.mean(f1s))
    assert outcome.decision != "promoted" and not ModelStore(workspace).has(IN_SERVICE)


@pytest.fixture
def check_drift(workspace, table):
    """Run the drift check on one stable instance plus any extra request log rows.

    ``latest_prediction`` is the champion model's most recent prediction for an urgent text.
    """

    def check(extra_rows, latest_prediction, fetch):
        stable_rows = [make_log_row(n, prediction=n % 2, tokens=n) for n in range(100)]
        runs = [(date(2026, 2, 1), 1), (date(2026, 2, 8), latest_prediction)]
        predictions = [
            (1, run_date, "logreg", "test", None, 0, pred, 0.5, 3)
            for run_date, pred in runs
        ]
        return retraining.retrain_on_drift(
            workspace,
            table("request_log", stable_rows * 2 + extra_rows),
            Baseline(np.arange(100), np.ones(100, int)),
            table("eval_predictions", predictions),
            fetch,
            table("domain_sentences", []),
        ).first()

    return check


def test_no_drift_skips_fetch_and_retraining(workspace, check_drift):
    assert check_drift([], 0, None) == (
        1,
        0,
        0,
        False,
        False,
        *[None] * 5,
        "not_triggered",
    )
    assert workspace.last_record("decisions/drift")["decision"] == "not_triggered"
    assert collect_sorted_tuples(workspace.log("drift_checks").read(), "reason") == [
        ("none",)
    ]


def test_multiple_drifting_instances_trigger_retraining_once(
    workspace, check_drift, tmp_path
):
    fetch = Mock(return_value=write_review_tree(tmp_path, REVIEW_FILES))
    prediction_drift_rows = [
        make_log_row(n, "leaning", tokens=n - 100) for n in range(100, 200)
    ]
    combined_drift_rows = [make_log_row(n, "both") for n in range(200, 300)]
    outcome = check_drift(prediction_drift_rows + combined_drift_rows, 0, fetch)
    assert outcome == (3, 2, 1, False, True, 16, 1.0, 1.0, 1.0, None, "promoted")
    assert fetch.call_count == 1 and ModelStore(workspace).has(IN_SERVICE)


def test_retraining_on_large_vocabulary_collects_only_selected_terms(
    workspace, check_drift, tmp_path
):
    # Append the same 38,416 synthetic words to every positive review.
    words = " ".join(map("".join, product("abcdefghijklmn", repeat=4)))
    files = {
        name: text + words * ("pos" in name) for name, text in REVIEW_FILES.items()
    }
    many_partitions = session_settings(
        workspace.spark, {"spark.sql.shuffle.partitions": 16}
    )
    with many_partitions, result_limit(workspace.spark, "500k"):
        outcome = check_drift([], 1, lambda: write_review_tree(tmp_path, files))
    assert outcome.n_train == 16
    assert (
        len(ModelStore(workspace).load(retraining.CANDIDATE).coef)
        == FULL_SETTINGS.max_features
    )


def test_retraining_on_many_partitions_bounds_term_sample_size(
    workspace, check_drift, tmp_path, monkeypatch
):
    monkeypatch.setattr("callsift.runtime.MAX_TOP_CANDIDATES", 20_000)
    # Append the same 20,736 synthetic words to every positive review.
    words = " ".join(map("".join, product("abcdefghijkl", repeat=4)))
    files = {
        name: text + words * ("pos" in name) for name, text in REVIEW_FILES.items()
    }
    many_partitions = session_settings(
        workspace.spark, {"spark.sql.shuffle.partitions": 48}
    )
    with many_partitions, result_limit(workspace.spark, "700k"):
        outcome = check_drift([], 1, lambda: write_review_tree(tmp_path, files))
    assert outcome.n_train == 16
    assert (
        len(ModelStore(workspace).load(retraining.CANDIDATE).coef)
        == FULL_SETTINGS.max_features
    )


def test_recall_drop_triggers_retraining_and_failure_is_recorded(
    workspace, check_drift
):
    with pytest.raises(OSError):
        check_drift([], 1, Mock(side_effect=OSError))
    record = workspace.last_record("decisions/drift")
    assert (record["quality_drop"], record["decision"]) == (True, "failed")
