"""Small synthetic test cases with hand-computed expected results."""

import math
from datetime import date

import numpy as np
import pytest
from pytest import approx

from callsift.model import LinearModel, Vocabulary
from callsift.operators import (
    cleaning,
    curves,
    drift,
    evaluation,
    lengths,
    promotion,
    scoring,
    sentences,
    transcripts,
    triage,
)
from callsift.plans import service
from tests.support import TINY_MODEL, at, collect_sorted_tuples

SCORED_SCHEMA = "label int, score double"
DAY = date(2026, 2, 1)


def predictions(model, scores, split="test", fold=None, first_id=0):
    """Build four prediction rows with labels 0, 0, 1, 1 and the given scores."""
    return [
        (first_id + n, DAY, model, split, fold, n // 2, int(score > 0.5), score, 5)
        for n, score in enumerate(scores)
    ]


def test_roc_curve(frame):
    df = frame(
        [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1), (0, 0.1), (None, 0.3), (1, None)],
        SCORED_SCHEMA,
    )
    assert collect_sorted_tuples(curves.roc_curve(df, [])) == [
        (0.1, 2, 3, 1, 1),
        (0.5, 2, 1, 1, 1 / 3),
        (0.9, 1, 0, 0.5, 0),
    ]


def test_calibration_bins_are_right_closed(frame):
    df = frame([(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.6), (1, 1.0)], SCORED_SCHEMA)
    actual = collect_sorted_tuples(curves.calibration_curve(df, [], n_bins=2))
    assert actual == [(0, 3, approx(0.2), 1 / 3), (1, 2, 0.8, 1)]


def test_compare_models(table):
    rows = predictions("logreg", [0.1, 0.7, 0.6, 0.9]) + predictions(
        "tuned", [0.1, 0.2, 0.6, 0.9]
    )
    rows += predictions("naive_bayes", [0.3, 0.3, 0.8, 0.8])
    assert collect_sorted_tuples(
        promotion.compare_models(table("eval_predictions", rows)).drop("run_date")
    ) == [
        ("logreg", 0.75, approx((2 / 3 + 4 / 5) / 2), 0.75, False, 1),
        ("naive_bayes", 1, 1, 1, True, 4 / 3),
        ("tuned", 1, 1, 1, False, 4 / 3),
    ]


def test_cv_promotion_gate(table):
    all_correct = [0.1, 0.1, 0.9, 0.9]
    half_correct = [0.1, 0.9, 0.1, 0.9]
    folds = [
        ("logreg", 0, all_correct),
        ("logreg", 1, all_correct),
        ("tuned", 0, all_correct),
    ]
    rows = [
        row
        for model, fold, scores in [*folds, ("tuned", 1, half_correct)]
        for row in predictions(model, scores, "train", fold, 4 * fold)
    ]
    decision = promotion.apply_cv_promotion_gate(table("eval_predictions", rows))
    assert collect_sorted_tuples(decision) == [(DAY, 1, 0, 0.75, 0.25, False)]


def test_cohort_recall(frame):
    rows = [(0, 1, 1), (0, 0, 2), (0, 0, 3), (1, 1, 4), (0, 0, 5), (0, 0, None)]
    schema = "m string, label int, prediction int, token_count int"
    predictions_df = frame([("m", *row) for row in rows], schema)
    actual = collect_sorted_tuples(evaluation.cohort_recall(predictions_df, ["m"]))
    assert actual == [("m", 0.8, 2, 2, 0.5, "ModelQualityDrop", "critical")]


def test_filter_shortest_quartile(frame):
    counts = [("a", n) for n in (1, 2, 3, 4, 5)] + [
        ("b", n) for n in (10, 20, 30, None)
    ]
    df = frame(counts, "split string, token_count int")
    actual = collect_sorted_tuples(lengths.filter_shortest_quartile(df, ["split"]))
    assert actual == [("a", 1, 2, True), ("a", 2, 2, False), ("b", 10, 15, True)]


@pytest.mark.parametrize(
    ("shift", "p_value"), [(0, 1), (5, 0.9639452), (10, 0.2699997), (20, 6.709e-4)]
)
def test_ks_p_values_match_published_table(frame, shift, p_value):
    """With 50 observations in each sample, z = shift / 10."""
    baseline = drift.Baseline(np.arange(50), np.ones(50, int))
    shifted = [("a", n + shift, 1) for n in range(50)]
    sample = frame(shifted, "g string, token_count int, n_texts int")
    actual = collect_sorted_tuples(
        drift.ks_test(sample, ["g"], baseline), "ks_stat", "ks_p"
    )
    assert actual == [(approx(shift / 50), approx(p_value, abs=1e-7))]


def test_drift_report(workspace, table):
    corpus = [
        (f"{s}{n}", "w " * n, 1, s, "x")
        for s in ("train", "test")
        for n in range(1, 21)
    ]
    report = service.build_drift_report(workspace, table("labelled_reviews", corpus))
    # Ten bins of two lengths each; the five shortest texts fill two and a half of them.
    proportions = np.array([0.4, 0.4, 0.2] + [0] * 7) + 1e-6
    expected_psi = sum((p - 0.100001) * math.log(p / 0.100001) for p in proportions)
    assert collect_sorted_tuples(report) == [
        (
            "short_test",
            20,
            5,
            approx(expected_psi),
            "significant",
            0.75,
            approx(0.022218, abs=1e-6),
        ),
        ("test", 20, 20, approx(0), "stable", 0, 1),
    ]


def test_recommend_retraining(frame):
    drift_scores = [("a", 0.3004), ("b", 0.3006), ("c", 0.0), ("d", 0.5), ("e", 0.0)]
    psi_values = [("a", 0.2), ("b", None), ("c", 0.2001), ("d", 9.0)]
    recommendations = drift.recommend_retraining(
        frame(drift_scores, "instance_name string, drift_score double"),
        frame(psi_values, "instance_name string, psi double"),
    )
    assert [row[-2:] for row in collect_sorted_tuples(recommendations)] == [
        ("none", False),
        ("output_drift", True),
        ("input_drift", True),
        ("both", True),
        ("none", False),
    ]


@pytest.mark.parametrize("in_one_list", [True, False])
def test_expand_templates_and_find_missing_clips(table, monkeypatch, in_one_list):
    if not in_one_list:
        monkeypatch.setattr(sentences, "PHRASES_PER_LIST", 1)
        monkeypatch.setattr("callsift.runtime.MAX_BROADCAST_BYTES", 0)
    people = [(7, "person", "Al"), (3, "person", "Zo"), (9, "person", "Zo")]
    lexicon = table(
        "lexicon", [*people, (1, "symptom", "pain"), (2, "medication", "pills")]
    )
    templates = table(
        "speech_templates", [(2, "Al has {s}"), (1, "{p} has {s}"), (3, "help")]
    )
    expanded = sentences.expand_templates(templates, lexicon)
    assert collect_sorted_tuples(expanded) == [
        (0, "Zo has pain", 1),
        (1, "Al has pain", 1),
        (2, "help", 3),
    ]
    names = ("000", "000_slow", "000_fast", "001_slow", "002", "002_slow", "2_fast")
    cache = table(
        "audio_clips", [(f"synthetic/care_{name}.wav", None, None) for name in names]
    )
    assert collect_sorted_tuples(
        sentences.find_missing_clips(expanded, cache), "file_path", "tempo"
    ) == [
        ("synthetic/care_001.wav", 1.0),
        ("synthetic/care_001_fast.wav", 1.1),
        ("synthetic/care_002_fast.wav", 1.1),
    ]


def test_compare_base_and_tuned_wer(table):
    hypotheses = [(1, "base", "a x"), (1, "tuned", "a b c d"), (2, "base", "a b c d")]
    hypotheses += [(2, "tuned", "a b c d e"), (3, "base", ""), (3, "quantized", "")]
    pairs = table(
        "transcript_pairs",
        [(*key, "a b c d", text, 1.0, 1.0) for *key, text in hypotheses],
    )
    assert collect_sorted_tuples(
        transcripts.compare_model_wer(transcripts.compute_clip_metrics(pairs))
    ) == [
        (1, 0.75, 0, "better", 0.375, 0.125, True),
        (2, 0, 0.25, "worse", 0.375, 0.125, True),
    ]


def test_scorer_agreement(table):
    # The fallback scorer normalizes by word count, so filler words dilute the weight of "pain".
    model = LinearModel(Vocabulary(("pain",), (1.0,)), (-2.0,), 1.0)
    texts = [
        (1, "pain"),
        (1, "pain"),
        (2, "pain is all I feel"),
        (3, "fine"),
        (4, "112"),
    ]
    calls = table("call_texts", [(n, "api", at(0), text) for n, text in texts])
    assert collect_sorted_tuples(
        scoring.compute_scorer_agreement(calls, model, model)
    ) == [
        ("negative", "negative", 1, 0.25, True),
        ("negative", "positive", 1, 0.25, False),
        ("positive", "none", 1, 0.25, False),
        ("positive", "positive", 1, 0.25, True),
    ]


def test_top_terms(frame):
    weights = [("m", "d", 3.0), ("m", "c", -1.0), ("m", "b", -1.0), ("m", "a", 0.5)]
    top_terms = scoring.get_top_terms(
        frame(weights, "model_name string, term string, coef double"), 2
    )
    assert [term for *_, term, _ in collect_sorted_tuples(top_terms)] == [
        "d",
        "a",
        "b",
        "c",
    ]


def test_triage_trend(table):
    texts = [
        (0, "pain"),
        (1, "calm, no help needed"),
        (86_399, "calm pills"),
        (86_400, ""),
    ]
    calls = table(
        "call_texts", [(second, "api", at(second), text) for second, text in texts] * 2
    )
    lexicon = table("lexicon", [(1, "urgency", "help"), (2, "medication", "pills")])
    assert collect_sorted_tuples(
        triage.compute_daily_trend(triage.triage_requests(calls, TINY_MODEL, lexicon))
    ) == [
        ("api", date(2026, 3, 2), 3, 0, 1, 1, 1, 1, 1 / 3),
        ("api", date(2026, 3, 3), 0, 1, 0, 0, 0, 0, None),
    ]


def test_count_cleaning_outcomes(table):
    raw = [("b", "same", 1, "train/b")] * 2 + [("a", "<i>same</i>", 0, "test/a")]
    raw += [
        ("c", None, 2, "train/c"),
        ("d", None, 0, "train/d"),
        ("e", "<br> ", 1, "loose"),
    ]
    assert collect_sorted_tuples(
        cleaning.count_cleaning_outcomes(table("raw_reviews", raw))
    ) == [
        ("loose", "empty_text", 1),
        ("test", "kept", 1),
        ("train", "bad_label", 1),
        ("train", "duplicate", 2),
        ("train", "null_text", 1),
    ]
