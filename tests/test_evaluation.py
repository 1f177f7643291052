"""Tests for curves, calibration and gates with no SQL equivalent, using NumPy as the reference."""

from datetime import date

import numpy as np
import pytest

from callsift.operators import calibration, curves
from callsift.plans import release
from callsift.queries import evaluation
from callsift.queries.evaluation import MODEL_RUN, MODEL_SPLIT
from tests import brute_force
from tests.support import assert_near_rank, dataset_path, collect_sorted_tuples


@pytest.fixture(params=["standard", "awkward"])
def data_dir(request, awkward_dir):
    return dataset_path("sf0.1") if request.param == "standard" else awkward_dir


def pair_groups(result, data_dir, sort_col):
    predictions = brute_force.read(data_dir, "eval_predictions").dropna(
        subset=["label", "score"]
    )
    input_groups, result_groups = (
        pdf.groupby(list(MODEL_SPLIT)) for pdf in (predictions, result.toPandas())
    )
    assert result_groups.groups.keys() == input_groups.groups.keys()
    return [
        (rows, result_groups.get_group(key).sort_values(sort_col))
        for key, rows in input_groups
    ]


def test_approx_roc_points_lie_on_exact_curve(spark, data_dir):
    result = evaluation.approx_roc_curve(spark, data_dir)
    for rows, points in pair_groups(result, data_dir, "point_no"):
        scores = np.sort(rows.score)
        assert list(points.point_no) == list(range(101))
        assert list(points.threshold.iloc[[0, -1]]) == [scores[0], scores[-1]]
        for point in points.itertuples():
            assert_near_rank(
                point.threshold, scores, point.point_no * (len(rows) - 1) / 100
            )
        for label, rates in ((1, points.tpr), (0, points.fpr)):
            class_scores = rows.score[rows.label == label]
            np.testing.assert_allclose(
                rates,
                [(class_scores >= threshold).mean() for threshold in points.threshold],
            )


def test_approx_calibration_bin_stats_are_exact_given_edges(spark, data_dir):
    result = evaluation.approx_calibration_curve(spark, data_dir)
    for rows, bins in pair_groups(result, data_dir, "bin_no"):
        assert (len(bins), bins.n_rows.sum()) == (10, len(rows))
        for lower_edge, bin_row in zip(
            [-1, *bins.upper_edge[:-1]], bins.itertuples(), strict=True
        ):
            rank = (bin_row.bin_no + 1) * (len(rows) - 1) / 10
            assert_near_rank(bin_row.upper_edge, np.sort(rows.score), rank)
            bin_samples = rows[
                (rows.score > lower_edge) & (rows.score <= bin_row.upper_edge)
            ]
            np.testing.assert_allclose(
                (bin_row.n_rows, bin_row.mean_score, bin_row.positive_share),
                (len(bin_samples), bin_samples.score.mean(), bin_samples.label.mean()),
            )


def test_calibrated_probabilities_match_reference_fit(spark, data_dir):
    predictions = brute_force.read(data_dir, "eval_predictions").dropna(
        subset=["score"]
    )
    val_by_run = dict(
        list(
            predictions.query("split == 'val' and label >= 0").groupby(list(MODEL_RUN))
        )
    )
    result = evaluation.sigmoid_calibration(spark, data_dir).toPandas()
    assert len(result) == (predictions.split == "test").sum()
    for run, rows in result.groupby(list(MODEL_RUN)):
        val = val_by_run.get(run)
        if val is None or val.score.nunique() < 2:
            assert rows.probability.isna().all()
            continue
        n_positive = (val.label == 1).sum()
        n_negative = (val.label == 0).sum()
        targets = np.where(
            val.label == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        slope, intercept = brute_force.fit_logistic_newton(
            val[["score"]].to_numpy(), targets, 1.0, 0.0
        )
        expected = brute_force.sigmoid(slope * rows.score + intercept)
        np.testing.assert_allclose(rows.probability, expected, rtol=1e-7)


def test_calibration_handles_separable_single_class_and_constant_score_groups(frame):
    groups = {
        "separable": [(0.5, 0)] * 998 + [(0.5 + 1e-9, 1)] * 2,
        "one class": [(0.1, 1), (0.9, 1)],
        "flat": [(0.5, 0), (0.5, 1)],
    }
    rows = [(name, *row) for name in groups for row in groups[name]]
    df = frame(rows, "name string, score double, label int")
    calibrated_df = calibration.calibrate(df, df.distinct(), ["name"])
    probabilities = [row[-1] for row in collect_sorted_tuples(calibrated_df)]
    assert probabilities[:2] == [None, None]
    assert probabilities[2:] == pytest.approx([0.75, 0.75, 0.001, 0.75], rel=1e-4)


def test_roc_auc_counts_ties_as_half(frame):
    df = frame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert collect_sorted_tuples(curves.roc_auc(df, [])) == [(2, 2, 0.875)]


def test_promotions_are_recorded_once_per_run(workspace, table):
    def make_predictions(*days):
        rows = [
            (1, date(2026, 2, day), model, "test", None, 1, 1, 0.9, 3)
            for day in days
            for model in ("logreg", "tuned")
        ]
        return table("eval_predictions", rows)

    release.record_promotions(workspace, make_predictions(1))
    assert release.record_promotions(workspace, make_predictions(1, 8)).count() == 2
    history = workspace.log("promotions", "json").read()
    assert collect_sorted_tuples(history, "run_date", "promote") == [
        ("2026-02-01", True),
        ("2026-02-08", True),
    ]
