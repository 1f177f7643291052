"""Edge case tests for snapshots, alerts, metric time series and drift."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callsift.operators import alerts, drift, monitoring, series
from callsift.operators.lengths import length_histogram
from callsift.operators.monitoring import INSTANCE, MonitorSettings
from callsift.plans import service
from callsift.queries.monitoring import approx_latency_sla, monitor_snapshot
from callsift.queries.monitoring_sql import ALERT_EPISODES
from callsift.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_near_rank,
    assert_same_rows,
    at,
    dataset_path,
    make_log_row,
    physical_plan,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)


def test_percentiles_use_upper_rank_over_last_200_requests(table):
    rows = [make_log_row(n, "long", latency=n) for n in range(1, 251)]
    rows += [make_log_row(-n, "short", latency=n) for n in (1, 3)]
    snapshot_df = monitoring.snapshots(table("request_log", rows))
    assert collect_sorted_tuples(snapshot_df, INSTANCE, "p50_ms", "p95_ms") == [
        ("long", 151, 241),
        ("short", 3, 3),
    ]


def test_drift_status_and_alerts_at_threshold_boundaries(table):
    counts_by_instance = {
        "few": (9, 9),
        "19": (19, 100),
        "20": (20, 100),
        "80": (80, 100),
        "81": (81, 100),
    }
    rows = [
        make_log_row(1_000 * n_positive + n, name, prediction=int(n < n_positive))
        for name, (n_positive, n_requests) in counts_by_instance.items()
        for n in range(n_requests)
    ]
    snapshot_df = monitoring.snapshots(table("request_log", rows))
    assert dict(collect_sorted_tuples(snapshot_df, INSTANCE, "drift_status")) == {
        "few": "insufficient_data",
        "19": "drift",
        "20": "normal",
        "80": "drift",
        "81": "drift",
    }
    assert collect_sorted_tuples(
        alerts.check_rules(snapshot_df).where("fired"), INSTANCE
    ) == [("19",), ("81",)]


def test_instance_with_high_latency_errors_and_drift_fires_all_rules(table):
    log_df = table(
        "request_log", [make_log_row(n, latency=700, error=n < 2) for n in range(20)]
    )
    snapshot_df = monitoring.snapshots(log_df)
    assert alerts.check_rules(snapshot_df).where("fired").count() == len(alerts.RULES)
    metrics_df = monitoring.unpivot_metrics(snapshot_df, prefix="triage_")
    assert collect_sorted_tuples(
        metrics_df, "metric_name", "metric_type", "metric_value"
    ) == [
        ("triage_avg_confidence", "gauge", pytest.approx(0.9)),
        ("triage_drift_samples", "gauge", 18),
        ("triage_drift_score", "gauge", 0.5),
        ("triage_latency_p50_ms", "gauge", 700),
        ("triage_latency_p95_ms", "gauge", 700),
        ("triage_requests_errors_total", "counter", 2),
        ("triage_requests_total", "counter", 20),
        ("triage_uptime_seconds", "gauge", 19),
    ]


def test_snapshots_apply_partial_window_limit_before_shuffle(spark):
    plan = physical_plan(monitor_snapshot(spark, dataset_path("sf0.001")))
    assert "row_number(), 200, Partial" in plan


def test_metric_series_is_exact_for_hot_instance_across_slices(
    spark, table, many_slices
):
    rng = Random(1)
    settings = MonitorSettings(latencies=50, predictions=40, min_drift_samples=3)
    rows = [
        make_log_row(
            n, second=0, latency=rng.random(), error=90 < n < 230, prediction=n % 3 % 2
        )
        for n in range(300)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        series_pdf = series.compute_metric_series(
            table("request_log", rows), settings
        ).toPandas()
    assert len(series_pdf) == len(rows)
    for point in series_pdf.itertuples():
        history = rows[: point.step]
        latencies = sorted(row[4] for row in history[-50:])
        predictions = [row[6] for row in history if not row[5]][-40:]
        assert point.event_id == history[-1][0]
        assert point.p95_ms == latencies[len(latencies) * 95 // 100]
        assert point.error_rate == np.mean([row[5] for row in history])
        assert point.positive_rate == (
            np.mean(predictions) if len(predictions) >= 3 else 0
        )


@pytest.mark.parametrize("block", [1, 2, 7])
def test_alert_episodes_are_merged_across_blocks(spark, awkward_dir, block):
    series_df = series.compute_metric_series(
        read_table(spark, awkward_dir, "request_log")
    )
    episodes_df = alerts.alert_episodes(series_df, block=block)
    assert_same_rows(episodes_df.toArrow(), run_sql(ALERT_EPISODES, awkward_dir))


def test_snapshot_history_is_append_only(workspace, table):
    log_df = table("request_log", [make_log_row(n, second=1_800 * n) for n in range(5)])
    partial_history = collect_sorted_tuples(
        service.extend_snapshot_history(workspace, log_df, until=at(5_000))
    )
    full_history = collect_sorted_tuples(
        service.extend_snapshot_history(workspace, log_df)
    )
    assert [row[2] for row in full_history] == [2, 4, 5]
    assert partial_history == full_history[:1]
    assert (
        collect_sorted_tuples(service.extend_snapshot_history(workspace, log_df))
        == full_history
    )


def test_hourly_percentiles_are_within_rank_tolerance(spark, awkward_dir):
    for data_dir in (dataset_path("sf0.1"), awkward_dir):
        log_pdf = brute_force.read(data_dir, "request_log").drop_duplicates("event_id")
        hourly_pdf = (
            approx_latency_sla(spark, data_dir).toPandas().sort_values("hour_start")
        )
        expected = log_pdf.groupby(log_pdf.ts.dt.floor("h"))
        for hour, (_, rows) in zip(hourly_pdf.itertuples(), expected, strict=True):
            latencies = np.sort(rows.latency_ms)
            assert (hour.n_requests, hour.n_over_target) == (
                len(rows),
                (latencies > 50).sum(),
            )
            assert_near_rank(hour.p50_ms, latencies, len(rows) // 2)
            assert_near_rank(hour.p95_ms, latencies, len(rows) * 95 // 100)
            assert hour.meets_target == (hour.p95_ms <= 50)


@pytest.mark.parametrize(
    ("baseline", "sample", "psi", "gap"),
    [
        (range(1, 101), range(1, 101), 0, 0),
        (range(1, 101), [1_000], math.log(100_001), 1),
        ([7, 7, 7], [1, 7], 0, 0.5),
        ([1, 2, 3], [None], None, None),
        ([], [1], None, None),
        ([], [None], None, None),
    ],
)
def test_psi_and_ks_edge_cases(frame, baseline, sample, psi, gap):
    def make_lengths_df(values):
        return frame([(value,) for value in values], "token_count int")

    fitted_baseline = drift.Baseline.fit(make_lengths_df(baseline))
    histogram = length_histogram(
        make_lengths_df(sample).withColumn("day", lit("one")), ["day"]
    )
    assert drift.psi(histogram, ["day"], fitted_baseline).first().psi == pytest.approx(
        psi
    )
    assert drift.ks_test(
        histogram, ["day"], fitted_baseline
    ).first().ks_stat == pytest.approx(gap)
