"""Batch and streaming queries that monitor the scoring service's health and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from callsift.operators import alerts, drift, monitoring, rates, series
from callsift.operators.monitoring import INSTANCE
from callsift.plans import service
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace
from callsift.streaming import monitors
from callsift.streaming.replay import replay


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _compute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.snapshots(_read_request_log(spark, data_dir))


def _build_drift_baseline(spark: SparkSession, data_dir: str) -> drift.Baseline:
    return drift.Baseline.of_corpus(
        read_table(spark, data_dir, "labelled_reviews", spread=True)
    )


def _replay_log(
    spark: SparkSession,
    data_dir: str,
    job_type: type[monitors.LogStream],
    *arguments: object
) -> DataFrame:
    workspace = Workspace.scratch(spark)
    job = job_type(workspace, workspace.path("inbox"), *arguments)
    return replay(_read_request_log(spark, data_dir), unix_micros("logged_at"), job)


def monitor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's counters, latency percentiles, mean confidence and output drift."""
    return _compute_snapshots(spark, data_dir).select(*monitoring.SNAPSHOT_COLUMNS)


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's lifetime request count, error count, error rate and uptime."""
    return monitoring.compute_request_counters(_read_request_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50 and p95 of each instance's last 200 latency samples."""
    return _compute_snapshots(spark, data_dir).select(
        INSTANCE, *monitoring.LATENCY_COLUMNS
    )


def mean_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean confidence of each instance's last 100 predictions."""
    return _compute_snapshots(spark, data_dir).select(INSTANCE, "avg_confidence")


def output_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure output drift as the class imbalance in each instance's last 100 predictions."""
    return _compute_snapshots(spark, data_dir).select(
        INSTANCE, *monitoring.DRIFT_COLUMNS
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each instance's snapshot into eight named counters and gauges."""
    return monitoring.unpivot_metrics(_compute_snapshots(spark, data_dir))


def alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the error, latency and drift alert rules on each instance's current snapshot."""
    return alerts.check_rules(_compute_snapshots(spark, data_dir)).drop(
        "checked_at", "condition"
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 latency, error rate and drift score after each logged request."""
    return series.compute_metric_series(_read_request_log(spark, data_dir)).drop(
        "positive_rate", "next_ts"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct when each alert fired and resolved from the request log."""
    return alerts.alert_episodes(
        series.compute_metric_series(_read_request_log(spark, data_dir))
    )


def metrics_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly snapshots to an append-only CSV history and read it back."""
    return service.extend_snapshot_history(
        Workspace.scratch(spark), _read_request_log(spark, data_dir)
    )


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's one-minute request rate and five-minute error ratio."""
    return rates.compute_request_rates(_read_request_log(spark, data_dir))


def approx_latency_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the approximate service-wide hourly p95 latency against the 50 ms SLA."""
    return rates.check_hourly_latency(_read_request_log(spark, data_dir))


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each instance's input lengths."""
    histogram_df = drift.instance_length_histogram(_read_request_log(spark, data_dir))
    return drift.psi(histogram_df, [INSTANCE], _build_drift_baseline(spark, data_dir))


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample KS test of each instance's input lengths against the training baseline."""
    histogram_df = drift.instance_length_histogram(_read_request_log(spark, data_dir))
    return drift.ks_test(
        histogram_df, [INSTANCE], _build_drift_baseline(spark, data_dir)
    )


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend retraining for instances whose predictions or input lengths have drifted."""
    return drift.recommend_retraining(
        _compute_snapshots(spark, data_dir), psi(spark, data_dir)
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text lengths in the test split and its shortest quartile with the training split."""
    corpus_df = read_table(spark, data_dir, "labelled_reviews", spread=True)
    return service.build_drift_report(Workspace.scratch(spark), corpus_df)


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each instance's snapshot from the request log stream."""
    return _replay_log(spark, data_dir, monitors.MonitorStream)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts from the request log stream and return those still active when it ends."""
    return _replay_log(spark, data_dir, monitors.AlertStream)


def stream_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute request rates and error ratios from the request log stream."""
    return _replay_log(spark, data_dir, monitors.RateStream)


def stream_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily service-wide input length drift from the request log stream."""
    return _replay_log(
        spark,
        data_dir,
        monitors.InputDriftStream,
        _build_drift_baseline(spark, data_dir),
    )
