"""Health metrics for each service instance, computed from its request log.

The log is first aggregated to one summary per instance: lifetime counters and the latest values.
Both the batch snapshot and the streaming monitors derive their metrics from that summary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from callsift.functions.arrays import array_sum
from callsift.functions.numeric import ratio_or_zero, integer_divide
from callsift.operators.ordering import hash_prefixed_sort_key

INSTANCE = "instance_name"
COUNTER_COLUMNS = ("requests_total", "requests_errors", "error_rate", "uptime_s")
LATENCY_COLUMNS = ("p50_ms", "p95_ms")
DRIFT_COLUMNS = ("drift_samples", "positive_rate", "drift_score", "drift_status")
SNAPSHOT_COLUMNS = (
    INSTANCE,
    *COUNTER_COLUMNS,
    *LATENCY_COLUMNS,
    "avg_confidence",
    *DRIFT_COLUMNS,
)

# Published name, snapshot column, type and description of each metric.
PUBLISHED_METRICS = (
    (
        "uptime_seconds",
        "uptime_s",
        "gauge",
        "Seconds from the first request to the latest",
    ),
    ("requests_total", "requests_total", "counter", "Requests handled so far"),
    (
        "requests_errors_total",
        "requests_errors",
        "counter",
        "Requests that failed so far",
    ),
    (
        "latency_p50_ms",
        "p50_ms",
        "gauge",
        "Median of the recent latencies, in milliseconds",
    ),
    ("latency_p95_ms", "p95_ms", "gauge", "95th percentile of the recent latencies"),
    (
        "avg_confidence",
        "avg_confidence",
        "gauge",
        "How sure the recent answers were on average",
    ),
    ("drift_score", "drift_score", "gauge", "How far recent answers lean to one class"),
    ("drift_samples", "drift_samples", "gauge", "Answers behind the drift score"),
)


@dataclass(frozen=True)
class MonitorSettings:
    """Rolling window sizes and prediction drift thresholds.

    For a window of over 1,000 values, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to
    match, or Spark will no longer limit each task's rows before the shuffle.
    """

    latencies: int = 200
    confidences: int = 100
    predictions: int = 100
    min_drift_samples: int = 10
    drift_threshold: float = 0.30

    def window_sizes(self) -> dict[str, int]:
        return {
            "latency_ms": self.latencies,
            "confidence": self.confidences,
            "prediction": self.predictions,
        }

    def positive_rate(self, n_positive: Column, n_samples: Column) -> Column:
        """Return the fraction of positive predictions, or 0 if there are too few samples."""
        return when(
            n_samples >= self.min_drift_samples, n_positive / n_samples
        ).otherwise(0.0)

    def drift_score(self, positive_rate: Column, n_samples: Column) -> Column:
        """Return the positive rate's distance from 0.5, or 0 if there are too few samples."""
        return when(
            n_samples >= self.min_drift_samples, F.abs(positive_rate - 0.5)
        ).otherwise(0.0)


DEFAULT_MONITOR = MonitorSettings()


def select_monitored_columns(log_df: DataFrame) -> DataFrame:
    """Select the monitored columns, nulling confidence and prediction for failed requests."""
    is_success = ~col("is_error")
    return log_df.select(
        INSTANCE,
        "ts",
        "event_id",
        "is_error",
        "latency_ms",
        when(is_success, col("confidence")).alias("confidence"),
        when(is_success, col("prediction")).alias("prediction"),
    )


def latest_entries(entries: Column, size: int) -> Column:
    """Return an array's latest ``size`` structs, which must start with ``ts`` and ``event_id``."""
    return F.slice(sort_array(entries, asc=False), 1, size)


def _aggregate_request_counts(requests: DataFrame, by: Sequence[str]) -> DataFrame:
    return requests.groupBy(*by).agg(
        count("*").alias("requests_total"),
        count_if("is_error").alias("requests_errors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _lifetime_metrics() -> dict[str, Column]:
    return {
        "error_rate": col("requests_errors") / col("requests_total"),
        "uptime_s": (unix_micros("last_ts") - unix_micros("first_ts")) / 1e6,
    }


def compute_request_counters(log_df: DataFrame) -> DataFrame:
    """Return only the ``COUNTER_COLUMNS`` per instance, which avoids ranking the requests."""
    counters_df = _aggregate_request_counts(
        log_df.select(INSTANCE, "ts", "event_id", "is_error").distinct(), [INSTANCE]
    )
    return counters_df.withColumns(_lifetime_metrics()).select(
        INSTANCE, *COUNTER_COLUMNS
    )


def summarise_requests(
    requests: DataFrame,
    settings: MonitorSettings = DEFAULT_MONITOR,
    by: Sequence[str] = (INSTANCE,),
) -> DataFrame:
    """Aggregate deduplicated requests into counters and ``recent_<measure>`` arrays, newest first.

    Spark applies the rank limit in every task before the shuffle, so a busy instance shuffles a
    few hundred rows per task instead of its whole history.
    """
    # Drop null keys up front so the join adds no filter of its own and both sides share one scan.
    requests = requests.filter(reduce(and_, map(isnotnull, by)))
    # Partition by which measures are null so that one rank limit covers all three rolling windows.
    window = Window.partitionBy(
        *hash_prefixed_sort_key(*by), isnull("confidence"), isnull("prediction")
    )
    rank = row_number().over(window.orderBy(desc("ts"), desc("event_id")))
    sizes = settings.window_sizes()
    candidates_df = requests.withColumn("age", rank).filter(
        col("age") <= max(sizes.values())
    )

    def collect_recent(measure: str) -> Column:
        entry = struct("ts", "event_id", col(measure).alias("value"))
        entries = collect_list(when(col(measure).isNotNull(), entry))
        return latest_entries(entries, sizes[measure]).alias(f"recent_{measure}")

    recent_df = candidates_df.groupBy(*by).agg(*map(collect_recent, sizes))
    return recent_df.join(_aggregate_request_counts(requests, by), list(by), "left")


def _latency_percentile(percent: int) -> Column:
    latencies = sort_array("recent_latency_ms.value")
    return get(
        latencies,
        integer_divide(F.size("recent_latency_ms") * percent, 100).cast("int"),
    )


def with_snapshot_metrics(
    summary_df: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR
) -> DataFrame:
    """Add the ``SNAPSHOT_COLUMNS`` metrics to request summaries."""
    n_samples = F.size("recent_prediction")
    positive_rate = settings.positive_rate(
        array_sum(col("recent_prediction.value")), n_samples
    )
    drift_score = settings.drift_score(positive_rate, n_samples)
    confidences = col("recent_confidence.value")
    return summary_df.withColumns(
        {
            **_lifetime_metrics(),
            "p50_ms": _latency_percentile(50),
            "p95_ms": _latency_percentile(95),
            "avg_confidence": ratio_or_zero(
                array_sum(confidences), F.size(confidences)
            ),
            "drift_samples": n_samples,
            "positive_rate": positive_rate,
            "drift_score": drift_score,
            "drift_status": when(
                n_samples < settings.min_drift_samples, "insufficient_data"
            )
            .when(drift_score > settings.drift_threshold, "drift")
            .otherwise("normal"),
        }
    )


def snapshots(
    log_df: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR
) -> DataFrame:
    """Deduplicate the log and return ``SNAPSHOT_COLUMNS`` and ``last_ts`` per instance."""
    summary_df = summarise_requests(
        select_monitored_columns(log_df).distinct(), settings
    )
    return with_snapshot_metrics(summary_df, settings).select(
        *SNAPSHOT_COLUMNS, "last_ts"
    )


def unpivot_metrics(snapshot_df: DataFrame, prefix: str = "") -> DataFrame:
    """Unpivot each snapshot to one row per counter or gauge, for export to a metrics store."""
    metrics = (
        struct(
            lit(prefix + name).alias("metric_name"),
            lit(metric_type).alias("metric_type"),
            lit(description).alias("help_text"),
            coalesce(col(column).cast("double"), lit(0.0)).alias("metric_value"),
        )
        for name, column, metric_type, description in PUBLISHED_METRICS
    )
    return snapshot_df.select(INSTANCE, inline(array(*metrics)))
