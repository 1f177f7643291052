"""Replay a request log to compute each instance's metrics as of every request.

The log is range-partitioned into equal-sized slices, so a high-traffic instance is spread across
many tasks. A slice that continues an instance is prefixed with a few hundred lookback rows that
carry the preceding state: the most recent values and the cumulative counts.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    last,
    lead,
    least,
    lit,
    posexplode,
    reverse,
    when,
    xxhash64,
)

from callsift.functions.clock import HOUR, period_start
from callsift.operators.monitoring import (
    DEFAULT_MONITOR,
    INSTANCE,
    MonitorSettings,
    select_monitored_columns,
    summarise_requests,
)
from callsift.operators.ordering import POSITION, SLICE, assign_range_slices
from callsift.runtime import (
    materialize_lookup_table,
    get_shuffle_partitions,
    deduplicate_within_batches,
)

_COUNT_COLUMNS = ("n_requests", "n_errors", "n_answers")


def _get_slice_boundary_counts(sliced: DataFrame) -> DataFrame:
    """Return cumulative counts at each boundary where an instance continues into another slice.

    Only the last instance in a slice can continue, so there is at most one row per slice.
    """
    instance_window = Window.partitionBy(INSTANCE).orderBy(SLICE)
    return materialize_lookup_table(
        sliced.groupBy(INSTANCE, SLICE)
        .agg(
            F.min("ts").alias("ts"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumns(
            {name: F.sum(name).over(instance_window) for name in _COUNT_COLUMNS}
        )
        .withColumn("next_slice", lead(SLICE).over(instance_window))
        .withColumn("next_ts", lead("ts").over(instance_window))
        .filter(col("next_slice").isNotNull())
    )


def _build_lookback_rows(
    sliced: DataFrame, boundaries: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Build rows at negative positions that carry prior state into each continuing slice."""
    instance_window = Window.partitionBy(INSTANCE).orderBy(SLICE)
    continued = sliced.join(boundaries, [INSTANCE, SLICE], "left_semi").withColumn(
        "confidence", lit(None).cast("double")
    )
    summaries = summarise_requests(continued, settings, [INSTANCE, SLICE]).join(
        boundaries, [INSTANCE, SLICE]
    )

    def collect_recent(measure: str, window: WindowSpec) -> Column:
        size = settings.window_sizes()[measure]
        per_slice = collect_list(f"recent_{measure}.value").over(
            window.rowsBetween(1 - size, 0)
        )
        return F.slice(flatten(reverse(per_slice)), 1, size)

    # Skip slices with no predictions: the latest ones may be any number of failed slices back.
    has_predictions = F.size("recent_prediction") > 0
    prediction_window = Window.partitionBy(INSTANCE, has_predictions).orderBy(SLICE)
    history = summaries.withColumns(
        {
            "latencies": collect_recent("latency_ms", instance_window),
            "predictions": when(
                has_predictions, collect_recent("prediction", prediction_window)
            ),
        }
    ).withColumn(
        "predictions", last("predictions", ignorenulls=True).over(instance_window)
    )
    age = col("age")
    return history.select(
        "*", posexplode("latencies").alias("age", "latency_ms")
    ).select(
        INSTANCE,
        col("next_slice").alias(SLICE),
        (-1 - age).alias(POSITION),
        "latency_ms",
        get("predictions", age).alias("prediction"),
        *(
            when(age == 0, col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )


def _build_lookahead_rows(boundaries: DataFrame) -> DataFrame:
    """Build a trailing sentinel row per continued slice, holding the next request's timestamp."""
    return boundaries.select(
        INSTANCE,
        SLICE,
        lit(sys.maxsize).alias(POSITION),
        col("next_ts").alias("ts"),
        lit(0.0).alias("latency_ms"),
    )


def _rolling_p95_at(
    values: np.ndarray, ends: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return the p95 of the ``sizes[i]`` values ending at each index ``width + ends[i]``."""
    windows = sliding_window_view(values, width)[ends + 1]
    windows[np.arange(width) < (width - sizes)[:, None]] = np.inf
    windows.sort()
    return windows[np.arange(len(sizes)), sizes * 95 // 100]


def _compute_rolling_metrics(
    batches: Iterator[pa.RecordBatch], settings: MonitorSettings
) -> Iterator[pa.RecordBatch]:
    """Add ``p95_ms`` and ``positives`` to each ``wanted`` row, one Arrow batch at a time.

    A sliding window frame in Spark would rebuild its list for every row. Here only one window of
    values is buffered between batches. The running counts bound each row's lookback, so a window
    never includes another instance's values or the buffers' initial zero padding.
    """
    n_latencies = settings.latencies
    n_predictions = settings.predictions
    latency_buffer = np.zeros(n_latencies)
    prediction_buffer = np.zeros(n_predictions + 1, np.int64)
    for batch in batches:
        latency_buffer = np.concatenate(
            [latency_buffer[-n_latencies:], batch["latency_ms"].to_numpy()]
        )
        indices = np.flatnonzero(batch["wanted"].to_numpy(zero_copy_only=False))
        selected = batch.take(indices)
        p95 = _rolling_p95_at(
            latency_buffer,
            indices,
            np.minimum(selected["n_requests"].to_numpy(), n_latencies),
            n_latencies,
        )

        predictions = batch["prediction"]
        prediction_buffer = np.concatenate(
            [
                prediction_buffer[-n_predictions - 1 :],
                predictions.drop_null().to_numpy(),
            ]
        )
        ends = (
            n_predictions
            + np.cumsum(predictions.is_valid().to_numpy(zero_copy_only=False))[indices]
        )
        prefix_sums = np.cumsum(prediction_buffer)
        positives = (
            prefix_sums[ends] - prefix_sums[ends - selected["samples"].to_numpy()]
        )

        names = [*batch.schema.names, "p95_ms", "positives"]
        yield pa.record_batch([*selected.columns, p95, positives], names)


def compute_metric_series(
    log: DataFrame,
    settings: MonitorSettings = DEFAULT_MONITOR,
    only: Column | bool = True,
) -> DataFrame:
    """Return each distinct request with its ``step`` and its instance's metrics at that step.

    The metrics are ``p95_ms``, ``error_rate``, ``positive_rate`` and ``drift_score``. They are
    valid until ``next_ts``, the timestamp of the instance's next request. ``only`` is a predicate
    on ``ts`` and ``next_ts`` that filters the output; excluded requests still count towards the
    metrics of other rows.
    """
    requests = deduplicate_within_batches(
        select_monitored_columns(log).drop("confidence"), "event_id"
    )
    hashed = requests.withColumn("_hash", xxhash64(INSTANCE))
    ordered = assign_range_slices(
        hashed, ["_hash", INSTANCE, "ts", "event_id"], distinct=True
    )
    sliced = ordered.drop("_hash").withColumns(
        {
            "n_requests": lit(1),
            "n_errors": col("is_error").cast("int"),
            "n_answers": col("prediction").isNotNull().cast("int"),
        }
    )
    slice_window = Window.partitionBy(SLICE, INSTANCE).orderBy(POSITION)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundaries = _get_slice_boundary_counts(sliced)
    running_counts = (
        sliced.drop("is_error", "confidence")
        .unionByName(
            _build_lookback_rows(sliced, boundaries, settings), allowMissingColumns=True
        )
        .unionByName(_build_lookahead_rows(boundaries), allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(log.sparkSession), col(SLICE))
        .withColumn("next_ts", lead("ts").over(slice_window))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _COUNT_COLUMNS}
        )
        .withColumn("samples", least("n_answers", lit(settings.predictions)))
        .withColumn("wanted", col("event_id").isNotNull() & only)
        .sortWithinPartitions(SLICE, INSTANCE, POSITION)
    )
    metric_cols = {"p95_ms": lit(0.0), "positives": lit(0).cast("bigint")}
    metrics = running_counts.mapInArrow(
        partial(_compute_rolling_metrics, settings=settings),
        running_counts.withColumns(metric_cols).schema,
    )
    positive_rate = settings.positive_rate(col("positives"), col("samples"))
    return metrics.select(
        "event_id",
        INSTANCE,
        "ts",
        col("n_requests").alias("step"),
        "p95_ms",
        (col("n_errors") / col("n_requests")).alias("error_rate"),
        positive_rate.alias("positive_rate"),
        settings.drift_score(positive_rate, col("samples")).alias("drift_score"),
        "next_ts",
    )


def compute_periodic_snapshots(log: DataFrame, period_seconds: int = HOUR) -> DataFrame:
    """Return each instance's metrics at the end of every UTC period in which it had a request."""
    period_end = period_start(col("ts"), period_seconds, later=1)
    is_last = col("next_ts").isNull() | (col("next_ts") >= period_end)
    return compute_metric_series(log, only=is_last).select(
        INSTANCE,
        period_end.alias("snapshot_at"),
        col("step").alias("requests_total"),
        *("error_rate", "p95_ms", "positive_rate"),
    )
