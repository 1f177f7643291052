"""Request rates, error ratios and latency targets over time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile_approx,
    unix_seconds,
    when,
    window,
)

from callsift.functions.clock import HOUR, MINUTE, period_start
from callsift.operators.monitoring import INSTANCE

RATE_WINDOW = timedelta(minutes=5)
LATENCY_TARGET_MS = 50.0
# The rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY of the hour's requests.
SKETCH_ACCURACY = 2_000


def compute_windowed_rates(
    df: DataFrame, n_requests: Column, n_errors: Column
) -> DataFrame:
    """Compute request and error rates over five-minute windows on ``ts``, sliding every minute.

    Accepts individual requests or per-minute counts, as a batch or streaming DataFrame.
    """
    window_end = col("window.end")
    in_last_minute = unix_seconds(window_end) - unix_seconds("ts") <= MINUTE
    sums_df = (
        df.withColumn(
            "window", window("ts", f"{RATE_WINDOW.seconds} seconds", "1 minute")
        )
        .groupBy(INSTANCE, "window")
        .agg(
            F.sum(when(in_last_minute, n_requests).otherwise(0)).alias("requests_1m"),
            F.sum(n_requests).alias("requests_5m"),
            F.sum(n_errors).alias("errors_5m"),
        )
    )
    return sums_df.select(
        INSTANCE,
        window_end.alias("window_end"),
        "requests_1m",
        (col("requests_1m") / MINUTE).alias("requests_per_second"),
        "requests_5m",
        "errors_5m",
        (col("errors_5m") / col("requests_5m")).alias("error_ratio"),
    )


def compute_request_rates(log_df: DataFrame) -> DataFrame:
    """Return each instance's one-minute request rate and five-minute error ratio.

    Requests are pre-aggregated by minute, so only the counts fan out to five overlapping windows.
    """
    per_minute_df = (
        log_df.select("event_id", INSTANCE, "ts", "is_error")
        .distinct()
        .groupBy(INSTANCE, period_start(col("ts"), MINUTE).alias("ts"))
        .agg(count("*").alias("requests"), count_if("is_error").alias("errors"))
    )
    return compute_windowed_rates(per_minute_df, col("requests"), col("errors"))


def check_hourly_latency(
    log_df: DataFrame, target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Check the service-wide approximate p95 latency against its target, per UTC hour."""
    latency = col("latency_ms")
    hourly_df = (
        log_df.select(
            "event_id", period_start(col("ts"), HOUR).alias("hour_start"), latency
        )
        .distinct()
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_requests"),
            count_if(latency > target_ms).alias("n_over_target"),
            percentile_approx(latency, [0.5, 0.95], SKETCH_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    p50 = col("percentiles")[0]
    p95 = col("percentiles")[1]
    metrics = {"p50_ms": p50, "p95_ms": p95, "meets_target": p95 <= target_ms}
    return hourly_df.withColumns(metrics).drop("percentiles")
