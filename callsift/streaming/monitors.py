"""Streaming monitors over the request log: snapshots, alerts, rates and input drift.

Files may arrive out of order. Each batch writes only the rows it updates, and the result is the
latest row per key.
"""

from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from callsift.functions.clock import utc_date
from callsift.operators import alerts, drift, monitoring
from callsift.operators.monitoring import DEFAULT_MONITOR, INSTANCE, MonitorSettings
from callsift.operators.rates import compute_windowed_rates
from callsift.streaming.job import StreamJob, deduplicate_stream
from callsift.streaming.summaries import running_summaries

# Requests logged more than this long after their event time are excluded from the live rates.
MAX_RATE_DELAY = timedelta(minutes=10)


@dataclass
class LogStream(StreamJob):
    """Base class for jobs that upsert one row per key from the request log.

    Every event ID is kept in state for deduplication, unless ``has_copies`` is False.
    """

    source_table = "request_log"
    output_mode = "update"
    keys: ClassVar[tuple[str, ...]]

    has_copies: bool = field(default=True, kw_only=True)

    def distinct(self, log_df: DataFrame) -> DataFrame:
        return deduplicate_stream(log_df, "event_id") if self.has_copies else log_df

    def current(self) -> DataFrame:
        """Read the latest stored row per key."""
        return self.output.current(self.keys, self.stream.schema)

    def result(self) -> DataFrame:
        return self.current()


@dataclass
class MonitorStream(LogStream):
    """Tracks counters, latency percentiles, confidence and drift per instance."""

    name = "monitor"
    output_name = "snapshots"
    keys = (INSTANCE,)

    settings: MonitorSettings = DEFAULT_MONITOR

    def transform(self, source_df: DataFrame) -> DataFrame:
        requests_df = self.distinct(monitoring.select_monitored_columns(source_df))
        metrics_df = monitoring.with_snapshot_metrics(
            running_summaries(requests_df, self.settings), self.settings
        )
        return metrics_df.select(*monitoring.SNAPSHOT_COLUMNS, "last_ts")

    def result(self) -> DataFrame:
        return self.current().drop("last_ts")


@dataclass
class AlertStream(MonitorStream):
    """Also evaluates alert rules on each updated snapshot and reports the active alerts.

    Every evaluation is written to the JSON Lines ``feed``, so alert-free periods are auditable too.
    """

    name = "alerts"

    rules: tuple[alerts.AlertRule, ...] = alerts.RULES

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_df = self.output.append(batch_df, batch_id)
        self.home.log("feed", "json").append(
            alerts.check_rules(updated_df, self.rules), batch_id
        )

    def result(self) -> DataFrame:
        active_df = alerts.check_rules(self.current(), self.rules).filter("fired")
        return active_df.select(
            INSTANCE, "rule_name", "severity", "metric_value", "fired_at"
        )


class RateStream(LogStream):
    """Tracks each instance's request rate and error ratio per minute, including open windows."""

    name = "rates"
    output_name = "windows"
    keys = (INSTANCE, "window_end")

    def transform(self, source_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("logged_at") - unix_micros("ts")
        on_time_df = source_df.filter(
            delay_micros <= MAX_RATE_DELAY // timedelta(microseconds=1)
        )
        requests_df = self.distinct(
            on_time_df.select("event_id", INSTANCE, "ts", "is_error")
        )
        return compute_windowed_rates(requests_df, lit(1), col("is_error").cast("int"))


@dataclass
class InputDriftStream(LogStream):
    """Compares input lengths with the baseline per UTC day. Late rows count by event date."""

    name = "input_drift"
    output_name = "days"
    keys = ("request_date",)

    baseline: drift.Baseline

    def transform(self, source_df: DataFrame) -> DataFrame:
        df = self.distinct(source_df.select("event_id", "ts", "token_count").dropna())
        lengths_df = df.withColumns(
            {"request_date": utc_date(col("ts")), "n_texts": lit(1)}
        )
        daily_psi_df = drift.psi(lengths_df, ["request_date"], self.baseline)
        return daily_psi_df.withColumn("retrain_recommended", drift.input_has_drifted())
