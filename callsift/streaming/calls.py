"""Streaming scoring and analysis of call texts.

A request can be redelivered at any time, so these jobs keep every request ID in state. They
deduplicate after scoring, once the text is dropped and only a few narrow columns need shuffling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnan, java_method, lit, when

from callsift.model import LinearModel
from callsift.operators import triage
from callsift.operators.alerts import MODEL_DRIFT
from callsift.operators.keywords import ENTRY_TYPE, KeywordMatcher
from callsift.operators.monitoring import (
    DEFAULT_MONITOR,
    DRIFT_COLUMNS,
    INSTANCE,
    MonitorSettings,
)
from callsift.streaming.job import StreamJob, deduplicate_stream
from callsift.streaming.monitors import AlertStream, MonitorStream

_OUTCOME_SCHEMA = (
    "request_id bigint, instance_name string, ts timestamp, reason string, sentiment string, "
    f"confidence double, keywords array<{ENTRY_TYPE}>, outcome string"
)


@dataclass
class AnalysisStream(StreamJob):
    """Computes sentiment, confidence and keywords for each unique request, or rejects it."""

    name = "live_analysis"
    source_table = "call_texts"
    output_name = "outcomes"

    model: LinearModel
    lexicon: DataFrame

    @cached_property
    def matcher(self) -> KeywordMatcher:
        return KeywordMatcher(self.lexicon)

    def transform(self, source_df: DataFrame) -> DataFrame:
        # A lexicon that requires a join can only be applied per micro-batch, in store().
        if self.matcher.works_within_rows:
            source_df = triage.answer(source_df, self.model, self.matcher)
        return deduplicate_stream(source_df, "request_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.matcher.works_within_rows:
            batch_df = triage.answer(batch_df, self.model, self.matcher)
        self.output.append(
            batch_df.withColumn("outcome", triage.outcome()), batch_id, ["outcome"]
        )

    def result(self) -> DataFrame:
        answered_df = self.output.read(_OUTCOME_SCHEMA).filter(
            col("outcome") == "answered"
        )
        return answered_df.drop("reason", "outcome")

    def rejections(self) -> DataFrame:
        """Read the rejected requests and their rejection reasons."""
        rejected_df = self.output.read(_OUTCOME_SCHEMA).filter(
            col("outcome") == "rejected"
        )
        return rejected_df.select(*triage.REQUEST_KEYS, "reason")


def _current_time_ms() -> Column:
    """Return the executor's monotonic clock in milliseconds, evaluated per row."""
    return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint") / 1e6


@dataclass
class ScoringMonitorStream(StreamJob):
    """Scores each accepted request and writes a request log for a downstream monitor.

    Latency is the time spent scoring a request. A NaN score counts as an error.
    """

    name = "scoring_monitor"
    source_table = "call_texts"
    output_name = "scored"
    monitor_type: ClassVar[type[MonitorStream]] = MonitorStream

    model: LinearModel
    settings: MonitorSettings = DEFAULT_MONITOR

    @cached_property
    def monitor(self) -> MonitorStream:
        return self.monitor_type(
            self.home, self.output.path, self.settings, has_copies=False
        )

    def chain(self) -> Sequence[StreamJob]:
        return [self, self.monitor]

    def transform(self, source_df: DataFrame) -> DataFrame:
        accepted_df = triage.accepted(source_df).withColumn(
            "started", _current_time_ms()
        )
        is_error = isnan("confidence")
        log_df = triage.answer(accepted_df, self.model, matcher=None).select(
            col("request_id").alias("event_id"),
            INSTANCE,
            "ts",
            current_timestamp().alias("logged_at"),
            is_error.alias("is_error"),
            when(~is_error, (col("sentiment") == "positive").cast("int")).alias(
                "prediction"
            ),
            when(~is_error, col("confidence")).alias("confidence"),
            (_current_time_ms() - col("started")).alias("latency_ms"),
        )
        return deduplicate_stream(log_df, "event_id")

    def result(self) -> DataFrame:
        snapshots_df = self.monitor.current()
        return snapshots_df.select(
            INSTANCE, "requests_total", "avg_confidence", *DRIFT_COLUMNS
        )


class ScoringAlertStream(ScoringMonitorStream):
    """Also evaluates alert rules on the scoring metrics, writing to the monitor's ``feed``."""

    name = "scoring_alerts"
    monitor_type = AlertStream

    def result(self) -> DataFrame:
        """Return the latest drift check per instance; the other rules are machine-dependent."""
        is_firing = MODEL_DRIFT.fires()
        return self.monitor.current().select(
            INSTANCE,
            "requests_total",
            "drift_score",
            when(is_firing, MODEL_DRIFT.name).alias("alert_name"),
            when(is_firing, MODEL_DRIFT.severity).alias("severity"),
            when(is_firing, col("last_ts")).alias("fired_at"),
        )
