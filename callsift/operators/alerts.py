"""Alert rule evaluation over current snapshots or a full replayed metric history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from callsift.functions.numeric import integer_divide
from callsift.operators.monitoring import INSTANCE

STEPS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a metric, rounded to ``decimals`` places, exceeds a threshold."""

    name: str
    severity: str
    metric: str
    threshold: float
    decimals: int

    @property
    def condition(self) -> str:
        return f"{self.metric} > {self.threshold}"

    def fires(self) -> Column:
        """Return a predicate that is true when the rule fires. A null metric is treated as 0."""
        value = coalesce(col(self.metric), lit(0.0))
        # Decimal rounding is expensive, so skip it for values well below the threshold.
        may_exceed = value > self.threshold - 10**-self.decimals
        return may_exceed & (F.round(value, self.decimals) > self.threshold)


HIGH_ERROR_RATE = AlertRule("HighErrorRate", "critical", "error_rate", 0.05, 4)
HIGH_LATENCY = AlertRule("HighLatency", "warning", "p95_ms", 500.0, 2)
MODEL_DRIFT = AlertRule("ModelDrift", "warning", "drift_score", 0.3, 3)
RULES = (HIGH_ERROR_RATE, HIGH_LATENCY, MODEL_DRIFT)


def _build_rule_checks(rules: Sequence[AlertRule]) -> Column:
    return array(
        *(
            struct(
                lit(rule.name).alias("rule_name"),
                lit(rule.severity).alias("severity"),
                lit(rule.condition).alias("condition"),
                col(rule.metric).cast("double").alias("metric_value"),
                lit(float(rule.threshold)).alias("threshold"),
                rule.fires().alias("fired"),
            )
            for rule in rules
        )
    )


def check_rules(snapshots: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Return one row per snapshot and rule, evaluating each snapshot independently."""
    checked_at = col("last_ts").alias("checked_at")
    checks = snapshots.select(INSTANCE, checked_at, inline(_build_rule_checks(rules)))
    return checks.withColumn("fired_at", when(col("fired"), col("checked_at")))


def _merge_adjacent_runs(runs: DataFrame, merge_key: Column) -> DataFrame:
    """Merge contiguous runs that share the same ``merge_key`` (gaps and islands)."""
    partition_cols = (INSTANCE, "rule_name", "severity", "among")
    cum_steps = F.sum("n_steps").over(
        Window.partitionBy(*partition_cols).orderBy("first_step")
    )
    return (
        runs.withColumn("among", merge_key)
        .withColumn("quiet_steps", col("first_step") + col("n_steps") - cum_steps)
        .groupBy(*partition_cols, "quiet_steps")
        .agg(
            min_by("first_event_id", "first_step").alias("first_event_id"),
            F.min("fired_at").alias("fired_at"),
            max_by("cleared_at", "first_step").alias("cleared_at"),
            F.sum("n_steps").alias("n_steps"),
            F.max("peak_value").alias("peak_value"),
            F.min("first_step").alias("first_step"),
        )
    )


def alert_episodes(
    series: DataFrame, rules: Sequence[AlertRule] = RULES, block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return each rule's runs of consecutive firing steps in a ``compute_metric_series`` result.

    Only firing steps are shuffled. They are first merged within blocks of steps, so only runs at
    block boundaries are sent to a single task, regardless of how long an instance keeps firing.
    """
    firing = series.select("*", inline(_build_rule_checks(rules))).filter("fired")
    single_step_runs = firing.withColumn("n_steps", lit(1)).withColumnsRenamed(
        {
            "step": "first_step",
            "event_id": "first_event_id",
            "ts": "fired_at",
            "next_ts": "cleared_at",
            "metric_value": "peak_value",
        }
    )
    first_step = col("first_step")
    block_runs = _merge_adjacent_runs(
        single_step_runs, integer_divide(first_step, block)
    )
    is_interior = (first_step % block > 0) & ((first_step + col("n_steps")) % block > 0)
    return _merge_adjacent_runs(block_runs, when(is_interior, first_step)).select(
        INSTANCE,
        "rule_name",
        "first_event_id",
        "severity",
        "fired_at",
        "cleared_at",
        "n_steps",
        "peak_value",
    )
