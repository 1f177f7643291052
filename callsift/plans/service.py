"""Batch jobs for the scoring service: call scoring and health reporting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from callsift.model import LinearModel
from callsift.operators import drift, series, triage
from callsift.operators.lengths import (
    FIRST_QUARTILE,
    length_histogram,
    with_quantile,
    with_token_count,
)
from callsift.operators.monitoring import INSTANCE
from callsift.runtime import local_frame, materialize
from callsift.sources.workspace import Workspace

DRIFT_COHORTS = ("test", "short_test")


def analyze_texts(
    workspace: Workspace, requests: DataFrame, model: LinearModel, lexicon: DataFrame
) -> DataFrame:
    """Compute the sentiment, confidence and keywords for each distinct request.

    Writes the ``analysis`` table in a single pass, partitioned by outcome. Rejected requests are
    stored with their reason; only answered requests are returned.
    """
    outcomes = triage.triage_requests(requests, model, lexicon).withColumn(
        "outcome", triage.outcome()
    )
    analysis = workspace.table("analysis").replace(outcomes, ["outcome"])
    return analysis.filter(col("outcome") == "answered").drop("outcome", "reason")


def build_drift_report(workspace: Workspace, corpus: DataFrame) -> DataFrame:
    """Report text length drift from the train split for the test split and its shortest quartile.

    The two cohorts check the drift metrics for false positives and false negatives: the full test
    split should be stable, and its shortest quartile should show drift.
    """
    baseline = drift.Baseline.of_corpus(corpus)
    test_histogram = length_histogram(
        with_token_count(corpus.filter(col("split") == "test")), ["split"]
    )
    n_cohorts = 1 + (col("token_count") < col("quartile")).cast("int")
    cohort = explode(F.slice(lit(list(DRIFT_COHORTS)), 1, n_cohorts)).alias("cohort")
    cohort_counts = with_quantile(
        test_histogram, ["split"], FIRST_QUARTILE, "quartile"
    ).select(cohort, "token_count", "n_texts")
    # Add zero-count rows so that empty cohorts still appear in the report.
    placeholders = local_frame(
        workspace.spark,
        [(name, None, 0) for name in DRIFT_COHORTS],
        cohort_counts.schema,
    )
    histogram = materialize(cohort_counts).unionByName(placeholders)
    ks_results = drift.ks_test(histogram, ["cohort"], baseline).drop("n_current")
    report = (
        drift.psi(histogram, ["cohort"], baseline)
        .join(ks_results, "cohort")
        .withColumn("baseline_size", lit(baseline.size).cast("bigint"))
        .withColumnRenamed("n_current", "cohort_size")
        .select(
            "cohort",
            "baseline_size",
            "cohort_size",
            "psi",
            "verdict",
            "ks_stat",
            "ks_p",
        )
    )
    return workspace.report("drift", report)


def extend_snapshot_history(
    workspace: Workspace, log: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Append new hourly snapshots to the CSV history and return the full history.

    Existing rows are never updated. If the log is still being written, pass ``until`` to exclude
    hours that end after that cutoff.
    """
    snapshots = series.compute_periodic_snapshots(log)
    if until is not None:
        snapshots = snapshots.filter(col("snapshot_at") <= until)
    return workspace.log("snapshot_history", "csv").append_new(
        snapshots, [INSTANCE, "snapshot_at"]
    )
