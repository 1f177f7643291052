"""Check that streams match batch results despite late data, duplicates, crashes and restarts."""

import math
import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import ANY

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_micros

from callsift.model import LinearModel, Vocabulary
from callsift.operators import drift, monitoring, rates, triage
from callsift.queries import calls_sql, corpus_sql, monitoring_sql
from callsift.runtime import run_in_parallel, deduplicate_within_batches
from callsift.sources.model_exports import load_model
from callsift.sources.tables import read_table
from callsift.sources.workspace import StoredLog
from callsift.streaming.calls import (
    AnalysisStream,
    ScoringAlertStream,
    ScoringMonitorStream,
)
from callsift.streaming.cleaning import CleaningStream
from callsift.streaming.monitors import (
    AlertStream,
    InputDriftStream,
    MonitorStream,
    RateStream,
)
from callsift.streaming.replay import replay
from callsift.streaming.summaries import compact_logs, pack_summaries
from tests.support import (
    TINY_MODEL,
    assert_same_rows,
    at,
    dataset_path,
    make_log_row,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86_400
FIRST_BATCH = [make_log_row(n, latency=n, prediction=n % 2) for n in range(250)]
# A duplicate of the first batch's last row, new rows, a new idle instance, and two rows days late.
SECOND_BATCH = [
    FIRST_BATCH[-1],
    *(make_log_row(n, error=True) for n in range(250, 280)),
    make_log_row(300, "idle"),
    make_log_row(301, second=-5, delay=3 * SECONDS_PER_DAY, latency=9e9),
    make_log_row(302, second=240.5, delay=3 * SECONDS_PER_DAY, latency=1e3),
]
THIRD_BATCH = [SECOND_BATCH[-1], make_log_row(303, second=4 * SECONDS_PER_DAY)]


@pytest.fixture
def deliver(workspace, table):
    """Return a helper that appends rows to the inbox and processes them with a new job instance."""

    def run_job(job_cls, rows, *args, **kwargs):
        job = job_cls(workspace, workspace.path("inbox"), *args, **kwargs)
        table(job.source_table, rows).write.mode("append").parquet(job.inbox)
        job.drain()
        return job

    return run_job


def with_crash_before_commit(job_cls):
    """Return a job subclass that raises after writing a batch but before Spark commits it."""

    class CrashingJob(job_cls):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    return CrashingJob


def test_monitor_stream_matches_batch_snapshot_after_each_run(deliver, table):
    all_rows = []
    for rows in ([], FIRST_BATCH, SECOND_BATCH, THIRD_BATCH):
        all_rows += rows
        expected = monitoring.snapshots(table("request_log", all_rows)).drop("last_ts")
        assert collect_sorted_tuples(
            deliver(MonitorStream, rows).result()
        ) == collect_sorted_tuples(expected)


def test_alert_feed_is_written_exactly_once_across_crashes(deliver, monkeypatch):
    deliver(AlertStream, FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredLog, "append", None)
        deliver(AlertStream, SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(with_crash_before_commit(AlertStream), [])
    job = deliver(AlertStream, [])
    assert collect_sorted_tuples(job.result(), "rule_name", "metric_value") == [
        ("HighErrorRate", 30 / 282)
    ]

    recovery_rows = [
        make_log_row(n, second=4 * SECONDS_PER_DAY, prediction=n % 2)
        for n in range(1_000, 1_400)
    ]
    job = deliver(AlertStream, recovery_rows)
    assert collect_sorted_tuples(job.result()) == []
    feed_df = job.home.log("feed", "json").read()
    assert collect_sorted_tuples(feed_df.groupBy("instance_name", "fired").count()) == [
        ("api", False, 8),
        ("api", True, 1),
        ("idle", False, 3),
    ]


def test_rate_stream_keeps_one_row_per_window_and_drops_only_late_rows(deliver, table):
    def make_batch(hour):
        start = 3_600 * hour
        return [
            make_log_row(start, error=True),
            make_log_row(start + 1, second=start - 600, delay=600),
            make_log_row(start + 2, second=start - 601, delay=601),
            make_log_row(start + 3_590),
        ]

    all_rows = []
    for hour in (3, 0, 2, 1):
        rows = all_rows[-1:] + make_batch(hour)
        all_rows += rows
        if hour == 2:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                deliver(with_crash_before_commit(RateStream), rows)
        else:
            job = deliver(RateStream, rows)
    on_time_rows = [row for row in all_rows if row[3] - row[2] <= timedelta(minutes=10)]
    assert collect_sorted_tuples(job.result()) == collect_sorted_tuples(
        rates.compute_request_rates(table("request_log", on_time_rows))
    )


def test_input_drift_counts_late_rows_by_event_date(deliver, frame):
    baseline = drift.Baseline.fit(frame([(n,) for n in range(100)], "token_count int"))
    for rows in (FIRST_BATCH, SECOND_BATCH, THIRD_BATCH):
        job = deliver(InputDriftStream, rows, baseline)
    daily_drift = collect_sorted_tuples(
        job.result(), "request_date", "n_current", "retrain_recommended"
    )
    assert daily_drift == [
        (at(day * SECONDS_PER_DAY).date(), n, True)
        for day, n in ((-1, 1), (0, 282), (4, 1))
    ]


def test_out_of_order_files_are_fully_counted(deliver):
    for rows in (
        THIRD_BATCH,
        [make_log_row(400, second=4 * SECONDS_PER_DAY)],
        FIRST_BATCH,
    ):
        job = deliver(MonitorStream, rows)
    assert collect_sorted_tuples(job.result(), "requests_total") == [(3 + 250,)]


def test_micro_batch_writes_only_updated_instances(spark, deliver):
    for rows in (
        [make_log_row(1, "a"), make_log_row(2, "b")],
        [make_log_row(1, "a"), make_log_row(3, "b")],
    ):
        job = deliver(MonitorStream, rows)
    output_rows = collect_sorted_tuples(
        spark.read.parquet(job.output.path), "batch", "instance_name", "requests_total"
    )
    assert output_rows == [(0, "a", 1), (0, "b", 1), (1, "b", 2)]


def test_compact_logs_retains_only_window_rows_for_hot_instance():
    log_pdf = pd.DataFrame(
        {"ts": range(9_000), "event_id": range(9_000), "first_ts": range(9_000)}
    )
    log_pdf = log_pdf.assign(
        instance_name="busy", requests_total=1, requests_errors=0, latency_ms=1.0
    )
    log_pdf["prediction"] = [1.0] * 50 + [math.nan] * 8_950
    compacted_pdf = compact_logs([log_pdf], {"latency_ms": 3, "prediction": 2})
    assert compacted_pdf.ts.tolist() == [8_999, 8_998, 8_997, 49, 48]
    assert (compacted_pdf.requests_total.sum(), compacted_pdf.first_ts.min()) == (
        9_000,
        0,
    )


def test_pack_summaries_emits_one_row_per_instance():
    log_pdf = pd.DataFrame({"ts": range(9), "event_id": range(9), "first_ts": range(9)})
    log_pdf = log_pdf.assign(
        instance_name=[*"abaabacba"], requests_total=1, requests_errors=0, latency=1.0
    )
    record_dtype = np.dtype(
        [("ts", "<i8"), ("first_ts", "<i8"), ("requests_total", "<i8")]
    )
    names, buffers = (
        pack_summaries(compact_logs([log_pdf], {"latency": 2}), record_dtype)
        .to_pydict()
        .values()
    )
    assert sorted(
        zip(names, (np.frombuffer(buffer, record_dtype).tolist() for buffer in buffers))
    ) == [
        ("a", [(8, 0, 5), (5, 0, 0)]),
        ("b", [(7, 1, 3), (4, 1, 0)]),
        ("c", [(6, 6, 1)]),
    ]


def test_interleaved_instances_keep_separate_windows_across_arrow_batches(
    spark, deliver, table
):
    log_rows = [
        make_log_row(
            n, f"i{n % 7}", n % 11, 0, n, n % 5 == 0, n % 2, n / 2048 if n % 3 else None
        )
        for n in range(1_500)
    ]
    settings = monitoring.MonitorSettings(latencies=9, confidences=4, predictions=12)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        for rows in (log_rows[1::2], log_rows):
            job = deliver(MonitorStream, rows, settings)
    expected = monitoring.snapshots(table("request_log", log_rows), settings).drop(
        "last_ts"
    )
    assert collect_sorted_tuples(job.result()) == collect_sorted_tuples(expected)


def test_existing_output_without_checkpoint_raises(workspace, table):
    job = CleaningStream(workspace, workspace.path("inbox"))
    job.output.append(table("raw_reviews", []), 0)
    with pytest.raises(RuntimeError, match="checkpoint is lost"):
        job.drain()


def test_streams_match_batch_results_over_two_backfills_with_one_file_per_batch(
    spark, workspace
):
    """Each file spans days, so events arrive out of order; the second backfill adds older events."""
    data_dir = dataset_path("sf0.001")
    model = load_model(read_table(spark, data_dir, "model_exports"), "full")
    baseline = drift.Baseline.of_corpus(read_table(spark, data_dir, "labelled_reviews"))
    cases = [
        (CleaningStream, corpus_sql.STREAM_CLEAN),
        (MonitorStream, monitoring_sql.STREAM_MONITOR),
        (AlertStream, monitoring_sql.STREAM_ALERTS),
        (RateStream, monitoring_sql.STREAM_RATES),
        (InputDriftStream, monitoring_sql.STREAM_INPUT_DRIFT, baseline),
        (
            AnalysisStream,
            calls_sql.STREAM_ANALYZE,
            model,
            read_table(spark, data_dir, "lexicon"),
        ),
        (ScoringMonitorStream, calls_sql.STREAM_SCORE_AND_MONITOR, model),
        (ScoringAlertStream, calls_sql.STREAM_SCORE_AND_ALERT, model),
    ]
    arrival_order = {
        "raw_reviews": F.hash("source_file"),
        "request_log": unix_micros("logged_at"),
        "call_texts": unix_micros("ts"),
    }

    def assert_matches_batch(case):
        job_cls, sql, *args = case
        inbox = workspace.path(f"inboxes/{job_cls.name}")
        job = job_cls(workspace, inbox, *args, max_files_per_batch=1)
        source_df = read_table(spark, data_dir, job.source_table)
        for backfill_df in (source_df.sample(0.5, seed=1), source_df):
            result = replay(
                backfill_df.repartition(2), arrival_order[job.source_table], job
            )
        assert job.output.next_batch_id() >= 9
        flattened_df = (
            triage.flatten_keywords(result) if job_cls is AnalysisStream else result
        )
        assert_same_rows(flattened_df.toArrow(), run_sql(sql, data_dir))

    run_in_parallel(spark, assert_matches_batch, cases, at_once=4)


# Synthetic calls; the second batch duplicates the first and adds a much older call.
CALLS = [(1, "api", at(0), "pain"), (2, "api", at(1), "")]
MORE_CALLS = [*CALLS, (3, "api", at(-90 * SECONDS_PER_DAY), "calm")]


def test_calls_are_analyzed_or_rejected_exactly_once(deliver, table):
    args = (TINY_MODEL, table("lexicon", [(1, "urgency", "pain")]))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(with_crash_before_commit(AnalysisStream), CALLS, *args)
    job = deliver(AnalysisStream, MORE_CALLS, *args, max_files_per_batch=2)
    assert collect_sorted_tuples(job.result(), "request_id", "sentiment") == [
        (1, "negative"),
        (3, "positive"),
    ]
    assert collect_sorted_tuples(job.rejections(), "request_id", "reason") == [
        (2, "empty")
    ]


def test_scored_calls_are_logged_and_counted_exactly_once(deliver):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(with_crash_before_commit(ScoringMonitorStream), CALLS, TINY_MODEL)
    job = deliver(ScoringMonitorStream, MORE_CALLS, TINY_MODEL)
    assert collect_sorted_tuples(job.result(), "requests_total", "drift_status") == [
        (2, "insufficient_data")
    ]
    assert collect_sorted_tuples(job.output.read(), "event_id") == [(1,), (3,)]


def test_model_drift_alert_fires_and_resolves_across_crash(deliver, monkeypatch):
    def make_calls(text, request_ids):
        return [(request_id, "api", at(request_id), text) for request_id in request_ids]

    job = deliver(ScoringAlertStream, make_calls("pain", range(12)), TINY_MODEL)
    assert collect_sorted_tuples(job.result()) == [
        ("api", 12, 0.5, "ModelDrift", "warning", ANY)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(
            ScoringAlertStream, "monitor_type", with_crash_before_commit(AlertStream)
        )
        deliver(ScoringAlertStream, make_calls("calm", range(12, 15)), TINY_MODEL)
    job = deliver(ScoringAlertStream, make_calls("pain", range(12)), TINY_MODEL)
    assert collect_sorted_tuples(job.result()) == [
        ("api", 15, pytest.approx(0.3), None, None, None)
    ]
    feed_df = (
        job.monitor.home.log("feed", "json").read().where("rule_name = 'ModelDrift'")
    )
    assert collect_sorted_tuples(feed_df, "batch", "fired") == [(0, True), (1, False)]


def test_scoring_stream_records_errors_and_latency(deliver):
    invalid_model = LinearModel(
        Vocabulary(("calm", "pain"), (1.0, math.inf)), (1.0, 1.0), 0.0
    )
    job = deliver(ScoringAlertStream, MORE_CALLS, invalid_model)
    [snapshot] = job.monitor.current().collect()
    assert (
        snapshot.requests_total,
        snapshot.requests_errors,
        snapshot.drift_samples,
    ) == (2, 1, 1)
    assert 0 < snapshot.p50_ms < 60_000
    feed_df = job.monitor.home.log("feed", "json").read()
    assert ("HighErrorRate", True) in collect_sorted_tuples(
        feed_df, "rule_name", "fired"
    )


def test_cleaning_stream_keeps_duplicates_and_reports_row_counts(deliver):
    rows = [("a", "<p>x</p>", 1, "train/a"), ("b", "<br>", 1, "train/b")]
    for batch in (rows, [], rows):
        job = deliver(CleaningStream, batch)
    assert (
        collect_sorted_tuples(job.result(), "text_clean", "split")
        == [("x", "train")] * 2
    )
    progress_df = job.home.log("progress", "json").read()
    assert collect_sorted_tuples(progress_df, "batch", "rows_written") == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]


def test_file_with_old_modification_time_is_processed(deliver, table):
    rows = [("a", "x", 1, "train/a")]
    job = deliver(CleaningStream, rows)
    table("raw_reviews", rows).write.parquet(f"{job.inbox}/from_the_archive")
    for file in Path(job.inbox, "from_the_archive").iterdir():
        os.utime(file, (SECONDS_PER_DAY, SECONDS_PER_DAY))
    job.drain()
    assert job.result().count() == 2


def test_backfill_rerun_appends_only_new_rows(workspace, table):
    rows = [(str(n), "same text", 1, "train/a") for n in (9, 8, 7, 7, 3, 2, 7, 1, 9)]
    job = CleaningStream(workspace, workspace.path("inbox"))
    for n_rows in (4, 9, 9):
        result = replay(table("raw_reviews", rows[:n_rows]), col("review_id"), job)
        assert collect_sorted_tuples(result, "review_id") == sorted(
            row[:1] for row in rows[:n_rows]
        )


def test_map_side_deduplication_reduces_hot_key_duplicates(spark):
    skewed_df = spark.range(50_000, numPartitions=2).select(
        least("id", lit(10)).alias("event_id")
    )
    deduplicated_rows = collect_sorted_tuples(
        deduplicate_within_batches(skewed_df, "event_id")
    )
    assert (
        set(deduplicated_rows) == {(n,) for n in range(11)}
        and len(deduplicated_rows) < 20
    )
