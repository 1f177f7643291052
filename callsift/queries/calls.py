"""Batch and streaming queries that validate, score and tag call texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from callsift.model import LinearModel
from callsift.operators import keywords, scoring, triage
from callsift.plans import service
from callsift.sources.model_exports import load_model
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace
from callsift.streaming.calls import (
    AnalysisStream,
    ScoringAlertStream,
    ScoringMonitorStream,
)
from callsift.streaming.replay import replay

_DECISION = ("probability", "prediction", "confidence")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_texts", spread=True)


def _read_model(spark: SparkSession, data_dir: str, name: str = "full") -> LinearModel:
    return load_model(read_table(spark, data_dir, "model_exports"), name)


def _read_model_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel, DataFrame]:
    return _read_model(spark, data_dir), read_table(spark, data_dir, "lexicon")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept texts of 1 to 10,000 characters and return a rejection reason for the rest."""
    return triage.validate_requests(read_table(spark, data_dir, "call_texts"))


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the urgency and medication phrases in each call."""
    return keywords.keyword_tags(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-null call text with the full model, regardless of length."""
    texts = _read_requests(spark, data_dir).dropna(subset="text")
    return (
        scoring.score(texts, _read_model(spark, data_dir))
        .select("request_id", *_DECISION)
        .distinct()
    )


def score_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-null call text with the compact model, using the offline fallback scorer."""
    texts = _read_requests(spark, data_dir).dropna(subset="text")
    scored = scoring.score_with_fallback(texts, _read_model(spark, data_dir, "compact"))
    return scored.select("request_id", "n_tokens", *_DECISION).distinct()


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the offline fallback agrees with the full model on accepted calls."""
    accepted = triage.accepted(_read_requests(spark, data_dir))
    full_model = _read_model(spark, data_dir)
    compact_model = _read_model(spark, data_dir, "compact")
    return scoring.compute_scorer_agreement(accepted, full_model, compact_model)


def analyze_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment, confidence and keywords for each accepted call."""
    results = service.analyze_texts(
        Workspace.scratch(spark),
        _read_requests(spark, data_dir),
        *_read_model_and_lexicon(spark, data_dir)
    )
    return triage.flatten_keywords(results)


def triage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate urgent calls and keyword matches by instance and day."""
    outcomes = triage.triage_requests(
        _read_requests(spark, data_dir), *_read_model_and_lexicon(spark, data_dir)
    )
    return triage.compute_daily_trend(outcomes)


def transcript_triage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often transcription errors flip the triage label or drop a keyword."""
    pairs = read_table(spark, data_dir, "transcript_pairs", spread=True)
    return triage.measure_transcription_impact(
        pairs, *_read_model_and_lexicon(spark, data_dir)
    )


def stream_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the calls as a stream with exactly-once semantics."""
    workspace = Workspace.scratch(spark)
    job = AnalysisStream(
        workspace, workspace.path("inbox"), *_read_model_and_lexicon(spark, data_dir)
    )
    return triage.flatten_keywords(
        replay(_read_requests(spark, data_dir), unix_micros("ts"), job)
    )


def stream_score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the calls as a stream and update each instance's confidence and drift metrics."""
    workspace = Workspace.scratch(spark)
    job = ScoringMonitorStream(
        workspace, workspace.path("inbox"), _read_model(spark, data_dir)
    )
    return replay(_read_requests(spark, data_dir), unix_micros("ts"), job)


def stream_score_and_alert(
    spark: SparkSession, data_dir: str, rows_per_batch: int | None = None
) -> DataFrame:
    """Score the calls as a stream, emit alerts and return the latest check for each instance."""
    workspace = Workspace.scratch(spark)
    job = ScoringAlertStream(
        workspace, workspace.path("inbox"), _read_model(spark, data_dir)
    )
    return replay(
        _read_requests(spark, data_dir), unix_micros("ts"), job, rows_per_batch
    )
