"""Validate, score and tag call texts with columns ``(request_id, instance_name, ts, text)``.

A request may be delivered more than once, always as an identical row. Deduplication runs after
scoring, when the text has been dropped and only a few narrow columns need to be shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    col,
    count,
    count_if,
    length,
    try_divide,
    when,
)

from callsift.functions.clock import utc_date
from callsift.model import LinearModel
from callsift.operators.keywords import KeywordMatcher, format_keywords
from callsift.operators.scoring import score, sentiment

MAX_REQUEST_CHARS = 10_000
CONFIDENCE_DECIMALS = 3
REQUEST_KEYS = ("request_id", "instance_name", "ts")


def rejection_reason(text: Column) -> Column:
    """Return the rejection reason, or null for 1 to 10,000 characters (even if all whitespace)."""
    return (
        when(text.isNull(), "missing")
        .when(text == "", "empty")
        .when(length(text) > MAX_REQUEST_CHARS, "too_long")
    )


def is_acceptable(text: Column) -> Column:
    """Return true if the text passes validation, and false (never null) otherwise."""
    return rejection_reason(text).isNull()


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, n_chars, accepted, reason)`` for each distinct request."""
    text = col("text")
    return requests.select(
        "request_id",
        length(text).alias("n_chars"),
        is_acceptable(text).alias("accepted"),
        rejection_reason(text).alias("reason"),
    ).distinct()


def answer(
    texts: DataFrame, model: LinearModel, matcher: KeywordMatcher | None
) -> DataFrame:
    """Validate and score each row, replacing ``text`` with the result columns.

    Invalid rows get a rejection ``reason``. Valid rows get a ``sentiment``, a ``confidence`` and,
    if a matcher is provided, an array of ``keywords``.
    """
    is_valid = col("reason").isNull()
    validated_df = texts.withColumn("reason", rejection_reason(col("text")))
    scored_df = score(
        validated_df.withColumn("text", when(is_valid, col("text"))), model
    ).select(
        *validated_df.columns,
        when(is_valid, sentiment(col("prediction"))).alias("sentiment"),
        when(is_valid, F.round("confidence", CONFIDENCE_DECIMALS)).alias("confidence"),
    )
    return (matcher.tag(scored_df, col("text")) if matcher else scored_df).drop("text")


def triage_requests(
    requests: DataFrame, model: LinearModel, lexicon: DataFrame
) -> DataFrame:
    """Validate, score and keyword-tag requests, then deduplicate the results."""
    return answer(
        requests.select(*REQUEST_KEYS, "text"), model, KeywordMatcher(lexicon)
    ).distinct()


def accepted(requests: DataFrame) -> DataFrame:
    """Filter to requests that pass validation."""
    return requests.filter(is_acceptable(col("text")))


def outcome() -> Column:
    """Label rows from ``answer`` as "answered" or "rejected" so they can be stored separately."""
    return when(col("reason").isNull(), "answered").otherwise("rejected")


def flatten_keywords(results: DataFrame) -> DataFrame:
    """Format the ``keywords`` array as a single string, for consumers of flat tables."""
    return results.withColumn("keywords", format_keywords(col("keywords")))


def compute_daily_trend(results: DataFrame) -> DataFrame:
    """Count urgent calls and keyword signals per instance and UTC day."""
    has_urgency = array_contains("keywords.kind", "urgency")
    trend_df = results.groupBy(
        "instance_name", utc_date(col("ts")).alias("call_date")
    ).agg(
        count("sentiment").alias("n_accepted"),
        count("reason").alias("n_rejected"),
        count_if(col("sentiment") == "negative").alias("n_urgent"),
        count_if(has_urgency).alias("n_urgency_keyword"),
        count_if(array_contains("keywords.kind", "medication")).alias(
            "n_medication_keyword"
        ),
        count_if(has_urgency & (col("sentiment") == "positive")).alias(
            "n_keyword_but_calm"
        ),
    )
    return trend_df.withColumn("urgent_share", try_divide("n_urgent", "n_accepted"))


def measure_transcription_impact(
    pairs: DataFrame, model: LinearModel, lexicon: DataFrame
) -> DataFrame:
    """Count labels flipped and urgency keywords lost by transcription errors, per speech model."""
    matcher = KeywordMatcher(lexicon, ["urgency"])
    is_comparable = col("compared")
    clips_df = pairs.withColumn(
        "compared", is_acceptable(col("ref_text")) & is_acceptable(col("hyp_text"))
    )
    for prefix, text_col in (("said", "ref_text"), ("heard", "hyp_text")):
        is_urgent = is_comparable & (col("prediction") == 0)
        clips_df = score(clips_df, model, text_col).select(
            *clips_df.columns, is_urgent.alias(f"{prefix}_urgent")
        )
        clips_df = matcher.tag(
            clips_df, when(is_comparable, col(text_col)), f"{prefix}_keywords"
        )
    ref_urgent = col("said_urgent")
    hyp_urgent = col("heard_urgent")
    impact_df = clips_df.select(
        "clip_id",
        "model_name",
        is_comparable,
        ref_urgent,
        hyp_urgent,
        array_size("said_keywords").alias("n_keywords"),
        array_size(array_except("said_keywords", "heard_keywords")).alias(
            "n_keywords_lost"
        ),
    ).distinct()
    return impact_df.groupBy("model_name").agg(
        count("*").alias("n_clips"),
        count_if(is_comparable).alias("n_compared"),
        count_if(ref_urgent).alias("n_urgent"),
        count_if(ref_urgent & ~hyp_urgent).alias("n_urgent_lost"),
        count_if(~ref_urgent & hyp_urgent).alias("n_false_urgent"),
        F.sum("n_keywords").alias("n_keywords"),
        F.sum("n_keywords_lost").alias("n_keywords_lost"),
    )
