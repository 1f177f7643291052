"""Evaluate speech models on reference (``ref_text``) and hypothesis (``hyp_text``) pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sign,
    size,
    try_divide,
    when,
)

from callsift.functions.text import SPOKEN_WORD, word_edit_distance, words
from callsift.runtime import materialize

BASE_MODEL_NAME = "base"
TUNED_MODEL_NAME = "tuned"
MAX_MEAN_WER = 0.50
# Number of decimal places used when comparing mean word error rates (WER).
WER_DECIMALS = 4


def round_wer(mean_wer: Column) -> Column:
    """Round a mean WER to the precision used in pass/fail checks."""
    return F.round(mean_wer, WER_DECIMALS)


def compute_clip_metrics(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute word error rate ``wer`` and real-time factor ``rtf`` per distinct clip and model.

    WER may exceed 1. For an empty reference, it is 1 if the hypothesis has words and 0 otherwise.
    """
    ref_tokens = col("said")
    hyp_tokens = col("heard")
    metrics_df = pairs.withColumns(
        {
            "said": words(col("ref_text"), SPOKEN_WORD),
            "heard": words(col("hyp_text"), SPOKEN_WORD),
        }
    ).select(
        "clip_id",
        "model_name",
        *keep,
        size(ref_tokens).alias("ref_words"),
        size(hyp_tokens).alias("hyp_words"),
        word_edit_distance(ref_tokens, hyp_tokens).alias("edits"),
        when(col("audio_s") > 0, col("decode_s") / col("audio_s")).alias("rtf"),
    )
    wer = coalesce(try_divide("edits", "ref_words"), sign("hyp_words"))
    return metrics_df.distinct().select(
        *metrics_df.columns[:-1], wer.alias("wer"), "rtf"
    )


def summarise_by_model(clip_metrics: DataFrame) -> DataFrame:
    """Average clip metrics per model, weighting clips equally regardless of length."""
    return clip_metrics.groupBy("model_name").agg(
        count("*").alias("n_clips"),
        avg("wer").alias("mean_wer"),
        avg("rtf").alias("mean_rtf"),
    )


def check_model_wer(clip_metrics: DataFrame) -> DataFrame:
    """Check each model's mean WER against ``MAX_MEAN_WER`` and against the base model."""
    summary_df = materialize(summarise_by_model(clip_metrics))
    base_row = summary_df.filter(col("model_name") == BASE_MODEL_NAME).first()
    base_wer = base_row.mean_wer if base_row else None
    mean_wer = round_wer(col("mean_wer"))
    return summary_df.withColumns(
        {
            "meets_floor": mean_wer < MAX_MEAN_WER,
            "no_worse_than_base": mean_wer <= round_wer(lit(base_wer).cast("double")),
        }
    )


def compare_model_wer(
    clip_metrics: DataFrame,
    before: str = BASE_MODEL_NAME,
    after: str = TUNED_MODEL_NAME,
) -> DataFrame:
    """Compare two models' per-clip and mean WER on the clips they have in common."""
    model = col("model_name")
    old_wer = col("wer_before")
    new_wer = col("wer_after")
    clips_df = materialize(
        clip_metrics.filter(model.isin(before, after))
        .groupBy("clip_id")
        .agg(
            F.max(when(model == before, col("wer"))).alias("wer_before"),
            F.max(when(model == after, col("wer"))).alias("wer_after"),
        )
        .dropna()
    )
    means = clips_df.agg(avg(old_wer), avg(new_wer)).first()
    mean_before, mean_after = (lit(mean).cast("double") for mean in means)
    return clips_df.withColumns(
        {
            "outcome": when(new_wer < old_wer, "better")
            .when(new_wer > old_wer, "worse")
            .otherwise("same"),
            "mean_before": mean_before,
            "mean_after": mean_after,
            "passed": round_wer(mean_after) <= round_wer(mean_before),
        }
    )
