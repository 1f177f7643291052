"""Training data preparation and transcript evaluation for speech models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from callsift.operators import audio, sentences, transcripts
from callsift.runtime import materialize_lookup_table, union_all
from callsift.sources.workspace import Workspace

# A clip can reach a megabyte. Parquet's defaults are tuned for small values, so writers and
# readers would buffer thousands of clips in memory at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.row.count.limit": "64",
}


def store_clips(
    workspace: Workspace,
    name: str,
    clips: DataFrame,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write rows containing audio or audio features to the ``speech/NAME`` table."""
    return workspace.table(f"speech/{name}").replace(
        clips, options=_LARGE_ROW_WRITE_OPTIONS | (options or {})
    )


def write_catalog(workspace: Workspace, listing: DataFrame, root: str) -> DataFrame:
    """Write the format and duration of each listed ``(file_path, transcript)`` under ``root``."""
    catalog = audio.describe_files(listing, root).select(
        "file_path",
        "status",
        "sample_rate",
        "channels",
        "n_samples",
        "duration_s",
        "transcript",
    )
    return workspace.table("speech/catalog").replace(catalog)


def write_normalized(workspace: Workspace, clips: DataFrame) -> DataFrame:
    """Write every readable clip as 16 kHz mono 16-bit audio."""
    return store_clips(workspace, "normalized", audio.normalize(clips))


def write_features(workspace: Workspace, clips: DataFrame) -> DataFrame:
    """Write the log-mel features and transcript of every 16 kHz mono clip."""
    return store_clips(workspace, "features", audio.log_mel_features(clips))


def write_tempo_variants(workspace: Workspace, clips: DataFrame) -> DataFrame:
    """Write the slow and fast tempo variants missing from the synthetic cache."""
    return store_clips(
        workspace, "tempo_variants", audio.generate_missing_tempo_variants(clips)
    )


def write_training_set(
    workspace: Workspace, clips: DataFrame, templates: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Write the valid public clips and cached domain sentence clips, including their audio.

    Only those two folders are read, which prevents leakage of held-out clips. Cached clips that are
    unreadable or not 16 kHz are listed, with the reason, in the ``speech/unusable_cache`` table.
    """
    cached_clips = sentences.filter_cached_clips(clips).drop("transcript")
    required_clips = sentences.list_required_clips(
        sentences.expand_templates(templates, lexicon)
    )
    # Join on paths first, so audio is only shuffled if the lookup table is too large to broadcast.
    transcript_lookup = materialize_lookup_table(
        required_clips.join(cached_clips, "file_path", "left_semi").select(
            "file_path", col("sentence").alias("transcript")
        )
    )
    clips_with_metadata = audio.describe_clips(cached_clips)
    is_valid = col("status") == "ok"
    synthetic = clips_with_metadata.filter(is_valid).join(
        transcript_lookup, "file_path"
    )
    selected = union_all(
        df.select(
            "file_path",
            lit(origin).alias("origin"),
            "transcript",
            "duration_s",
            "content",
        )
        for origin, df in (
            ("public", audio.filter_valid_public_clips(clips)),
            ("synthetic", synthetic),
        )
    )
    training_set = store_clips(workspace, "training_set", selected)
    invalid_clips = workspace.table("speech/unusable_cache").replace(
        clips_with_metadata.filter(~is_valid).select(
            "file_path", "status", "sample_rate"
        )
    )
    workspace.record(
        "speech/training_set",
        clips_per_origin=dict(training_set.groupBy("origin").count().collect()),
        n_unusable_cached=invalid_clips.count(),
    )
    return training_set


def evaluate_models(workspace: Workspace, pairs: DataFrame) -> DataFrame:
    """Compute and check each speech model's mean word error rate (WER), and write the JSON report.

    Per-clip transcripts and metrics are written as JSON Lines. The report holds the means and marks
    the run as failed unless the tuned model meets the WER threshold and is no worse than the base
    model.
    """
    metrics_table = workspace.table("speech/evaluation_clips", "json")
    clip_metrics = metrics_table.replace(
        transcripts.compute_clip_metrics(pairs, keep=["ref_text", "hyp_text"])
    )
    wer_checks = transcripts.check_model_wer(clip_metrics)
    is_tuned = col("model_name") == transcripts.TUNED_MODEL_NAME
    accepted = wer_checks.filter(
        is_tuned & col("meets_floor") & col("no_worse_than_base")
    )
    status = "failed" if accepted.isEmpty() else "passed"
    return workspace.report(
        "speech/evaluation", wer_checks, status=status, clips=metrics_table.path
    )
