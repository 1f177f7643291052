"""Queries that prepare speech data and evaluate speech model transcripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from callsift.operators import audio, sentences, transcripts, triage
from callsift.operators.recognition import SpeechModel
from callsift.plans import speech, transcription
from callsift.sources.file_tree import unpack_files
from callsift.sources.model_exports import load_model
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace


def _read_clips(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "audio_clips", spread)


def _read_templates_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    templates = read_table(spark, data_dir, "speech_templates", spread=True)
    return templates, read_table(spark, data_dir, "lexicon")


def _read_transcript_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transcript_pairs", spread=True)


def ingest_audio_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog a directory of recordings, flagging unreadable clips and wrong sample rates."""
    workspace = Workspace.scratch(spark)
    recordings_dir = workspace.path("recordings")
    clips = _read_clips(spark, data_dir, spread=True)
    unpack_files(clips, recordings_dir)
    return speech.write_catalog(workspace, clips.drop("content"), recordings_dir)


def filter_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable public clips of 1 to 30 seconds and 3 to 30 words."""
    valid_clips = audio.filter_valid_public_clips(_read_clips(spark, data_dir))
    return valid_clips.select("file_path", "transcript", "n_words", "duration_s")


def template_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate distinct domain sentences from every combination of template and slot values."""
    return sentences.expand_templates(*_read_templates_and_lexicon(spark, data_dir))


def augment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing base, slow and fast clips for the domain sentences."""
    return sentences.find_missing_clips(
        template_expand(spark, data_dir), _read_clips(spark, data_dir)
    )


def augment_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the missing slow and fast variants of cached clips and return their metadata."""
    clips = _read_clips(spark, data_dir, spread=True)
    return speech.write_tempo_variants(Workspace.scratch(spark), clips).drop("content")


def normalize_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every readable clip to 16 kHz mono and return the resulting metadata."""
    clips = _read_clips(spark, data_dir, spread=True)
    return speech.write_normalized(Workspace.scratch(spark), clips).drop(
        "content", "transcript"
    )


def speech_log_mel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log-mel features for every 16 kHz mono clip and return per-band statistics."""
    features = speech.write_features(
        Workspace.scratch(spark), _read_clips(spark, data_dir, spread=True)
    )
    return features.select("file_path", inline("bands"))


def speech_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from valid public and synthetic clips and return its metadata."""
    training_set = speech.write_training_set(
        Workspace.scratch(spark),
        _read_clips(spark, data_dir),
        *_read_templates_and_lexicon(spark, data_dir)
    )
    return training_set.drop("content")


def _load_speech_model(spark: SparkSession, data_dir: str) -> SpeechModel:
    return SpeechModel.from_table(read_table(spark, data_dir, "speech_model"))


def speech_finetune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the pretrained model on spoken clips and return held-out WER before and after."""
    workspace = Workspace.scratch(spark)
    base_model = _load_speech_model(spark, data_dir)
    clips = read_table(spark, data_dir, "spoken_clips", spread=True)
    tuned_model = transcription.finetune(workspace, "first", base_model, clips)
    return transcription.compare_on_held_out(
        workspace, clips, base_model, tuned_model
    ).drop("mean_rtf")


def transcribe_and_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe each recorded call with the stored speech model and triage the transcript."""
    triage_results = transcription.transcribe_and_triage(
        Workspace.scratch(spark),
        read_table(spark, data_dir, "call_recordings", spread=True),
        _load_speech_model(spark, data_dir).recognise,
        load_model(read_table(spark, data_dir, "model_exports"), "full"),
        read_table(spark, data_dir, "lexicon"),
    )
    return triage.flatten_keywords(triage_results)


def transcript_wer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word error rate and real-time factor for each transcribed clip."""
    return transcripts.compute_clip_metrics(_read_transcript_pairs(spark, data_dir))


def transcript_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word error rate and real-time factor for each speech model."""
    return transcripts.summarise_by_model(transcript_wer(spark, data_dir))


def wer_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clip's word error rate before and after fine-tuning."""
    return transcripts.compare_model_wer(transcript_wer(spark, data_dir))


def speech_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model meets the WER threshold and is no worse than the base model."""
    return speech.evaluate_models(
        Workspace.scratch(spark), _read_transcript_pairs(spark, data_dir)
    )
