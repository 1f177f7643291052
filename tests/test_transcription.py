"""Tests for fine-tuning the pretrained speech model and triaging recorded calls."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import GroupedData

from callsift.functions import wav
from callsift.operators import audio, recognition
from callsift.operators.recognition import SpeechModel
from callsift.plans import transcription
from callsift.queries import speech
from callsift.sources.addresses import SINGLE_ROW_GROUPS, address, fetch_rows
from callsift.sources.tables import read_table
from tests import brute_force
from tests.support import (
    TINY_MODEL,
    at,
    clip,
    dataset_path,
    generate_sine_wave,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def base(spark):
    return SpeechModel.from_table(
        read_table(spark, dataset_path("sf0.01"), "speech_model")
    )


@pytest.fixture(scope="module")
def clips(spark):
    return read_table(spark, dataset_path("sf0.01"), "spoken_clips")


@pytest.fixture(scope="module")
def sentence(base):
    """Return the samples and transcript of a clip the pretrained model transcribes correctly."""
    for row in (
        brute_force.read(dataset_path("sf0.01"), "spoken_clips").dropna().itertuples()
    ):
        samples = audio.read_samples(row.content)
        if samples is not None and base.recognise(samples) == row.transcript:
            return samples, row.transcript
    pytest.fail("the pretrained model gets no clip right")


def test_model_round_trips_through_table_and_requires_silent_token(spark, base):
    model_df = base.to_table(spark)
    restored = SpeechModel.from_table(model_df.repartition(3))
    assert restored.symbols == base.symbols and np.array_equal(
        restored.weights, base.weights
    )
    with pytest.raises(ValueError, match="silent token"):
        SpeechModel.from_table(model_df.where("symbol <> ''"))


def test_long_call_is_fully_transcribed_and_silence_yields_empty_transcript(
    base, sentence
):
    samples, transcript = sentence
    silence = np.zeros(70 * wav.SAMPLE_RATE)
    assert (
        base.recognise(np.concatenate([silence, samples, silence, samples]))
        == transcript * 2
    )
    assert base.recognise(silence) == base.recognise(silence[:0]) == ""


def test_finetune_records_status_of_every_training_clip(
    workspace, table, base, sentence
):
    content = clip(sentence[0])
    transcript = sentence[1]
    rows = [
        (1, "public/a.wav", content, f"  {transcript.upper()}!\n"),
        (2, "synthetic/b.wav", content, f"{transcript} and more"),
        (3, "public/c.wav", content[:50], transcript),
        (4, "public/d.wav", content, None),
        (5, "heldout/e.wav", content, transcript),
    ]
    transcription.finetune(
        workspace, "run", base, table("spoken_clips", rows), epochs=1
    )
    statuses = ["used", "other_length", "unreadable", "no_transcript"]
    frames_df = workspace.table("speech/run/frames").read()
    assert collect_sorted_tuples(frames_df, "clip_id", "status") == list(
        enumerate(statuses, 1)
    )
    assert workspace.last_record("speech/finetune")["clips"] == dict.fromkeys(
        statuses, 1
    )


def test_finetune_without_clips_returns_base_model(workspace, table, base):
    assert (
        transcription.finetune(workspace, "run", base, table("spoken_clips", []), 1)
        is base
    )


def test_resumed_run_matches_uninterrupted_run(workspace, base, clips, monkeypatch):
    tune_once = recognition.tune_once

    def interrupt_second_epoch(labelled, model, seed):
        if seed == 1:
            raise KeyboardInterrupt
        return tune_once(labelled, model, seed)

    monkeypatch.setattr(recognition, "tune_once", interrupt_second_epoch)
    with pytest.raises(KeyboardInterrupt):
        transcription.finetune(workspace, "stopped", base, clips, epochs=2)
    assert not workspace.table("speech/model").exists()
    monkeypatch.setattr(recognition, "tune_once", tune_spy := Mock(wraps=tune_once))
    resumed = transcription.finetune(workspace, "stopped", base, clips, epochs=2)
    assert tune_spy.call_count == 1
    uninterrupted = transcription.finetune(
        workspace, "straight", base, clips.repartition(5), epochs=2
    )
    np.testing.assert_allclose(resumed.weights, uninterrupted.weights)


def test_epoch_avoids_shuffling_frames_and_uses_multiple_partitions(
    workspace, base, clips, monkeypatch
):
    original_apply = GroupedData.applyInArrow
    captured_dfs = []

    def capture_and_apply(grouped, *args):
        captured_dfs.append(grouped._df)
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", capture_and_apply)
    transcription.finetune(workspace, "run", base, clips, epochs=1)
    [df] = captured_dfs
    assert df.toArrow().nbytes < 1_000 * df.count()
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    "options", [SINGLE_ROW_GROUPS, {"parquet.block.row.count.limit": "7"}]
)
def test_fetches_rows_by_address_for_any_row_group_layout(workspace, frame, options):
    df = frame(
        [(n, bytes([n]) * n) for n in range(150)], "n int, content binary"
    ).coalesce(1)
    table = workspace.table("100% of the clips + é")
    table.replace(df, options=options)
    requested = (
        table.read().where("n % 3 > 0").withColumn("address", address()).toArrow()
    )
    requested = requested.sort_by([("n", "descending")])
    fetched = fetch_rows(requested["address"], ["content"])
    assert fetched["content"].to_pylist() == [
        bytes([n]) * n for n in range(149, 0, -1) if n % 3
    ]


def test_finetune_reduces_wer_on_accented_held_out_clips(spark):
    before, after = sorted(
        speech.speech_finetune(spark, dataset_path("sf0.01")).collect()
    )
    assert (before.model_name, after.model_name) == ("base", "tuned")
    assert before.mean_wer > 0.4 and after.mean_wer < 0.1
    assert after.meets_floor and after.no_worse_than_base


def test_triage_returns_one_outcome_per_call_and_drops_audio(workspace, table):
    urgent_clip = clip(
        generate_sine_wave(rate=8_000), generate_sine_wave(rate=8_000), rate=8_000
    )
    contents = [urgent_clip, clip(np.zeros(9)), b"not a recording", None]
    calls = table(
        "call_recordings",
        [(n, at(0), content) for n, content in enumerate(contents)] * 2,
    )
    outcomes = transcription.transcribe_and_triage(
        workspace,
        calls,
        lambda samples: "pain" if len(samples) == 16_000 else "",
        TINY_MODEL,
        table("lexicon", [(1, "urgency", "pain")]),
    )
    assert "content" not in outcomes.columns
    assert collect_sorted_tuples(
        outcomes, "call_id", "reason", "sentiment", "keywords.phrase"
    ) == [
        (0, None, "negative", ["pain"]),
        (1, "empty", None, []),
        (2, "missing", None, []),
        (3, "missing", None, []),
    ]


def test_triage_extracts_keywords_from_recorded_calls(spark):
    outcomes = speech.transcribe_and_triage(spark, dataset_path("sf0.01")).toPandas()
    calls = brute_force.read(dataset_path("sf0.01"), "call_recordings")
    assert sorted(outcomes.call_id) == sorted(set(calls.call_id))
    assert outcomes.keywords.str.contains("urgency:", na=False).any()
