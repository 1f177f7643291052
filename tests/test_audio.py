"""Test audio jobs against the standard library's WAV reader, sine waves and reference formulas."""

import io
import struct
import wave

import numpy as np
import pytest

from callsift.functions import sound, wav
from callsift.operators import audio
from callsift.plans import speech
from callsift.queries import speech as queries
from callsift.queries.speech_sql import TEMPLATE_EXPAND
from callsift.sources.file_tree import unpack_files
from tests import brute_force
from tests.support import (
    clip,
    dataset_path,
    run_sql,
    generate_sine_wave,
    collect_sorted_tuples,
)


def read_wav_samples(content):
    with wave.open(io.BytesIO(content)) as file:
        assert file.getparams()[:3] == (1, 2, 16_000)
        return np.frombuffer(file.readframes(file.getnframes()), "<i2")


def read_wav_format(content):
    """Return (sample rate, channels, frame count) for a valid 16-bit WAV, otherwise three Nones."""
    try:
        with wave.open(io.BytesIO(content or b"")) as file:
            channels, width, rate, n_frames = file.getparams()[:4]
            if width == 2 and len(file.readframes(n_frames)) == 2 * channels * n_frames:
                return rate, channels, n_frames
    except (wave.Error, EOFError):
        pass
    return None, None, None


def dominant_frequency(samples):
    return np.abs(np.fft.rfft(samples)).argmax() * 16_000 / len(samples)


def reference_log_mel(samples):
    def mel_to_hz(mel):
        return (
            200 * mel / 3 if mel < 15 else 1_000 * np.exp((mel - 15) * np.log(6.4) / 27)
        )

    waveform = np.zeros(480_000)
    waveform[: len(samples)] = samples[:480_000] / 32_768
    padded = np.concatenate([waveform[200:0:-1], waveform, waveform[-2:-202:-1]])
    frames = np.array([padded[start : start + 400] for start in range(0, 480_000, 160)])
    power = np.abs(np.fft.rfft(frames * np.sin(np.pi * np.arange(400) / 400) ** 2)) ** 2
    mel_step = (15 + 27 * np.log(8) / np.log(6.4)) / 81
    freqs = 40 * np.arange(201)
    bands = []
    for band in range(80):
        low, peak, high = (mel_to_hz((band + offset) * mel_step) for offset in range(3))
        slopes = np.minimum(
            (freqs - low) / (peak - low), (high - freqs) / (high - peak)
        )
        bands.append(power @ np.maximum(slopes, 0) * 2 / (high - low))
    log_power = np.log10(np.maximum(bands, 1e-10))
    return (np.maximum(log_power, log_power.max() - 8) + 4) / 4


def test_catalog_includes_valid_corrupt_and_missing_files(workspace, table):
    # Synthetic clips, most of them deliberately corrupted.
    valid_clip = clip(generate_sine_wave())
    header, data = valid_clip[:36], valid_clip[36:]
    extension = struct.pack("<HHIH14x", 22, 16, 4, 1)
    extensible = struct.pack("<IH", 40, 0xFFFE) + header[22:] + extension
    files = {
        "_hidden/.a b%20:c.wav": (valid_clip, "ok", 1.0),
        "tagged.wav": (header + b"LIST\x03\0\0\0abc\0" + data, "ok", 1.0),
        "extensible.wav": (header[:16] + extensible + data, "ok", 1.0),
        "silent.gz": (clip(generate_sine_wave(seconds=0)), "ok", 0.0),
        "stereo.wav": (
            clip(generate_sine_wave(), generate_sine_wave(), rate=8_000),
            "wrong_rate",
            2.0,
        ),
        "cut.wav": (valid_clip[:-1], "unreadable", None),
        "no_data.wav": (header, "unreadable", None),
        "no_rate.wav": (header[:24] + bytes(4) + valid_clip[28:], "unreadable", None),
        "floats.wav": (header[:20] + b"\x03" + valid_clip[21:], "unreadable", None),
        "bytes.wav": (clip(generate_sine_wave(), width=1), "unreadable", None),
        "empty.wav": (b"", "unreadable", None),
        "lost.wav": (None, "unreadable", None),
    }
    clips = table(
        "audio_clips", [(path, file[0], " Said ") for path, file in files.items()]
    )
    unpack_files(clips, workspace.path("tree"))
    catalog = speech.write_catalog(
        workspace, clips.drop("content"), workspace.path("tree")
    )
    expected = sorted((path, *file[1:], " Said ") for path, file in files.items())
    for actual in (catalog, audio.describe_clips(clips)):
        assert (
            collect_sorted_tuples(
                actual, "file_path", "status", "duration_s", "transcript"
            )
            == expected
        )


def test_catalog_filter_and_training_set_match_stdlib_reference(spark):
    data_dir = dataset_path("sf0.01")
    clips = brute_force.read(data_dir, "audio_clips")
    catalog = queries.ingest_audio_catalog(spark, data_dir)
    formats = {
        row.file_path: read_wav_format(row.content) for row in clips.itertuples()
    }
    assert {row[0]: row[2:5] for row in collect_sorted_tuples(catalog)} == formats

    sentence_by_path = {
        f"synthetic/care_{row['sentence_no']:03d}{suffix}.wav": row["sentence"]
        for row in run_sql(TEMPLATE_EXPAND, data_dir).to_pylist()
        for suffix in ("", "_slow", "_fast")
    }
    expected_public, expected_training = [], []
    for path, text in zip(
        clips.file_path, clips.transcript.fillna("").str.lower(), strict=True
    ):
        rate, _, n_frames = formats[path]
        n_words = len(text.split())
        if (
            path.startswith("public/")
            and rate
            and 1 <= n_frames / rate <= 30
            and 3 <= n_words <= 30
        ):
            expected_public.append((path, text.strip(), n_words, n_frames / rate))
            expected_training.append((path, "public", text.strip(), n_frames / rate))
        elif path in sentence_by_path and rate == 16_000:
            expected_training.append(
                (path, "synthetic", sentence_by_path[path], n_frames / rate)
            )
    assert collect_sorted_tuples(queries.filter_clips(spark, data_dir)) == sorted(
        expected_public
    )
    assert collect_sorted_tuples(
        queries.speech_training_set(spark, data_dir)
    ) == sorted(expected_training)


def test_training_set_uses_inclusive_bounds_and_reports_unusable_cache(
    workspace, table
):
    one_second_clip = clip(generate_sine_wave())
    transcript = " A b  C\x1f"
    clips = [
        ("public/shortest.wav", one_second_clip, transcript),
        ("public/longest.wav", clip(generate_sine_wave(seconds=30)), "a " * 30),
        ("public/too_short.wav", clip(generate_sine_wave()[1:]), transcript),
        ("public/wordy.wav", one_second_clip, "a " * 31),
        ("heldout/test.wav", one_second_clip, transcript),
        ("synthetic/care_000.wav", one_second_clip, "ignored"),
        ("synthetic/care_000_slow.wav", clip(generate_sine_wave(), rate=8_000), None),
        ("synthetic/care_000_fast.wav", None, None),
        ("synthetic/care_0000.wav", one_second_clip, None),
        ("synthetic/care_001.wav", one_second_clip, None),
        ("synthetic/care_777.wav", b"", None),
    ]
    lexicon = [(1, "person", "Jo"), (2, "symptom", "s"), (3, "medication", "m")]
    training_set = speech.write_training_set(
        workspace,
        table("audio_clips", clips),
        table("speech_templates", [(1, "{p} fell")]),
        table("lexicon", lexicon),
    )
    assert collect_sorted_tuples(
        training_set, "file_path", "transcript", "content"
    ) == [
        ("public/longest.wav", " ".join("a" * 30), clips[1][1]),
        ("public/shortest.wav", "a b  c", one_second_clip),
        ("synthetic/care_000.wav", "Jo fell", one_second_clip),
    ]
    unusable = workspace.table("speech/unusable_cache").read()
    assert collect_sorted_tuples(unusable) == [
        ("synthetic/care_000_fast.wav", "unreadable", None),
        ("synthetic/care_000_slow.wav", "wrong_rate", 8_000),
        ("synthetic/care_777.wav", "unreadable", None),
    ]
    record = workspace.last_record("speech/training_set")
    assert record["clips_per_origin"] == {"public": 2, "synthetic": 1}


def test_normalization_preserves_duration_and_pitch_without_aliasing(workspace, table):
    clips = {
        "same": clip(generate_sine_wave()),
        "up": clip(generate_sine_wave(rate=8_000), rate=8_000),
        "down": clip(
            generate_sine_wave(rate=22_050) + generate_sine_wave(10_000, rate=22_050),
            rate=22_050,
        ),
        "stereo": clip(
            2 * generate_sine_wave(rate=48_000), np.zeros(48_000), rate=48_000
        ),
        "silent": clip(generate_sine_wave(seconds=0), rate=8_000),
        "damaged": b"RIFF",
    }
    clips_df = table(
        "audio_clips", [(name, content, None) for name, content in clips.items()]
    )
    results = {
        row.file_path: row
        for row in speech.write_normalized(workspace, clips_df).collect()
    }
    assert "damaged" not in results
    assert results.pop("silent")[3:6] == (True, 0, None)
    assert results["same"].content == clips["same"]
    for name, result in results.items():
        assert result.converted == (name != "same")
        np.testing.assert_allclose(
            read_wav_samples(result.content), generate_sine_wave(), atol=3
        )
        assert result.rms == pytest.approx(10_000 / 32_768 / np.sqrt(2), rel=1e-3)


@pytest.mark.parametrize(
    "length", [0, 1, 150, 16_000, 479_500, 479_900, 480_000, 500_000]
)
def test_log_mel_features_match_reference(length):
    samples = np.random.default_rng(length).normal(0, 3_000, length)
    features = sound.log_mel(samples, sound.mel_filters())
    np.testing.assert_allclose(features, reference_log_mel(samples), atol=1e-5)


def test_writes_full_features_only_for_mono_16_khz_clips(workspace, table):
    clips = [
        ("mono", clip(generate_sine_wave()), "said"),
        ("stereo", clip(generate_sine_wave(), generate_sine_wave()), None),
        ("slow", clip(generate_sine_wave(), rate=8_000), None),
        ("lost", None, None),
    ]
    [row] = speech.write_features(workspace, table("audio_clips", clips)).collect()
    expected = reference_log_mel(generate_sine_wave())
    assert (row.file_path, row.transcript) == ("mono", "said")
    np.testing.assert_allclose(
        np.frombuffer(row.features, "<f4"), expected.ravel(), atol=1e-5
    )
    summary = np.column_stack([range(80), expected.mean(axis=1), expected.max(axis=1)])
    np.testing.assert_allclose(row.bands, summary, atol=1e-5)


def test_generates_only_missing_tempo_variants_and_preserves_pitch(workspace, table):
    names = ("001", "001_slow", "002", "003_fast")
    clips = [
        (f"synthetic/care_{name}.wav", clip(generate_sine_wave()), None)
        for name in names
    ]
    clips += [
        ("synthetic/care_004.wav", b"", None),
        ("public/care_005.wav", clip(generate_sine_wave()), None),
    ]
    variants = sorted(
        speech.write_tempo_variants(workspace, table("audio_clips", clips)).collect()
    )
    assert [row.file_path[15:-4] for row in variants] == [
        "001_fast",
        "002_fast",
        "002_slow",
    ]
    for row in variants:
        samples = read_wav_samples(row.content)
        assert (
            len(samples) / 16_000
            == row.duration_s
            == pytest.approx(1 / row.tempo, abs=1e-4)
        )
        assert dominant_frequency(samples) == pytest.approx(440, abs=2)
        assert sound.rms(samples) == pytest.approx(
            sound.rms(generate_sine_wave()), rel=0.02
        )
    clips += [(row.file_path, row.content, None) for row in variants]
    assert audio.generate_missing_tempo_variants(table("audio_clips", clips)).isEmpty()


@pytest.mark.parametrize("length", [0, 1, 255, 256, 4_097])
@pytest.mark.parametrize("tempo", [0.5, 0.9, 1.1, 2.0])
def test_change_tempo_handles_any_clip_length(length, tempo):
    stretched = sound.change_tempo(generate_sine_wave()[:length], tempo)
    assert len(read_wav_samples(wav.encode(stretched))) == round(length / tempo)
