"""Cataloguing, filtering and converting speech clips ``(file_path, content, transcript)``.

Clips are decoded in Arrow batches by the tasks that read them. A corrupt clip never fails a job.
"""

import io
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from callsift.functions import sound, wav
from callsift.functions.text import strip_whitespace, token_count
from callsift.operators.sentences import CLIP_PREFIX, filter_cached_clips, with_variants
from callsift.runtime import materialize_lookup_table
from callsift.sources import filesystem
from callsift.sources.file_tree import open_files

PUBLIC_FOLDER = "public/"
# Inclusive word count and duration ranges for public clips used in training.
WORD_RANGE = (3, 30)
SECONDS_RANGE = (1, 30)

_CLIPS_PER_BATCH = 8
_FORMAT_SCHEMA = "struct<sample_rate: int, channels: int, n_samples: bigint>"

Clip = dict[str, Any]


def _with_format(
    clips: DataFrame,
    source_col: str,
    open_streams: Callable[[pa.Array], Iterable[BinaryIO]],
) -> DataFrame:
    format_type = pa.struct(to_arrow_schema(StructType.fromDDL(_FORMAT_SCHEMA)))

    @arrow_udf(_FORMAT_SCHEMA)
    def read_formats(values: pa.Array) -> pa.Array:
        headers = map(wav.read_header, open_streams(values))
        return pa.array(
            [header and header._asdict() for header in headers], format_type
        )

    # Mark the UDF non-deterministic so a downstream filter on the format does not re-evaluate it.
    with_format = clips.withColumn(
        "_format", read_formats.asNondeterministic()(source_col)
    )
    rate = col("_format.sample_rate")
    status = when(rate.isNull(), "unreadable").when(
        rate != wav.SAMPLE_RATE, "wrong_rate"
    )
    return with_format.select(
        *clips.columns,
        status.otherwise("ok").alias("status"),
        "_format.*",
        (col("_format.n_samples") / rate).alias("duration_s"),
    )


def describe_clips(clips: DataFrame) -> DataFrame:
    """Add ``status``, ``sample_rate``, ``channels``, ``n_samples`` and ``duration_s``."""
    return _with_format(
        clips,
        "content",
        lambda contents: (io.BytesIO(blob.as_py() or b"") for blob in contents),
    )


def describe_files(listing: DataFrame, root: str) -> DataFrame:
    """Add the ``describe_clips`` columns to a file listing, reading only the file headers.

    Paths come from the listing, so the directory tree is never scanned, regardless of its size.
    Missing, empty and hidden files each still produce a row.
    """
    root = filesystem.qualify_path(listing.sparkSession, root)
    return _with_format(
        listing, "file_path", lambda paths: open_files(root, paths.to_pylist())
    )


def filter_valid_public_clips(clips: DataFrame) -> DataFrame:
    """Return readable public clips within the word count and duration ranges.

    Transcripts are trimmed and lowercased. The word count filter runs first, so clips that fail
    it are never opened.
    """
    candidates = (
        clips.where(col("file_path").startswith(PUBLIC_FOLDER))
        .withColumn("n_words", token_count(col("transcript")))
        .where(col("n_words").between(*WORD_RANGE))
        .withColumn("transcript", strip_whitespace(lower("transcript")))
    )
    return describe_clips(candidates).where(col("duration_s").between(*SECONDS_RANGE))


def map_readable(
    clips: DataFrame,
    convert: Callable[[Clip, wav.WavHeader, np.ndarray], Clip | None],
    schema: str,
) -> DataFrame:
    """Decode each clip, apply ``convert`` and merge the result into the clip's columns.

    Unreadable clips and clips for which ``convert`` returns no fields are dropped.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_converted_clips(batches: Iterator[pa.RecordBatch]) -> Iterator[Clip]:
        for batch in batches:
            for index in range(batch.num_rows):
                clip = batch.slice(index, 1).to_pylist()[0]
                decoded = wav.decode(clip["content"])
                if decoded and (result := convert(clip, *decoded)):
                    yield clip | result

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_converted_clips(batches), _CLIPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return clips.mapInArrow(process_partition, schema)


def normalize(clips: DataFrame) -> DataFrame:
    """Convert readable clips to 16 kHz mono. Samples already in that format are unchanged."""

    def normalize_clip(clip: Clip, header: wav.WavHeader, samples: np.ndarray) -> Clip:
        normalized = wav.quantize(sound.resample(samples, header.sample_rate))
        return {
            "source_rate": header.sample_rate,
            "source_channels": header.channels,
            "converted": (header.sample_rate, header.channels) != (wav.SAMPLE_RATE, 1),
            "n_samples": len(normalized),
            "rms": sound.rms(normalized),
            "content": wav.encode(normalized),
        }

    return map_readable(
        clips,
        normalize_clip,
        "file_path string, source_rate int, source_channels int, converted boolean, "
        "n_samples bigint, rms double, content binary, transcript string",
    )


def log_mel_features(clips: DataFrame) -> DataFrame:
    """Compute the speech model's log-mel input features for every 16 kHz mono clip.

    ``features`` holds 80 bands of 3,000 frames as little-endian float32, in band-major order.
    ``bands`` holds per-band statistics for consumers that do not need the full spectrogram.
    """
    filters = sound.mel_filters()

    def extract_features(
        clip: Clip, header: wav.WavHeader, samples: np.ndarray
    ) -> Clip | None:
        if (header.sample_rate, header.channels) != (wav.SAMPLE_RATE, 1):
            return None
        features = sound.log_mel(samples, filters)
        means = features.mean(axis=1, dtype=float)
        peaks = features.max(axis=1)
        bands = zip(range(sound.MEL_BANDS), means.tolist(), peaks.tolist(), strict=True)
        return {"features": features.tobytes(), "bands": list(bands)}

    return map_readable(
        clips,
        extract_features,
        "file_path string, transcript string, features binary, "
        "bands array<struct<band: int, mean_value: double, max_value: double>>",
    )


def read_samples(content: bytes | None) -> np.ndarray | None:
    """Decode a full clip to 16 kHz mono samples, or return None if it is unreadable."""
    decoded = wav.decode(content)
    return decoded and sound.resample(decoded[1], decoded[0].sample_rate)


def transcribe(clips: DataFrame, recognizer: Callable[[np.ndarray], str]) -> DataFrame:
    """Replace ``content`` with its transcription (``heard``), ``decode_s`` and ``audio_s``.

    ``recognizer`` is serialized to the executors and receives a full clip as 16 kHz mono samples.
    All three columns are null for an unreadable clip.
    """
    fields = pa.struct(
        {"heard": pa.string(), "decode_s": pa.float64(), "audio_s": pa.float64()}
    )

    def transcribe_clip(content: bytes | None) -> tuple | None:
        start = time.perf_counter()
        samples = read_samples(content)
        if samples is None:
            return None
        return (
            recognizer(samples),
            time.perf_counter() - start,
            len(samples) / wav.SAMPLE_RATE,
        )

    @arrow_udf(from_arrow_type(fields))
    def transcribe_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [transcribe_clip(content.as_py()) for content in contents], fields
        )

    transcribed = clips.withColumn(
        "_heard", transcribe_batch.asNondeterministic()("content")
    )
    return transcribed.select(*clips.drop("content").columns, "_heard.*")


def generate_missing_tempo_variants(clips: DataFrame) -> DataFrame:
    """Generate missing slow and fast variants of cached base clips, preserving pitch."""
    cached_clips = filter_cached_clips(clips)
    sources = cached_clips.select(col("file_path").alias("source_path"), "content")
    stem = regexp_extract("source_path", rf"\A({CLIP_PREFIX}[0-9]+)\.wav\z", 1)
    missing_variants = (
        with_variants(sources.drop("content"))
        .where((stem != "") & (col("tempo") != 1))
        .withColumn("file_path", concat(stem, "suffix", lit(".wav")))
        .join(cached_clips, "file_path", "left_anti")
    )

    def time_stretch(clip: Clip, header: wav.WavHeader, samples: np.ndarray) -> Clip:
        stretched = sound.change_tempo(
            sound.resample(samples, header.sample_rate), clip["tempo"]
        )
        return {
            "source_duration_s": header.n_samples / header.sample_rate,
            "duration_s": len(stretched) / wav.SAMPLE_RATE,
            "content": wav.encode(stretched),
        }

    return map_readable(
        sources.join(materialize_lookup_table(missing_variants), "source_path"),
        time_stretch,
        "file_path string, source_path string, variant string, tempo double, "
        "source_duration_s double, duration_s double, content binary",
    )
