"""Load, run and fine-tune the pretrained speech model.

The model is a linear classifier stored as a table: each token has a weight per log-mel band and a
bias. The token with the empty symbol represents silence. Decoding emits one character per
non-silent segment.
"""

import math
import unicodedata
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from callsift.functions import sound
from callsift.operators.audio import read_samples
from callsift.runtime import collect_bounded, local_frame, get_shuffle_partitions
from callsift.sources.addresses import address, fetch_rows
from callsift.sources.tables import SCHEMAS

MAX_TOKENS = 10_000
CLIPS_PER_SHARD = 32
FRAMES_PER_STEP = 64
LEARNING_RATE = 1.0

# Limits the step size along low-variance directions of the frame features.
_DAMPING = 0.01


@dataclass(frozen=True)
class SpeechModel:
    """Linear speech model with a symbol and weight row per token. The last column is the bias."""

    symbols: tuple[str, ...]
    weights: np.ndarray
    filters: np.ndarray = field(default_factory=sound.mel_filters)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load and validate a model from rows of ``token_id, symbol, weights, bias``."""
        tokens = collect_bounded(table.orderBy("token_id"), MAX_TOKENS, "speech tokens")
        symbols = tuple(token.symbol for token in tokens)
        if symbols.count("") != 1 or {len(token.weights) for token in tokens} != {
            sound.MEL_BANDS
        }:
            raise ValueError(
                "a speech model needs one silent token, and a weight for each band"
            )
        return cls(
            symbols, np.array([[*token.weights, token.bias] for token in tokens])
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with the ``speech_model`` schema."""
        tokens = enumerate(zip(self.symbols, self.weights.tolist(), strict=True))
        rows = [
            (token_id, symbol, row[:-1], row[-1]) for token_id, (symbol, row) in tokens
        ]
        return local_frame(spark, rows, SCHEMAS["speech_model"])

    def recognise(self, samples: np.ndarray) -> str:
        """Transcribe a full 16 kHz clip, choosing each segment's token by highest summed logit."""
        logits = _compute_logits(
            sound.log_mel_frames(samples, self.filters), self.weights
        )
        return "".join(
            self.symbols[logits[a:b].sum(0).argmax()] for a, b in self._sounds(logits)
        )

    def label(self, content: bytes | None, transcript: str | None) -> dict:
        """Align a clip's segments with its transcript characters, or return a failure status."""
        normalized = " ".join(
            unicodedata.normalize("NFC", transcript or "").lower().split()
        )
        target_text = " ".join(
            "".join(filter(self.symbols.__contains__, normalized)).split()
        )
        if not target_text:
            return {"status": "no_transcript"}
        if (samples := read_samples(content)) is None:
            return {"status": "unreadable"}
        frames = sound.log_mel_frames(samples, self.filters)
        segments = self._sounds(_compute_logits(frames, self.weights))
        if len(segments) != len(target_text):
            return {"status": "other_length"}
        tokens = np.full(len(frames), self.symbols.index(""), "<i4")
        for (start, stop), character in zip(segments, target_text, strict=True):
            tokens[start:stop] = self.symbols.index(character)
        return {
            "status": "used",
            "frames": frames.tobytes(),
            "tokens": tokens.tobytes(),
        }

    def _sounds(self, logits: np.ndarray) -> np.ndarray:
        is_speech = logits.argmax(axis=1) != self.symbols.index("")
        return np.flatnonzero(np.diff(is_speech, prepend=False, append=False)).reshape(
            -1, 2
        )


def _compute_logits(frames: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return frames @ weights[:, :-1].T + weights[:, -1]


def label_frames(clips: DataFrame, model: SpeechModel) -> DataFrame:
    """Return each clip's alignment ``status``, plus ``frames`` and ``tokens`` if it is "used"."""
    result_type = pa.struct(
        {"status": pa.string(), "frames": pa.binary(), "tokens": pa.binary()}
    )

    @arrow_udf(from_arrow_type(result_type))
    def label(contents: pa.Array, transcripts: pa.Array) -> pa.Array:
        pairs = zip(contents, transcripts.to_pylist(), strict=True)
        return pa.array(
            [model.label(content.as_py(), text) for content, text in pairs], result_type
        )

    labelled = clips.withColumn("labelled", label("content", "transcript"))
    return labelled.select("clip_id", "file_path", "labelled.*")


def with_frame_addresses(stored_frames: DataFrame) -> DataFrame:
    """Return the storage ``address`` of each clip's frames in a stored ``label_frames`` table."""
    return stored_frames.select("clip_id", "status", address().alias("address"))


def tune_once(located: DataFrame, model: SpeechModel, seed: int) -> SpeechModel:
    """Train for one epoch by running gradient descent per shard and averaging the weights.

    Clips are sharded by a hash of the clip id, so the result is independent of input partitioning.
    Only the ``with_frame_addresses`` rows are shuffled; each shard reads its frames from storage.
    """
    usable_clips = located.where(col("status") == "used")
    n_shards = math.ceil(usable_clips.count() / CLIPS_PER_SHARD)
    if not n_shards:
        return model

    def train_shard(shard_clips: pa.Table) -> pa.Table:
        shard = fetch_rows(
            shard_clips.sort_by("clip_id")["address"], ["frames", "tokens"]
        )
        weights = model.weights.copy()
        tokens = np.frombuffer(b"".join(shard["tokens"].to_pylist()), "<i4")
        frames = np.frombuffer(
            b"".join(shard["frames"].to_pylist()), ("<f4", sound.MEL_BANDS)
        )
        frames = np.column_stack([frames, np.ones(len(frames))])
        # Precondition the gradient: adjacent bands are correlated, which would stall convergence.
        second_moment = frames.T @ frames / len(frames) + _DAMPING * np.eye(
            frames.shape[1]
        )
        preconditioned = frames @ np.linalg.inv(second_moment)
        order = np.random.default_rng(seed).permutation(len(tokens))
        for batch in np.array_split(order, math.ceil(len(order) / FRAMES_PER_STEP)):
            logits = frames[batch] @ weights.T
            errors = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors /= errors.sum(axis=1, keepdims=True)
            errors[np.arange(len(batch)), tokens[batch]] -= 1
            weights -= LEARNING_RATE * errors.T @ preconditioned[batch] / len(batch)
        return pa.table(
            {"weights": [weights.ravel()], "n_frames": [float(len(tokens))]}
        )

    sharded = usable_clips.withColumn(
        "shard", pmod(xxhash64("clip_id", lit(seed)), n_shards)
    )
    # Repartition explicitly: address rows are so small that Spark would coalesce them into one task.
    partitioned = sharded.repartition(
        min(n_shards, get_shuffle_partitions(usable_clips.sparkSession)), "shard"
    )
    tuned = partitioned.groupBy("shard").applyInArrow(
        train_shard, "weights array<double>, n_frames double"
    )
    mean = tuned.agg(
        Summarizer.mean(array_to_vector(tuned.weights), tuned.n_frames)
    ).first()[0]
    return replace(model, weights=mean.toArray().reshape(model.weights.shape))
