"""Speech model fine-tuning and triage of recorded calls."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, substring_index

from callsift.model import LinearModel
from callsift.operators import audio, recognition, triage
from callsift.operators.keywords import KeywordMatcher
from callsift.operators.recognition import SpeechModel
from callsift.operators.transcripts import TUNED_MODEL_NAME, BASE_MODEL_NAME
from callsift.plans.speech import evaluate_models, store_clips
from callsift.runtime import materialize, union_all
from callsift.sources.addresses import SINGLE_ROW_GROUPS
from callsift.sources.workspace import Workspace

TRAINING_FOLDERS = ("public", "synthetic")
HELD_OUT_FOLDER = "heldout"
EPOCHS = 4


def _folder() -> Column:
    return substring_index("file_path", "/", 1)


def finetune(
    workspace: Workspace,
    run_id: str,
    base_model: SpeechModel,
    clips: DataFrame,
    epochs: int = EPOCHS,
) -> SpeechModel:
    """Adapt a pretrained model to the training clips, and store it as ``speech/model``.

    Audio is decoded once. The table ``speech/RUN/frames`` has every training clip, with the reason
    if it cannot be used, and the record counts them. Each epoch is checkpointed, and a call with
    the same ``run`` continues after the last one that was finished.
    """
    frames_table = workspace.table(f"speech/{run_id}/frames")
    if not frames_table.exists():
        labelled_frames = recognition.label_frames(
            clips.filter(_folder().isin(*TRAINING_FOLDERS)), base_model
        )
        store_clips(workspace, f"{run_id}/frames", labelled_frames, SINGLE_ROW_GROUPS)
    frame_addresses = materialize(recognition.with_frame_addresses(frames_table.read()))
    checkpoints = workspace.log(f"speech/{run_id}/checkpoints")
    start_epoch = checkpoints.next_batch_id()
    model = (
        SpeechModel.from_table(checkpoints.read_batch(start_epoch - 1))
        if start_epoch
        else base_model
    )
    for epoch in range(start_epoch, epochs):
        model = recognition.tune_once(frame_addresses, model, seed=epoch)
        checkpoints.append(model.to_table(workspace.spark), epoch)
    workspace.table("speech/model").replace(model.to_table(workspace.spark))
    status_counts = dict(frame_addresses.groupBy("status").count().collect())
    workspace.record("speech/finetune", run=run_id, epochs=epochs, clips=status_counts)
    return model


def compare_on_held_out(
    workspace: Workspace,
    clips: DataFrame,
    base_model: SpeechModel,
    tuned_model: SpeechModel,
) -> DataFrame:
    """Evaluate both models on the held-out clips that are readable and have a transcript."""
    held_out = clips.filter(_folder() == HELD_OUT_FOLDER).dropna()
    pairs = union_all(
        audio.transcribe(held_out, model.recognise)
        .withColumnsRenamed({"transcript": "ref_text", "heard": "hyp_text"})
        .withColumn("model_name", lit(name))
        for name, model in (
            (BASE_MODEL_NAME, base_model),
            (TUNED_MODEL_NAME, tuned_model),
        )
    )
    # Timings are nondeterministic across task retries, so materialize them before any shuffle.
    return evaluate_models(workspace, materialize(pairs.dropna()))


def transcribe_and_triage(
    workspace: Workspace,
    recordings: DataFrame,
    transcribe_fn: Callable[[np.ndarray], str],
    model: LinearModel,
    lexicon: DataFrame,
) -> DataFrame:
    """Transcribe and triage each full ``(call_id, ts, content)`` recording, and write the results.

    Audio is never shuffled; only the transcript (``heard``) is passed downstream to be
    deduplicated, scored and stored. Unreadable calls are rejected as "missing" and silent calls as
    "empty", so every call appears in the output.
    """
    calls = (
        audio.transcribe(recordings, transcribe_fn)
        .drop("decode_s")
        .dropDuplicates(["call_id"])
    )
    outcomes = triage.answer(
        calls.withColumn("text", calls.heard), model, KeywordMatcher(lexicon)
    )
    return workspace.table("speech/triage").replace(outcomes)
