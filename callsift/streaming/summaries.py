"""Per-instance counters and recent values, maintained in Spark's streaming state.

Requests are pre-aggregated within each task before they are shuffled by instance, so a high-traffic
instance does not cause task skew. The state is also stored as a compacted log.

State is updated once per instance per batch. With so few rows, pandas' per-column and per-call
overhead would dominate, so requests are packed into one binary column and merged with NumPy.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from callsift.operators.monitoring import INSTANCE, MonitorSettings

_COUNTERS = ["requests_total", "requests_errors"]
_BATCHES_PER_CHUNK = 32
# Sentinels for null IDs and timestamps, so that nulls never rank as the latest or earliest value.
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

Log = dict[str, np.ndarray]


def _compact_encoded_log(log: Log, window_sizes: dict[str, int]) -> Log:
    """Compact a log of NumPy columns whose instances are encoded as zero-based integers."""
    order = np.lexsort((log["event_id"], log["ts"], log[INSTANCE]))[::-1]
    log = {name: column[order] for name, column in log.items()}
    is_latest = np.diff(log[INSTANCE], prepend=-1) != 0
    group_starts = np.flatnonzero(is_latest)
    group_ids = is_latest.cumsum() - 1
    keep_mask = is_latest.copy()
    for name, size in window_sizes.items():
        has_value = ~np.isnan(log[name])
        n_before = has_value.cumsum() - has_value
        keep_mask |= has_value & (n_before - n_before[group_starts][group_ids] < size)
    for name in _COUNTERS:
        log[name] = np.add.reduceat(log[name], group_starts)[group_ids] * is_latest
    log["first_ts"] = np.minimum.reduceat(log["first_ts"], group_starts)[group_ids]
    return {name: column[keep_mask] for name, column in log.items()}


def compact_logs(
    pdfs: Iterable[pd.DataFrame], window_sizes: dict[str, int]
) -> pd.DataFrame:
    """Keep the rows within any metric's window, grouped by instance and sorted latest first.

    Each instance's counters are summed into its latest row, which is always kept.
    """
    pdf = pd.concat(pdfs)
    instance_codes, instance_names = pd.factorize(
        pdf.pop(INSTANCE), use_na_sentinel=False
    )
    log = {name: column.to_numpy() for name, column in pdf.items()}
    compacted = _compact_encoded_log({INSTANCE: instance_codes, **log}, window_sizes)
    return pd.DataFrame(compacted | {INSTANCE: instance_names[compacted[INSTANCE]]})


def pack_summaries(
    compacted_pdf: pd.DataFrame, record_dtype: np.dtype
) -> pa.RecordBatch:
    """Return one row per instance, with its ``requests`` serialized as a binary record array."""
    records = np.rec.fromarrays(
        [compacted_pdf[name] for name in record_dtype.names], record_dtype
    )
    starts = np.flatnonzero(~compacted_pdf[INSTANCE].duplicated())
    offsets = np.append(starts, len(records)).astype(np.int64) * record_dtype.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    requests = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    instance_names = pa.array(compacted_pdf[INSTANCE].iloc[starts], pa.string())
    return pa.record_batch({INSTANCE: instance_names, "requests": requests})


def running_summaries(requests_df: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Emit updated instance summaries from a deduplicated ``select_monitored_columns`` stream."""
    sizes = settings.window_sizes()

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            yield pack_summaries(
                compact_logs([pa.Table.from_batches(chunk).to_pandas()], sizes), dtype
            )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        packed = b"".join(b"".join(pdf["requests"].to_numpy()) for pdf in pdfs)
        records = np.frombuffer(packed, dtype)
        log = {name: records[name] for name in state_schema.names}
        for name, values in zip(state_schema.names, state.getOption or ()):
            log[name] = np.concatenate([log[name], np.array(values, dtype[name])])
        log = _compact_encoded_log(
            {INSTANCE: np.zeros(len(log["ts"]), int), **log}, sizes
        )
        state.update(tuple(log[name].tolist() for name in state_schema.names))
        latest = {name: column[0].item() for name, column in log.items()} | {
            INSTANCE: key[0]
        }
        recent = {
            name: log[name][~np.isnan(log[name])][:size] for name, size in sizes.items()
        }
        summary = np.fromiter(map((latest | recent).get, output_schema.names), object)
        yield pd.DataFrame(summary[np.newaxis], columns=output_columns, dtype=object)

    numeric_df = requests_df.select(
        INSTANCE,
        coalesce("event_id", lit(_LOWEST)).alias("event_id"),
        coalesce(unix_micros("ts"), lit(_LOWEST)).alias("ts"),
        coalesce(unix_micros("ts"), lit(_HIGHEST)).alias("first_ts"),
        lit(1).cast("bigint").alias("requests_total"),
        zeroifnull(col("is_error").cast("bigint")).alias("requests_errors"),
        *(col(name).cast("double") for name in sizes),
    )
    state_schema = StructType(
        [StructField(f.name, ArrayType(f.dataType)) for f in numeric_df.schema[1:]]
    )
    output_schema = numeric_df.withColumns({name: array(name) for name in sizes}).schema
    dtype = np.dtype(
        [(name, "<f8" if name in sizes else "<i8") for name in state_schema.names]
    )
    output_columns = pd.Index(output_schema.names)
    updates_df = (
        numeric_df.mapInArrow(compact_partition, f"{INSTANCE} string, requests binary")
        .groupBy(INSTANCE)
        .applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return updates_df.select(
        INSTANCE,
        *_COUNTERS,
        timestamp_micros(nullif("first_ts", lit(_HIGHEST))).alias("first_ts"),
        timestamp_micros(nullif("ts", lit(_LOWEST))).alias("last_ts"),
        *(
            transform(name, lambda value: struct(value.alias("value"))).alias(
                f"recent_{name}"
            )
            for name in sizes
        ),
    )
