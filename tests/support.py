"""Helpers shared by the tests."""

import io
import os
import wave
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from callsift.model import LinearModel, Vocabulary
from callsift.sources.file_tree import Delivery

START = datetime(2026, 3, 2, tzinfo=UTC)
TINY_MODEL = LinearModel(Vocabulary(("calm", "pain"), (1.0, 2.0)), (2.0, -3.0), 0.0)
REVIEW_FILES = {
    f"train/{label}/{n}.txt": f"<p>so {label} {n}</p>"
    for label in ("pos", "neg")
    for n in range(10)
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_log_row(
    event_id: int,
    instance: str = "api",
    second: float | None = None,
    delay: float = 0,
    latency: float = 5.0,
    error: bool = False,
    prediction: int | None = 1,
    confidence: float | None = 0.9,
    tokens: int | None = 10,
) -> tuple:
    """Build a request log row. The event time defaults to ``event_id`` seconds after ``START``."""
    second = event_id if second is None else second
    response = (None, None) if error else (prediction, confidence)
    return (
        event_id,
        instance,
        at(second),
        at(second + delay),
        latency,
        error,
        *response,
        tokens,
    )


def generate_sine_wave(
    frequency_hz: float = 440, seconds: float = 1.0, rate: int = 16_000
) -> np.ndarray:
    """Return the samples of a sine wave."""
    return np.rint(
        10_000
        * np.sin(2 * np.pi * frequency_hz * np.arange(round(seconds * rate)) / rate)
    )


def clip(*channels: np.ndarray, rate: int = 16_000, width: int = 2) -> bytes:
    """Encode the given channels as WAV bytes."""
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as file:
        file.setparams((len(channels), width, rate, 0, "NONE", ""))
        file.writeframes(np.column_stack(channels).astype("<i2").tobytes())
    return buffer.getvalue()


def dataset_path(name: str) -> str:
    """Return the directory of the named test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_review_tree(base_dir: Path, files: dict[str, str]) -> Delivery:
    """Write each text to its relative path under ``base_dir/delivery``."""
    for relative_path, text in files.items():
        path = base_dir / "delivery" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return Delivery(str(base_dir / "delivery"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables match, ignoring row order, with a 1e-9 relative tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_cols.__contains__)
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in schema.names:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")


def assert_near_rank(value: float, sorted_values: np.ndarray, rank: float) -> None:
    """Assert that the rank error of ``value`` is at most 0.5% of the row count, plus one."""
    positions = np.flatnonzero(sorted_values == value)
    assert np.abs(positions - rank).min() <= 0.005 * len(sorted_values) + 1


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected = df.select(*(columns or df.columns))
    collected = (tuple(row) for row in selected.collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same data and an accumulator counting computed rows, including recomputations."""
    n_computed = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_computed


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def result_limit(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily set ``spark.driver.maxResultSize`` so jobs returning more than ``size`` fail."""
    conf = spark.sparkContext._jsc.sc().conf()
    key = "spark.driver.maxResultSize"
    original_size = conf.get(key, "1g")
    conf.set(key, size)
    try:
        yield
    finally:
        conf.set(key, original_size)
