"""Tests for fault-tolerant, idempotent writes, shared scratch space and runtime helpers."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    floor,
    lit,
    nullif,
    repeat,
    sha2,
)

from callsift import runtime
from callsift.sources import filesystem
from callsift.sources.file_tree import unpack_files
from callsift.sources.tables import read_parquet
from callsift.sources.workspace import StoredTable
from tests.support import (
    at,
    with_row_counter,
    physical_plan,
    result_limit,
    session_settings,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_write_preserves_existing_table(workspace, frame):
    table = workspace.table("numbers")
    table.replace(frame([("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = workspace.spark.range(1).select(lit("b").alias("key"), col("id") / 0)
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_external_readers_see_only_current_table_version(spark, workspace, frame):
    table = workspace.table("layers/numbers")
    for value in range(3):
        table.replace(frame([(f"key {value}", value)], KEY_VALUE_SCHEMA), ["key"])
    assert collect_sorted_tuples(spark.read.parquet(table.path), "key", "value") == [
        ("key 2", 2)
    ]
    assert pq.read_table(table.path).to_pylist() == [{"key": "key 2", "value": 2}]
    old_versions = sorted(Path(workspace.path("layers/_replaced")).iterdir())
    assert [pq.read_table(path)["value"].to_pylist() for path in old_versions] == [
        [0],
        [1],
    ]
    assert not list(Path(workspace.path("layers/_drafts")).iterdir())


def test_missing_table_reads_empty_with_schema_and_raises_without(workspace):
    assert collect_sorted_tuples(workspace.table("absent").read(KEY_VALUE_SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        workspace.table("absent").read()


def test_reads_plain_parquet_as_table(spark, frame, tmp_path):
    frame([("a", 1)], KEY_VALUE_SCHEMA).write.parquet(str(tmp_path / "plain"))
    [part_file] = (tmp_path / "plain").glob("*.parquet")
    for path in (part_file, part_file.parent):
        assert collect_sorted_tuples(StoredTable(spark, str(path)).read()) == [("a", 1)]


def test_append_is_idempotent_per_batch_id(workspace, frame):
    log = workspace.log("log")
    for batch_id, rows in [
        (9, [("a", 1), ("b", 1)]),
        (10, [("a", 2)]),
        (10, [("a", 3)]),
    ]:
        stored_df = log.append(frame(rows, KEY_VALUE_SCHEMA), batch_id)
    assert collect_sorted_tuples(stored_df) == [("a", 2)]
    assert collect_sorted_tuples(log.read()) == [("a", 1, 9), ("a", 2, 10), ("b", 1, 9)]
    assert collect_sorted_tuples(log.current(["key"], stored_df.schema)) == [
        ("a", 2),
        ("b", 1),
    ]
    assert log.next_batch_id() == 11


def test_filesystem_calls_per_append_stay_constant_as_log_grows(
    workspace, frame, monkeypatch
):
    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    monkeypatch.setattr(filesystem, "child_names", None)
    call_counts = set()
    for batch_id in range(5):
        exists_spy.reset_mock()
        workspace.log("log").append(frame([("a", 1)], KEY_VALUE_SCHEMA), batch_id)
        call_counts.add(exists_spy.call_count)
    assert len(call_counts) == 1


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (64, False)])
def test_repartitions_only_unsplittable_input(spark, tmp_path, row_groups, shuffled):
    path = str(tmp_path / "a b%20.parquet")
    random_data = pa.table({"x": np.random.default_rng(0).random(2**21)})
    pq.write_table(random_data, path, row_group_size=2**21 // row_groups)
    df = read_parquet(spark, path, "x double", spread=True)
    assert ("Exchange" in physical_plan(df)) is shuffled


@pytest.mark.parametrize("format", ["parquet", "json", "csv"])
def test_table_round_trips_in_every_format(workspace, frame, format):
    names = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#1",
        "é🙂",
    ]
    df = frame(
        [(name, at(0.000001), 1 / 3) for name in names],
        "n string, t timestamp, x double",
    )
    assert collect_sorted_tuples(
        workspace.table("rows", format).replace(df)
    ) == collect_sorted_tuples(df)


def test_record_history_is_preserved(workspace):
    workspace.record("runs", name="first")
    workspace.record("runs", name="second")
    assert workspace.last_record("runs").keys() == {"recorded_at", "name"}
    assert workspace.last_record("runs")["name"] == "second"
    assert collect_sorted_tuples(workspace.records("runs"), "name") == [
        ("first",),
        ("second",),
    ]


def test_scratch_dir_is_created_under_shared_dir(spark):
    shared_dir = filesystem.qualify_path(spark, runtime.get_shared_dir(spark))
    assert runtime.create_scratch_dir(spark).startswith(f"{shared_dir}/")


def test_materialized_deletes_temp_files_on_exit(spark):
    with runtime.materialized(spark.range(3)) as df:
        [file, *_] = df.inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
    assert filesystem.exists(spark, runtime.get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize(
    ("width", "join"), [(1, "BroadcastHashJoin"), (400_000, "SortMergeJoin")]
)
def test_lookup_table_is_computed_once_and_broadcast_only_if_small(spark, width, join):
    ids_df = spark.range(100)
    counted_df, row_counter = with_row_counter(ids_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_df = counted_df.withColumn("text", repeat(lit("x"), width))
        joined_df = ids_df.join(runtime.materialize_lookup_table(lookup_df), "id")
        assert join in physical_plan(joined_df)
        assert joined_df.count() == 100
    assert row_counter.value == 100


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_files = []

    def compute():
        intermediate_df = runtime.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert collect_sorted_tuples(runtime.materialize_with_cleanup(spark, compute)) == [
        (1,),
        (2,),
    ]
    assert intermediate_files and not any(
        filesystem.exists(spark, file) for file in intermediate_files
    )


def test_top_rows_is_correct_with_range_partitioning(spark, many_slices, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_TOP_CANDIDATES", 10)
    top_df = runtime.top_rows(spark.range(1_000), [desc("id")], 200)
    assert "_range" in physical_plan(top_df)
    assert top_df.collect() == [(n,) for n in range(999, 799, -1)]


def test_top_rows_collects_only_requested_rows_across_many_partitions(spark):
    df = spark.range(40_000, numPartitions=40).withColumn(
        "text", sha2(F.hex("id"), 256)
    )
    with result_limit(spark, "1m"):
        top_rows = runtime.top_rows(df, [desc("id")], 1_000).collect()
    assert [row.id for row in top_rows] == list(range(39_999, 38_999, -1))


def test_top_rows_sample_size_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_TOP_CANDIDATES", 400)
    df = spark.range(40_000, numPartitions=20).withColumn(
        "text", sha2(F.hex("id"), 256)
    )
    many_partitions = session_settings(spark, {"spark.sql.shuffle.partitions": 100})
    with many_partitions, result_limit(spark, "500k"):
        top_rows = runtime.top_rows(df, [desc("text")], 100).collect()
    assert (
        top_rows == sorted(df.collect(), key=lambda row: row.text, reverse=True)[:100]
    )


@pytest.mark.parametrize("limit", [1, 7, 40, 500])
def test_top_rows_preserves_order_across_partitions_with_nulls_and_duplicates(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(runtime, "MAX_TOP_CANDIDATES", 10)
    id_col = col("id")
    df = spark.range(300, numPartitions=13).select(
        nullif(floor(id_col / 25), lit(4)).alias("key"), (id_col % 10).alias("value")
    )
    sort_cols = [desc_nulls_first("key"), "value"]
    for subset_df in (df, df.filter("key = 0 and value = 3"), df.filter("value > 9")):
        expected = subset_df.orderBy(*sort_cols).collect()[:limit]
        assert runtime.top_rows(subset_df, sort_cols, limit).collect() == expected


def test_coalesce_for_quantiles_keeps_multiple_partitions_per_core(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        coalesced_df = runtime.coalesce_for_quantiles(
            spark.range(1_000, numPartitions=500)
        )
    assert (
        coalesced_df.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")


def test_unpack_files_prevents_path_traversal(table, tmp_path):
    paths = ["a/b.txt", "../out.txt", "a/../../out.txt", f"{tmp_path}/out.txt", "a/"]
    files_df = table(
        "review_files", [(path, "x") for path in paths] + [("lost.txt", None)]
    )
    assert unpack_files(files_df, str(tmp_path / "a root")) == 1
    written = [
        path.relative_to(tmp_path) for path in tmp_path.rglob("*") if path.is_file()
    ]
    assert written == [Path("a root/a/b.txt")]
