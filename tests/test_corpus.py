"""Tests for corpus layers, quality gates, manifests and splits on synthetic reviews."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from callsift.operators import quality, splitting
from callsift.operators.ordering import (
    SLICE,
    with_row_number,
    assign_range_slices,
    quantile_slice_id,
)
from callsift.plans import audit
from callsift.plans.corpus import LAYERS, CorpusLayers, build_summary
from callsift.queries import corpus, corpus_sql
from callsift.sources.file_tree import Delivery, unpack_files
from callsift.sources.tables import read_table
from tests.support import (
    REVIEW_FILES,
    assert_same_rows,
    dataset_path,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
    write_review_tree,
)


def test_valid_input_passes_all_gates_and_rebuild_is_deterministic(workspace, tmp_path):
    source = write_review_tree(
        tmp_path, REVIEW_FILES | {"test/pos/copy.txt": "so pos\n\n1"}
    )
    layers = CorpusLayers(workspace)
    assert collect_sorted_tuples(
        build_summary(workspace.spark, layers.build(source))
    ) == [
        ("clean", "passed", 20, 10),
        ("raw", "passed", 21, 11),
        ("train_ready", "passed", 20, 10),
    ]
    record = workspace.last_record("gates/clean")
    assert (record["rows_read"], record["n_rows"], record["passed"]) == (21, 20, True)

    initial_rows = collect_sorted_tuples(layers.read("train_ready"))
    layers.build(layers=["train_ready"])
    assert collect_sorted_tuples(layers.read("train_ready")) == initial_rows
    CorpusLayers(workspace, seed=1).build(layers=["train_ready"])
    assert collect_sorted_tuples(layers.read("train_ready")) != initial_rows


def test_directory_scan_matches_file_listing(spark, awkward_dir, tmp_path):
    root = str(tmp_path / "a root%20")
    unpack_files(read_table(spark, awkward_dir, "review_files"), root)
    reviews_df = Delivery(root).read(spark)
    assert_same_rows(
        reviews_df.toArrow(), run_sql(corpus_sql.INGEST_TEXT_DIRS, awkward_dir)
    )


def test_failed_gate_stops_build(workspace, tmp_path):
    layers = CorpusLayers(workspace)
    gate_results = layers.build(
        write_review_tree(tmp_path, REVIEW_FILES | {"test/neg/cut.txt": "a <b"})
    )
    assert gate_results[-1].errors == {"no_html": 1}
    summary = build_summary(workspace.spark, gate_results)
    assert ("train_ready", "skipped", None, None) in collect_sorted_tuples(summary)
    manifest = collect_sorted_tuples(
        audit.write_manifest(layers), "layer", "status", "n_rows"
    )
    assert manifest[-1] == ("train_ready", "missing", None)


@pytest.mark.parametrize(
    "files", [{}, {"train/pos/empty.txt": "", "train/pos/a.md": "x"}]
)
def test_input_without_reviews_fails_gate(workspace, tmp_path, files):
    [gate_result] = CorpusLayers(workspace).build(write_review_tree(tmp_path, files))
    assert (gate_result.n_rows, gate_result.n_positive) == (0, 0)
    with pytest.raises(ValueError, match="has_rows"):
        gate_result.require()


def test_report_and_manifest_include_empty_layers(workspace, table):
    layers = CorpusLayers(workspace)
    layers.table("raw").replace(table("raw_reviews", [("a", None, None, "a")]))
    layers.write_clean()
    layers.write_train_ready()
    assert collect_sorted_tuples(audit.write_validation_report(layers)) == [
        ("clean", True, "", 0, 6, "", *[None] * 5),
        ("raw", False, "label_binary", 1, 4, "", *[None] * 5),
        ("train_ready", False, "splits_complete", 0, 7, "", *[None] * 5),
    ]
    assert (
        collect_sorted_tuples(audit.write_manifest(layers), "status", "label_counts")
        == [("present", "")] * 3
    )


def test_gates_report_every_error(frame):
    clean_df = frame([(None,), ("",), ("<b>x</b>",), ("1 < 2",)], "text_clean string")
    assert quality.apply_gate(clean_df, quality.CLEAN_GATE).errors == {
        "required_columns": 2,
        "text_not_null": 1,
        "text_not_empty": 1,
        "no_html": 1,
    }
    train_ready_df = frame([("train",), ("dev",), ("dev",), (None,)], "split string")
    assert (
        quality.apply_gate(train_ready_df, quality.TRAIN_READY_GATE).errors[
            "splits_complete"
        ]
        == 4
    )


def test_warnings_do_not_fail_gate(frame):
    row_count_check = quality.QualityCheck(
        "few_rows", None, lambda: F.count("*") < 5, "warning"
    )
    gate_result = quality.apply_gate(
        frame([(1,)], "label int"),
        quality.QualityGate("own", ["label"], [row_count_check]),
    )
    assert (gate_result.passed, gate_result.warnings) == (True, {"few_rows": 1})


def test_checksum_depends_on_content_not_order_or_partitioning(frame):
    def compute_checksum(rows, num_partitions=1):
        df = frame(rows, "a string, b string, label int").repartition(num_partitions)
        return quality.compute_fingerprint(df).first().checksum

    row_a, row_b = ("x", None, 0), ("y", "z", 1)
    variants = [
        [row_a, row_b],
        [row_a],
        [],
        [row_a, row_b, row_b, row_b],
        [(None, "x", 0), row_b],
        [("x", "", 0), row_b],
        [("x", None, 1), ("y", "z", 0)],
    ]
    checksums = list(map(compute_checksum, variants))
    assert len(set(checksums)) == len(variants)
    assert compute_checksum([row_b, row_a], 3) == checksums[0]


def test_manifest_matches_sql_and_is_deterministic(spark):
    data_dir = dataset_path("sf0.001")
    manifest = corpus.dataset_manifest(spark, data_dir)
    columns = ["layer", "n_rows", "label_counts"]
    expected = run_sql(corpus_sql.VALIDATION_REPORT, data_dir).select(columns)
    assert_same_rows(manifest.select(columns).toArrow(), expected)
    assert manifest.filter("n_files > 0 AND size_bytes > 0").count() == len(LAYERS)
    rerun_manifest = corpus.dataset_manifest(spark, data_dir)
    assert collect_sorted_tuples(
        rerun_manifest, "layer", "checksum"
    ) == collect_sorted_tuples(manifest, "layer", "checksum")


def test_stratified_split_counts_are_exact_for_any_class_size(frame):
    class_sizes = {None: 10, 0: 1, 1: 2, 2: 7, 3: 19, 4: 1_000}
    rows = [
        (f"{label}-{n}", label)
        for label, size in class_sizes.items()
        for n in range(size)
    ]
    df = frame(rows, "id string, label int")
    assignments = collect_sorted_tuples(splitting.stratified_split(df, ["id"]))
    counts = Counter((label, split) for _, label, split in assignments)
    for label, size in class_sizes.items():
        assert counts[label, "train"] == 8 * size // 10
        assert counts[label, "test"] == size - 9 * size // 10
    assert (
        collect_sorted_tuples(splitting.stratified_split(df.repartition(5), ["id"]))
        == assignments
    )


def test_stratified_split_avoids_shuffle(spark):
    df = spark.range(100).withColumn("label", col("id") % 2)
    assert "Exchange" not in physical_plan(splitting.stratified_split(df, ["id"]))


@pytest.mark.parametrize(
    ("size", "shards"), [(0, []), (2, [1, 1]), (100, [34, 33, 33])]
)
def test_remainder_rows_are_assigned_to_lowest_shard_ids(spark, size, shards):
    counts = splitting.assign_shards(spark.range(size), ["id"]).groupBy("shard").count()
    assert collect_sorted_tuples(counts) == list(enumerate(shards))


def test_random_split_is_stable_when_rows_are_added(spark):
    small, large = (
        collect_sorted_tuples(
            spark.range(size).withColumn("split", splitting.random_split(["id"]))
        )
        for size in (500, 5_000)
    )
    assert large[:500] == small
    fractions = {
        split: count / 5_000
        for split, count in Counter(row[1] for row in large).items()
    }
    assert fractions == pytest.approx({"train": 0.8, "val": 0.1, "test": 0.1}, abs=0.02)


def test_empty_split_raises(frame):
    with pytest.raises(ValueError, match="'val': 0"):
        splitting.require_splits(frame([("train",), ("test",)], "split string"))


def test_slices_are_balanced_for_hot_key_or_narrow_range(spark, many_slices):
    df = spark.range(13_000).select("id", (col("id") > 99).alias("hot"))
    range_sliced_df = assign_range_slices(df, ["hot", "id"])
    skewed_df = df.withColumn(
        "score", when(col("hot"), 1 - col("id") / 1e12).otherwise(0)
    )
    for sliced_df in (
        range_sliced_df,
        skewed_df.withColumn(SLICE, quantile_slice_id(skewed_df, skewed_df.score)),
    ):
        assert (
            max(
                size
                for _, size in collect_sorted_tuples(sliced_df.groupBy(SLICE).count())
            )
            < 2_000
        )


def test_row_numbers_are_contiguous_across_slices(spark, many_slices):
    df = spark.range(900).withColumn("kind", when(col("id") % 9 > 0, "hot"))
    numbered_rows = collect_sorted_tuples(
        with_row_number(df.repartition(3), ["kind"], [desc("id")], "number")
    )
    for kind, size in (("hot", 800), (None, 100)):
        assert [row[2] for row in reversed(numbered_rows) if row[1] == kind] == list(
            range(size)
        )
