"""Tests that the duplicate index matches brute force regardless of the hash function."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name, lit, pmod, xxhash64

from callsift.llm import exact_dedup, queries, queries_sql
from callsift.llm.exact_dedup import (
    DuplicateIndex,
    assign_partitions,
    build_hash_directory,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, VERY_LONG_TEXT, generate_text
from tests.support import assert_same_rows, dataset_path, run_sql, collect_sorted_tuples

HASH_FUNCTIONS = {
    "sound": xxhash64,
    "three values": lambda key: pmod(xxhash64(key), lit(3)),
    "constant": lambda key: lit(-1).cast("bigint"),
}


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            rank == 0,
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, group in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(group))
    )


def test_splits_only_buckets_over_capacity():
    assert build_hash_directory([1, 1, 1, 1], capacity=4) == [0b1]
    loads = [1, 1, 0, 0, 1, 1, 4, 9]
    directory = build_hash_directory(loads, capacity=4)
    assert directory == [0b10] * 4 + [0b110] * 2 + [0b1110, 0b1111]
    assert assign_partitions(directory, loads, 3) == [0] * 7 + [1]


@pytest.mark.parametrize("hash_of", HASH_FUNCTIONS.values(), ids=HASH_FUNCTIONS)
def test_dedup_is_exact_despite_hash_collisions(
    documents, folder, many_slices, hash_of
):
    variants = [
        "ab",
        "a b",
        "a\tb",
        " a\v\fb\r\n",
        "a b",
        "Ab",
        "é",
        "é",
        "🙂 🙂",
        "🙂🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{VERY_LONG_TEXT}!",
        *variants,
        *(generate_text(40, n % 90) for n in range(200)),
    ]
    rows = [*enumerate(texts), (12, texts[12])]
    index = DuplicateIndex.build(documents(rows), folder, hash_of)
    expected = brute_force_dedup(rows)
    assert collect_sorted_tuples(index.verdicts()) == expected
    expected_df = documents(
        (doc_id, texts[doc_id]) for doc_id, _, _, is_kept, _ in expected if is_kept
    )
    assert sorted(index.kept_documents().collect()) == expected_df.collect()


def test_hot_key_does_not_skew_partitions(spark, documents, folder, many_slices):
    rows = [(n, generate_text(60, n if n % 3 else 0)) for n in range(3_000)]
    index = DuplicateIndex.build(documents(rows), folder)
    assert collect_sorted_tuples(index.verdicts()) == brute_force_dedup(rows)
    buckets_df = spark.read.parquet(f"{folder}/buckets").withColumn(
        "file", input_file_name()
    )
    assert (
        buckets_df.groupBy("file").count().agg(F.max("count")).first()[0]
        < 2 * 3_000 / 13
    )
    files_per_bucket = (
        buckets_df.filter("page IS NULL").groupBy("bucket").agg(count_distinct("file"))
    )
    assert {n_files for _, n_files in files_per_bucket.collect()} == {1}


def test_partition_count_scales_with_corpus_size(spark, documents, folder, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OWNER_BYTES", 80_000)
    rows = [(n, generate_text(60, n % 1_500)) for n in range(2_000)]
    assert collect_sorted_tuples(
        DuplicateIndex.build(documents(rows), folder).verdicts()
    ) == brute_force_dedup(rows)
    assert len(spark.read.parquet(f"{folder}/buckets").inputFiles()) > 10


@pytest.mark.parametrize("hash_name", ["sound", "three values"])
def test_looks_up_new_batch_in_existing_index(
    spark, documents, folder, monkeypatch, hash_name
):
    rows = [
        *((n, generate_text(60, n if n % 3 else 0)) for n in range(600)),
        (600, None),
    ]
    DuplicateIndex.build(documents(rows), folder, HASH_FUNCTIONS[hash_name])
    index = DuplicateIndex(spark, folder, HASH_FUNCTIONS[hash_name])
    hot_text = generate_text(60, 0)
    whitespace_variant = generate_text(60, 7).replace(" ", "\n\n")
    batch_df = documents(
        [
            (None, "new"),
            (1, hot_text),
            (1, hot_text),
            (2, whitespace_variant),
            (3, f"{hot_text}!"),
            (4, " "),
        ]
    )
    expected = [(None, None), (1, 0), (1, 0), (2, 7), (3, None), (4, 600)]
    expected = [(doc_id, keep_id is not None, keep_id) for doc_id, keep_id in expected]
    assert collect_sorted_tuples(index.look_up(batch_df)) == expected
    monkeypatch.setattr(exact_dedup, "_FEW_BUCKETS", 0)
    assert collect_sorted_tuples(index.look_up(batch_df)) == expected


def test_null_id_ranks_last(documents, folder):
    index = DuplicateIndex.build(
        documents([(None, "a"), (5, "a"), (None, "b")]), folder
    )
    actual = collect_sorted_tuples(index.verdicts(), "doc_id", "keep_id", "kept")
    assert actual == [(None, None, True), (None, 5, False), (5, 5, True)]


def test_empty_input(documents, folder):
    index = DuplicateIndex.build(documents([]), folder)
    assert (
        index.verdicts().isEmpty()
        and index.kept_documents().columns == documents([]).columns
    )
    assert collect_sorted_tuples(index.look_up(documents([(1, "a")]))) == [
        (1, False, None)
    ]
    assert index.look_up(documents([])).isEmpty()


def test_query_matches_reference_sql(spark):
    actual = queries.exact_duplicates(spark, dataset_path("sf0.01")).toArrow()
    assert_same_rows(
        actual, run_sql(queries_sql.EXACT_DUPLICATES, dataset_path("sf0.01"))
    )
