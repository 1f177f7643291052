"""Tests that the source mix meets its targets and shard quotas match sequential apportionment."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count

from callsift.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import dataset_path, collect_sorted_tuples

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (32, [20, 8, 4]),
        (50, [20, 20, 10]),
        (150, [20, 60, 70]),
        (9_999, [20, 60, 2_000]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(frame, budget, targets):
    sources = [(1, 10, 5.0), (2, 30, 2.0), (3, 1_000, 1.0), (4, 0, 9.0), (5, 50, 0.0)]
    sources_df = frame(sources, "n int, source_size bigint, weight double")
    actual = collect_sorted_tuples(
        mixing.compute_capped_targets(sources_df, budget, max_epochs=2), "n", "target"
    )
    assert [target for _, target in actual] == pytest.approx([*targets, 0, 0])


def test_assigns_weights_in_code_point_order_with_nulls_last(frame, many_slices):
    names = ["B", "a", "src10", "src2", "Ａ", "🙂", None]
    weights = mixing.assign_cyclic_weights(
        frame([(0, name, 1) for name in names * 2], SIZES), [5, 2, 1]
    )
    assert dict(weights.collect()) == dict(zip(names, [5, 2, 1, 5, 2, 1, 5]))


def test_apportions_full_blocks_to_shards_by_highest_quotient(frame, many_slices):
    rng = random.Random(0)
    docs = [
        (n, rng.choice(["a", "a", "b", None]), rng.randint(0, 90)) for n in range(400)
    ]
    weights = frame([("a", 1.0), ("b", 3.1), (None, 7.3)], WEIGHTS)

    def build_plan(sizes, seed=0):
        return mixing.MixPlan.plan(
            sizes, weights, 1.1, block_size=50, blocks_per_shard=17, seed=seed
        )

    mix = build_plan(frame(docs, SIZES))
    targets = dict(mix.sources.select("key.source", "target").collect())
    block_counts, quotas = Counter(), Counter()
    for block in range(mix.seats.count()):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        quotas[block // 17, next_source] += 1
    assert {(shard, source): n for shard, source, n in mix.quotas().collect()} == quotas

    spans = mix.spans.collect()
    block_sizes = Counter()
    usage_counts = Counter()
    for span in spans:
        assert 0 <= span.start < span.stop <= docs[span.doc_id][2]
        block_sizes[span.source, span.seat] += span.stop - span.start
        usage_counts.update(
            (span.source, span.doc_id, offset)
            for offset in range(span.start, span.stop)
        )
    for source, target in targets.items():
        *full_sizes, last_size = (
            block_sizes[source, block] for block in range(block_counts[source])
        )
        assert (
            set(full_sizes) == {50} and abs(sum(full_sizes) + last_size - target) <= 25
        )
    max_epochs = {
        source: max(n for key, n in usage_counts.items() if key[0] == source)
        for source in targets
    }
    assert max_epochs == {"a": 1, "b": 2, None: 2}
    assert set(
        build_plan(frame(docs[::-1], SIZES).repartition(3)).spans.collect()
    ) == set(spans)
    assert set(build_plan(frame(docs, SIZES), seed=1).spans.collect()) != set(spans)


def test_repeats_whole_documents_according_to_mix_usage(documents):
    docs = documents((n, "word " * 10, None, "abc"[n % 3]) for n in range(300))
    mixed_df = queries.plan_standard_mix(docs).documents(docs)
    assert set(mixed_df.collect()) < set(docs.collect())
    counts = dict(mixed_df.groupBy("source").agg(count("*")).collect())
    assert counts == pytest.approx({"a": 200, "b": 500 / 3, "c": 250 / 3}, abs=1)


def test_edge_case_rows(documents):
    rows = [
        (n, text, None, None if n > 2 else "empty")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    usage = sorted(
        queries.plan_standard_mix(documents([*rows, rows[3], (None, "x")]))
        .usage()
        .collect()
    )
    assert [row.size for row in usage] == [0, 0, 0, 3, 1, 2, 1, 700_000]
    assert [row.target for row in usage] == [0] * 3 + [1.5 * 700_007] * 5
    assert all(row.size <= row.taken <= 2 * row.size for row in usage)
    assert sum(row.taken for row in usage) == pytest.approx(1.5 * 700_007, rel=1e-3)


def test_empty_input(documents):
    mix = queries.plan_standard_mix(documents([]))
    assert mix.usage().isEmpty() and mix.documents(documents([])).isEmpty()


def test_query_meets_all_source_targets(spark):
    usage = queries.source_mix(spark, dataset_path("sf0.01")).toPandas()
    sources = usage.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.005)
    assert (usage.taken <= 2 * usage["size"]).all()
