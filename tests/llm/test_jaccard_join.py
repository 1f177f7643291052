"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from callsift.llm import queries, queries_sql, verification
from callsift.llm.candidates import candidate_groups
from callsift.llm.components import connected_components
from callsift.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from callsift.llm.pigeonhole import Similarity
from callsift.llm.screening import screen_candidates
from callsift.llm.texts import word_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, dataset_path, run_sql, collect_sorted_tuples


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_clusters(
    texts: list[str | None], similarity: Similarity = Similarity()
) -> list[tuple]:
    sets = [shingle_set(text, similarity.width) for text in texts]
    roots = find_connected_components(
        range(len(sets)), find_similar_pairs(sets, similarity.threshold)
    )
    return [(doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()]


def brute_force_clusters_with_link_counts(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    pairs = find_similar_pairs(
        [shingle_set(text, similarity.width) for text in texts], similarity.threshold
    )
    counts = Counter(doc_id for pair in pairs for doc_id in pair)
    return [(*row, counts[row[0]]) for row in brute_force_clusters(texts, similarity)]


def make_pairs_near_threshold(threshold: Fraction) -> list[str]:
    """For each union size, build a text pair with the minimum required overlap and one just below."""
    rng, texts = random.Random(0), []
    for union_size in range(1, 130):
        min_overlap = -(-union_size * threshold.numerator // threshold.denominator)
        for overlap in (min_overlap, min_overlap - 1):
            words = [f"{len(texts)}w{n}" for n in range(union_size)]
            n_left_only = rng.choice([0, rng.randint(0, union_size - overlap)])
            texts += [
                " ".join(words[: n_left_only + overlap]),
                " ".join(words[n_left_only:]),
            ]
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_finds_pairs_at_threshold_for_all_set_sizes(documents, threshold):
    texts = make_pairs_near_threshold(threshold)
    similarity = Similarity(1, threshold)
    actual = near_duplicate_components(documents(enumerate(texts)), similarity)
    assert collect_sorted_tuples(actual) == brute_force_clusters(texts, similarity)


def test_float_threshold_is_converted_to_fraction():
    assert Similarity(5, 0.8) == Similarity() and Similarity(
        5, 2 / 3
    ).threshold == Fraction(2, 3)
    overlaps = np.array([4, 2_100, 10])
    size_sums = np.array([9, 4_200, 3_000])
    assert Similarity(5, 0.8).holds(overlaps, size_sums).tolist() == [True, True, False]


def test_candidate_groups_cover_similar_pairs_when_all_words_are_frequent(documents):
    rng, similarity = random.Random(1), Similarity(1)
    sets = [set(rng.sample(range(24), rng.randint(1, 22))) for _ in range(300)]
    docs = documents((n, " ".join(map(str, words))) for n, words in enumerate(sets))
    members = collect_sorted_tuples(
        candidate_groups(docs.withColumn("size", word_count("text")), similarity)
    )
    groups_by_doc = [
        {group for group, doc_id, _ in members if doc_id == n} for n in range(300)
    ]
    probe_members = {(group, doc_id) for group, doc_id, is_probe in members if is_probe}
    pairs = find_similar_pairs(sets, similarity.threshold)
    assert len(pairs) > 100
    for left_id, right_id in pairs:
        shared_groups = groups_by_doc[left_id] & groups_by_doc[right_id]
        assert any(
            {(group, left_id), (group, right_id)} & probe_members
            for group in shared_groups
        )


def test_tiled_large_groups_match_brute_force(documents, many_slices, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_DOCUMENTS", 12)
    base = generate_text(130, 0)
    shared_prefix = generate_text(60, 1)
    chain = [generate_text(150, 2)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 2, 1_000 + step))
    texts = [
        *(replace_random_words(base, n % 6, n) for n in range(200)),
        *(f"{shared_prefix} {generate_text(n % 30, 500 + n)}" for n in range(150)),
        *chain,
    ]
    random.Random(0).shuffle(texts)
    actual = near_duplicate_components(documents(enumerate(texts)).repartition(7))
    assert collect_sorted_tuples(actual) == brute_force_clusters(texts)


def test_counts_each_pair_once_across_groups_tiles_and_duplicates(
    documents, monkeypatch
):
    monkeypatch.setattr(verification, "BLOCK_DOCUMENTS", 25)
    rng, similarity = random.Random(2), Similarity(1)
    sets = (rng.sample(range(20), rng.randint(1, 19)) for _ in range(300))
    texts = [" ".join(map(str, words)) for words in sets]
    texts += [*texts[:40], *[texts[0]] * 150, None, None, "", " ", "alone"]
    docs = documents([*enumerate(texts), (0, texts[0]), (None, texts[0])])
    actual = near_duplicate_components(docs, similarity, with_link_counts=True)
    assert collect_sorted_tuples(actual) == brute_force_clusters_with_link_counts(
        texts, similarity
    )


def test_screening_does_not_flag_exact_duplicates_or_shared_boilerplate(documents):
    texts = [
        f"{generate_text(60, 0)} {generate_text(300, 1 + n % 100)}" for n in range(300)
    ]
    docs = documents(enumerate(texts)).select("doc_id", "text").repartition(5)
    screened = collect_sorted_tuples(
        screen_candidates(docs, Similarity()), "doc_id", "representative", "is_suspect"
    )
    assert screened == [(n, n % 100, False) for n in range(300)]


def test_edge_case_rows(documents):
    short_texts = ["a b", "A\tb ", "b a", "a b c", "É", "é", "a a a a a", "a " * 99]
    texts = [*EDGE_CASE_TEXTS, f"one more {VERY_LONG_TEXT}", *short_texts]
    docs = documents([*enumerate(texts), (4, texts[4]), (None, "a b")])
    expected = brute_force_clusters(texts)
    assert collect_sorted_tuples(near_duplicate_components(docs)) == expected
    deduped_df = drop_near_duplicates(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (7, 8)")
    )
    assert deduped_df.columns == docs.columns
    root_ids = [(n,) for n, _, root in expected if n == root != 7]
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(None,), *root_ids]


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).isEmpty()
    assert near_duplicate_components(documents([]), with_link_counts=True).isEmpty()


def test_connected_components_of_long_path_star_and_self_loop(frame):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 600)),
        (7_000, 7_000),
        (500, 999),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_tuples(connected_components(frame(edges, "a bigint, b bigint")))
        == expected
    )


def test_query_matches_reference_sql(spark):
    actual = queries.near_duplicates(spark, dataset_path("sf0.01")).toArrow()
    assert_same_rows(
        actual, run_sql(queries_sql.NEAR_DUPLICATES, dataset_path("sf0.01"))
    )
