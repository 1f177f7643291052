"""Bradley-Terry scores recover known preferences and generalize to held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from callsift.llm import quality, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import dataset_path, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"
# Transformations that deliberately corrupt a text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: text[:30] * 20,
)


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    differences[~first_wins] *= -1
    fitted_weights = quality.minimise_pairwise_loss(differences, 1e-9)
    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


def test_features_match_hand_computed_values():
    features = quality.Features.of("Go go go! 42\n\nGo go go! 42\n")
    ratios = np.square(features[:9])
    assert ratios == pytest.approx(
        [2 / 27, 4 / 27, 0, 2 / 27, 0, 1 / 8, 0, 1 / 2, 1 / 2]
    )
    assert np.exp(features[-3:]) == pytest.approx([8, 27 / 8, 4])


def test_ranker_fitted_on_preferences_ranks_unseen_documents(documents, frame):
    texts = [
        (n, generate_text(100, n).replace(" ", " # ", 10 * (n % 10))) for n in range(60)
    ]
    pairs = [(n, n + 1) for n in range(50) if n % 10 < 9] + [(None, 1), (1, 999)]
    features = quality.extract_features(documents(texts))
    ranker = quality.Ranker.fit(features, frame(pairs, "winner bigint, loser bigint"))
    unseen = features.filter("doc_id IN (50, 53, 56, 59)").orderBy(
        ranker.strength().desc()
    )
    assert [row.doc_id for row in unseen.collect()] == [50, 53, 56, 59]


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.3, 8), (0.6, 3), (1, 0)]
)
def test_quantile_cutoff_does_not_split_ties(frame, share, kept):
    strengths = frame(
        [(x,) for x in (-1e3, -2, 0, 0, 0, 0, 0, 1, 2, 1e3)], "strength double"
    )
    rows = quality.cut_at_quantile(strengths, share).collect()
    assert sum(row.keep for row in rows) == kept
    assert all(0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in rows)


def test_cutoff_adapts_to_corpus_when_labelled_sample_is_lower_quality(
    documents, frame
):
    is_good = [n % 2 if n < 60 else n % 10 > 0 for n in range(260)]
    texts = [
        generate_text(80, n) if good else TEXT_CORRUPTIONS[n % 3](generate_text(80, n))
        for n, good in enumerate(is_good)
    ]
    labels = frame(
        [*enumerate(is_good[:60]), (999, 0), (None, 0), (70, None)], LABELS_SCHEMA
    )
    scored = quality.score_quality(
        documents(enumerate(texts)), labels, sample_per_label=20
    )
    assert (
        sum(
            keep != is_good[n]
            for n, keep in collect_sorted_tuples(scored, "doc_id", "keep")
        )
        <= 5
    )


@pytest.mark.parametrize(
    ("labels", "keep"), [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_handles_edge_case_rows_with_empty_or_single_class_labels(
    documents, frame, labels, keep
):
    docs = documents([*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")])
    scored = quality.score_quality(docs, frame(labels, LABELS_SCHEMA))
    assert collect_sorted_tuples(scored, "strength", "keep") == [(0.0, keep)] * (
        len(EDGE_CASE_TEXTS) + 2
    )


def test_handles_empty_input(documents, frame):
    assert (
        collect_sorted_tuples(
            quality.score_quality(documents([]), frame([(1, 1), (2, 0)], LABELS_SCHEMA))
        )
        == []
    )


def test_quality_scores_query_is_accurate_on_held_out_labels(spark):
    labels = spark.read.parquet(f"{dataset_path('sf0.01')}/labels.parquet")
    scored = queries.quality_scores(spark, dataset_path("sf0.01")).filter("held_out")
    keep_rates = dict(
        scored.join(labels, "doc_id").groupBy("quality").agg(avg("predicted")).collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.95
