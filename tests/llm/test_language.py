"""Tests for language identification on held-out texts."""

import pytest
from pyspark.sql.functions import avg, expr

from callsift.llm import queries
from callsift.llm.language import LanguageModel
from callsift.runtime import local_frame
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    document,
    generate_text,
)
from tests.support import dataset_path, physical_plan, collect_sorted_tuples

TRAINING_DOCS = [
    (seed, generate_text(80, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(30)
]
UNKNOWN = ("und", 0.0, True)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, "words", None)]
    rows = [document(*row) for row in TRAINING_DOCS + invalid_rows]
    return LanguageModel.fit(local_frame(spark, rows, DOCUMENTS_SCHEMA))


def verdicts(model, docs):
    return [
        prediction
        for _, prediction in collect_sorted_tuples(
            docs.select("doc_id", model.identify().alias("v"))
        )
    ]


def test_identifies_unseen_texts_regardless_of_formatting(model, documents):
    assert model.dictionaries.keys() == SYLLABLES.keys()
    cases = [
        (transform(generate_text(n_words, 99, lang)), lang)
        for lang in SYLLABLES
        for n_words in (4, 40, 4_000)
        for transform in (str, str.upper, lambda text: text.replace(" ", "!! | ") * 9)
    ]
    predictions = verdicts(
        model, documents((n, text) for n, (text, _) in enumerate(cases))
    )
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text_not_just_prefix(model, documents):
    [prediction] = verdicts(
        model,
        documents(
            [(1, f"{generate_text(900, 1, 'or')} {generate_text(5_000, 1, 'ру')}")]
        ),
    )
    assert prediction.lang == "ру"


def test_edge_case_texts(model, documents):
    predictions = verdicts(
        model, documents(enumerate([*EDGE_CASE_TEXTS, "未知の文字だけの文章"]))
    )
    assert predictions[:4] == [UNKNOWN] * 4
    assert predictions[4] == predictions[-1] == ("ka", 0.0, True)
    assert predictions[-2].lang == "ka" and not predictions[-2].rejected


def test_accepted_rows_are_unchanged(model, documents):
    valid_rows = [
        (1, generate_text(50, 70)),
        (1, generate_text(50, 70)),
        (None, generate_text(50, 71, "or")),
    ]
    accepted_df = model.accepted(documents([*valid_rows, (2, None), (3, "q")]))
    assert accepted_df.collect() == documents(valid_rows).collect()
    assert "Exchange" not in physical_plan(accepted_df)


def test_sample_is_bounded_and_independent_of_ids_duplicates_and_partitioning(
    documents, many_slices
):
    baseline = LanguageModel.fit(documents(TRAINING_DOCS), sample_per_language=3)
    duplicated_rows = [
        (None, *row[1:]) for row in TRAINING_DOCS + TRAINING_DOCS[:1] * 500
    ]
    assert (
        LanguageModel.fit(
            documents(duplicated_rows).repartition(5), sample_per_language=3
        )
        == baseline
    )
    assert all(
        160 < len(words.split()) <= 240 for words in baseline.dictionaries.values()
    )


def test_fit_with_zero_or_one_language(documents):
    docs = documents([(1, "a", "ka")])
    assert verdicts(LanguageModel.fit(documents([])), docs) == [UNKNOWN]
    assert verdicts(LanguageModel.fit(docs), docs) == [("ka", 1.0, False)]


def test_query_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{dataset_path('sf0.01')}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, dataset_path("sf0.01"))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    metrics = (
        avg(expr(condition).cast("int"))
        for condition in ("lang = lang_pred", "rejected")
    )
    accuracy, rejection_rate = held_out_df.agg(*metrics).first()
    assert accuracy > 0.98 and rejection_rate < 0.02
