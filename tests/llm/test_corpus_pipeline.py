"""Tests that each pipeline stage takes effect and passes retained rows through unchanged."""

import pytest

import corpus_pipeline
from callsift.runtime import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support import collect_sorted_tuples

CLEAN_DOCS = [
    (n, generate_text(120, n, lang), lang, "abc"[n % 3])
    for n, lang in enumerate(["ka", "or"] * 30)
]
BAD_DOCS = [
    (100, "123 456", "ka", "a"),
    (101, CLEAN_DOCS[0][1], None, None),
    (102, replace_random_words(CLEAN_DOCS[1][1], 1, 0), "or", "b"),
]


def test_each_stage_removes_expected_documents(spark, documents, tmp_path):
    docs = input_df = documents(CLEAN_DOCS + BAD_DOCS)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == input_df.columns and set(docs.collect()) <= set(
            input_df.collect()
        )
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    assert ids_by_stage["language_id"] == [*range(60), 101, 102]
    assert ids_by_stage["exact_dedup"] == [*range(60), 102]
    assert ids_by_stage["jaccard_join"] == [*range(60)]
    assert len(ids_by_stage["source_mix"]) == pytest.approx(90, abs=2)

    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_tuples(packed_df, "doc_id", "length") == [
        (n, 121) for n in ids_by_stage["source_mix"]
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_empty_input(spark, documents, stage):
    rows = [
        *CLEAN_DOCS,
        *CLEAN_DOCS[:5],
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, None),
        (None, generate_text(50, 999)),
    ]
    assert stage(spark, documents(rows), "unused").count() > 0
    assert stage(spark, documents([]), "unused").count() == 0
