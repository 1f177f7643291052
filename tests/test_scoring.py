"""Tests for model exports, scoring, keywords and release checks on synthetic models and calls."""

import json
import math

import pytest
from pyspark.sql.functions import col, get_json_object, lit

from callsift.operators import keywords, scoring
from callsift.plans import release, service
from callsift.queries import calls as call_queries
from callsift.queries import calls_sql
from callsift.sources import model_exports
from callsift.sources.tables import read_table
from tests.support import (
    TINY_MODEL,
    assert_same_rows,
    at,
    with_row_counter,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)

VALID_EXPORT = TINY_MODEL.to_export()
EMPTY_VOCAB_EXPORT = VALID_EXPORT | {"vocab": {}, "idf": [], "coef": [], "bias": 0.25}


def test_export_validation_statuses(table):
    # Most of these payloads are deliberately malformed.
    status_by_payload = {
        json.dumps(VALID_EXPORT | {"note": [1, "x"]}, indent=2): "valid",
        json.dumps(VALID_EXPORT | {"bias": 1}): "valid",
        json.dumps(VALID_EXPORT | {"coef": []}): "size_mismatch",
        json.dumps(VALID_EXPORT | {"vocab": None}): "missing_fields",
        json.dumps(VALID_EXPORT).replace("bias", "Bias"): "missing_fields",
        json.dumps(VALID_EXPORT | {"bias": "0.5"}): "unreadable",
        json.dumps(VALID_EXPORT | {"bias": math.nan}): "unreadable",
        json.dumps(VALID_EXPORT | {"bias": True}): "unreadable",
        json.dumps(VALID_EXPORT | {"idf": [1, "x"]}): "unreadable",
        json.dumps(VALID_EXPORT | {"idf": [1, None]}): "unreadable",
        json.dumps(VALID_EXPORT | {"vocab": ["calm", "pain"]}): "unreadable",
        json.dumps(VALID_EXPORT | {"vocab": {"calm": 0.5, "pain": 1}}): "unreadable",
        json.dumps(VALID_EXPORT | {"classes": "01"}): "unreadable",
        json.dumps(VALID_EXPORT) + "}": "unreadable",
        json.dumps(VALID_EXPORT) + ", {}": "unreadable",
        json.dumps(VALID_EXPORT) + '], "x": [': "unreadable",
        json.dumps(VALID_EXPORT) + ', {"_seal": ""}]': "unreadable",
        json.dumps([VALID_EXPORT]): "unreadable",
        "null": "unreadable",
        json.dumps(EMPTY_VOCAB_EXPORT): "valid",
        str(VALID_EXPORT): "unreadable",
        "1": "unreadable",
        " ": "unreadable",
    }
    exports_df = table(
        "model_exports", [(payload, payload) for payload in status_by_payload]
    )
    assert (
        dict(
            collect_sorted_tuples(
                model_exports.validate_exports(exports_df), "model_name", "status"
            )
        )
        == status_by_payload
    )


@pytest.mark.parametrize(
    ("name", "changes", "problem"),
    [
        ("other", {}, "missing"),
        ("full", {"idf": [1.0]}, "size_mismatch"),
        ("full", {"vocab": {"calm": 1, "pain": 1}}, "position"),
    ],
)
def test_load_model_rejects_missing_or_invalid_export(table, name, changes, problem):
    exports_df = table("model_exports", [(name, json.dumps(VALID_EXPORT | changes))])
    with pytest.raises(ValueError, match=problem):
        model_exports.load_model(exports_df, "full")


def test_export_round_trip_preserves_weights(spark, workspace, awkward_dir):
    exports_df = read_table(spark, awkward_dir, "model_exports")
    weights_df = model_exports.exports_to_weights(exports_df)
    output_table = workspace.table("exports", "json")
    output_table.replace(
        model_exports.weights_to_exports(
            model_exports.get_valid_models(exports_df), weights_df
        )
    )
    reloaded_df = spark.read.text(output_table.path).select(
        get_json_object("value", "$.model_name").alias("model_name"),
        col("value").alias("payload"),
    )
    assert collect_sorted_tuples(
        model_exports.exports_to_weights(reloaded_df)
    ) == collect_sorted_tuples(weights_df)


def test_exports_model_with_empty_vocabulary(table):
    exports_df = table("model_exports", [("bare", json.dumps(EMPTY_VOCAB_EXPORT))])
    models_and_weights = model_exports.get_valid_models(
        exports_df
    ), model_exports.exports_to_weights(exports_df)
    [payload] = model_exports.weights_to_exports(*models_and_weights).toJSON().collect()
    assert json.loads(payload) == {"model_name": "bare", **EMPTY_VOCAB_EXPORT}


def test_scoring_uses_full_text_and_classifies_ties_as_urgent(frame):
    texts_df = frame(
        [(0, "unknown"), (1, "filler " * 50_000 + "CALM")], "id int, text string"
    )
    assert collect_sorted_tuples(
        scoring.score(texts_df, TINY_MODEL), "id", "probability", "prediction"
    ) == [
        (0, 0.5, 0),
        (1, pytest.approx(1 / (1 + math.exp(-2))), 1),
    ]


def test_scoring_avoids_shuffle_and_python_udfs(spark):
    texts_df = spark.range(9).select(col("id").cast("string").alias("text"))
    plan = physical_plan(scoring.score(texts_df, TINY_MODEL))
    assert "Exchange" not in plan and "Python" not in plan


def test_fallback_scoring_returns_nulls_without_tokens(frame):
    scored_df = scoring.score_with_fallback(
        frame([("123",), ("x",)], "text string"), TINY_MODEL
    )
    assert collect_sorted_tuples(scored_df) == [
        ("123", 0, None, None, None),
        ("x", 1, 0.5, 0, 0.5),
    ]


def test_nested_keywords_match_once_each_in_lexicon_order(table):
    entries = [
        (9, "urgency", "fall"),
        (2, "urgency", "rainfall"),
        (1, "person", "rain"),
    ]
    calls_df = table(
        "call_texts", [(1, "api", at(0), "RAINFALL rainfall"), (2, "api", at(0), None)]
    )
    assert collect_sorted_tuples(
        keywords.keyword_tags(calls_df, table("lexicon", entries))
    ) == [
        (1, 2, "urgency", "rainfall", 1),
        (1, 9, "urgency", "fall", 2),
    ]
    assert (
        collect_sorted_tuples(keywords.keyword_tags(calls_df, table("lexicon", [])))
        == []
    )


@pytest.mark.parametrize(
    "name", ["keyword_tags", "stream_analyze", "transcript_triage_impact"]
)
def test_tags_match_sql_when_lexicon_exceeds_inline_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(keywords, "MAX_INLINE_PHRASES", 2)
    expected = run_sql(getattr(calls_sql, name.upper()), awkward_dir)
    assert_same_rows(
        getattr(call_queries, name)(spark, awkward_dir).toArrow(), expected
    )


def test_lexicon_join_scans_input_once_and_avoids_text_join_key(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keywords, "MAX_INLINE_PHRASES", 0)
    monkeypatch.setattr("callsift.runtime.MAX_BROADCAST_BYTES", 0)
    texts_df, row_counter = with_row_counter(
        spark.range(500).select(lit("Much PAIN").alias("text"))
    )
    matcher = keywords.KeywordMatcher(table("lexicon", [(1, "urgency", "pain")]))
    tagged_df = matcher.tag(texts_df, col("text"))
    assert collect_sorted_tuples(tagged_df, "keywords.phrase") == [(["pain"],)] * 500
    assert row_counter.value == 500 and "Join [_row" in physical_plan(tagged_df)


def test_rejected_calls_are_quarantined_with_reason(workspace, table):
    texts = [None, "", "x" * 10_001, " ", "pain"]
    calls_df = table(
        "call_texts", [(n, "api", at(0), text) for n, text in enumerate(texts)] * 2
    )
    lexicon_df = table("lexicon", [(1, "urgency", "pain")])
    analyzed_df = service.analyze_texts(workspace, calls_df, TINY_MODEL, lexicon_df)
    assert collect_sorted_tuples(
        analyzed_df, "request_id", "sentiment", "confidence", "keywords.phrase"
    ) == [
        (3, "negative", 0.5, []),
        (4, "negative", 0.953, ["pain"]),
    ]
    rejected_df = workspace.table("analysis").read().filter("outcome = 'rejected'")
    reasons = dict(collect_sorted_tuples(rejected_df, "request_id", "reason"))
    assert reasons == {0: "missing", 1: "empty", 2: "too_long"}


def test_evaluation_warns_on_misclassified_must_pass_sentences(
    workspace, table, caplog
):
    corpus_df = table("labelled_reviews", [("a", "pain", 0, "test", "hill")])
    sentences_df = table("domain_sentences", [(1, "must_pass", "calm pain", 1)])
    metrics_df = release.evaluate_model(workspace, corpus_df, sentences_df, TINY_MODEL)
    assert collect_sorted_tuples(
        metrics_df, "eval_set", "n_wrong", "majority_label"
    ) == [
        ("must_pass", 1, 0),
        ("test", 0, 0),
    ]
    assert "calm pain" in caplog.text
    assert workspace.table("must_pass_warnings", "json").read().count() == 1
    for report in ("confusion_matrix", "class_report"):
        assert len(workspace.last_record(f"evaluation/{report}")["rows"]) == 4


def test_acceptance_checks_fail_on_missing_data_and_warnings_do_not_block(table):
    corpus = [(split, "pain", 0, split, "hill") for split in ("val", "test")]
    pairs = [(1, model, "a b c", "a b", 1.0, 1.0) for model in ("tuned", "base")]

    def get_failed_checks(reviews, clips):
        checks_df = release.run_acceptance_checks(
            table("labelled_reviews", reviews),
            table("domain_sentences", [(1, "must_pass", "pain", 1)]),
            TINY_MODEL,
            table("transcript_pairs", clips),
        )
        return dict(
            collect_sorted_tuples(
                checks_df.filter("NOT passed"), "check_name", "release_ok"
            )
        )

    assert get_failed_checks(corpus, pairs) == {"must_pass_failures": True}
    assert get_failed_checks(corpus[:1], pairs[:1]) == {
        "must_pass_failures": False,
        "test_accuracy": False,
        "wer_no_worse": False,
    }
