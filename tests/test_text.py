"""Compare Spark text expressions with Python reference implementations on synthetic text."""

import re
from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from callsift.functions import text
from callsift.functions.arrays import value_counts
from callsift.operators.transcripts import compute_clip_metrics
from callsift.runtime import local_frame
from tests.brute_force import extract_ngrams
from tests.support import collect_sorted_tuples

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
texts = st.lists(
    st.text("aB<>/ \n\xa0\x1c\u200b_1é\u0301İΣ🙂"), min_size=40, max_size=60
)
word_lists = st.lists(st.sampled_from("abcde"), max_size=9).map(tuple)


@cache
def edit_distance(left: tuple, right: tuple) -> int:
    if not left or not right:
        return len(left) + len(right)
    return min(
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_whitespace_matches_python_isspace(frame):
    characters = [chr(code_point) for code_point in range(0x3100)]
    df = frame([(character,) for character in characters], "text string")
    whitespace_rows = collect_sorted_tuples(
        df.filter(text.token_count(col("text")) == 0)
    )
    assert whitespace_rows == [
        (character,) for character in characters if character.isspace()
    ]


@hypothesis_settings
@given(texts)
def test_cleaning_and_token_counts_match_python(spark, samples):
    text_col = col("text")
    df = local_frame(spark, [(sample,) for sample in samples], "text string").select(
        text_col,
        text.clean_text(text_col),
        text.strip_whitespace(text_col),
        text.token_count(text_col),
    )
    for sample, cleaned, stripped, n_tokens in df.collect():
        assert cleaned == " ".join(re.sub(text.TAG, " ", sample).split())
        assert stripped == sample.strip()
        assert n_tokens == len(sample.split())


@hypothesis_settings
@given(texts)
def test_term_counts_match_python(spark, samples):
    df = local_frame(spark, [(sample,) for sample in samples], "text string")
    for sample, counts in df.select(
        "text", value_counts(text.terms(col("text")))
    ).collect():
        assert sorted(map(tuple, counts)) == sorted(
            Counter(extract_ngrams(sample, 2)).items()
        )


@hypothesis_settings
@given(st.lists(st.tuples(word_lists, word_lists), min_size=40, max_size=60))
def test_word_edit_distance_matches_python(spark, pairs):
    df = local_frame(spark, pairs, "said array<string>, heard array<string>")
    distance_col = text.word_edit_distance(col("said"), col("heard"))
    for reference, hypothesis, distance in df.select("*", distance_col).collect():
        assert distance == edit_distance(tuple(reference), tuple(hypothesis))


def test_word_error_rate_edge_cases(table):
    long_transcript = [f"w{n}" for n in range(3_000)]
    cases = [
        ("a b c", "A x, c", 1 / 3),
        ("a", "x y z", 3.0),
        ("", None, 0.0),
        (None, "a b", 1.0),
        (
            " ".join(long_transcript),
            " ".join([*long_transcript[1:-1], "other"]),
            2 / 3_000,
        ),
    ]
    rows = [
        (clip_id, "base", reference, hypothesis, 1.0, 0.0)
        for clip_id, (reference, hypothesis, _) in enumerate(cases)
    ]
    metrics = collect_sorted_tuples(
        compute_clip_metrics(table("transcript_pairs", rows)), "clip_id", "wer", "rtf"
    )
    assert metrics == [
        (clip_id, wer, None) for clip_id, (_, _, wer) in enumerate(cases)
    ]
