"""A staged pipeline resumes after interruption and recomputes results when its input changes."""

import pytest

from callsift.llm.staging import run_stages
from tests.support import collect_sorted_tuples

STAGES = [
    ("even", lambda spark, docs, data_dir: docs.filter("doc_id % 2 = 0")),
    ("large", lambda spark, docs, data_dir: docs.filter("doc_id >= 6")),
]


def stop(spark, docs, data_dir):
    raise InterruptedError


def append_documents(spark, data_dir, start: int, end: int) -> None:
    docs = spark.range(start, end).selectExpr("id AS doc_id", "'clashing' AS _metadata")
    docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")


def test_resumes_after_interruption_and_recomputes_on_new_input(
    spark, workspace, tmp_path
):
    append_documents(spark, tmp_path, 0, 10)
    with pytest.raises(InterruptedError):
        run_stages(workspace, str(tmp_path), [STAGES[0], ("large", stop)])
    resumed = run_stages(workspace, str(tmp_path), STAGES)
    assert collect_sorted_tuples(resumed) == [
        ("even", 10, 5, True),
        ("large", 5, 2, False),
    ]

    append_documents(spark, tmp_path, 10, 12)
    recomputed = run_stages(workspace, str(tmp_path), STAGES)
    assert collect_sorted_tuples(recomputed) == [
        ("even", 12, 6, False),
        ("large", 6, 3, False),
    ]
    assert collect_sorted_tuples(workspace.table("large").read(), "doc_id") == [
        (6,),
        (8,),
        (10,),
    ]


def test_handles_empty_input(spark, workspace, tmp_path):
    append_documents(spark, tmp_path, 0, 0)
    for reused in (False, True):
        report = run_stages(workspace, str(tmp_path), STAGES)
        assert collect_sorted_tuples(report) == [
            ("even", 0, 0, reused),
            ("large", 0, 0, reused),
        ]
