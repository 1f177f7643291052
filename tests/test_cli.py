"""Test the CLI using the shared test SparkSession."""

import pytest

from callsift import cli
from tests.support import at, dataset_path, write_review_tree


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_one_line_per_query(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)


def test_query_writes_results_to_printed_path(spark, tmp_path, capsys):
    output = str(tmp_path / "counts")
    cli.main(
        [
            "query",
            "split_label_counts",
            "--data",
            dataset_path("sf0.001"),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 6


def test_exit_code_reflects_quality_gate_results(tmp_path):
    review_tree = write_review_tree(
        tmp_path, {"train/pos/1.txt": "too few to fill three splits"}
    )
    path_args = ["--root", str(tmp_path / "root"), "--delivery", review_tree.root]
    assert cli.main(["build-corpus", *path_args]) == 1
    assert cli.main(["build-corpus", *path_args, "--layer", "clean"]) == 0
    (tmp_path / "listing.txt").write_text("train/pos/1.txt\ntrain/pos/lost.txt\n")
    listing_args = ["--listing", str(tmp_path / "listing.txt"), "--layer", "raw"]
    assert cli.main(["build-corpus", *path_args, *listing_args]) == 0
    assert cli.main(["retrain", *path_args, "--data", dataset_path("sf0.001")]) == 1


def test_live_analysis_stream_requires_data_argument(table, tmp_path, capsys):
    inbox = str(tmp_path / "inbox")
    table("call_texts", [(12_345, "api", at(0), "a made-up call")]).write.parquet(inbox)
    command = [
        "stream",
        "live_analysis",
        "--root",
        str(tmp_path / "root"),
        "--inbox",
        inbox,
    ]
    with pytest.raises(SystemExit, match="needs --data"):
        cli.main(command)
    assert cli.main([*command, "--data", dataset_path("sf0.001")]) == 0
    assert "12345" in capsys.readouterr().out
