"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return input rows unmodified, including any extra columns. Empty input gives empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callsift.llm.exact_dedup import DuplicateIndex
from callsift.llm.jaccard_join import drop_near_duplicates
from callsift.llm.language import LanguageModel
from callsift.llm.queries import pack_words, plan_standard_mix
from callsift.llm.staging import run_stages
from callsift.runtime import materialize_with_cleanup, create_scratch_dir
from callsift.session import build_session
from callsift.sources.tables import read_parquet, table_path
from callsift.sources.workspace import Workspace


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled rows and drop texts with no confident match.

    Null texts and texts without letters are also dropped. A null ``lang`` does not exclude a row.
    """
    return LanguageModel.fit(docs).accepted(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (first on ties)."""
    return DuplicateIndex.build(docs, create_scratch_dir(spark)).kept_documents()


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, returning each document zero, one or two times."""
    return plan_standard_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences; return one row per segment."""
    return pack_words(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_parquet(spark, table_path(sf_dir, "documents"), spread=True)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run all stages, keep each result under a root, and resume there after a stop."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--root", required=True, help="path or URI under which the output is kept"
    )
    args = parser.parse_args()
    run_stages(Workspace(build_session(), args.root), args.data, STAGES).show()


if __name__ == "__main__":
    main()
