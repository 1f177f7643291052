"""Near duplicates: an exact Jaccard self-join on word shingles, returned as connected components.

See ``pigeonhole`` for the signatures. ``screening`` filters out most documents in one pass,
``candidates`` indexes the rest and picks the cheapest probes, and ``verification`` compares their
words. No link is lost to capping or sampling. ``link_counts`` also counts each document's links.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from callsift.llm.candidates import candidate_groups
from callsift.llm.link_counts import count_links
from callsift.llm.pigeonhole import Similarity
from callsift.llm.rows import deduplicate_by_id
from callsift.llm.screening import screen_candidates
from callsift.llm.texts import null_to_empty
from callsift.llm.verification import verified_components
from callsift.runtime import (
    materialize_with_cleanup,
    materialize_lookup_table,
    materialize,
)

DEFAULT_SIMILARITY = Similarity()


def _similarity_join(
    texts: DataFrame, similarity: Similarity, with_link_counts: bool
) -> DataFrame:
    spark = texts.sparkSession
    screened = materialize_with_cleanup(
        spark, lambda: screen_candidates(texts, similarity)
    )
    candidate_sizes = materialize_lookup_table(
        screened.filter("is_suspect").select("doc_id", "size")
    )
    candidates = materialize(texts.join(candidate_sizes, "doc_id"))
    members = materialize_with_cleanup(
        spark, lambda: candidate_groups(candidates, similarity)
    )
    roots = verified_components(members, candidates, similarity).toDF(
        "representative", "root"
    )
    components = screened.join(roots, "representative", "left")
    columns = (
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "representative").alias("component_id"),
    )
    if not with_link_counts:
        return components.select(*columns)

    docs_per_set = screened.groupBy("representative", "size").count()
    copy_counts = materialize(docs_per_set.toDF("doc_id", "size", "n_copies"))
    counts = copy_counts.join(
        count_links(members, candidates, copy_counts, similarity), "doc_id", "left"
    )
    n_links = (col("n_copies") - 1 + zeroifnull("n_others")).alias("n_links")
    link_counts = counts.select(col("doc_id").alias("representative"), n_links).filter(
        "n_links > 0"
    )
    components = components.join(
        materialize_lookup_table(link_counts), "representative", "left"
    ).fillna(0, "n_links")
    return components.select(*columns, "n_links")


def near_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    with_link_counts: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling each component by its smallest id.

    ``with_link_counts`` adds ``n_links``: the number of other documents directly linked to each,
    including exact duplicates. This compares every pair of distinct texts in a near-duplicate group.

    A text with fewer words than the shingle size is one shingle. A null or blank text has no
    shingles and no links. The similarity threshold is inclusive. Rows are deduplicated by id, and
    rows with a null id are dropped.
    """
    deduplicated = deduplicate_by_id(docs.filter(col("doc_id").isNotNull()))
    texts = deduplicated.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _similarity_join(texts, similarity, with_link_counts)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the lowest-id document of each component and any with a null id, with all columns."""
    components = near_duplicate_components(docs, similarity)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    packed = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return packed.join(
        materialize_lookup_table(duplicate_ids), "doc_id", "left_anti"
    ).select("row.*")
