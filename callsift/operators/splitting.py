"""Deterministic splits, shards, folds and oversampling.

Randomness comes from a hash of the seed and the row key, never from a row's position in a
partition, so results are stable under input reordering and task retries.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from callsift.functions.arrays import array_literal, bind, count_leading
from callsift.functions.numeric import integer_divide
from callsift.functions.text import terms
from callsift.operators.ordering import with_row_number
from callsift.runtime import (
    collect_bounded,
    local_frame,
    materialized,
    get_shuffle_partitions,
)

SEED = 42
SPLITS = ("train", "val", "test")
# Upper bounds of the train and val splits, as cumulative percentages of the rows.
SPLIT_BOUNDARIES_PCT = (80, 90)
N_FOLDS = 5
SENTENCE_COPIES = 100

MAX_CUT_POINTS = 10_000
_BUCKETS_PER_PARTITION = 4


def seeded_hash(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed 64-digit hex hash of the seed and the key columns."""
    parts = (col(name).cast("string") for name in key_cols)
    return sha2(concat_ws(":", lit(str(seed)), *parts), 256)


def random_split(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Assign unstratified splits by hash. Needs no shuffle and is stable when rows are added."""
    percent = (
        conv(substring(seeded_hash(key_cols, seed), 1, 8), 16, 10).cast("bigint")
        * 100
        / 2**32
    )
    train_end, val_end = SPLIT_BOUNDARIES_PCT
    return (
        when(percent < train_end, "train")
        .when(percent < val_end, "val")
        .otherwise("test")
    )


def _find_hashes_at_ranks(
    hashes: DataFrame, get_ranks: Callable[[Column], list[Column]]
) -> dict[str, list[str]]:
    """Find each stratum's hashes at the ranks given by ``get_ranks(size)``, without a full sort.

    Hashes are bucketed evenly by prefix, and the bucket counts identify which bucket contains each
    rank. Only those few buckets are sorted.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(hashes.sparkSession)
    prefix_length = math.ceil(math.log(n_buckets, 16))
    bucketed = hashes.withColumn("bucket", substring("draw", 1, prefix_length))
    stratum_window = Window.partitionBy("stratum")
    targets = (
        bucketed.groupBy("stratum", "bucket")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn("rank", explode(array(*get_ranks(col("size")))))
        .withColumn("place", col("rank") - col("before") + 1)
        .filter(col("place").between(1, col("count")))
        .groupBy("stratum", "bucket")
        .agg(collect_list("place").alias("places"))
    )
    target_lookup = collect_bounded(targets, MAX_CUT_POINTS, "cuts between parts")
    target_lookup = broadcast(
        local_frame(hashes.sparkSession, target_lookup, targets.schema)
    )
    bucket_window = Window.partitionBy("stratum", "bucket").orderBy("draw")
    matches = (
        bucketed.join(target_lookup, ["stratum", "bucket"])
        .withColumn("place", row_number().over(bucket_window))
        .select(
            "stratum", "draw", explode(F.filter("places", lambda p: p == col("place")))
        )
    )
    hashes_by_stratum = defaultdict(list)
    for row in sorted(collect_bounded(matches, MAX_CUT_POINTS, "cuts between parts")):
        hashes_by_stratum[row.stratum].append(row.draw)
    return hashes_by_stratum


def _stratified_part_index(
    df: DataFrame,
    strata_cols: Sequence[str],
    row_hash: Column,
    get_start_ranks: Callable[[Column], list[Column]],
) -> Column:
    """Return each row's zero-based part index within its stratum.

    ``get_start_ranks`` maps a stratum's size to the starting rank of every part after the first.
    Rows are assigned by comparing their hash with literal cut points, so the full rows are never
    shuffled.
    """
    stratum = to_json(struct(*strata_cols))
    with materialized(
        df.select(stratum.alias("stratum"), row_hash.alias("draw"))
    ) as hashes:
        cut_points = _find_hashes_at_ranks(hashes, get_start_ranks)
    stratum_cuts = try_element_at(
        map_from_arrays(
            array_literal(cut_points.keys(), "string"),
            array_literal(cut_points.values(), "array<string>"),
        ),
        stratum,
    )
    max_cuts = max(map(len, cut_points.values()), default=0)
    return bind(
        struct(stratum_cuts.alias("cuts"), row_hash.alias("draw")),
        lambda row: count_leading(
            row["cuts"], lambda cut: cut <= row["draw"], max_cuts
        ),
    )


def stratified_split(
    df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Set ``split`` to train, val or test in exact 80/10/10 proportions within each label.

    ``key_cols`` must form a unique key, since rows with equal keys get the same split.
    """
    split_index = _stratified_part_index(
        df,
        ["label"],
        seeded_hash(key_cols, seed),
        lambda size: [integer_divide(size * end, 100) for end in SPLIT_BOUNDARIES_PCT],
    )
    return df.withColumn("split", array_literal(SPLITS, "string")[split_index])


def assign_shards(
    df: DataFrame, key_cols: Sequence[str], n_shards: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a random ``shard``. Sizes differ by at most one; the lowest shards take the remainder."""

    def get_start_ranks(size: Column) -> list[Column]:
        return [
            integer_divide(size, n_shards) * shard + least(size % n_shards, lit(shard))
            for shard in range(1, n_shards + 1)
        ]

    return df.withColumn(
        "shard",
        _stratified_part_index(df, [], seeded_hash(key_cols, seed), get_start_ranks),
    )


def require_splits(corpus: DataFrame) -> dict[str, int]:
    """Return the train, val and test row counts, raising ``ValueError`` if any split is empty."""
    counts = corpus.agg(
        *(count_if(col("split") == name).alias(name) for name in SPLITS)
    )
    sizes = counts.first().asDict()
    if not all(sizes.values()):
        raise ValueError(
            f"train, val and test must all have rows, but they have {sizes}"
        )
    return sizes


def split_label_counts(corpus: DataFrame) -> DataFrame:
    """Count the rows per split and label, with their shares of the split and of the label."""
    counts = corpus.groupBy("split", "label").agg(count("*").alias("n_rows"))
    return counts.withColumns(
        {
            f"share_of_{name}": col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy(name))
            for name in ("split", "label")
        }
    )


def get_review_examples(corpus: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the train-split reviews as examples ``(origin, source_id, text, label, copies)``."""
    return corpus.filter(col("split") == "train").select(
        lit("review").alias("origin"),
        col("review_id").alias("source_id"),
        "text",
        "label",
        lit(1).alias("copies"),
        *extra_cols,
    )


def build_training_examples(
    corpus: DataFrame, sentences: DataFrame, sentence_copies: int = SENTENCE_COPIES
) -> DataFrame:
    """Build the training set from the train-split reviews and the domain training sentences.

    Each sentence appears once with a sample weight of ``copies``, which trainers treat exactly
    like that many duplicate rows.
    """
    domain_examples = sentences.filter(col("kind") == "training").select(
        lit("sentence").alias("origin"),
        col("sentence_id").cast("string").alias("source_id"),
        "text",
        "label",
        lit(sentence_copies).alias("copies"),
    )
    return get_review_examples(corpus).unionByName(domain_examples)


def explode_copies(examples: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy_no`` from 1."""
    copy_no = explode(sequence(lit(1), col("copies")))
    return (
        examples.filter(col("copies") > 0).withColumn("copy_no", copy_no).drop("copies")
    )


def assign_folds(examples: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign ``fold`` round-robin within each label: reviews by id, then sentences by number.

    Each sentence is a single example here, so its copies cannot leak across folds.
    """
    sentence_id = when(col("origin") == "sentence", col("source_id").try_cast("bigint"))
    numbered = with_row_number(
        examples, ["label"], ["origin", sentence_id, "source_id"], "fold"
    )
    return numbered.withColumn("fold", (col("fold") % n_folds).cast("int"))


def assign_folds_by_similarity(examples: DataFrame, n_folds: int) -> DataFrame:
    """Assign equal-sized folds per label, keeping duplicates and most near-duplicates together.

    A model is overconfident on near-duplicates of its training data, which would bias calibration.
    Examples are ordered by the MinHash of their bigrams, which near-duplicates tend to share.
    """
    bigrams = F.filter(terms(col("text")), lambda term: term.contains(" "))
    min_hash = array_min(transform(bigrams, lambda bigram: xxhash64(bigram)))
    hashed = examples.withColumns({"_likeness": min_hash, "_text": xxhash64("text")})
    numbered = with_row_number(
        hashed, ["label"], ["_likeness", "_text", "origin", "source_id"], "fold"
    )
    class_sizes = examples.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    class_size = array_literal(class_sizes, "bigint")[col("label").cast("int")]
    fold = integer_divide(col("fold") * n_folds, class_size).cast("int")
    return numbered.withColumn("fold", fold).drop("_likeness", "_text")
