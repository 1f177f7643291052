"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Block slots in the
mix ("seats") are allocated to sources by the quotients ``target / 1, target / 3, target / 5 ...``,
in descending order, and consecutive seats form a shard. Every shard therefore has whole-block
quotas that follow the targets, so a run that stops after any shard has seen the intended mix. The
seats are then filled with a seeded sample of blocks.

Sources stay in a DataFrame throughout, so there is no limit on their number.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callsift.functions.arrays import array_literal
from callsift.llm.rows import replicate_rows, deduplicate_by_id
from callsift.llm.texts import word_count
from callsift.operators.ordering import SLICE, with_row_number, with_running_totals
from callsift.runtime import (
    materialize_lookup_table,
    materialize,
    get_shuffle_partitions,
)

MAX_BLOCK_SIZE = 2_048
BLOCKS_PER_SHARD = 4_096
# The default block size is small enough for the average source to fill this many blocks.
_BLOCKS_PER_SOURCE = 1_024


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source").alias("key")


def compute_doc_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize ``doc_id, source, size`` so that later steps do not shuffle the text.

    Size defaults to the word count, and a null size becomes 0. Rows are deduplicated by id, and
    rows with a null id are dropped.
    """
    size = word_count("text") if size is None else zeroifnull(size).cast("bigint")
    unique_docs = deduplicate_by_id(docs.filter(col("doc_id").isNotNull()))
    return materialize(unique_docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")], "n"
    )
    weight = array_literal(weights, "double")[(col("n") % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column with each source's share of the budget, proportional to ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``. The excess is redistributed until
    the budget is fully allocated or every source is capped.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def allocate_blocks(sources: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Assign each source's ``n_seats`` to shards by quotient, returning ``key, seat, shard``."""
    seats = replicate_rows(
        sources.select("key", "target", "n_seats"), col("n_seats"), "seat"
    )
    quotient = col("target") / (2 * col("seat") + 1)
    ranked = with_row_number(seats, [], [quotient.desc(), "key"], "rank")
    return ranked.select(
        "key", "seat", floor(col("rank") / blocks_per_shard).alias("shard")
    )


def _assign_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset`` within its shuffled source, using a sliced running total."""
    doc_hash = xxhash64("doc_id", lit(seed))
    n_slices = 4 * get_shuffle_partitions(sizes.sparkSession)
    sliced = sizes.select(
        _source_key(), "doc_id", "size", pmod(doc_hash, n_slices).alias(SLICE)
    )
    running_totals = with_running_totals(
        sliced, ["key"], struct(doc_hash, "doc_id"), ["size"]
    )
    offset = col("size_through") - col("size")
    return running_totals.select("key", "doc_id", "size", offset.alias("offset"))


def _sample_blocks(
    doc_offsets: DataFrame,
    sources: DataFrame,
    block_size: int,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Fill each source's seats with consecutive blocks from a seeded start, wrapping as needed.

    The documents are shuffled, so a contiguous range of blocks is an unbiased sample. It also
    truncates at most two documents, one at each end.
    """
    source_size = col("source_size")
    sample_ranges = sources.filter(col("n_seats") > 0).select(
        "key",
        "source_size",
        (
            pmod(xxhash64("key", lit(seed)), ceil(source_size / block_size))
            * block_size
        ).alias("origin"),
        least(col("n_seats") * block_size, source_size * max_epochs).alias("reach"),
    )
    doc_epochs = doc_offsets.join(
        materialize_lookup_table(sample_ranges), "key"
    ).withColumn("lap", explode(sequence(lit(0), lit(max_epochs))))
    doc_start = col("lap") * source_size + col("offset") - col("origin")
    begin = greatest(doc_start, lit(0))
    end = least(doc_start + col("size"), "reach")
    overlapping_seats = sequence(
        floor(begin / block_size), floor((end - 1) / block_size)
    )
    doc_seats = doc_epochs.filter(begin < end).withColumn(
        "seat", explode(overlapping_seats)
    )
    return doc_seats.select(
        *("key", "seat", "doc_id", "size"),
        (greatest(begin, col("seat") * block_size) - doc_start).alias("start"),
        (least(end, (col("seat") + 1) * block_size) - doc_start).alias("stop"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan, deterministic for given rows and seed regardless of partitioning."""

    sizes: DataFrame
    sources: DataFrame
    seats: DataFrame
    spans: DataFrame
    """``shard, source, seat, doc_id, size, start, stop``: the word ranges assigned to each seat."""

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        budget_ratio: float = 1.0,
        max_epochs: int = 2,
        block_size: int | None = None,
        blocks_per_shard: int = BLOCKS_PER_SHARD,
        seed: int = 0,
    ) -> Self:
        """Allocate ``budget_ratio`` times the total word count according to ``(source, weight)``.

        ``sizes`` is the output of ``compute_doc_sizes``. Every quotient of at least half a block
        gets a seat, so each source ends within half a block of its target. Ties are broken by
        source order. Null is treated as a single source. Sources without a positive weight and
        empty documents are never sampled. Empty input gives an empty plan.
        """
        weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
        totals = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
        weighted = totals.join(
            weights.groupBy(_source_key()).agg(weight), "key", "left"
        )
        weighted = materialize(weighted.fillna(0.0, "weight"))
        n_sources, n_words = weighted.agg(
            count("*"), zeroifnull(F.sum("source_size"))
        ).first()
        budget = budget_ratio * n_words
        auto_block_size = int(budget / max(n_sources, 1) / _BLOCKS_PER_SOURCE)
        words_per_block = block_size or min(MAX_BLOCK_SIZE, max(1, auto_block_size))

        n_seats = floor(col("target") / words_per_block + 0.5)
        sources = compute_capped_targets(weighted, budget, max_epochs).withColumn(
            "n_seats", n_seats
        )
        seats = allocate_blocks(sources, blocks_per_shard)
        sampled = _sample_blocks(
            _assign_offsets(sizes, seed), sources, words_per_block, max_epochs, seed
        )
        spans = sampled.join(seats, ["key", "seat"]).select(
            "shard", "key.source", "seat", "doc_id", "size", "start", "stop"
        )
        return cls(sizes, sources, seats, spans)

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per shard and source."""
        return self.seats.groupBy("shard", "key.source").agg(count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return each document's total sampled words (``taken``) and its source size and target."""
        sampled_words = self.spans.groupBy("doc_id").agg(
            F.sum(expr("stop - start")).alias("taken")
        )
        with_targets = self.sizes.select("*", _source_key()).join(
            materialize_lookup_table(self.sources), "key"
        )
        doc_usage = with_targets.join(sampled_words, "doc_id", "left").fillna(
            0, "taken"
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return whole documents, each repeated once per sampled block containing its midpoint."""
        midpoint = floor(col("size") / 2)
        selected = self.spans.filter(
            (col("start") <= midpoint) & (midpoint < col("stop"))
        )
        doc_structs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
        return doc_structs.join(
            materialize_lookup_table(selected.select("doc_id")), "doc_id"
        ).select("row.*")
