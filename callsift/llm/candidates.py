"""Stage two of the Jaccard join: build an inverted index and select the lowest-cost probes.

Each signature has two posting lists: sets that match it on a full segment, and sets that match it
after one deletion. A segment's first probe unit looks up identical subsets; its second looks up
subsets that differ by one shingle. Each set uses only the cheapest units needed to satisfy the
pigeonhole bound, so the long posting lists of common passages are rarely probed.

To compute probe costs, each batch of candidate documents pre-aggregates its counts per signature
and receives the global totals, so a hot signature produces only one row per batch. Candidate pairs
are never enumerated. Each probed posting list is assigned to a group with the documents probing it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from callsift.llm.packed import (
    count_buckets,
    pack,
    packed_schema,
    apply_per_bucket,
    unpack,
)
from callsift.llm.pigeonhole import Similarity, BandAssignment
from callsift.llm.shingles import Shingles, run_starts
from callsift.runtime import materialize

SHINGLES_PER_BATCH = 300_000

_NO_DOC_ID = np.iinfo(np.int64).max
_ID, _KEYS = pa.int64(), pa.list_(pa.int64())
_ALLOCATION_SCHEMA = pa.schema(
    {"doc_id": _ID, "group": _ID, "probed": _KEYS, "listed": _KEYS}
)


class _PostingListStats(NamedTuple):
    """Posting list lengths and the minimum doc ID with a full-segment match, per signature.

    The full-segment list is keyed by the signature, the deletion list by its bitwise complement.
    """

    signature: np.ndarray
    n_whole: np.ndarray
    n_deleted: np.ndarray
    leader: np.ndarray

    def merged(self) -> Self:
        """Aggregate and sort the entries by signature."""
        order = np.argsort(self.signature)
        starts = np.flatnonzero(run_starts(self.signature[order]))
        reducers = (np.minimum, np.add, np.add, np.minimum)
        return _PostingListStats(
            *(
                reducer.reduceat(column[order], starts)
                for reducer, column in zip(reducers, self)
            )
        )

    def look_up(self, signatures: np.ndarray) -> Self:
        """Look up signatures in already merged stats. Missing signatures get zero counts."""
        indices = np.searchsorted(self.signature, signatures).clip(
            max=len(self.signature) - 1
        )
        found = self.signature[indices] == signatures
        min_doc_ids = np.where(found, self.leader[indices], _NO_DOC_ID)
        n_whole = self.n_whole[indices] * found
        n_deleted = self.n_deleted[indices] * found
        return _PostingListStats(signatures, n_whole, n_deleted, min_doc_ids)


class _SignatureEntries(NamedTuple):
    """Signatures for a band assignment: one per segment and one per single-shingle deletion."""

    visit: BandAssignment
    wholes: np.ndarray
    deletions: np.ndarray
    segments: np.ndarray

    def as_lists(self, doc_id: int) -> np.ndarray:
        posting_count = int(self.visit.is_home)
        stats = [
            [posting_count, 0],
            [0, posting_count],
            [min(doc_id, _NO_DOC_ID - 1), _NO_DOC_ID],
        ]
        repeated_stats = np.repeat(
            stats, [len(self.wholes), len(self.deletions)], axis=1
        )
        return np.vstack([np.append(self.wholes, self.deletions), repeated_stats])

    def allocate(
        self, stats: _PostingListStats
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lowest-cost probe keys, their minimum doc IDs, and the keys to index under.

        The cost of a segment's second probe unit includes the first, which it depends on.
        """
        segment_stats = stats.look_up(self.wholes)
        deletion_stats = stats.look_up(self.deletions)
        exact_cost = segment_stats.n_whole - self.visit.is_home
        fuzzy_cost = (
            exact_cost
            + segment_stats.n_deleted
            + np.bincount(self.segments, deletion_stats.n_whole, len(exact_cost))
        )
        ranks = np.append(exact_cost, fuzzy_cost).argsort(kind="stable").argsort()
        use_exact, use_fuzzy = (ranks < self.visit.units_needed).reshape(2, -1)
        is_selected = np.concatenate([use_exact, use_fuzzy, use_fuzzy[self.segments]])
        probe_mask = is_selected & (
            np.concatenate(
                [exact_cost, segment_stats.n_deleted, deletion_stats.n_whole]
            )
            > 0
        )
        keys = np.concatenate([self.wholes, ~self.wholes, self.deletions])
        min_doc_ids = np.concatenate(
            [segment_stats.leader, segment_stats.leader, deletion_stats.leader]
        )
        index_keys = np.append(
            self.wholes, ~self.deletions[deletion_stats.n_deleted > 0]
        )
        return (
            keys[probe_mask],
            min_doc_ids[probe_mask],
            index_keys if self.visit.is_home else index_keys[:0],
        )


@dataclass(frozen=True)
class _SignatureIndex:
    similarity: Similarity
    n_buckets: int

    def report(self, batch: pa.Table) -> pa.Table:
        entry_stats = [
            entry.as_lists(doc_id)
            for doc_id, entries in self._entries(batch)
            for entry in entries
        ]
        local_stats = _PostingListStats(*np.hstack(entry_stats)).merged()
        source_buckets = np.full(len(local_stats.signature), batch["bucket"][0].as_py())
        columns = local_stats._asdict() | {"sender": source_buckets}
        return pa.table(
            pack(columns, local_stats.signature % self.n_buckets, list(columns))
        )

    def reply(self, bucket: pa.Table) -> pa.Table:
        """Return global stats to each source bucket, skipping deletion-only signatures."""
        *partial_stats, source_buckets = unpack(
            bucket, *_PostingListStats._fields, "sender"
        )
        totals = _PostingListStats(*partial_stats).merged().look_up(partial_stats[0])
        has_full_match = totals.leader != _NO_DOC_ID
        columns = {
            name: values[has_full_match] for name, values in totals._asdict().items()
        }
        return pa.table(
            pack(columns, source_buckets[has_full_match], _PostingListStats._fields)
        )

    def probe(self, batch_with_stats: pa.Table) -> pa.Table:
        stats = _PostingListStats(
            *unpack(batch_with_stats, *_PostingListStats._fields)
        ).merged()
        rows = []
        for doc_id, entries in self._entries(batch_with_stats):
            allocations = (entry.allocate(stats) for entry in entries)
            probe_keys, min_doc_ids, index_keys = map(np.concatenate, zip(*allocations))
            group_id = min_doc_ids.min(initial=doc_id)
            rows.append(
                {
                    "doc_id": doc_id,
                    "group": group_id,
                    "probed": probe_keys,
                    "listed": index_keys,
                }
            )
        return pa.Table.from_pylist(rows, _ALLOCATION_SCHEMA)

    def _entries(
        self, batch: pa.Table
    ) -> Iterator[tuple[int, list[_SignatureEntries]]]:
        docs = batch.select(["doc_id", "text"]).drop_null()
        shingle_sets = Shingles.of(
            docs["text"].combine_chunks(), self.similarity.width
        ).hashed_sets()
        for doc_id, shingles in zip(
            docs["doc_id"].to_pylist(), shingle_sets, strict=True
        ):
            entries = []
            for assignment in self.similarity.visits(len(shingles)):
                segments, segment_signatures = assignment.subsets(shingles)
                deletion_signatures = (segment_signatures[segments] - shingles).view(
                    np.int64
                )
                entries.append(
                    _SignatureEntries(
                        assignment,
                        segment_signatures.view(np.int64),
                        deletion_signatures,
                        segments,
                    )
                )
            yield doc_id, entries


def candidate_groups(candidates_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``group, doc_id, probes``. Every similar pair shares a group where one side probes.

    ``candidates_df`` has ``doc_id, text, size``. Each posting list is grouped under the minimum ID
    seen by the documents probing it, so a near-duplicate cluster's many lists form few groups.
    """
    n_batches = (candidates_df.agg(F.sum("size")).first()[0] or 1) / SHINGLES_PER_BATCH
    index = _SignatureIndex(
        similarity, count_buckets(candidates_df.sparkSession, n_batches)
    )
    bucket_id = pmod(xxhash64("doc_id"), index.n_buckets).cast("int")
    bucketed_df = candidates_df.select(bucket_id.alias("bucket"), "doc_id", "text")
    local_stats_df = apply_per_bucket(
        bucketed_df, index.report, packed_schema([*_PostingListStats._fields, "sender"])
    )
    global_stats_df = apply_per_bucket(
        local_stats_df, index.reply, packed_schema(_PostingListStats._fields)
    )
    docs_with_stats_df = bucketed_df.unionByName(
        global_stats_df, allowMissingColumns=True
    )
    allocations_df = materialize(
        apply_per_bucket(
            docs_with_stats_df, index.probe, from_arrow_schema(_ALLOCATION_SCHEMA)
        )
    )

    probes_df = allocations_df.select(
        "doc_id", "group", explode("probed").alias("list")
    )
    postings_df = allocations_df.select(
        "doc_id", explode("listed").alias("list"), lit(False)
    )
    groups_df = materialize(
        probes_df.groupBy("list").agg(F.min("group").alias("group"))
    )
    members_df = probes_df.select("doc_id", "list", lit(True).alias("probes")).union(
        postings_df
    )
    grouped = members_df.join(groups_df, "list").groupBy("group", "doc_id")
    return grouped.agg(F.max("probes").alias("probes"))
