"""First stage of the Jaccard join: prune the sets that cannot match any other set.

A subset that is unique to one set counts as a pigeonhole unit with no lookup cost. Most sets have
enough of them to be pruned in this single pass, so their one-deletion neighbourhoods are never
generated.

An "owner" key identifies one set in one band: the high bits of the set's digest, followed by the
band assignment number. A key collision between two sets can only produce false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, shiftright

from callsift.llm.packed import (
    count_buckets,
    pack,
    packed_schema,
    apply_per_bucket,
    unpack,
)
from callsift.llm.pigeonhole import Similarity
from callsift.llm.shingles import Shingles, run_starts, splitmix64
from callsift.llm.texts import batch_slices
from callsift.runtime import materialize

# Each bucket holds the signatures for this much input text, and a task sorts it in memory.
TEXT_BYTES_PER_BUCKET = 16 << 20

_BAND_ASSIGNMENT_BITS = 8
# Sentinel owner for a signature that is already known to have multiple owners.
_MANY = 0
_UNLIMITED = 1 << 62
_DOCUMENT_COLUMNS = ("doc_id", "size", "high", "low")
_PACKED_COLUMNS = (
    "signature",
    "owner",
    "tallied",
    "n_shared",
    "spare",
    *_DOCUMENT_COLUMNS,
)
_FINDINGS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*_DOCUMENT_COLUMNS, "suspect")
)


def _find_shared_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of multi-owner signatures, and each such owner once per signature."""
    order = np.argsort(signatures)
    is_first = run_starts(signatures[order])
    sorted_owners = owners[order]
    run_ids = np.cumsum(is_first) - 1
    is_shared = np.zeros(len(order), bool)
    is_shared[
        run_ids[
            (sorted_owners != sorted_owners[is_first][run_ids])
            | (sorted_owners == _MANY)
        ]
    ] = True
    indices = order[is_shared[run_ids]]
    indices = indices[np.lexsort((owners[indices], signatures[indices]))]
    sharing_owners = owners[indices][
        run_starts(signatures[indices]) | run_starts(owners[indices])
    ]
    return indices, sharing_owners[sharing_owners != _MANY]


@dataclass(frozen=True)
class _CandidateScreener:
    """The three screening steps, separated by shuffles.

    Document metadata is passed through each step, so texts are shingled only once.
    """

    similarity: Similarity
    n_buckets: int

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows] for batch in batches for rows in batch_slices(batch["text"])
        ):
            yield from self._post_portion(docs)

    def count(self, bucket: pa.Table) -> pa.Table:
        """Count the shared signatures per owner in a bucket, passing other rows through."""
        _, sharing_owners = _find_shared_signatures(
            *unpack(bucket, "signature", "owner")
        )
        shared_counts = pa.table(
            self._tallies(*np.unique(sharing_owners, return_counts=True))
        )
        passthrough_rows = bucket.filter(bucket["signature"].is_null()).cast(
            shared_counts.schema
        )
        return pa.concat_tables([shared_counts, passthrough_rows])

    def conclude(self, bucket: pa.Table) -> pa.Table:
        """Flag sets that exceed their shared-subset budget, and unpack the document metadata."""
        counts = pa.table(
            unpack(bucket, "tallied", "n_shared", "spare"), ["owner", "n", "spare"]
        )
        totals = counts.group_by("owner").aggregate([("n", "sum"), ("spare", "min")])
        exceeds_budget = totals["n_sum"].to_numpy() > totals["spare_min"].to_numpy()
        candidates = pa.table(
            {
                "suspect": totals["owner"].to_numpy()[exceeds_budget]
                >> _BAND_ASSIGNMENT_BITS
            }
        )
        documents = pa.table(unpack(bucket, *_DOCUMENT_COLUMNS), _DOCUMENT_COLUMNS)
        return pa.concat_tables([documents, candidates], promote_options="default")

    def _post_portion(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_ids = docs["doc_id"].to_numpy()
        sets = Shingles.of(docs["text"], self.similarity.width).hashed_sets()
        high, low = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "2<i8").T
        documents = dict(
            zip(_DOCUMENT_COLUMNS, (doc_ids, np.array(list(map(len, sets))), high, low))
        )
        yield pack(
            documents,
            splitmix64(doc_ids.view(np.uint64)) % self.n_buckets,
            _PACKED_COLUMNS,
        )

        signatures_by_owner, budgets = {}, []
        for digest, shingles in dict(zip(low.tolist(), sets)).items():
            for assignment_id, assignment in enumerate(
                self.similarity.visits(len(shingles)), start=1
            ):
                segments, signatures = assignment.subsets(shingles)
                nonempty_signatures = signatures[segments[run_starts(segments)]]
                signatures_by_owner[digest, assignment_id] = nonempty_signatures.view(
                    np.int64
                )
                budgets.append(
                    len(nonempty_signatures)
                    - self.similarity.units_to_clear(len(shingles), assignment)
                )
        if not signatures_by_owner:
            return
        owners = np.array(
            [
                digest >> _BAND_ASSIGNMENT_BITS << _BAND_ASSIGNMENT_BITS | n
                for digest, n in signatures_by_owner
            ]
        )
        signatures = np.concatenate(list(signatures_by_owner.values()))
        owner_indices = np.repeat(
            np.arange(len(owners)), list(map(len, signatures_by_owner.values()))
        )
        shared_indices, sharing_owners = _find_shared_signatures(
            signatures, owner_indices + 1
        )
        remaining_budgets = budgets - np.bincount(
            sharing_owners - 1, minlength=len(owners)
        )
        yield self._tallies(owners, np.zeros(len(owners)), remaining_budgets)

        # Deduplicate within the batch, so even a very common signature is emitted only once.
        owners = owners[owner_indices]
        owners[shared_indices] = _MANY
        duplicate_indices = shared_indices[~run_starts(signatures[shared_indices])]
        signatures = np.delete(signatures, duplicate_indices)
        owners = np.delete(owners, duplicate_indices)
        yield pack(
            {"signature": signatures, "owner": owners},
            signatures % self.n_buckets,
            _PACKED_COLUMNS,
        )

    def _tallies(
        self,
        owners: np.ndarray,
        n_shared: np.ndarray,
        budget: np.ndarray | int = _UNLIMITED,
    ) -> pa.RecordBatch:
        columns = {
            "tallied": owners,
            "n_shared": n_shared,
            "spare": np.resize(budget, len(owners)),
        }
        return pack(
            columns, (owners >> _BAND_ASSIGNMENT_BITS) % self.n_buckets, _PACKED_COLUMNS
        )


def screen_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id, size, representative, is_suspect`` for each document.

    The representative is the smallest id with the same shingle set, compared by 128-bit digest; a
    text without words is its own representative. Only representatives are flagged as candidates
    (``is_suspect``), and every one that matches a set other than its own is flagged.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    screener = _CandidateScreener(
        similarity, count_buckets(texts.sparkSession, n_bytes / TEXT_BYTES_PER_BUCKET)
    )
    # Sort so that a retried task produces the same batches as the original attempt.
    signatures = texts.sortWithinPartitions("doc_id").mapInArrow(
        screener.post, packed_schema(_PACKED_COLUMNS)
    )
    shared_counts = apply_per_bucket(
        signatures, screener.count, packed_schema(_PACKED_COLUMNS)
    )
    results = materialize(
        apply_per_bucket(shared_counts, screener.conclude, _FINDINGS_SCHEMA)
    )

    documents = results.select(*_DOCUMENT_COLUMNS).dropna()
    distinct_sets = (
        documents.filter("size > 0")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first"))
    )
    candidates = results.select("suspect").dropna().distinct()
    join_condition = shiftright("low", _BAND_ASSIGNMENT_BITS) == col("suspect")
    distinct_sets = materialize(distinct_sets.join(candidates, join_condition, "left"))
    return documents.join(distinct_sets, ["high", "low"], "left").select(
        "doc_id",
        "size",
        coalesce("first", "doc_id").alias("representative"),
        (col("suspect").isNotNull() & (col("first") == col("doc_id"))).alias(
            "is_suspect"
        ),
    )
