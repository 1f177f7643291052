"""Helpers for processing whole texts in size-bounded Python batches and splitting them into words."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\v\f\r"
# Intermediate arrays use roughly 20 times the batch size in memory.
BATCH_BYTES = 4 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice non-null texts into batches of about ``BATCH_BYTES``, never splitting a text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // BATCH_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)


def map_text(
    text: Column | str,
    func_factory: Callable[[], Callable[[str], Any]],
    return_type: str,
) -> Column:
    """Apply a Python function to each whole text, returning a column of DDL type ``return_type``.

    ``func_factory`` creates the function once per task. Only the text column leaves the JVM.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            encoded = (value.as_py() for value in texts.cast(pa.large_binary()))
            yield pa.array(
                [func(raw.decode(errors="replace")) for raw in encoded], arrow_type
            )

    return arrow_udf(apply, return_type)(null_to_empty(text))


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        has_words = pc.not_equal(trimmed, "")
        word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words.to_numpy(zero_copy_only=False)] = (
            word_lists.value_lengths().to_numpy()
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)
