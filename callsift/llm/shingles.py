"""Word shingles for a batch of texts: hashes for candidate search, exact ids for verification."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from callsift.llm.texts import EncodedWords, lengths_to_offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class Shingles(NamedTuple):
    """Sliding word windows over a batch of texts. Code 0 pads texts shorter than a window."""

    words: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Lowercase A-Z and split on ASCII whitespace. A text without words has no shingles."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        text_indices = np.arange(len(texts))
        padding = np.repeat(text_indices * (width - 1), words.counts)
        codes = np.zeros(len(padding) + len(texts) * (width - 1), np.int32)
        codes[np.arange(len(padding)) + padding] = words.codes + 1
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        n_skipped = lengths_to_offsets(words.counts + width - 1 - counts)[:-1]
        starts = np.arange(counts.sum()) + np.repeat(n_skipped, counts)
        return cls(words.distinct, codes, starts, counts, width)

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, stable across tasks."""
        word_bytes = [
            b"",
            *self.words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]
        hashes = word_hashes
        for shift in range(1, self.width):
            hashes = splitmix64(hashes[:-1]) ^ word_hashes[shift:]
        return self._sets(splitmix64(hashes[self.starts]))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as dense, collision-free ids local to this batch."""
        windows = np.stack(
            [self.codes[self.starts + shift] for shift in range(self.width)], axis=1
        )
        window_bytes = pa.Array.from_buffers(
            pa.binary(windows.itemsize * self.width),
            len(windows),
            [None, pa.py_buffer(windows)],
        )
        return self._sets(window_bytes.dictionary_encode().indices.to_numpy())

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_shingles = map(np.sort, np.split(values, np.cumsum(self.counts))[:-1])
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]
