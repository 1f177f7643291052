"""Signatures for an exact set similarity join, based on Deng, Li, Wen and Feng (VLDB 2015).

Shingles are hashed into segments, which partitions each set into one subset per segment. Similar
sets differ in only a few shingles. A segment whose subsets differ accounts for at least one
difference, or at least two if they still differ after one deletion. By the pigeonhole principle,
once a set has probed more of these "units" than the number of allowed differences, its candidates
include every match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from callsift.llm.shingles import splitmix64

# Wider bands need more segments for their small sets; narrower ones make more sets probe two bands.
_BAND_GROWTH = 1.6
# Segments per allowed difference. The surplus compensates for empty segments and shared passages.
_SEGMENT_SURPLUS = 1.2
# Keeps products of the threshold's integer ratio and a set size well within 64 bits.
_MAX_DENOMINATOR = 1_000_000


class BandAssignment(NamedTuple):
    """A set's assignment to a size band. It probes each band but is indexed only in its own."""

    band_top: int
    n_segments: int
    units_needed: int
    is_home: bool

    def subsets(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment, and the signature of each segment's subset.

        Signatures are additive: subtracting a shingle gives the signature of the subset without it.
        """
        segments = ((shingles >> 32) * np.uint64(self.n_segments) >> 32).astype(np.intp)
        segment_ids = np.arange(self.n_segments, dtype=np.uint64) + np.uint64(
            self.band_top << 32
        )
        signatures = splitmix64(segment_ids)
        np.add.at(signatures, segments, shingles)
        return segments, signatures


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: the shingle width in words and the minimum Jaccard similarity.

    The threshold is stored as the nearest simple fraction, so 0.8 means exactly 4/5.
    """

    width: int = 5
    threshold: Fraction | float = Fraction(4, 5)

    def __post_init__(self) -> None:
        rational_threshold = Fraction(self.threshold).limit_denominator(
            _MAX_DENOMINATOR
        )
        object.__setattr__(self, "threshold", rational_threshold)
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def holds(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, given overlap and summed set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sum - overlap)

    def visits(self, size: int) -> Iterator[BandAssignment]:
        """Yield the size bands in which a set can have a match of equal or smaller size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_top = 0
        while band_top < size:
            band_top = int((band_top + 1) * _BAND_GROWTH)
            if denominator * band_top >= numerator * size:
                max_band_diffs = band_top * (denominator - numerator) // numerator
                max_diffs = (
                    (size + min(size, band_top))
                    * (denominator - numerator)
                    // (denominator + numerator)
                )
                n_segments = math.ceil(_SEGMENT_SURPLUS * max_band_diffs) + 2
                yield BandAssignment(
                    band_top, n_segments, max_diffs + 1, band_top >= size
                )

    def units_to_clear(self, size: int, band: BandAssignment) -> int:
        """Return the number of empty probes needed to rule out a match of any size in a band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            size * (denominator - numerator) // numerator + 1
            if band.is_home
            else band.units_needed
        )
