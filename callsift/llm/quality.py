"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of the difference between their strengths.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, rint, xxhash64

from callsift.llm.rows import deduplicate_by_id
from callsift.llm.texts import map_text
from callsift.runtime import local_frame, materialize, top_rows

SAMPLE_PER_LABEL = 5_000
MAX_PAIRS = 50_000
RIDGE = 1e-3

_PAIRS_PER_DOCUMENT = 4
_NEWTON_STEPS = 100
# Bin width and clipping bound of the strength histogram used to compute quantiles.
_STEP, _REACH = 0.001, 50.0
# Byte values of each character class.
_CHAR_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,",
        "!?",
        "#$%&*+<=>@[\\]^_`{|}~",
    )
]


class Features(NamedTuple):
    """Text quality features. Ratios are square-root transformed to spread out small values."""

    capitals: float
    digits: float
    stops_and_commas: float
    exclamations: float
    symbols: float
    commonest_word: float
    stutters: float
    repeated_words: float
    repeated_lines: float
    compressible: float
    log_words: float
    log_word_length: float
    log_line_length: float

    @classmethod
    def of(cls, text: str) -> Self:
        raw = text.encode()
        words = raw.split()
        lines = list(filter(bytes.strip, raw.splitlines()))
        if not words:
            return cls(*[0.0] * len(cls._fields))
        byte_counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=128)
        word_counts = Counter(words)
        ratios = (
            *(byte_counts[char_class].sum() / len(raw) for char_class in _CHAR_CLASSES),
            (max(word_counts.values()) - 1) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            1 - len(word_counts) / len(words),
            1 - len(set(lines)) / len(lines),
            max(0.0, 1 - len(zstandard.compress(raw, 1)) / len(raw)),
        )
        sizes = len(words), len(raw) / len(words), len(words) / len(lines)
        return cls(*map(math.sqrt, ratios), *map(math.log, sizes))


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id, features`` in one pass over each full text; blank texts give zeros."""
    features = map_text("text", lambda: Features.of, "array<double>")
    return materialize(docs.select("doc_id", features.alias("features")))


def pairs_from_labels(
    labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL, seed: int = 0
) -> DataFrame:
    """Convert ``(doc_id, quality)`` labels to preference pairs of ``winner`` (1) and ``loser`` (0).

    Samples up to ``sample_per_label`` documents per label and pairs each with several documents
    of the opposite label.
    """
    order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    ids = (
        labels.filter(col("quality") == label).select("doc_id").dropna()
        for label in (1, 0)
    )
    pos_ids, neg_ids = (
        top_rows(df, order, sample_per_label).toArrow()[0].to_numpy() for df in ids
    )
    n_pairs = (
        _PAIRS_PER_DOCUMENT * max(len(pos_ids), len(neg_ids))
        if len(pos_ids) and len(neg_ids)
        else 0
    )
    losers = np.random.default_rng(seed).permutation(np.resize(neg_ids, n_pairs))
    pairs = zip(np.resize(pos_ids, n_pairs).tolist(), losers.tolist(), strict=True)
    return local_frame(labels.sparkSession, pairs, "winner bigint, loser bigint")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise_pairwise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Find the weights that minimise mean logistic loss plus an L2 penalty, using damped Newton."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + ridge * weights @ weights / 2
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = _sigmoid(-differences @ weights)
        gradient = ridge * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob)) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(n_features), gradient)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model: feature weights and an offset that centres the training strengths."""

    weights: tuple[float, ...] = (0.0,) * len(Features._fields)
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        pairs: DataFrame,
        max_pairs: int = MAX_PAIRS,
        ridge: float = RIDGE,
    ) -> Self:
        """Fit on up to ``max_pairs`` id pairs, skipping pairs with an unknown id.

        With no usable pairs, the model assigns every document the same strength.
        """
        unique_features = deduplicate_by_id(features.select("doc_id", "features"))
        sides = ("winner", "loser")
        pair_features = pairs.select(*sides)
        for side in sides:
            pair_features = pair_features.join(
                unique_features.toDF(side, f"{side}_features"), side
            )
        order = [xxhash64(*sides), *sides]
        sample = top_rows(materialize(pair_features), order, max_pairs).toArrow()
        if not sample.num_rows:
            return cls()
        winners, losers = (
            np.stack(sample[f"{side}_features"].to_numpy()) for side in sides
        )
        all_features = np.concatenate([winners, losers])
        scale = np.maximum(all_features.std(axis=0), 0.05)
        weights = minimise_pairwise_loss((winners - losers) / scale, ridge) / scale
        return cls(tuple(weights.tolist()), float(-all_features.mean(axis=0) @ weights))

    def strength(self) -> Column:
        """Return the strength expression for rows produced by ``extract_features``."""
        terms = (col("features")[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.offset))


def _clipped_strength() -> Column:
    return greatest(lit(-_REACH), least(lit(_REACH), "strength"))


class _Histogram(NamedTuple):
    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        bins = df.groupBy(rint(_clipped_strength() / _STEP).alias("bin")).count()
        bins = bins.toArrow().sort_by("bin")
        return cls(bins["bin"].to_numpy() * _STEP, bins["count"].to_numpy())

    def share_below(self, thresholds: np.ndarray) -> np.ndarray:
        return (
            np.cumsum([0, *self.counts])[self.strengths.searchsorted(thresholds)]
            / self.counts.sum()
        )

    def quantile(self, fraction: float) -> float:
        """Return the midpoint between bins whose cumulative fraction is closest to ``fraction``."""
        cumulative = np.cumsum([0, *self.counts])
        edges = np.concatenate([[-_REACH - 1], self.strengths, [_REACH + 1]])
        index = np.abs(cumulative - fraction * cumulative[-1]).argmin()
        return float(edges[index : index + 2].mean())


def estimate_low_quality_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of all documents that would be labelled 0; return 0 without labels.

    The labelled documents may be a biased sample. This therefore counts all documents below the
    strength threshold that best separates the labels, then corrects the count for that threshold's
    error rates on the labelled set (the adjusted count method of Forman, 2008).
    """
    labelled = strengths.join(labels, "doc_id")
    neg_hist, pos_hist = (
        _Histogram.of(labelled.filter(col("quality") == label)) for label in (0, 1)
    )
    n_neg = neg_hist.counts.sum()
    n_pos = pos_hist.counts.sum()
    if n_neg and n_pos:
        thresholds = np.arange(-_REACH + _STEP / 2, _REACH, _STEP)
        cdf_gaps = neg_hist.share_below(thresholds) - pos_hist.share_below(thresholds)
        if cdf_gaps.max() > 0:
            threshold = np.quantile(
                thresholds[cdf_gaps == cdf_gaps.max()], 0.5, method="lower"
            )
            excess = _Histogram.of(strengths).share_below(
                threshold
            ) - pos_hist.share_below(threshold)
            return float(np.clip(excess / cdf_gaps.max(), 0, 1))
    return float(n_neg / max(1, n_neg + n_pos))


def cut_at_quantile(strengths: DataFrame, low_quality_fraction: float) -> DataFrame:
    """Add ``score`` and ``keep``, thresholding at roughly the ``low_quality_fraction`` quantile.

    ``score`` is the probability of being preferred to a document exactly at the threshold, so a row
    is kept if and only if it scores at least 0.5. Rows of equal strength get the same decision.
    """
    threshold = _Histogram.of(strengths).quantile(low_quality_fraction)
    score = 1 / (1 + exp(threshold - _clipped_strength()))
    return strengths.withColumns({"score": score, "keep": score >= 0.5})


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    low_quality_fraction: float | None = None,
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> DataFrame:
    """Fit a ranker on ``labels`` and return ``doc_id, strength, score, keep`` for every document.

    Only training uses a sample. The threshold is the ``low_quality_fraction`` quantile over all
    documents, and that fraction is estimated if not given. Null and empty texts, duplicate rows and
    rows with a null id are scored like any other. Null labels and labels of unknown documents are
    ignored. If no label is 0, all rows are kept; if every label is 0, none are.
    """
    features = extract_features(docs)
    labels = materialize(
        labels.select("doc_id", "quality").join(features, "doc_id", "left_semi")
    )
    ranker = Ranker.fit(features, pairs_from_labels(labels, sample_per_label))
    strengths = features.select("doc_id", ranker.strength().alias("strength"))
    if low_quality_fraction is None:
        low_quality_fraction = estimate_low_quality_fraction(strengths, labels)
    return cut_at_quantile(strengths, low_quality_fraction)
