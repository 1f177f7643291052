"""Slow, simple single-machine reference models used to validate the Spark jobs."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import regex

from callsift.model import TrainingSettings
from callsift.sources.tables import table_path


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def extract_ngrams(text: str, ngram_max: int) -> list[str]:
    words = [
        word for word in regex.split(r"[^\p{L}\p{N}_]+", text.lower()) if len(word) > 1
    ]
    return words + [" ".join(pair) for pair in pairwise(words) if ngram_max == 2]


def weighted_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    total = 0.0
    for label in (0, 1):
        actual = labels == label
        predicted = predictions == label
        if actual.any():
            total += (
                actual.mean()
                * 2
                * (actual & predicted).sum()
                / (actual.sum() + predicted.sum())
            )
    return total


def fit_logistic_newton(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
):
    """Minimise weighted log loss with an L2 penalty; the last value is the unpenalised intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), 0.0)
    solution = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ solution)
        gradient = design.T @ (weights * (probs - targets)) + penalties * solution
        if np.abs(gradient).max() < 1e-9:
            return solution
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.diag(
            penalties
        )
        solution -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


@dataclass
class ExactModel:
    """TF-IDF logistic regression solved exactly on a DataFrame of text, label and copies."""

    examples: pd.DataFrame
    settings: TrainingSettings

    def __post_init__(self) -> None:
        term_freqs, doc_freqs = Counter(), Counter()
        for text in self.examples.text.repeat(self.examples.copies):
            ngrams = extract_ngrams(text, self.settings.ngram_max)
            term_freqs.update(ngrams)
            doc_freqs.update(set(ngrams))
        eligible = [
            term for term in term_freqs if doc_freqs[term] >= self.settings.min_df
        ]
        eligible.sort(key=lambda term: (-term_freqs[term], term))
        self.terms = sorted(eligible[: self.settings.max_features])
        vocab_doc_freqs = np.array([doc_freqs[term] for term in self.terms])
        self.idf = np.log((1 + self.examples.copies.sum()) / (1 + vocab_doc_freqs)) + 1
        # The optimum lies in the span of the examples, so solve in a basis of that span.
        basis, coordinates = np.linalg.qr(self.features(self.examples.text).T)
        labels = self.examples.label.to_numpy()
        weights = self.examples.copies.to_numpy()
        *reduced_coef, self.bias = fit_logistic_newton(
            coordinates.T, labels, weights, 1 / self.settings.c
        )
        self.coef = basis @ reduced_coef

    def features(self, texts: Sequence[str]) -> np.ndarray:
        index = {term: position for position, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(index)))
        for row, text in enumerate(texts):
            for term in extract_ngrams(text, self.settings.ngram_max):
                if term in index:
                    matrix[row, index[term]] += self.idf[index[term]]
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(norms > 0, norms, 1)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.coef + self.bias)

    def f1_range(self, df: pd.DataFrame) -> tuple[float, float]:
        """Return weighted F1 bounds, allowing either class for probabilities within 0.01 of 0.5."""
        probs = self.probabilities(df.text)
        labels = df.label.to_numpy()
        near_threshold = np.abs(probs - 0.5) < 0.01
        min_f1 = weighted_f1(labels, np.where(near_threshold, 1 - labels, probs > 0.5))
        max_f1 = weighted_f1(labels, np.where(near_threshold, labels, probs > 0.5))
        return min_f1 - 1e-12, max_f1 + 1e-12


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def training_set(data_dir: str) -> pd.DataFrame:
    """Return the training reviews and sentences with their copy counts and cross-validation folds."""
    reviews = (
        read(data_dir, "labelled_reviews")
        .query("split == 'train'")
        .sort_values("review_id")
    )
    sentences = read(data_dir, "domain_sentences").query("kind == 'training'")
    parts = [
        reviews.assign(copies=1),
        sentences.sort_values("sentence_id").assign(copies=100),
    ]
    examples = pd.concat(parts, ignore_index=True)
    return examples.assign(fold=examples.groupby("label").cumcount() % 5)
