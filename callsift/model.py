"""Text model data classes. Model size is bounded by the settings, regardless of corpus size."""

from dataclasses import dataclass
from typing import Any

# Models are sent to every executor, so their size is validated against this limit.
MAX_TERMS = 1_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    ``ngram_max`` is 1 for unigrams only and 2 to add bigrams. The vocabulary keeps up to
    ``max_features`` terms with a document frequency of at least ``min_df``. ``c`` weights the total
    loss against the L2 penalty (half the sum of squared coefficients), so a lower value means
    stronger regularization.
    """

    ngram_max: int = 2
    max_features: int = 5_000
    min_df: int = 2
    c: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.max_features <= MAX_TERMS:
            raise ValueError(f"max_features must be from 1 to {MAX_TERMS:,}")
        if self.c <= 0:
            raise ValueError("c must be positive")


# Settings for the production model and for the compact on-device fallback used when offline.
FULL_SETTINGS = TrainingSettings()
COMPACT_SETTINGS = TrainingSettings(ngram_max=1, max_features=800, min_df=3, c=0.5)


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies, aligned by index."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]


@dataclass(frozen=True)
class LinearModel:
    """One coefficient per vocabulary term and a bias. Positive weights favour class 1."""

    vocabulary: Vocabulary
    coef: tuple[float, ...]
    bias: float

    def to_export(self) -> dict[str, Any]:
        """Return the model in the JSON export format."""
        return {
            "vocab": {term: index for index, term in enumerate(self.vocabulary.terms)},
            "idf": list(self.vocabulary.idf),
            "coef": list(self.coef),
            "bias": self.bias,
            "classes": [0, 1],
        }
