"""Term counts, vocabularies and TF-IDF weights.

Only vocabulary fitting requires a shuffle, and it shuffles only partially aggregated term counts.
TF-IDF weighting is row-wise, so the same code serves training, batch scoring and streaming.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    posexplode,
    size,
    unwrap_udt,
    when,
)

from callsift.functions.arrays import array_literal, array_sum, value_counts
from callsift.functions.text import terms
from callsift.model import MAX_TERMS, LinearModel, TrainingSettings, Vocabulary
from callsift.runtime import (
    cached,
    run_in_parallel,
    local_frame,
    get_shuffle_partitions,
    top_rows,
)

# Sentinel added to every text, so its document frequency is the corpus size. No real term is empty.
_EVERY_TEXT = ""


@dataclass(frozen=True)
class FittedVocabulary(Vocabulary):
    """A vocabulary with the corpus statistics used to fit it."""

    total_counts: tuple[int, ...]
    doc_counts: tuple[int, ...]
    n_texts: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per term."""
        columns = (
            self.terms,
            range(len(self.terms)),
            self.total_counts,
            self.doc_counts,
            self.idf,
        )
        schema = "term string, term_index int, total_count bigint, doc_count bigint, idf double"
        return local_frame(spark, zip(*columns, strict=True), schema)


def count_terms(
    df: DataFrame, keep_cols: Sequence[str], ngram_max: int = 2
) -> DataFrame:
    """Return ``(*keep_cols, term, n_words, term_count)`` per distinct term of each ``text``."""
    counts = value_counts(terms(col("text"), ngram_max))
    return df.select(*keep_cols, inline(counts).alias("term", "term_count")).select(
        *keep_cols,
        "term",
        (col("term").contains(" ").cast("int") + 1).alias("n_words"),
        col("term_count").cast("bigint"),
    )


def _term_totals(
    examples: DataFrame, ngram_max: int, held_out_folds: set[int | None]
) -> DataFrame:
    """Aggregate ``total_<fold>`` and ``docs_<fold>`` per term, excluding each fold in turn."""
    tokenized_df = examples.withColumn("_all", terms(col("text"), ngram_max))
    # Append the distinct terms so that one aggregation yields both term and document frequencies.
    all_terms = concat("_all", array_distinct("_all"), array(lit(_EVERY_TEXT)))
    terms_df = tokenized_df.withColumn("_size", size("_all")).select(
        "*", posexplode(all_terms).alias("_place", "term")
    )
    is_occurrence = col("_place") < col("_size")
    aggs = []
    for fold in held_out_folds:
        in_train = lit(True) if fold is None else col("fold") != fold
        aggs.append(
            F.sum(when(in_train & is_occurrence, col("copies"))).alias(f"total_{fold}")
        )
        aggs.append(
            F.sum(when(in_train & ~is_occurrence, col("copies"))).alias(f"docs_{fold}")
        )
    return (
        terms_df.groupBy("term")
        .agg(*aggs)
        .coalesce(get_shuffle_partitions(examples.sparkSession))
    )


def _select_terms(
    totals_df: DataFrame, settings: TrainingSettings, fold: int | None
) -> FittedVocabulary:
    term = col("term")
    total = col(f"total_{fold}")
    docs = col(f"docs_{fold}")
    is_sentinel = term == _EVERY_TEXT
    eligible = docs >= settings.min_df
    if settings.ngram_max == 1:
        eligible &= ~term.contains(" ")
    candidates_df = totals_df.filter(
        eligible | (is_sentinel & docs.isNotNull())
    ).select(term, total, docs)
    sort_order = [is_sentinel.desc(), total.desc(), term]
    top_terms = top_rows(candidates_df, sort_order, settings.max_features + 1).collect()
    if not top_terms:
        return FittedVocabulary((), (), (), (), 0)
    (_, *selected), (_, *total_counts), (n_texts, *doc_counts) = zip(
        *sorted(top_terms), strict=True
    )
    idf = tuple(math.log((1 + n_texts) / (1 + count)) + 1 for count in doc_counts)
    return FittedVocabulary(
        tuple(selected), idf, tuple(total_counts), tuple(doc_counts), n_texts
    )


def fit_vocabularies(
    examples: DataFrame, specs: Sequence[tuple[TrainingSettings, int | None]]
) -> list[FittedVocabulary]:
    """Fit a vocabulary for each (settings, held-out fold) pair, tokenizing only once.

    ``examples`` requires ``text`` and ``copies``, plus ``fold`` if one is held out. Each vocabulary
    holds the most frequent terms in code point order. Ties at the cutoff go to the term that sorts
    first.
    """
    ngram_max = max(settings.ngram_max for settings, _ in specs)
    totals_df = _term_totals(examples, ngram_max, {fold for _, fold in specs})
    with cached(totals_df):
        totals_df.count()
        return run_in_parallel(
            examples.sparkSession, lambda spec: _select_terms(totals_df, *spec), specs
        )


def fit_vocabulary(examples: DataFrame, settings: TrainingSettings) -> FittedVocabulary:
    """Fit a single vocabulary on all examples."""
    return fit_vocabularies(examples, [(settings, None)])[0]


@lru_cache(maxsize=2)
def _get_count_vectorizer(vocabulary: tuple[str, ...]) -> CountVectorizerModel:
    """Return a cached vectorizer for the vocabulary.

    Terms are sent to the JVM one at a time. Caching lets a job that trains and scores do this once.
    """
    return CountVectorizerModel.from_vocabulary(list(vocabulary), "terms", "counts")


class TermSpace:
    """A shared term index over the union of several vocabularies.

    Texts are vectorized once against this index. Each vocabulary or model then rescales the
    counts, giving out-of-vocabulary terms a weight of 0.
    """

    def __init__(self, vocabularies: Iterable[Vocabulary]):
        self.terms = sorted(
            {term for vocabulary in vocabularies for term in vocabulary.terms}
        )
        if len(self.terms) > MAX_TERMS:
            raise ValueError(
                f"{len(self.terms):,} terms are too many to send to every executor"
            )
        self.ngram_max = 2 if any(" " in term for term in self.terms) else 1
        self._index = {
            term: index for index, term in enumerate(self.terms or [_EVERY_TEXT])
        }
        self._counter = _get_count_vectorizer(tuple(self._index))

    def positions(self, vocabulary: Vocabulary) -> list[int]:
        """Return the vector index of each term in the vocabulary."""
        return [self._index[term] for term in vocabulary.terms]

    def count_listed(self, df: DataFrame) -> DataFrame:
        """Convert the array column ``terms`` to a sparse vector column ``counts``."""
        return self._counter.transform(df).drop("terms")

    def count(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize ``text_col`` and add its term ``counts`` as a sparse vector."""
        return self.count_listed(
            df.withColumn("terms", terms(col(text_col), self.ngram_max))
        )

    def weigh(self, counts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Add ``features``, the L2-normalized TF-IDF vector."""
        normalizer = Normalizer(inputCol="_scaled", outputCol="features")
        scaled_df = self._scale(counts_df, "counts", vocabulary, vocabulary.idf)
        return normalizer.transform(scaled_df).drop("_scaled")

    def dot(
        self,
        df: DataFrame,
        vector_col: str,
        vocabulary: Vocabulary,
        weights: Sequence[float],
    ) -> DataFrame:
        """Add ``product``, the dot product of ``vector_col`` and the term weights."""
        scaled_df = self._scale(df, vector_col, vocabulary, weights)
        dot_product = array_sum(unwrap_udt("_scaled")["values"])
        return scaled_df.withColumn("product", dot_product).drop("_scaled")

    def with_margin(
        self, counts_df: DataFrame, model: LinearModel, output_col: str
    ) -> DataFrame:
        """Add the model's margin, which equals the bias for a text with no known terms."""
        features_df = self.weigh(counts_df, model.vocabulary)
        dot_df = self.dot(features_df, "features", model.vocabulary, model.coef)
        return dot_df.select(
            *counts_df.columns, (col("product") + model.bias).alias(output_col)
        )

    def _scale(
        self,
        df: DataFrame,
        vector_col: str,
        vocabulary: Vocabulary,
        factors: Sequence[float],
    ) -> DataFrame:
        aligned_factors = np.zeros(len(self._index))
        aligned_factors[self.positions(vocabulary)] = factors
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(aligned_factors),
            inputCol=vector_col,
            outputCol="_scaled",
        )
        return scaler.transform(df)


def tfidf_weights(
    df: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``(*keep_cols, term, term_index, weight)`` per in-vocabulary term of each ``text``."""
    space = TermSpace([vocabulary])
    vectors_df = space.weigh(space.count(df), vocabulary).select(
        *keep_cols, unwrap_udt("features").alias("vector")
    )
    entries = inline(arrays_zip("vector.indices", "vector.values"))
    term = array_literal(space.terms, "string")[col("term_index")]
    return vectors_df.select(*keep_cols, entries.alias("term_index", "weight")).select(
        *keep_cols, term.alias("term"), "term_index", "weight"
    )
