"""Train linear text classifiers on examples with columns ``(text, label, copies)``.

A job tokenises its examples twice regardless of how many models it fits: once to build the
vocabularies and once to count their terms. Each fit is a distributed job over the materialized
term counts.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple, Self

from pyspark.ml.classification import Classifier, LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    inline,
    lit,
    log,
    struct,
    transform,
    zip_with,
)

from callsift.functions.arrays import array_literal, array_sum
from callsift.functions.numeric import sigmoid
from callsift.model import LinearModel, TrainingSettings, Vocabulary
from callsift.operators.calibration import fit_sigmoids
from callsift.operators.features import (
    FittedVocabulary,
    TermSpace,
    fit_vocabularies,
    fit_vocabulary,
)
from callsift.operators.splitting import explode_copies
from callsift.runtime import PARALLEL_JOBS, run_in_parallel, materialized, union_all

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# Stricter than the MLlib default, since a rare term's weight barely affects the mean loss.
TOLERANCE = 1e-9
SVC_ITERATIONS = 3_000
SVC_TOLERANCE = 1e-4
SVC_FOLDS = 3
# Each solver iteration is a Spark job, and overhead dominates for tasks smaller than this.
MIN_ROWS_PER_TASK = 25_000
# Each running fit caches its own features, so this budget limits the number of concurrent fits.
CACHED_ROWS_PER_CORE = 500_000
_BALLAST_VALUE = 1e6


class ClassSizes(NamedTuple):
    """Row count and weighted class counts for a set of examples."""

    n_rows: int = 0
    negatives: int = 0
    positives: int = 0

    @staticmethod
    def aggregates() -> list[Column]:
        label, copies = col("label"), col("copies")
        sums = count("*"), F.sum((1 - label) * copies), F.sum(label * copies)
        return [
            total.alias(name)
            for total, name in zip(sums, ClassSizes._fields, strict=True)
        ]

    def log_odds(self) -> float:
        if not (self.negatives and self.positives):
            raise ValueError("training needs examples of both classes")
        return math.log(self.positives / self.negatives)


@dataclass(frozen=True)
class Trainer:
    """Fits multiple models from precomputed term ``counts`` and fold sizes."""

    space: TermSpace
    counted: DataFrame
    vocabularies: Mapping[tuple[TrainingSettings, int | None], FittedVocabulary]
    fold_sizes: Mapping[int | None, ClassSizes]

    @property
    def sizes(self) -> ClassSizes:
        return ClassSizes(*map(sum, zip(*self.fold_sizes.values())))

    def without(self, fold: int | None) -> Self:
        """Return a trainer that excludes ``fold``, or this trainer if ``fold`` is None."""
        if fold is None:
            return self
        sizes = {
            fold_id: size
            for fold_id, size in self.fold_sizes.items()
            if fold_id != fold
        }
        return replace(
            self, counted=self.counted.filter(col("fold") != fold), fold_sizes=sizes
        )

    def fit_each[T, R](self, fit: Callable[[T], R], items: Iterable[T]) -> list[R]:
        """Call ``fit`` on each item, with concurrency limited by the cache budget."""
        spark = self.counted.sparkSession
        cache_budget = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        max_fits = cache_budget // max(1, self.sizes.n_rows)
        return run_in_parallel(
            spark, fit, items, at_once=min(max(1, max_fits), PARALLEL_JOBS)
        )

    def out_of_fold(self, models: Sequence[LinearModel]) -> DataFrame:
        """Add each example's out-of-fold ``margin``, computed with ``models[fold]``."""
        return union_all(
            self.space.with_margin(
                self.counted.filter(col("fold") == fold), model, "margin"
            )
            for fold, model in enumerate(models)
        ).drop("counts")

    def logistic_regression(
        self, settings: TrainingSettings, held_out: int | None = None
    ) -> LinearModel:
        """Fit a logistic regression, excluding any held-out fold from vocabulary and training."""
        estimator = LogisticRegression(maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        vocabulary = self.vocabularies[settings, held_out]
        return self.without(held_out)._fit(estimator, vocabulary, settings.c)

    def calibrated_svc(self, settings: TrainingSettings) -> list[LinearModel]:
        """Fit one linear SVM per held-out ``fold`` and calibrate its margins on that fold.

        Each sigmoid's slope and intercept are merged into its SVM's weights. Every fold contributes
        to the ensemble (see ``mean_probability``): a fold with constant margins predicts its
        positive rate, and an empty fold leaves its SVM uncalibrated.
        """
        vocabulary = self.vocabularies[settings, None]
        prior_model = LinearModel(
            vocabulary, (0.0,) * len(vocabulary.terms), self.sizes.log_odds()
        )

        def fit_fold(fold: int) -> LinearModel:
            trainer = self.without(fold)
            estimator = LinearSVC(maxIter=SVC_ITERATIONS, tol=SVC_TOLERANCE)
            return (
                trainer._fit(estimator, vocabulary, settings.c)
                if all(trainer.sizes)
                else prior_model
            )

        models = self.fit_each(fit_fold, range(SVC_FOLDS))
        scores_df = self.out_of_fold(models).withColumnRenamed("margin", "score")
        sigmoids_df = fit_sigmoids(scores_df, ["fold"], "copies").select(
            "fold", "slope", "intercept"
        )
        for fold, slope, intercept in sigmoids_df.collect():
            coef = tuple(slope * weight for weight in models[fold].coef)
            models[fold] = LinearModel(
                vocabulary, coef, slope * models[fold].bias + intercept
            )
        return models

    def naive_bayes_table(self, settings: TrainingSettings) -> DataFrame:
        """Return multinomial naive Bayes as ``(label, term, weight_sum, log_prob, log_prior)``."""
        vocabulary = self.vocabularies[settings, None]
        feature_sums = Summarizer.sum(col("features"), col("copies").cast("double"))
        class_stats_df = (
            self.space.weigh(self.counted, vocabulary)
            .groupBy("label")
            .agg(
                vector_to_array(feature_sums).alias("sums"),
                F.sum("copies").alias("n_texts"),
            )
            .withColumn(
                "smoothed_total", array_sum(col("sums")) + len(vocabulary.terms)
            )
        )
        term_sums = zip_with(
            array_literal(vocabulary.terms, "string"),
            array_literal(self.space.positions(vocabulary), "int"),
            lambda term, position: struct(term, col("sums")[position]),
        )
        return class_stats_df.select(
            "*", inline(term_sums).alias("term", "weight_sum")
        ).select(
            "label",
            "term",
            "weight_sum",
            log((col("weight_sum") + 1) / col("smoothed_total")).alias("log_prob"),
            log(col("n_texts") / vocabulary.n_texts).alias("log_prior"),
        )

    def naive_bayes(self, settings: TrainingSettings) -> LinearModel:
        """Fit naive Bayes. With two classes its log odds are linear in the features."""
        vocabulary = self.vocabularies[settings, None]
        prior = self.sizes.log_odds()
        log_odds = F.sum((2 * col("label") - 1) * col("log_prob"))
        coef = dict(
            self.naive_bayes_table(settings).groupBy("term").agg(log_odds).collect()
        )
        weights = tuple(coef[term] for term in vocabulary.terms)
        return LinearModel(vocabulary, weights, prior)

    def _ballast(self, c: float) -> DataFrame:
        """Return a synthetic row of near-zero weight that lower-bounds every feature's variance.

        MLlib always scales features by their standard deviation internally. That inflates the
        penalty on rare terms and can cost over a thousand iterations. This row's weight times its
        squared values matches the penalty, which improves conditioning. Its weight times its values
        is only 4e-6 / c, so the effect on the optimum is negligible.
        """
        values = array_repeat(lit(_BALLAST_VALUE), len(self.space.terms))
        return self.counted.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(values).alias("features"),
            lit(0).alias("label"),
            lit(4 / (c * _BALLAST_VALUE**2)).alias("copies"),
        )

    def _solver_tasks(self) -> int:
        """Return the number of tasks per solver iteration.

        Every iteration aggregates results from all tasks, and more rows also need more iterations.
        So once each core has a task, partitions grow to ``CACHED_ROWS_PER_CORE`` rows before more
        tasks are added.
        """
        n_rows = self.sizes.n_rows
        cores = self.counted.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(n_rows / (cores * CACHED_ROWS_PER_CORE))
        return min(math.ceil(n_rows / MIN_ROWS_PER_TASK), cores * tasks_per_core)

    def _fit(
        self,
        estimator: LogisticRegression | LinearSVC,
        vocabulary: Vocabulary,
        c: float,
    ) -> LinearModel:
        (_, negatives, positives), prior = self.sizes, self.sizes.log_odds()
        if not vocabulary.terms:
            return LinearModel(vocabulary, (), prior)
        # MLlib regularises against the mean loss, and by default penalises standardised features.
        estimator.setParams(
            regParam=1 / (c * (negatives + positives)),
            standardization=False,
            weightCol="copies",
        )
        train_df = self.space.weigh(self.counted, vocabulary).select(
            "features", "label", "copies"
        )
        n_tasks = self._solver_tasks()
        model = estimator.fit(train_df.unionByName(self._ballast(c)).coalesce(n_tasks))
        summary = model.summary() if isinstance(estimator, LinearSVC) else model.summary
        name = type(estimator).__name__
        n_iterations = summary.totalIterations
        if n_iterations < estimator.getMaxIter():
            logger.info("%s converged in %d steps", name, n_iterations)
        else:
            logger.warning("%s had not converged after %d steps", name, n_iterations)
        coef = model.coefficients.toArray()[self.space.positions(vocabulary)]
        return LinearModel(vocabulary, tuple(coef.tolist()), model.intercept)


@contextmanager
def prepare(
    examples: DataFrame,
    trials: Iterable[TrainingSettings],
    held_out: Iterable[int | None] = (None,),
) -> Iterator[Trainer]:
    """Yield a trainer covering every combination of settings and held-out fold (or None).

    Term counts are partitioned by fold, so a fit or prediction reads only the folds it needs.
    """
    configs = list(product(trials, held_out))
    vocabularies = fit_vocabularies(examples, configs)
    space = TermSpace(vocabularies)
    partition_cols = ["fold"] if "fold" in examples.columns else []
    with materialized(space.count(examples).drop("text"), partition_cols) as counts_df:
        sizes_df = counts_df.groupBy(*partition_cols or [lit(None)]).agg(
            *ClassSizes.aggregates()
        )
        sizes = {fold: ClassSizes(*size) for fold, *size in sizes_df.collect()}
        yield Trainer(
            space, counts_df, dict(zip(configs, vocabularies, strict=True)), sizes
        )


def fit_classifier(
    examples: DataFrame, estimator: Classifier, settings: TrainingSettings
) -> Callable[[DataFrame], DataFrame]:
    """Fit any MLlib classifier on TF-IDF features and return a prediction function.

    The function adds the classifier's output columns to a DataFrame with a ``text`` column.
    """
    vocabulary = fit_vocabulary(examples, settings)
    space = TermSpace([vocabulary])

    def add_features(df: DataFrame) -> DataFrame:
        return space.weigh(space.count(df), vocabulary).drop("counts")

    with materialized(
        add_features(explode_copies(examples)).select("features", "label")
    ) as train_df:
        model = estimator.fit(train_df)
    return lambda df: model.transform(add_features(df)).drop("features")


def fit_logistic_regressions(
    examples: DataFrame, trials: Sequence[TrainingSettings]
) -> list[LinearModel]:
    """Fit one logistic regression per trial, each with its own vocabulary."""
    with prepare(examples, trials) as trainer:
        return trainer.fit_each(trainer.logistic_regression, trials)


def fit_naive_bayes_table(examples: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return ``Trainer.naive_bayes_table``. It needs one pass, so counts are not materialized."""
    vocabulary = fit_vocabulary(examples, settings)
    space = TermSpace([vocabulary])
    trainer = Trainer(space, space.count(examples), {(settings, None): vocabulary}, {})
    return trainer.naive_bayes_table(settings)


def mean_probability(margins: Column) -> Column:
    """Convert an array of margins to probabilities and return their mean."""
    return array_sum(transform(margins, sigmoid)) / F.size(margins)
