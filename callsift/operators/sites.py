"""Fit one logistic regression per care site and compute their unweighted average.

Supports any number of sites of any size. Small sites are fitted in parallel, each within a single
task; each large site gets its own distributed fit. Both paths converge to the same optimum.
"""

from collections.abc import Callable
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size, unwrap_udt

from callsift.model import LinearModel, TrainingSettings
from callsift.operators.training import MAX_ITERATIONS, ClassSizes, Trainer
from callsift.runtime import PARALLEL_JOBS, materialize_lookup_table, materialized

SITE_COLUMN = "site_name"
# Maximum entries (rows plus non-zero features) for a site to be fitted within a single task.
MAX_ENTRIES_PER_TASK = 2_000_000


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        alpha = residual @ residual / (direction @ product)
        solution = solution + alpha * direction
        new_residual = residual - alpha * product
        direction = (
            new_residual
            + (new_residual @ new_residual) / (residual @ residual) * direction
        )
        residual = new_residual
    return solution


def _fit_in_task(site: pa.Table, c: float) -> pa.Table:
    """Fit a site's model on sparse rows using damped Newton steps. Position -1 is the intercept."""
    indices = site["indices"].combine_chunks()
    labels = site["label"].to_numpy()
    rows = np.append(indices.value_parent_indices(), np.arange(len(labels)))
    values = np.append(site["values"].combine_chunks().flatten(), np.ones(len(labels)))
    flat_indices = np.append(indices.flatten(), np.full(len(labels), -1))
    positions, columns = np.unique(flat_indices, return_inverse=True)
    penalty = (positions >= 0) / c
    weights = np.zeros(len(positions))

    def margins(coef: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * coef[columns])

    def penalized_rmatvec(per_row: np.ndarray, coef: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * per_row[rows]) + penalty * coef

    def loss(coef: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * margins(coef)).sum()
            + penalty @ coef**2 / 2
        )

    for _ in range(MAX_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(margins(weights) / 2)
        gradient, curvature = penalized_rmatvec(probs - labels, weights), probs * (
            1 - probs
        )
        step = _solve_conjugate_gradient(
            lambda v: penalized_rmatvec(curvature * margins(v), v), gradient
        )
        if gradient @ step <= 1e-12 * len(labels):
            return pa.table({"position": positions, "weight": weights - step})
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError(f"the model of {site[SITE_COLUMN][0]} did not converge")


def compute_site_sizes(trainer: Trainer) -> DataFrame:
    """Return each site's ``ClassSizes`` and ``n_entries``, the size of its sparse design matrix."""
    n_entries = F.sum(size(unwrap_udt("counts")["values"]) + 1).alias("n_entries")
    return trainer.counted.groupBy(SITE_COLUMN).agg(*ClassSizes.aggregates(), n_entries)


def _sum_small_site_weights(
    trainer: Trainer, sites: DataFrame, settings: TrainingSettings
) -> np.ndarray:
    def fit(site: pa.Table) -> pa.Table:
        return _fit_in_task(site, settings.c)

    vocabulary = trainer.vocabularies[settings, None]
    term_counts = trainer.counted.join(
        materialize_lookup_table(sites.select(SITE_COLUMN)), SITE_COLUMN, "left_semi"
    )
    features = trainer.space.weigh(term_counts, vocabulary).withColumn(
        "x", unwrap_udt("features")
    )
    per_site = features.select(SITE_COLUMN, "label", "x.indices", "x.values").groupBy(
        SITE_COLUMN
    )
    weights = per_site.applyInArrow(fit, "position bigint, weight double")
    sums = dict(weights.groupBy("position").sum("weight").collect())
    return np.array(
        [sums.get(pos, 0.0) for pos in (*trainer.space.positions(vocabulary), -1)]
    )


def _sum_large_site_weights(
    trainer: Trainer, sites: DataFrame, settings: TrainingSettings
) -> np.ndarray | float:
    """Run a distributed fit for each large site and sum the weights.

    Term counts are materialized partitioned by site, so each fit reads only its own partition.
    """

    def fit(site: Row) -> list[float]:
        sizes = {None: ClassSizes(site.n_rows, site.negatives, site.positives)}
        site_counts = stored_counts.filter(col("folder") == site.folder)
        model = replace(
            trainer, counted=site_counts, fold_sizes=sizes
        ).logistic_regression(settings)
        return [*model.coef, model.bias]

    if sites.isEmpty():
        return 0.0
    sites = materialize_lookup_table(sites.withColumn("folder", sha2(SITE_COLUMN, 256)))
    term_counts = trainer.counted.join(sites.select(SITE_COLUMN, "folder"), SITE_COLUMN)
    with materialized(term_counts, ["folder"]) as stored_counts:
        site_batches = batched(sites.toLocalIterator(), PARALLEL_JOBS)
        return sum(
            np.sum(trainer.fit_each(fit, batch), axis=0) for batch in site_batches
        )


def average_site_models(
    trainer: Trainer, site_sizes: DataFrame, settings: TrainingSettings
) -> tuple[LinearModel, int]:
    """Return the average model over sites that have both classes, and the number of such sites."""
    sites = site_sizes.filter((col("negatives") > 0) & (col("positives") > 0))
    n_sites = sites.count()
    is_small = col("n_entries") <= MAX_ENTRIES_PER_TASK
    if not n_sites:
        raise ValueError("no site has training rows of both classes")
    weight_sum = _sum_small_site_weights(trainer, sites.filter(is_small), settings)
    weight_sum += _sum_large_site_weights(trainer, sites.filter(~is_small), settings)
    *coef, bias = (weight_sum / n_sites).tolist()
    return LinearModel(trainer.vocabularies[settings, None], tuple(coef), bias), n_sites
