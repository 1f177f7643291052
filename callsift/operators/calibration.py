"""Probability calibration of scores using Platt scaling (Platt, 1999).

All groups are fitted together with damped Newton steps, in one pass over the data per iteration.
Parameter estimates stay in a DataFrame, so the number of groups is not limited.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p, when

from callsift.functions.numeric import ratio_or_zero, sigmoid
from callsift.runtime import cached, materialize_with_cleanup, materialize_lookup_table

MAX_ITERATIONS = 100
# Newton's method converges quadratically, so it is safe to stop after a step this small.
_STEP_TOLERANCE = 1e-5
# Regularizes the Hessian to keep the step finite when the scores do not determine the slope.
_RIDGE = 1e-12


def _newton_aggregates() -> list[Column]:
    """Return aggregates for the loss, gradient and Hessian on scores min-max scaled to [0, 1]."""
    x = ratio_or_zero(col("score") - col("lowest"), col("span"))
    target = when(col("label") == 1, 1 - 1 / (col("positives") + 2))
    target = target.otherwise(1 / (col("negatives") + 2))
    margin = col("slope") * x + col("intercept")
    probability = sigmoid(margin)
    residual = probability - target
    curvature = probability * (1 - probability)
    terms = {
        "loss": greatest(margin, lit(0.0))
        + log1p(exp(-F.abs(margin)))
        - target * margin,
        "r": residual,
        "rx": residual * x,
        "c": curvature,
        "cx": curvature * x,
        "cxx": curvature * x * x,
    }
    return [F.sum(col("weight") * term).alias(name) for name, term in terms.items()]


def _newton_step(
    points: DataFrame, estimates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Take a Newton step, or backtrack by half of the previous step if the loss increased."""
    sums = (
        points.join(estimates, list(by))
        .groupBy(*estimates.columns)
        .agg(*_newton_aggregates())
    )
    r, rx, cx = col("r"), col("rx"), col("cx")
    c = col("c") + _RIDGE
    cxx = col("cxx") + _RIDGE
    loss_increased = col("loss") > col("least_loss") * (1 + 1e-10)
    updates = {"least_loss": least("loss", "least_loss")}
    converged = ~loss_increased
    for name, numerator in (
        ("slope", c * rx - cx * r),
        ("intercept", cxx * r - cx * rx),
    ):
        step = ratio_or_zero(numerator, cxx * c - cx * cx)
        backtrack = col(f"{name}_step") / 2
        updates[name] = col(name) + when(loss_increased, backtrack).otherwise(-step)
        updates[f"{name}_step"] = when(loss_increased, backtrack).otherwise(step)
        converged &= F.abs(step) < _STEP_TOLERANCE
    return sums.withColumns(updates | {"done": converged}).select(*estimates.columns)


def _descend(points: DataFrame, by: Sequence[str]) -> DataFrame:
    group_stats = points.groupBy(*by).agg(
        F.sum(col("weight") * col("label")).alias("positives"),
        F.sum(col("weight") * (1 - col("label"))).alias("negatives"),
        F.min("score").alias("lowest"),
        (F.max("score") - F.min("score")).alias("span"),
    )
    initial_state = dict.fromkeys(
        ("slope", "slope_step", "intercept_step"), lit(0.0)
    ) | {
        "intercept": log((col("positives") + 1) / (col("negatives") + 1)),
        "least_loss": lit(math.inf),
        "done": lit(False),
    }
    estimates = materialize_lookup_table(group_stats.withColumns(initial_state))
    for _ in range(MAX_ITERATIONS):
        unconverged = estimates.filter(~col("done"))
        if unconverged.isEmpty():
            slope = ratio_or_zero(col("slope"), col("span"))
            intercept = (col("intercept") - slope * col("lowest")).alias("intercept")
            return estimates.select(*by, slope.alias("slope"), intercept, "span")
        estimates = materialize_lookup_table(
            _newton_step(points, unconverged, by).union(estimates.filter("done"))
        )
    raise RuntimeError(
        f"sigmoid calibration did not converge in {MAX_ITERATIONS} passes"
    )


def fit_sigmoids(
    scored: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Fit ``sigmoid(slope * score + intercept)`` to the labels of each group, e.g. per model.

    Targets are smoothed, which keeps the optimum finite for separable scores. ``span`` is the range
    of a group's scores; if it is 0, the slope is also 0.
    """
    points = (
        scored.filter(col("label").isin(0, 1))
        .select(
            *by, "score", "label", (col(weight) if weight else lit(1)).alias("weight")
        )
        .dropna()
    )
    with cached(points):
        return materialize_with_cleanup(
            scored.sparkSession, lambda: _descend(points, by)
        )


def calibrate(
    calibration_set: DataFrame, scored: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Fit on ``calibration_set`` and add a calibrated ``probability`` column to ``scored``.

    The probability is null for groups with fewer than two distinct calibration scores.
    """
    sigmoids = materialize_lookup_table(
        fit_sigmoids(calibration_set, by).filter(col("span") > 0)
    )
    probability = sigmoid(col("slope") * col("score") + col("intercept"))
    return scored.join(sigmoids, list(by), "left").select(
        *scored.columns, probability.alias("probability")
    )
