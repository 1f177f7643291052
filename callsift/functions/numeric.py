"""Numeric helpers shared by the scorers, metrics and monitors."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, exp, lit, try_divide


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers exactly, dropping the remainder."""
    return call_function("div", numerator, lit(denominator))


def sigmoid(margin: Column) -> Column:
    """Map a margin to the probability of class 1."""
    return 1.0 / (1.0 + exp(-margin))


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0. Ties resolve to class 0 (urgent)."""
    return (probability > 0.5).cast("int")


def round_half_up(value: float, decimals: int) -> float:
    """Round a Python number half up, matching Spark's ``round``."""
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))
