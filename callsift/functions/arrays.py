"""Array expressions that operate within a row to avoid a shuffle."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    The optimizer may inline a column referenced directly inside a lambda, recomputing it for
    every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Return a constant array, sent to Spark as one JSON literal instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def value_counts(values: Column) -> Column:
    """Return a ``(value, count)`` struct per distinct element. The array must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        end_markers = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
        )
        return bind(
            array_compact(end_markers),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    sorted_values[end].alias("value"),
                    (end - coalesce(get(run_ends, i - 1), lit(-1))).alias("count"),
                ),
            ),
        )

    return bind(sort_array(values), run_length_encode)


def count_leading(
    values: Column, predicate: Callable[[Column], Column], max_size: int
) -> Column:
    """Count elements matching ``predicate`` by binary search. All matches must come first."""
    strides = array_literal(
        [1 << bit for bit in reversed(range(max_size.bit_length()))], "int"
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            predicate(get(values, acc + stride - 1)), acc + stride
        ).otherwise(acc),
    )


def array_sum(values: Column) -> Column:
    """Sum a numeric array from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
