"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    inline,
    isnan,
    lit,
    struct,
    transform,
    when,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def array_sum(values: Column) -> Column:
    """Sum the elements of an array, returning 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(value), value)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into several rows, each given as a mapping of names to columns or literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
