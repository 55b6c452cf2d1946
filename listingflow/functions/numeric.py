"""Row-wise numeric column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    exp,
    isnull,
    sqrt,
    when,
)

# Missing-value sentinel for tree models, extreme enough for a single split to isolate it.
TREE_SENTINEL = -999.0


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right; the result is null if any input is null."""
    return reduce(operator.add, columns)


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def logistic(value: Column) -> Column:
    """Apply the logistic (sigmoid) function, which maps any number into (0, 1)."""
    return 1 / (1 + exp(-value))


def null_flag(column: str) -> Column:
    """Return 1 where the column is null, otherwise 0."""
    return isnull(column).cast("int")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean across columns."""
    return sum_columns(map(col, columns)) / len(columns)


def row_std(columns: Sequence[str]) -> Column:
    """Return the sample standard deviation across columns.

    Values are shifted by the first column, so equal values give exactly 0.
    """
    deltas = [col(column) - col(columns[0]) for column in columns[1:]]
    sum_of_squares = sum_columns(delta * delta for delta in deltas) - F.pow(
        sum_columns(deltas), 2
    ) / len(columns)
    return sqrt(sum_of_squares / (len(columns) - 1))


def confident_class(probabilities: Column, threshold: float) -> Column:
    """Return the argmax class (lowest index on ties) if its probability exceeds ``threshold``, otherwise null."""
    max_probability = array_max(probabilities)
    return when(
        max_probability > threshold, array_position(probabilities, max_probability) - 1
    ).cast("int")
