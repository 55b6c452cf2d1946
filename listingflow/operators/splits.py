"""Holdout splits and cross-validation folds of exact size.

Both rank only the key columns and return a column expression that compares against a few boundary values.
The expression applies to any table with those key columns, without joining or shuffling the full rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct, when, xxhash64

from listingflow.functions.numeric import sum_columns
from listingflow.operators.ordering import rank_rows

FIT, VALID = "fit", "valid"


def random_holdout_role(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> Column:
    """Label exactly ``fraction`` of ``rows``, rounded up, as 'valid' and the rest as 'fit'.

    The rows with the smallest seeded hash of their unique key are held out, so storage order does not matter.
    """
    return _holdout_role_by_order(
        rows,
        {"_lot": xxhash64(lit(seed), *keys)} | {key: col(key) for key in keys},
        fraction,
    )


def latest_holdout_role(
    rows: DataFrame, sort_keys: Sequence[Column], fraction: float
) -> Column:
    """Label the last ``fraction`` of ``rows``, rounded up, as 'valid' and the rest as 'fit', by a unique integer sort key."""
    return _holdout_role_by_order(
        rows,
        {f"_order_{k}": bitwise_not(key) for k, key in enumerate(sort_keys)},
        fraction,
    )


def _holdout_role_by_order(
    rows: DataFrame, sort_keys: Mapping[str, Column], fraction: float
) -> Column:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {fraction}"
        )
    aliased_keys = [column.alias(name) for name, column in sort_keys.items()]
    ranking = rank_rows(rows.select(*aliased_keys), *sort_keys)
    if ranking.count == 0:
        return lit(FIT)
    (last_holdout_row,) = ranking.rows_at(
        [math.ceil(Fraction(str(fraction)) * ranking.count) - 1]
    )
    cutoff = struct(*(lit(last_holdout_row[name]).alias(name) for name in sort_keys))
    return when(struct(*aliased_keys) <= cutoff, VALID).otherwise(FIT)


class ContiguousFolds:
    """Splits rows into contiguous, unshuffled folds by a unique ordering column."""

    def __init__(self, rows: DataFrame, order_col: str):
        self._order = order_col
        self._ranking = rank_rows(rows.select(order_col), order_col)

    def fold(self, num_folds: int) -> Column:
        """Return the zero-based fold index. Fold sizes differ by at most one, and the larger folds come first."""
        if num_folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {num_folds}"
            )
        fold_size, remainder = divmod(self._ranking.count, num_folds)
        boundaries = self._ranking.rows_at(
            k * fold_size + min(k, remainder) for k in range(1, num_folds)
        )
        boundary_flags = [
            (col(self._order) >= boundary[self._order]).cast("int")
            for boundary in boundaries
        ]
        return sum_columns([lit(0), *boundary_flags])
