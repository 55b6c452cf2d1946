"""Align and blend the predictions of several models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from listingflow.functions.numeric import sum_columns


def pivot_sources(
    df: DataFrame,
    source_col: str,
    key_col: str,
    value_col: str,
    base_source: str,
    sources: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key in ``base_source``, with each source's value as a column, or null if it is missing.

    ``sources`` maps output columns to source names. Rows with the same (source, key) must be exact duplicates.
    A single aggregation replaces one join per source and also deduplicates the rows.
    """
    filtered = df.filter(col(source_col).isin(base_source, *sources.values()))
    values = [
        F.max(when(col(source_col) == source, col(value_col))).alias(name)
        for name, source in sources.items()
    ]
    pivoted = filtered.groupBy(key_col).agg(
        bool_or(col(source_col) == base_source).alias("_listed"), *values
    )
    return pivoted.filter("_listed").drop("_listed")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns, or null if any of them is null."""
    return sum_columns(col(column) * weight for column, weight in weights.items())
