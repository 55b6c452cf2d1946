"""Exact medians for groups of any size, computed from value counts.

Spark's ``percentile`` holds a group's distinct values in memory. Clamping a group to any range that
contains its two middle values leaves the median unchanged, so high-cardinality groups are first
clamped to a narrow range around the median, found by iterative histogram refinement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    isnotnull,
    least,
    percentile,
    struct,
    when,
    width_bucket,
)

from listingflow.operators.joins import Lookup
from listingflow.runtime import materialize

MAX_LEVELS_CONFIG_KEY = "spark.listingflow.maxMedianValues"
DEFAULT_MAX_LEVELS = 100_000

# Columns of a value-counts table: a distinct value within a group, and its row count.
LEVEL, WEIGHT = "_level", "_weight"

_HISTOGRAM_BINS = 1024


def median_from_counts() -> Column:
    """Return the aggregate that computes medians from a value-counts table, averaging the two middle values."""
    return percentile(LEVEL, 0.5, col(WEIGHT))


def _max_levels(df: DataFrame) -> int:
    return max(
        2, int(df.sparkSession.conf.get(MAX_LEVELS_CONFIG_KEY, str(DEFAULT_MAX_LEVELS)))
    )


def is_high_cardinality(df: DataFrame, value_col: str) -> bool:
    """Check the column's approximate distinct count to see if any group could need :func:`clamp_large_groups`."""
    return df.agg(approx_count_distinct(value_col)).first()[0] > _max_levels(df)


def clamp_large_groups(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clamp the values in a value-counts table to bound each group's cardinality while preserving its median."""
    exceeds_limit = col("_levels") > _max_levels(counts_df)
    keyed_df = materialize(counts_df).withColumn("_group", struct(*keys))
    non_null_df = keyed_df.filter(isnotnull(LEVEL)).select("_group", LEVEL, WEIGHT)
    ranges = Lookup.of(
        non_null_df.groupBy("_group").agg(*_range_aggregates()).filter(exceeds_limit)
    )
    while not ranges.rows.filter(exceeds_limit).isEmpty():
        ranges = Lookup.of(
            _narrow_median_ranges(ranges.attach(non_null_df, ["_group"], "inner"))
        )
    clamped = when(isnotnull(LEVEL), least(greatest(LEVEL, "_low"), "_high"))
    return (
        ranges.attach(keyed_df, ["_group"])
        .withColumn(LEVEL, clamped)
        .select(*counts_df.columns)
    )


def _range_aggregates() -> list[Column]:
    """Return aggregates for the minimum value, the maximum value and an upper bound on the distinct count."""
    max_distinct = when(F.min(LEVEL) == F.max(LEVEL), 1).otherwise(count("*"))
    return [
        F.min(LEVEL).alias("_low"),
        F.max(LEVEL).alias("_high"),
        max_distinct.alias("_levels"),
    ]


def _narrow_median_ranges(counts_df: DataFrame) -> DataFrame:
    """Split each group's range into equal-width bins and narrow it to the values around the middle ranks."""
    by_bin = counts_df.groupBy(
        "_group", width_bucket(LEVEL, "_low", "_high", _HISTOGRAM_BINS).alias("bin")
    )
    group_window = Window.partitionBy("_group")
    histogram_df = by_bin.agg(
        F.sum(WEIGHT).alias("size"), *_range_aggregates()
    ).withColumns(
        {
            "through": F.sum("size").over(group_window.orderBy("bin")),
            "total": F.sum("size").over(group_window),
        }
    )
    median_bins_df = histogram_df.filter(
        "2 * through >= total AND 2 * (through - size) <= total"
    )
    # If the middle ranks span two bins, they are the maximum of one bin and the minimum of the next.
    spans_two_bins = count("*") == 2
    return median_bins_df.groupBy("_group").agg(
        when(spans_two_bins, F.min("_high")).otherwise(F.min("_low")).alias("_low"),
        when(spans_two_bins, F.max("_low")).otherwise(F.max("_high")).alias("_high"),
        when(spans_two_bins, 2).otherwise(F.max("_levels")).alias("_levels"),
    )
