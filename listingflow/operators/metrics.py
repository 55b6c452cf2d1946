"""Evaluation metrics for predictions: RMSE, ROC AUC and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from listingflow.operators.ordering import with_preceding_sums, with_order_blocks
from listingflow.runtime import materialize


def rmse(prediction: Column, label: Column) -> Column:
    """Return the root mean squared error aggregate over rows where both values are non-null."""
    return sqrt(avg(F.pow(prediction - label, 2)))


def fold_summary(score_col: str) -> list[Column]:
    """Return aggregates for the unweighted mean and population standard deviation of per-fold scores."""
    return [
        avg(score_col).alias(f"{score_col}_mean"),
        stddev_pop(score_col).alias(f"{score_col}_std"),
    ]


def area_under_curve(
    df: DataFrame, keys: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Compute exact ROC AUC per group: the fraction of (positive, negative) pairs ranked correctly; ties count half.

    Pairs are never materialized: each distinct score uses the cumulative count of negatives with lower scores.
    """
    counts_df = df.groupBy(*keys, score_col).agg(
        count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg")
    )
    bucketed_df = with_order_blocks(materialize(counts_df), score_col)
    cumulative_df = with_preceding_sums(
        bucketed_df, keys, score_col, {"neg_below": col("neg")}
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        expr(
            "try_divide(sum(pos * (neg_below + neg / 2)), double(sum(pos)) * sum(neg))"
        ).alias("auc"),
    )


def correlation_matrix(
    df: DataFrame, series_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Compute the Pearson correlation of every pair of series over the keys where both are non-null.

    The result has ``series_a``, ``series_b``, ``n`` and ``correlation``, which is null if either series is
    constant over those keys. Duplicate (series, key) rows must have the same value. Each pair of series is
    shuffled only as partial aggregates, so the query plan is the same for any number of series.
    """

    def explode_pairs(grouped_df: DataFrame) -> DataFrame:
        return grouped_df.select(explode("own").alias("a"), "own").select(
            "a", explode("own").alias("b")
        )

    entry = struct(
        col(series_col).alias("series"), col(value_col).cast("double").alias("value")
    )
    entries_df = df.select(key_col, entry.alias("own"))
    observed_pairs_df = explode_pairs(
        entries_df.groupBy(key_col).agg(collect_set("own").alias("own"))
    )
    # Pair up all series names with null values, so that two series with no key in common still get a row.
    series_names = collect_set(col("own").withField("value", lit(None).cast("double")))
    all_pairs_df = explode_pairs(
        entries_df.groupBy(isnull("own")).agg(series_names.alias("own"))
    )
    both_non_null = isnotnull("a.value") & isnotnull("b.value")
    values_df = observed_pairs_df.union(all_pairs_df).select(
        *(col(f"{side}.series").alias(f"series_{side}") for side in "ab"),
        *(when(both_non_null, col(f"{side}.value")).alias(side) for side in "ab"),
    )
    pearson_sql = "try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))"
    correlation = expr(f"if(min(a) < max(a) AND min(b) < max(b), {pearson_sql}, NULL)")
    return values_df.groupBy("series_a", "series_b").agg(
        count("a").alias("n"), correlation.alias("correlation")
    )
