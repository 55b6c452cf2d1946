"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, lit

from listingflow.features.prices import FILL_HIERARCHY
from listingflow.operators.sketches import estimate_distinct_counts, frequent_items
from listingflow.plans import estimates, text_sql
from listingflow.schema import CATEGORIES, PARAMS
from tests.helpers import read_ads_pandas, run_sql


def is_approx_median(estimate, values):
    return (
        max(np.mean(values < estimate - 1e-9), np.mean(values > estimate + 1e-9))
        <= 0.505
    )


def test_approx_price_medians(spark, data_dir):
    priced_ads = (
        read_ads_pandas(data_dir)
        .dropna(subset="price")
        .fillna(dict.fromkeys(PARAMS, "-1"))
    )
    priced_ads = priced_ads.astype({"item_seq_number": "Int64"})
    groups = {
        (column, str(value)): np.log1p(prices.to_numpy())
        for column in (*CATEGORIES, "user_id")
        for value, prices in priced_ads.groupby(column).price
    }
    actual = estimates.approx_price_medians(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        assert row.priced_rows == len(groups[row[:2]]) and is_approx_median(
            row.median_estimate, groups[row[:2]]
        )


def test_approx_price_imputation(spark, data_dir):
    imputed = estimates.approx_price_impute(spark, data_dir).toPandas()
    ads = read_ads_pandas(data_dir).merge(imputed, how="left", validate="1:1")
    has_price = ads.price.notna()
    assert ads.filled_price[has_price].equals(ads.price[has_price]) and list(
        has_price
    ) == list(ads.fill_level == "given")
    for level, keys in FILL_HIERARCHY.items():
        for _, group in ads.assign(known=has_price).groupby(list(keys)):
            missing = group[~group.known]
            if len(missing) and group.known.any():
                (fill_value,) = set(missing.filled_price)
                assert set(missing.fill_level) == {level} and is_approx_median(
                    fill_value, group.filled_price[group.known]
                )
        has_price |= ads.fill_level == level
    assert (
        set(ads.fill_level[~has_price]) == {"none"}
        and ads.filled_price[~has_price].isna().all()
    )


def test_approx_cardinality(spark, awkward_dir):
    ads = read_ads_pandas(awkward_dir)
    actual = estimates.approx_cardinality(spark, awkward_dir).collect()
    assert len(actual) == 5 * 11
    for row in actual:
        values = (
            ads[row.column_name]
            if row.scope == "all"
            else ads[row.column_name][ads.split == row.scope]
        )
        assert row.non_null_rows == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.02)


def test_sketches_merge_overlapping_scopes_and_ignore_nulls(spark):
    df = spark.range(600_000).selectExpr(
        "string(id DIV 300000) AS scope", "id % 400000 AS x"
    )
    counts_df = estimate_distinct_counts(
        df.withColumn("never", expr("string(NULL)")), "scope", ["x", "never"], "all"
    )
    actual = {row[:2]: row.distinct_estimate for row in counts_df.collect()}
    assert [actual[scope, "x"] for scope in ("0", "1", "all")] == pytest.approx(
        [300_000, 300_000, 400_000], rel=0.02
    )
    assert actual["all", "never"] == 0


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    base_df = spark.range(50_000, numPartitions=1).withColumn("scope", lit("one"))
    shuffled_df = base_df.union(base_df).repartition(5)
    expected, actual = (
        sorted(estimate_distinct_counts(df, "scope", ["id"], "all").collect())
        for df in (base_df, shuffled_df)
    )
    assert [row.distinct_estimate for row in expected] == [
        row.distinct_estimate for row in actual
    ]


def assert_frequent_item_bounds(actual, counts, min_support, error):
    total = counts.total()
    assert (
        {row[0] for row in actual}
        >= {item for item, count in counts.items() if count >= min_support * total}
        != set()
    )
    for item, estimate, reported_total in actual:
        assert reported_total == total and 0 <= counts[item] - estimate <= error * total
        assert counts[item] >= (min_support - error) * total


def test_approx_frequent_words(spark, awkward_dir):
    counts = Counter(
        run_sql(awkward_dir, f"SELECT unnest(words) FROM ({text_sql.TEXT_CORPUS})")[
            0
        ].to_pylist()
    )
    assert_frequent_item_bounds(
        estimates.approx_frequent_words(spark, awkward_dir).collect(),
        counts,
        0.001,
        0.0001,
    )


def test_frequent_items_with_far_more_values_than_counters(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "string(if(id % 3 = 0, id % 7, id)) AS item"
    )
    actual = frequent_items(
        df.select(array("item").alias("items")), "items", share=0.04, error=0.01
    ).collect()
    assert_frequent_item_bounds(
        actual, Counter(row.item for row in df.collect()), 0.04, 0.01
    )
