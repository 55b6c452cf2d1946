"""Tests for joins, ordering, medians and encoders on small skewed tables (one key has at least a third of the rows)."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, spark_partition_id

from listingflow.operators import encoders
from listingflow.operators.combine import deduplicate, with_duplicate_count
from listingflow.operators.group_stats import Grouping, with_group_stats
from listingflow.operators.impute import fill_with_group_medians, fill_with_means
from listingflow.operators.joins import (
    BROADCAST_BYTES_CONFIG_KEY,
    Lookup,
    join_one_to_one,
)
from listingflow.operators.medians import LEVEL, WEIGHT, clamp_large_groups
from listingflow.operators.metrics import area_under_curve
from listingflow.operators.ordering import (
    rank_rows,
    slice_rows,
    with_preceding_sums,
    with_order_blocks,
)
from listingflow.operators.splits import ContiguousFolds, random_holdout_role
from tests.helpers import column, get_physical_plan


@pytest.fixture
def skewed(spark):
    return spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, at_any_size, how):
    lookup_df = spark.range(0, 6_000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert sorted(
        Lookup.of(lookup_df).attach(skewed, ["key"], how).collect(),
        key=lambda row: row.id,
    ) == (skewed.join(lookup_df, "key", how).orderBy("id").collect())


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, configure, as_if_huge
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = Lookup.of(spark.range(6_000).toDF("key")).attach(skewed, ["key"])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6_000 / 3
    )


def test_only_lookups_within_size_threshold_are_broadcast(spark, skewed, configure):
    configure({BROADCAST_BYTES_CONFIG_KEY: "5000"})
    lookup = Lookup.of(
        spark.range(10).selectExpr(
            "id AS key", "id % 3 AS third", "repeat('x', 1000) AS text"
        )
    )
    assert "BroadcastHashJoin" not in get_physical_plan(lookup.attach(skewed, ["key"]))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup.parts("third", [0])[0].attach(skewed, ["key"])
    )


def test_join_one_to_one_rejects_duplicate_columns(skewed):
    with pytest.raises(ValueError, match="key"):
        join_one_to_one([skewed, skewed], ["id"])


def test_counts_duplicates_and_keeps_first_row(spark, at_any_size):
    data = [
        (3, "u", "a", 1.0),
        (1, "u", "a", None),
        (2, "u", "a", None),
        (4, "ua", "", 2.0),
        (5, "u", None, 2.0),
    ]
    df = spark.createDataFrame(data, "no int, user string, text string, price double")
    assert column(
        with_duplicate_count(df, ["user", "text"], "price", "n"), "n", "no"
    ) == [1, 1, 1, 1, None]
    assert column(deduplicate(df, ["user", "price"], col("no")), "no", "no") == [
        1,
        3,
        4,
        5,
    ]


def test_ranks_are_global_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranking = rank_rows(spark.range(1_000), desc("id"))
    assert ranking.rows.rdd.getNumPartitions() > 1
    assert ranking.count == 1_000 and column(ranking.rows, "position", "id") == list(
        range(999, -1, -1)
    )
    assert rank_rows(spark.range(0), "id").rows.collect() == []


def test_adjacent_slices_cover_every_row_once(spark):
    df = spark.range(0, 50, 2).repartition(3)
    slices = [
        column(slice_rows(df, "id", offset, 10), "id", "position")
        for offset in (0, 10, 20, 30)
    ]
    assert slices == [
        list(range(0, 20, 2)),
        list(range(20, 40, 2)),
        list(range(40, 50, 2)),
        [],
    ]


def test_running_totals_span_blocks_of_skewed_group(spark, at_any_size):
    df = with_order_blocks(
        spark.range(600).selectExpr("id", "if(id % 2 = 0, 0, id % 7) AS key"), "id"
    )
    totals = defaultdict(int)
    for row in (
        with_preceding_sums(df, ["key"], "id", {"before": col("id")})
        .orderBy("id")
        .collect()
    ):
        assert row.before == totals[row.key]
        totals[row.key] += row.id


@pytest.mark.parametrize(
    ("count", "folds", "expected"),
    [(7, 3, [0, 0, 0, 1, 1, 2, 2]), (2, 5, [0, 1]), (0, 2, [])],
)
def test_contiguous_folds(spark, count, folds, expected):
    df = spark.range(count).selectExpr("id * id AS no").repartition(2)
    assert (
        column(
            df.withColumn("fold", ContiguousFolds(df, "no").fold(folds)), "fold", "no"
        )
        == expected
    )


@pytest.mark.parametrize(("count", "expected"), [(1, 1), (30, 3), (1_001, 101)])
def test_holdout_has_exact_size_regardless_of_partitioning(spark, count, expected):
    def get_holdout_ids(df):
        return column(
            df.filter(random_holdout_role(df, ["id"], 0.1, seed=23) == "valid"),
            "id",
            "id",
        )

    holdout_ids = get_holdout_ids(spark.range(count))
    assert (
        len(holdout_ids) == expected
        and get_holdout_ids(spark.range(count).repartition(5)) == holdout_ids
    )


def test_holdouts_are_uniform_and_independent_across_seeds(spark):
    df = spark.range(20_000)
    in_first, in_second = (
        random_holdout_role(df, ["id"], 0.2, seed) == "valid" for seed in (1, 2)
    )
    assert df.filter(in_first & in_second).count() == pytest.approx(800, rel=0.15)
    assert df.filter(in_first).agg(avg("id")).first()[0] == pytest.approx(
        10_000, rel=0.04
    )


def test_group_medians_are_exact_across_distributions(spark, at_any_size):
    rng = random.Random(4)
    groups = {
        "even": [rng.lognormvariate(0, 5) for _ in range(2_000)],
        "odd": [rng.gauss(-3, 1) for _ in range(301)],
        "two clusters": [cluster * 1e9 + k for cluster in (0, 1) for k in range(20)],
        "tied middle": [1.0, 2.0, 3.0, *[5.0] * 50, 7.0, 8.0],
        "tied top": [1.0, 2.0, 3.0, 4.0, 5.0, *[9.0] * 50],
        "neighbours": [1 + k * math.ulp(1) for k in range(41)] + [0.0, 1e300],
        "single": [4.0],
    }
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    data += [("empty", None), (None, 1.0)]
    stats_df = with_group_stats(
        spark.createDataFrame(data, "key string, x double"),
        "x",
        [Grouping.named("x", ["key"])],
    )
    actual = {row.key: row for row in stats_df.collect()}
    assert {name: actual[name].x_median for name in groups} == {
        n: statistics.median(v) for n, v in groups.items()
    }
    assert actual["empty"][2:] == (None, None, None, 0) and actual[None][2:] == (
        None,
        None,
        None,
        None,
    )


def test_clamping_limits_distinct_values_in_large_group(spark, as_if_huge):
    counts_df = spark.range(50_000).selectExpr(
        "0 AS key", f"sqrt(id) AS {LEVEL}", f"1L AS {WEIGHT}"
    )
    assert clamp_large_groups(counts_df, ["key"]).select(LEVEL).distinct().count() <= 4


def test_median_imputation_includes_values_imputed_at_earlier_levels(
    spark, at_any_size
):
    data = [
        ("R1", "A", 10.0),
        ("R1", "A", None),
        ("R1", "A", None),
        ("R1", "B", 100.0),
        ("R1", "B", 200.0),
    ]
    data += [
        ("R1", "C", None),
        ("R2", "D", None),
        ("R3", "E", 1000.0),
        ("R3", "E", 2000.0),
    ]
    df = spark.createDataFrame(
        data, "region string, city string, price double"
    ).withColumn("all", lit(0))
    filled_df = fill_with_group_medians(
        df, "price", {"near": ["city"], "wider": ["region"], "any": ["all"]}, "filled"
    )
    imputed = {
        row.city: (row.filled, row.fill_level)
        for row in filled_df.filter("price IS NULL").collect()
    }
    assert imputed == {"A": (10, "near"), "C": (10, "wider"), "D": (55, "any")}


def test_mean_imputation(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, None, None), (None, "b", None)],
        "n int, s string, never double",
    )
    assert fill_with_means(df, df.columns).collect() == [
        (1, "a", None),
        (2, "", None),
        (1.5, "b", None),
    ]


@pytest.fixture
def labelled(spark):
    data = [(1, "a", 1.0), (2, "a", 0.8), (3, "a", 0.0), (4, "b", 0.2)]
    return spark.createDataFrame(data, "no int, k string, y double")


@pytest.fixture
def unlabelled(spark):
    return spark.createDataFrame(
        list(enumerate(["a", "b", "unseen", None])), "no int, k string"
    )


def test_reloaded_target_encoder_encodes_unlabelled_rows(
    spark, labelled, unlabelled, tmp_path
):
    encoders.fit_target_encoder(labelled, ["k"], "y").save(str(tmp_path))
    codes = column(
        encoders.CategoryEncoder.load(spark, str(tmp_path)).transform(unlabelled),
        "k_code",
        "no",
    )
    assert codes == pytest.approx([0.588080, 0.35, 0.5, 0.5], abs=1e-6)


def test_encoder_from_grid_matches_directly_fitted_encoder(labelled, unlabelled):
    params = [encoders.SmoothingParams(1, 1), encoders.SmoothingParams(2, 5)]
    grid = encoders.target_code_grid(labelled, ["k"], "y", params)
    actual_df = encoders.encoder_from_grid(grid, ["k"], params[1]).transform(unlabelled)
    expected_df = encoders.fit_target_encoder(
        labelled, ["k"], "y", params[1]
    ).transform(unlabelled)
    assert column(actual_df, "k_code", "no") == pytest.approx(
        column(expected_df, "k_code", "no")
    )


def test_expanding_mean_codes(labelled, unlabelled):
    train_codes_df = encoders.expanding_mean_codes(labelled, ["k"], "y", "no", ["no"])
    assert column(train_codes_df, "k_code", "no") == [0.5, 1, 0.9, 0.5]
    test_codes_df = encoders.fit_expanding_encoder(
        labelled, ["k"], "y", "no"
    ).transform(unlabelled)
    assert column(test_codes_df, "k_code", "no") == [0.9, 0.5, 0.5, 0.5]


def test_label_codes_follow_lexicographic_order(spark):
    df = spark.createDataFrame([(2,), (10,), (None,), (2,)], "k int")
    assert column(
        encoders.fit_label_encoder(df, ["k"]).transform(df), "k_code", "k"
    ) == [None, 1, 1, 0]


def test_auc_matches_pairwise_definition(spark):
    rng = random.Random(1)
    data = [("mixed", round(rng.random(), 1), rng.random() < 0.4) for _ in range(200)]
    pair_scores = [
        (p > n) + (p == n) / 2
        for _, p, p_label in data
        if p_label
        for _, n, n_label in data
        if not n_label
    ]
    df = spark.createDataFrame(
        [*data, ("one-sided", 0.5, True)], "key string, score double, sold boolean"
    )
    auc_df = area_under_curve(df, ["key"], "score", col("sold"))
    assert column(auc_df, "auc", "key") == [
        pytest.approx(statistics.mean(pair_scores)),
        None,
    ]
