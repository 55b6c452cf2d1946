"""Tests for how often the wide feature table is shuffled when lookups are too large to broadcast."""

import pytest
from pyspark.sql.functions import col

from listingflow.operators import group_stats
from listingflow.operators.combine import deduplicate, with_duplicate_count
from listingflow.operators.group_stats import Grouping, with_group_stats
from listingflow.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(("most_nested", "joins"), [(100, 1), (3, 3)])
def test_large_groupings_with_same_leading_key_share_join(
    spark, configure, monkeypatch, most_nested, joins
):
    users = ["a", "1:a", "", "я😀:", None]
    kinds = ["b", "", "2:", None]
    data = [
        (i, users[i % 5], kinds[i % 4], i % 3, float(i) if i % 7 else None)
        for i in range(90)
    ]
    df = spark.createDataFrame(
        data, "no int, user string, kind string, size int, price double"
    ).coalesce(2)
    groupings = [
        Grouping.named(f"by_{num_keys}", ["user", "kind", "size"][:num_keys])
        for num_keys in (1, 2, 3)
    ]
    expected = sorted(with_group_stats(df, "price", groupings).collect())
    configure({BROADCAST_BYTES_CONFIG_KEY: "-1"})
    monkeypatch.setattr(group_stats, "_MAX_NESTED_GROUPS", most_nested, raising=False)
    shuffled_df = with_group_stats(df, "price", groupings)
    assert get_physical_plan(shuffled_df).count("SortMergeJoin") == joins
    assert sorted(shuffled_df.collect()) == expected


def test_duplicate_count_does_not_shuffle_text(spark, as_if_huge):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None)], "no int, body string"
    )
    counts_df = with_duplicate_count(df, ["body"], "no", "copies").drop("body")
    assert "body#" not in get_physical_plan(counts_df).partition("Exchange")[0]
    assert sorted(counts_df.collect()) == [(1, 2), (2, 2), (3, 1), (4, None)]


def test_deduplicate_adds_extra_columns_without_join(spark):
    data = [
        (1, "a", 5, None),
        (2, "a", 6, 7),
        (4, None, 8, 9),
        (3, None, None, 1),
        (3, None, None, 1),
    ]
    df = spark.createDataFrame(data, "no int, user string, own int, further int")
    deduplicated_df = deduplicate(
        df.drop("further"), ["user"], col("no"), df.drop("own")
    )
    assert "Join" not in get_physical_plan(deduplicated_df)
    assert sorted(deduplicated_df.collect()) == [data[0], data[3]]
