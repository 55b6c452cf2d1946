"""Tests for how per-partition results are aggregated and collected to the driver."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr, lit

from listingflow import runtime
from listingflow.models import components
from listingflow.models.least_squares import SharedRows


@pytest.fixture
def received(monkeypatch):
    """Record the size in bytes of each array collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def spy_collect(rdd):
        arrays = original_collect(rdd)
        sizes.extend(array.nbytes for array in arrays)
        return arrays

    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


@pytest.mark.parametrize("partitions", [1, 5, 20])
def test_tree_reduce_collects_only_total_of_large_partials(spark, received, partitions):
    partials_rdd = spark.sparkContext.parallelize(range(12), partitions).map(
        lambda k: np.full(100_000, k)
    )
    total = runtime.reduce_in_a_tree(partials_rdd, np.add, 800_000)
    assert (total == 66).all() and received == [total.nbytes]


def test_wide_sums_are_shuffled_and_collected_once_per_pass(
    spark, received, monkeypatch
):
    data = [(1.0, Vectors.sparse(1_000, [k * 100], [k + 1.0])) for k in range(10)]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(data, 6), ["label", "features"]
    )
    shuffles = []
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda *args: shuffles.append(1) or original_partition_by(*args),
    )
    with SharedRows(df, [lit(True)]) as shared_rows:
        total = shared_rows.total(
            lambda block: block.column_sums(block.weights, 1_001), part_bytes=100 << 20
        )
    assert total[0, 1::100].tolist() == list(range(1, 11)) and total.sum() == 65
    assert sum(received) == total.nbytes and len(shuffles) == 1


def test_small_partitions_are_coalesced_for_gram_products(spark, monkeypatch):
    num_cores = runtime.core_count(spark)
    partition_counts = []
    original_gram_times = components._gram_times

    def spy_gram_times(cached, basis):
        partition_counts.append(cached._blocks.getNumPartitions())
        return original_gram_times(cached, basis)

    monkeypatch.setattr(components, "_gram_times", spy_gram_times)
    df = spark.range(200, numPartitions=3 * num_cores).select(
        array_to_vector(expr("array(0D, id)")).alias("features")
    )
    np.testing.assert_allclose(
        components.fit_components(df, 1).directions, [[0], [1]], atol=1e-9
    )
    assert set(partition_counts) == {num_cores}
