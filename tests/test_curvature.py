"""Tests for grouped Hessians, validated against dense matrices, and the Huber regression solver that uses them."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from listingflow.models import curvature
from listingflow.models.curvature import group_features, inverse_hessians
from listingflow.models.least_squares import SharedRows
from listingflow.models.linear import Huber


def make_training_df(spark, x, y, num_partitions=3):
    vectors = [
        Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0]) for row in x
    ]
    records = zip(range(len(y)), y.tolist(), vectors)
    return spark.createDataFrame(records, ["id", "label", "features"]).coalesce(
        num_partitions
    )


@pytest.fixture(scope="module")
def twins():
    """Sparse rows in which features k and k + 50 always co-occur."""
    rng = np.random.default_rng(0)
    return np.tile(rng.random((300, 50)) < 0.04, 2) * rng.uniform(0.5, 1, (300, 100))


def test_groups_cooccurring_features_regardless_of_partitioning(spark, twins):
    groupings = []
    for num_partitions in (1, 3):
        with SharedRows(
            make_training_df(spark, twins, np.zeros(300), num_partitions), [lit(True)]
        ) as shared:
            groupings.append(group_features(shared))
    np.testing.assert_array_equal(groupings[0].places, groupings[1].places)
    group_ids = groupings[0].places[:, 1:] // groupings[0].size
    assert (group_ids[:, :50] == group_ids[:, 50:]).any(axis=0).all()


def test_inverse_hessians_match_dense_reference_within_memory_budget(
    spark, twins, monkeypatch
):
    for name, value in {
        "_GROUPS_PER_RANGE": 4,
        "_ENTRIES_AT_ONCE": 50,
        "_INVERSE_BYTES": 20_000,
    }.items():
        monkeypatch.setattr(curvature, name, value)
    for name in ("_OWN_DAMPING", "_COMMON_DAMPING"):
        monkeypatch.setattr(curvature, name, 0)
    labels = np.linspace(1, 2, 300)
    vector = np.cos(np.arange(101))
    with SharedRows(
        make_training_df(spark, twins, labels), [lit(True), col("id") < 100]
    ) as shared:
        groups = group_features(shared)
        hessians = inverse_hessians(
            shared, groups, lambda block: block.weights * block.labels, 0.5
        )
    assert (
        groups.size == 8
        and sum(hessian.inverses.nbytes for hessian in hessians) <= 20_000
    )

    x = np.column_stack((np.ones(300), twins))
    for hessian, weights in zip(
        hessians, [labels, labels * (np.arange(300) < 100)], strict=True
    ):
        dense = x.T * weights @ x + 0.5 * np.eye(101)
        solutions = [
            np.linalg.solve(dense * (group_ids[:, None] == group_ids), vector)
            for group_ids in groups.places // groups.size
        ]
        np.testing.assert_allclose(
            hessian.times(vector), np.mean(solutions, axis=0), atol=1e-5
        )


def test_huber_handles_duplicate_columns_constant_labels_and_empty_subsets(spark):
    rng = np.random.default_rng(1)
    x = np.tile(rng.normal(size=(120, 1)), 2)
    y = np.where(np.arange(120) < 100, 1 + 4 * x[:, 0] + rng.normal(0, 0.05, 120), 7)
    subsets = [col("id") < 100, col("id") >= 100, lit(False)]
    linear_model, constant_model, empty_model = Huber().fit_each(
        make_training_df(spark, x, y, 1), subsets
    )
    assert [linear_model.intercept, *linear_model.coefficients] == pytest.approx(
        [1, 2, 2], abs=0.02
    )
    assert [
        constant_model.intercept,
        *constant_model.coefficients,
        constant_model.scale,
    ] == pytest.approx([7, 0, 0, 0], abs=1e-6)
    assert (
        empty_model.intercept == 0
        and not empty_model.coefficients.any()
        and empty_model.scale > 0
    )
