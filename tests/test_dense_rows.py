"""Tests for regression on wide, dense feature rows, which are neither cached nor scanned repeatedly."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from listingflow.arrays import to_lists
from listingflow.models import linear
from listingflow.models.linear import Ridge


@pytest.mark.parametrize("max_bytes", [linear.MAX_PRODUCT_BYTES, 0])
def test_ridge_matches_closed_form_solution_for_each_alpha(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(linear, "MAX_PRODUCT_BYTES", max_bytes)
    rng = np.random.default_rng(3)
    alphas = (0.5, 20.0)
    x = rng.normal(size=(1_500, 9)) * (
        rng.random((1_500, 9)) < [1] * 4 + [0.2] * 4 + [0]
    )
    y = 2 + x @ rng.normal(size=9) + rng.normal(size=1_500)
    vectors = [
        (
            Vectors.sparse(9, row.nonzero()[0], row[row != 0])
            if row[0] > 0
            else Vectors.dense(row)
        )
        for row in x
    ]
    df = spark.createDataFrame(
        zip(y.tolist(), vectors), ["label", "features"]
    ).repartition(3, col("label") > 2)

    design = np.column_stack((np.ones(len(x)), x))
    for alpha, model in zip(
        alphas, Ridge(alphas, tolerance=1e-10).fit_per_alpha(df, 4), strict=True
    ):
        expected = np.linalg.solve(
            design.T @ design + np.diag([0] + [alpha] * 9), design.T @ y
        )
        np.testing.assert_allclose(
            [model.intercept, *model.coefficients], expected, atol=1e-8
        )


def test_scoring_peak_memory_is_well_below_batch_size(monkeypatch):
    values = np.random.default_rng(5).normal(size=(5_000, 600))
    batch = to_lists(np.tile(np.arange(600, dtype=np.int32), (5_000, 1))), to_lists(
        values
    )
    monkeypatch.setattr(linear, "vector_parts", lambda _: batch)
    monkeypatch.setattr(linear.F, "arrow_udf", lambda _: lambda func: func)
    tracemalloc.start()
    try:
        predictions = linear.predict_linear([linear.LinearModel(1.0, np.ones(600))])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(predictions.flatten(), 1 + values.sum(axis=1))
    assert peak_bytes < values.nbytes / 3
