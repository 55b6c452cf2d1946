"""Tests for ridge regression on many rows with nearly collinear feature pairs."""

import numpy as np

from listingflow.models import linear
from listingflow.models.least_squares import SharedRows
from listingflow.models.linear import Ridge
from tests.test_curvature import make_training_df


def test_large_fit_with_correlated_features_converges_in_half_the_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    x = np.tile(
        (rng.random((600, 50)) < 0.03) * np.geomspace(1, 30, 50), 2
    ) * rng.uniform(0.8, 1, (600, 100))
    y = x @ rng.normal(size=100) + rng.normal(size=600)
    df = make_training_df(spark, x, y, 1)
    passes = []
    original_total = SharedRows.total
    monkeypatch.setattr(
        SharedRows, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    Ridge(tolerance=1e-7).fit(df)
    baseline_passes = len(passes)
    passes.clear()
    for name in ("_MANY_ROWS", "_MANY_FEATURES"):
        monkeypatch.setattr(linear, name, 50, raising=False)
    model = Ridge(tolerance=1e-7).fit(df)

    design = np.column_stack((np.ones(600), x))
    expected = np.linalg.solve(
        design.T @ design + np.diag(np.arange(101) > 0), design.T @ y
    )
    assert len(passes) < baseline_passes / 2
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients], expected, atol=1e-4
    )
