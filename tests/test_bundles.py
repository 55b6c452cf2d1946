"""Tests that correlated features are bundled for histogram aggregation without changing the resulting splits."""

import numpy as np
import pyarrow as pa
import pytest

from listingflow.arrays import to_lists
from listingflow.models import binned_rows
from listingflow.models.boosting import BoostingParams
from listingflow.models.bundles import FeatureBundle, choose_bundles
from listingflow.models.histograms import (
    BUNDLE_MARKER,
    Band,
    SplitRequest,
    find_best_splits,
    build_histograms,
    merged,
)
from listingflow.models.trees import LEAF, ColumnarBlock, Trees

NUM_ROWS = 40_000
BIN_COUNTS = np.array([256, 200, 50, 2, 256, 1])
# The root split is skewed: a few rows go to the left child and the rest go to the right.
TREE = Trees(*map(np.array, ([0], [0, 0, 0], [3, 0, 0], [1, LEAF, LEAF], [0.0, 0, 0])))


def make_synthetic_bins():
    """Generate bin indices for two independent features, three derived from one category, and a constant."""
    first, category, last = np.random.default_rng(1).integers(
        [[256], [200], [256]], size=(3, NUM_ROWS)
    )
    return np.array(
        [first, category, category * 7 % 45, category % 2, last, 0 * last], np.uint8
    )


def test_bundles_only_correlated_features():
    bundles = choose_bundles(make_synthetic_bins()[:5], BIN_COUNTS[:5], NUM_ROWS)
    assert sorted(bundle.tolist() for bundle in bundles) == [[0], [1, 2, 3], [4]]


@pytest.mark.parametrize("features", [[1, 2, 3, 4, 5], [2, 5], []])
@pytest.mark.parametrize(
    "offers", [(None, None), np.array([[3**39, 5**27], [2**63, 2**63]], np.uint64)]
)
def test_merged_bundle_histograms_match_sparse_histogram_splits(features, offers):
    dense = make_synthetic_bins()
    row_ids = np.arange(NUM_ROWS)
    residuals = (
        np.random.default_rng(2).normal(size=NUM_ROWS) * 1000 + 20.0 * dense[2] - 500
    )
    split_params = (np.array(features, int), False, 10, 40.0, 2.0)
    request = SplitRequest(
        0, TREE, np.array([1, 2]), np.ones(1, np.uint64), 1.0, *offers, *split_params
    )

    def make_histogram(rows, span):
        columns = ColumnarBlock(dense[:, rows], *np.zeros((3, 0), int))
        bundle = FeatureBundle.of(dense[:, rows], np.arange(1, 6))
        bin_offsets = np.append(0, BIN_COUNTS.cumsum())
        held_out = rows[None] % 4 == 0
        band = Band(
            columns,
            bin_offsets,
            rows.astype(np.uint64),
            held_out,
            residuals[None, rows],
            (bundle,),
        )
        return next(build_histograms(band, request, [span]))

    bundle_histogram = merged(
        *(make_histogram(rows, (BUNDLE_MARKER, 0)) for rows in np.split(row_ids, [300]))
    )
    np.testing.assert_array_equal(
        find_best_splits(bundle_histogram, request),
        find_best_splits(make_histogram(row_ids, (1, 6)), request),
    )


def test_bundles_do_not_change_the_model(spark, monkeypatch, configure):
    dense = make_synthetic_bins()[:, :9000].astype(float)
    row_ids = np.arange(9000)
    labels = dense[2] * dense[3] + dense[0] / 9 + row_ids % 7
    columns = {
        "id": row_ids,
        "features": to_lists(dense.T),
        "label": labels,
        "held_out": row_ids % 5 == 0,
    }
    df = spark.createDataFrame(pa.table(columns))
    params = BoostingParams(max_rounds=3, max_depth=4, overlap=True)
    unbundled = params.fit(df)

    bundles = []
    original_choose = binned_rows.choose_bundles
    monkeypatch.setattr(
        binned_rows,
        "choose_bundles",
        lambda *args: bundles.extend(original_choose(*args)) or bundles,
    )
    monkeypatch.setattr(binned_rows, "_ROWS_WORTH_BUNDLING", 1)
    configure({binned_rows.BAND_BYTES_CONFIG_KEY: "120000"})
    bundled = params.fit(df)
    assert (
        0 < len(bundles) < len(dense)
        and bundled.validation_errors == unbundled.validation_errors
    )
    np.testing.assert_equal(tuple(bundled.trees), tuple(unbundled.trees))
