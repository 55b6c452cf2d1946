"""Tests for gradient boosting tasks on a Band with many rows."""

import numpy as np

from listingflow.models import binned_rows, histograms
from listingflow.models.bins import Bins
from listingflow.models.histograms import Band, SplitRequest, build_histograms
from listingflow.models.trees import (
    LEAF,
    ColumnarBlock,
    Trees,
    concat_trees,
    predict_leaves,
)

NUM_ROWS = 40_000
# The root splits on a dense feature, and its right child on the only sparse term feature.
TREE = Trees(
    *map(
        np.array,
        (
            [0],
            [1, 0, 2, 0, 0],
            [99, 0, 0, 0, 0],
            [1, LEAF, 3, LEAF, LEAF],
            [0, 1.0, 0, 2, 3],
        ),
    )
)


def make_columns_and_expected_leaves():
    dense = np.random.default_rng(1).integers(256, size=(2, NUM_ROWS), dtype=np.uint8)
    term_rows = np.arange(0, NUM_ROWS, 3)
    columns = ColumnarBlock(
        dense, np.full(len(term_rows), 2), term_rows, np.ones(len(term_rows), np.uint8)
    )
    return columns, np.where(dense[1] > 99, 3 + (np.arange(NUM_ROWS) % 3 == 0), 1)


def test_predict_leaves_on_large_block():
    columns, leaves = make_columns_and_expected_leaves()
    np.testing.assert_array_equal(
        list(predict_leaves(concat_trees([TREE, TREE]), columns)), [leaves, 5 + leaves]
    )


def test_histograms_are_exact_and_scan_only_training_rows(monkeypatch):
    (columns, leaves), row_ids = make_columns_and_expected_leaves(), np.arange(NUM_ROWS)
    is_train = row_ids % 4 > 0
    residuals = row_ids % 11 - 5.0
    candidate_nodes = np.array([1, 3, 4])
    band = Band(
        columns,
        np.array([0, 256, 512, 514]),
        row_ids.astype(np.uint64),
        ~is_train[None],
        residuals[None],
    )
    split_params = (1.0, None, None, np.arange(2), True, 1, 0.0, 0.0)
    request = SplitRequest(
        0,
        concat_trees([TREE, TREE]),
        5 + candidate_nodes,
        np.ones(1, np.uint64),
        *split_params,
    )
    scan_sizes = []
    original_fn = histograms._added_by_cell
    monkeypatch.setattr(
        histograms,
        "_added_by_cell",
        lambda *args: scan_sizes.append(len(args[0])) or original_fn(*args),
    )

    [(keys, (sums, counts), _)] = build_histograms(band, request, [(0, 1)])
    expected_keys, key_indices = np.unique(
        (candidate_nodes.searchsorted(leaves) << 40 | columns.dense[0])[is_train],
        return_inverse=True,
    )
    np.testing.assert_array_equal(keys, expected_keys)
    np.testing.assert_array_equal(counts, np.bincount(key_indices))
    np.testing.assert_array_equal(
        sums, np.bincount(key_indices, (residuals - TREE.value[leaves])[is_train])
    )
    assert scan_sizes == [is_train.sum()]


def test_feature_ranges_distribute_terms_evenly_across_tasks():
    num_dense, num_terms = 120, 40
    bins = Bins(
        2 * np.arange(num_dense + num_terms + 1),
        np.zeros(2 * (num_dense + num_terms)),
        np.full(num_dense + num_terms, NUM_ROWS),
    )
    ranges = list(binned_rows._plan_feature_ranges(bins, num_dense, 1))
    assert sorted(ranges) == [
        (feature, feature + 1) for feature in range(num_dense + num_terms)
    ]
    terms_per_task = (np.array(ranges)[:, 0] >= num_dense).reshape(8, -1).sum(axis=1)
    assert 4 <= terms_per_task.min() and terms_per_task.max() <= 6
