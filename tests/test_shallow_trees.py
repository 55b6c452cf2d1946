"""Tests that shallow trees predict leaves for large binned blocks without partitioning the rows at each node."""

import numpy as np
import pytest

from listingflow.models import trees
from listingflow.models.trees import LEAF, ColumnarBlock, Trees, predict_leaves


@pytest.mark.parametrize("depth", [0, 1, 7])
def test_columnwise_leaf_prediction_matches_per_node_partitioning(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    block = ColumnarBlock(
        rng.integers(256, size=(9, 40_000), dtype=np.uint8), *np.zeros((3, 0), int)
    )
    splits = rng.integers(9, size=len(nodes)), rng.integers(
        256, size=len(nodes), dtype=np.uint8
    )
    tree = Trees(
        nodes[:1],
        *splits,
        np.where(nodes < len(nodes) // 2, 2 * nodes + 1, LEAF),
        0.0 * nodes,
    )
    expected = trees._dealt_to_leaves(tree, block)
    monkeypatch.delattr(trees, "_dealt_to_leaves")
    np.testing.assert_array_equal(list(predict_leaves(tree, block)), [expected])
