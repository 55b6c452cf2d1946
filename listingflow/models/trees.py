"""Regression trees stored as flat arrays, with vectorised traversal for blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from listingflow.arrays import concat_ranges

LEAF = -1

# Trees are traversed in batches, with rows times trees capped at this value.
_TRAVERSALS_PER_BATCH = 1 << 16
# Up to this many bytes per row, comparing whole columns is faster than selecting the rows of each node.
_BYTES_COMPARED_PER_ROW = 160


class ColumnarBlock(NamedTuple):
    """Rows in columnar layout: a dense (features, rows) matrix, plus sparse term entries sorted by feature index.

    Terms are indexed after the dense features. A term that is missing from a row is treated as 0.
    """

    dense: np.ndarray
    features: np.ndarray
    rows: np.ndarray
    values: np.ndarray


class Trees(NamedTuple):
    """Each node is a leaf with a ``value``, or a split that routes rows above its ``threshold`` to ``left + 1``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray


def concat_trees(parts: Sequence[Trees]) -> Trees:
    """Concatenate several tree ensembles into one."""
    sizes = [len(part.left) for part in parts]
    offsets = np.cumsum(sizes) - sizes
    merged = Trees(*map(np.concatenate, zip(*parts)))
    roots = merged.roots + offsets.repeat([len(part.roots) for part in parts])
    return merged._replace(
        roots=roots,
        left=np.where(merged.left == LEAF, LEAF, merged.left + offsets.repeat(sizes)),
    )


def chunk_trees(trees: Trees, count: int = 1) -> Iterator[Trees]:
    """Split an ensemble into chunks of up to ``count`` trees; the inverse of :func:`concat_trees`."""
    bounds = np.append(trees.roots, len(trees.left))
    for start in range(0, len(trees.roots), count):
        roots = trees.roots[start : start + count]
        feature, threshold, left, value = (
            array[roots[0] : bounds[start + len(roots)]] for array in trees[1:]
        )
        yield Trees(
            roots - roots[0],
            feature,
            threshold,
            np.where(left == LEAF, LEAF, left - roots[0]),
            value,
        )


def _densify(block: ColumnarBlock, features: np.ndarray) -> np.ndarray:
    """Return a dense matrix for the sorted ``features``, which may include both dense features and sparse terms."""
    dense_count = features.searchsorted(len(block.dense))
    matrix = np.zeros((len(features), block.dense.shape[1]), block.dense.dtype)
    matrix[:dense_count] = block.dense[features[:dense_count]]
    terms = features[dense_count:].astype(block.features.dtype)
    starts = block.features.searchsorted(terms)
    lengths = block.features.searchsorted(terms, "right") - starts
    entries = concat_ranges(starts, lengths)
    matrix[
        np.arange(dense_count, len(features)).repeat(lengths), block.rows[entries]
    ] = block.values[entries]
    return matrix


def _get_tree_columns(tree: Trees, block: ColumnarBlock) -> dict[int, np.ndarray]:
    terms = np.unique(
        tree.feature[(tree.left != LEAF) & (tree.feature >= len(block.dense))]
    )
    return dict(enumerate(block.dense)) | dict(
        zip(terms.tolist(), _densify(block, terms))
    )


def _find_leaves_by_column(tree: Trees, block: ColumnarBlock) -> np.ndarray:
    """Find each row's leaf bottom-up, comparing a whole column per split to select the left or right leaf rank."""
    columns = _get_tree_columns(tree, block)
    leaves = []
    left_children = tree.left.tolist()
    features = tree.feature.tolist()
    thresholds = tree.threshold.tolist()
    rank_type = np.min_scalar_type(len(left_children) // 2).type
    ranks, stack = [], [(0, False)]
    while stack:
        node, children_visited = stack.pop()
        if left_children[node] == LEAF:
            ranks.append(rank_type(len(leaves)))
            leaves.append(node)
        elif not children_visited:
            stack += (
                (node, True),
                (left_children[node] + 1, False),
                (left_children[node], False),
            )
        else:
            right, left = ranks.pop(), ranks.pop()
            selected = (
                (columns[features[node]] > thresholds[node])
                .view(np.uint8)
                .astype(rank_type, copy=False)
            )
            right -= left
            selected *= right
            selected += left
            ranks.append(selected)
    return np.take(leaves, np.broadcast_to(ranks[0], block.dense.shape[1]))


def _dealt_to_leaves(tree: Trees, block: ColumnarBlock) -> np.ndarray:
    """Find each row's leaf by partitioning the rows at each node; faster than level-wise traversal for large blocks."""
    columns = _get_tree_columns(tree, block)
    row_count = block.dense.shape[1]
    left_children = tree.left.tolist()
    features = tree.feature.tolist()
    nodes = np.empty(row_count, np.int64)
    stack = [(0, np.arange(row_count))]
    while stack:
        node, rows = stack.pop()
        if left_children[node] == LEAF:
            nodes[rows] = node
        else:
            is_above = columns[features[node]].take(rows) > tree.threshold[node]
            stack += (left_children[node], rows.compress(~is_above)), (
                left_children[node] + 1,
                rows.compress(is_above),
            )
    return nodes


def predict_leaves(trees: Trees, block: ColumnarBlock) -> Iterator[np.ndarray]:
    """Yield one array per tree with the leaf node index of every row."""
    row_count, node_offset = block.dense.shape[1], 0
    if 2 * row_count > _TRAVERSALS_PER_BATCH:
        for root, tree in zip(trees.roots, chunk_trees(trees)):
            is_small_tree = (
                len(tree.left) // 2 * block.dense.itemsize <= _BYTES_COMPARED_PER_ROW
            )
            yield root + (
                _find_leaves_by_column if is_small_tree else _dealt_to_leaves
            )(tree, block)
        return
    for batch in chunk_trees(trees, _TRAVERSALS_PER_BATCH // row_count):
        is_split = batch.left != LEAF
        used_features = np.unique(batch.feature[is_split])
        matrix = _densify(block, used_features)
        offsets = used_features.searchsorted(batch.feature) * row_count
        nodes = batch.roots.repeat(row_count)
        active = np.flatnonzero(is_split[nodes])
        current, rows = nodes[active], active % row_count
        while len(active):
            current = batch.left.take(current) + (
                matrix.take(offsets.take(current) + rows)
                > batch.threshold.take(current)
            )
            nodes[active] = current
            remaining = np.flatnonzero(is_split.take(current))
            active = active.take(remaining)
            current = current.take(remaining)
            rows = rows.take(remaining)
        yield from node_offset + nodes.reshape(-1, row_count)
        node_offset += len(batch.left)
