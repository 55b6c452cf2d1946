"""Best-first tree growth (Shi, 2007) that searches all new leaves for splits in a single pass.

The standard algorithm splits the leaf with the highest gain, searches its two children and repeats, which takes one
pass per leaf. This version searches the children of *all* splits that the priority queue would select given the gains
known so far. A split found later can push others past the leaf limit but can never restore a pruned one, so one pass
per level produces exactly the same tree as the standard algorithm.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from listingflow.models.trees import LEAF, Trees

_ROOT = np.zeros(1, np.int64)


class GrowingTree(NamedTuple):
    """A partially grown tree: its node arrays, split gains, the leaves to search next, and their depth."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    unsearched: np.ndarray
    depth: int

    @classmethod
    def planted(cls) -> GrowingTree:
        """Create a tree with a single leaf that predicts zero."""
        return cls(
            np.zeros(1, np.int32),
            np.zeros(1, np.uint8),
            _ROOT + LEAF,
            np.zeros(1),
            np.zeros(1),
            _ROOT,
            0,
        )

    @property
    def tree(self) -> Trees:
        """The tree grown so far."""
        return Trees(_ROOT, *self[:4])

    def split(
        self,
        nodes: np.ndarray,
        splits: np.ndarray,
        child_values: np.ndarray,
        can_grow: np.ndarray,
        max_leaves: int,
    ) -> GrowingTree:
        """Apply ``splits`` (gain, feature, threshold) to ``nodes``. The other two arrays are nodes x (left, right)."""
        children = len(self.left) + np.arange(child_values.size)
        feature, threshold, left, gain = (
            np.concatenate((array, np.full(len(children), fill_value, array.dtype)))
            for array, fill_value in (
                (self.feature, 0),
                (self.threshold, 0),
                (self.left, LEAF),
                (self.gain, 0),
            )
        )
        gain[nodes], feature[nodes], threshold[nodes] = splits
        left[nodes] = children[::2]
        value = np.append(self.value, child_values)
        unsearched = children[can_grow.ravel()]
        new_tree = GrowingTree(
            feature, threshold, left, value, gain, unsearched, self.depth + 1
        )
        return (
            new_tree
            if (len(left) + 1) // 2 < max_leaves
            else _prune_best_first(new_tree, max_leaves - 1)
        )


def _prune_best_first(tree: GrowingTree, num_splits: int) -> GrowingTree:
    """Prune the tree to the first ``num_splits`` splits selected by a priority queue of leaves, highest gain first."""
    left_children = tree.left.tolist()
    gains = tree.gain.tolist()
    queue, split_nodes = [(-gains[0], 0)], []
    while len(split_nodes) < num_splits:
        split_nodes.append(heapq.heappop(queue)[1])
        for child in (
            left_children[split_nodes[-1]],
            left_children[split_nodes[-1]] + 1,
        ):
            if left_children[child] != LEAF:
                heapq.heappush(queue, (-gains[child], child))

    children = tree.left[split_nodes, None] + np.arange(2)
    retained_nodes = np.sort(np.append(_ROOT, children))
    left = np.full(len(left_children), LEAF)
    left[split_nodes] = retained_nodes.searchsorted(children[:, 0])
    # Skip the children of the last selected split: they could only be split after the leaf limit is reached.
    unsearched = retained_nodes.searchsorted(
        np.intersect1d(tree.unsearched, children[:-1])
    )
    return GrowingTree(
        *(array[retained_nodes] for array in tree._replace(left=left)[:5]),
        unsearched,
        tree.depth,
    )
