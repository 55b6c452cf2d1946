"""Approximate inverse Hessian for linear models with too many features to hold the full matrix.

On text data, convergence is slowed by terms that almost always co-occur, such as a phrase and its words. Sorting the
features by the MinHash of their rows (Broder, 1997) makes such terms adjacent. The ordering is split into small groups
of consecutive features, and each group's diagonal block of the Hessian is inverted exactly. Averaging over a few
independent orderings lets terms separated in one share a group in another. This is an additive Schwarz preconditioner.

The group matrices are aggregated by group range and inverted on the executors. The size of the inverses is bounded
regardless of the row count, and they are collected to the driver only for models with few features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from listingflow.arrays import concat_ranges, run_start_indices
from listingflow.models.least_squares import Block, SharedRows

_NUM_ORDERINGS = 3
_MAX_GROUP_SIZE = 32
# Memory budget for the inverses of all problems. The group size is reduced to fit it.
_INVERSE_BYTES = 128 << 20
_GROUPS_PER_RANGE = 128
_ENTRIES_AT_ONCE = 1 << 16
# Damping adds these fractions of each diagonal entry and of the median entry, keeping collinear groups invertible.
_OWN_DAMPING, _COMMON_DAMPING = 1e-4, 1e-2


class FeatureGroups(NamedTuple):
    """Each feature's position in every ordering (orderings x features). ``size`` consecutive positions form a group."""

    places: np.ndarray
    size: int

    @property
    def per_order(self) -> int:
        """The number of groups per ordering; the last group may be incomplete."""
        return -(-self.places.shape[1] // self.size)


class InverseHessian(NamedTuple):
    """The inverse of each group's Hessian block (orderings x groups x size x size) for a single problem."""

    groups: FeatureGroups
    inverses: np.ndarray

    @classmethod
    def of(cls, groups: FeatureGroups, inverses: np.ndarray) -> InverseHessian:
        """Build an instance from the inverses of all groups, concatenated by ordering."""
        return cls(
            groups, inverses.reshape(_NUM_ORDERINGS, -1, groups.size, groups.size)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply a vector by the approximate inverse, which is symmetric and positive definite."""
        grouped = np.zeros(
            (_NUM_ORDERINGS, self.groups.per_order * self.groups.size), np.float32
        )
        np.put_along_axis(grouped, self.groups.places, vector, axis=1)
        solved = (
            self.inverses @ grouped.reshape(_NUM_ORDERINGS, -1, self.groups.size, 1)
        ).reshape(_NUM_ORDERINGS, -1)
        return np.take_along_axis(solved, self.groups.places, axis=1).mean(
            axis=0, dtype=np.float64
        )


def group_features(shared: SharedRows) -> FeatureGroups:
    """Group co-occurring features in one pass. The result does not depend on how the rows are partitioned."""
    num_problems, width = shared.shape
    max_hash = np.iinfo(np.uint64).max

    def compute_minhashes(block: Block) -> np.ndarray:
        minhashes = np.full((_NUM_ORDERINGS, width), max_hash, np.uint64)
        for ordering, ordering_hashes in enumerate(minhashes):
            feature_hashes = np.random.default_rng(ordering).integers(
                max_hash, size=width, dtype=np.uint64
            )
            row_hashes = np.add.reduceat(
                feature_hashes[block.columns], block.lengths.cumsum() - block.lengths
            )
            np.minimum.at(
                ordering_hashes, block.columns, row_hashes.repeat(block.lengths)
            )
        return minhashes

    orderings = shared.total(
        compute_minhashes, 8 * _NUM_ORDERINGS * width, np.minimum
    ).argsort(axis=1, kind="stable")
    group_size = np.clip(
        _INVERSE_BYTES // (4 * num_problems * _NUM_ORDERINGS * width),
        1,
        min(width, _MAX_GROUP_SIZE),
    )
    return FeatureGroups(orderings.argsort(axis=1).astype(np.int32), int(group_size))


def _compute_group_hessians(
    groups: FeatureGroups, block: Block, curvatures: np.ndarray
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield a row block's partial Hessians (problems x groups x size x size), keyed by ordering and group range."""
    size = groups.size
    row_indices = np.arange(len(block.lengths)).repeat(block.lengths)
    for ordering, feature_positions in enumerate(groups.places):
        sort_order = (feature_positions[block.columns] // size).argsort(kind="stable")
        positions = feature_positions[block.columns[sort_order]].astype(np.int64)
        rows = row_indices[sort_order]
        values = block.values[sort_order]
        group_ids = positions // size
        # Each entry is multiplied by the entries in the same row and group, which are contiguous after sorting.
        starts = run_start_indices(group_ids * len(block.lengths) + rows)
        lengths = np.diff(starts, append=len(rows))
        starts = starts.repeat(lengths)
        lengths = lengths.repeat(lengths)
        for first_group in range(0, groups.per_order, _GROUPS_PER_RANGE):
            num_groups = min(_GROUPS_PER_RANGE, groups.per_order - first_group)
            hessians = np.zeros((len(curvatures), num_groups * size * size), np.float32)
            begin, end = group_ids.searchsorted([first_group, first_group + num_groups])
            for offset in range(begin, end, _ENTRIES_AT_ONCE):
                entries = np.arange(offset, min(offset + _ENTRIES_AT_ONCE, end))
                left = entries.repeat(lengths[entries])
                right = concat_ranges(starts[entries], lengths[entries])
                flat_indices = (
                    positions[left] - first_group * size
                ) * size + positions[right] % size
                products = values[left] * values[right]
                pair_rows = rows[left]
                for hessian, row_curvatures in zip(hessians, curvatures):
                    hessian += np.bincount(
                        flat_indices, products * row_curvatures[pair_rows], len(hessian)
                    )
            yield (ordering, first_group), hessians.reshape(-1, num_groups, size, size)


def _invert_damped(penalty: float, matrices: np.ndarray) -> np.ndarray:
    damped = matrices.astype(np.float64)
    for diagonals in np.einsum("pgii->pgi", damped):
        median = np.median(diagonals[diagonals > 0]) if diagonals.any() else 1.0
        diagonals += penalty + _OWN_DAMPING * diagonals + _COMMON_DAMPING * median
    return np.linalg.inv(damped).astype(np.float32)


def inverse_ranges(
    shared: SharedRows,
    groups: FeatureGroups,
    curvatures_of: Callable[[Block], np.ndarray],
    penalty: float,
) -> RDD[tuple[tuple[int, int], np.ndarray]]:
    """Invert each group's block of ``X.T @ diag(curvature) @ X + penalty * I`` for every problem.

    The result is keyed by ordering and group range. ``curvatures_of`` returns the second derivative of the loss for
    each row in a row block (problems x rows).
    """
    hessians = shared.totals_by_key(
        lambda block: _compute_group_hessians(groups, block, curvatures_of(block))
    )
    return hessians.mapValues(partial(_invert_damped, penalty))


def inverse_hessians(
    shared: SharedRows,
    groups: FeatureGroups,
    curvatures_of: Callable[[Block], np.ndarray],
    penalty: float,
) -> list[InverseHessian]:
    """Collect :func:`inverse_ranges` to the driver in one pass and return one approximate inverse per problem."""
    inverses_by_range = inverse_ranges(
        shared, groups, curvatures_of, penalty
    ).collectAsMap()
    inverses = np.concatenate(
        [inverses_by_range[key] for key in sorted(inverses_by_range)], axis=1
    )
    return [
        InverseHessian.of(groups, problem_inverses) for problem_inverses in inverses
    ]
