"""Executor-side steps of a boosting pass: build sparse histograms, merge them, and find the best splits.

A *cell* is one bin of one feature in one node. A histogram covers one model and one feature range, and is a
tuple of three arrays: the sorted keys of the non-empty cells, the residual sum and row count of each such cell,
and the same two totals per node. Empty cells, including absent terms, are never stored or transferred.
A large band fills most cells of its dense features, so those use one dense *grid* per bundle instead: the cell keys,
the sums and counts with shape nodes × cells, and the node totals. Grid values are suffix sums within each feature.

Residuals are accumulated as integers. Integer sums are exact, so the trees are independent of both row
partitioning and task completion order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np

from listingflow.arrays import concat_ranges, run_start_indices
from listingflow.models.bundles import FeatureBundle
from listingflow.models.trees import ColumnarBlock, Trees, predict_leaves

# Fixed-point precision: the label range spans 2 ** RESIDUAL_BITS units.
RESIDUAL_BITS = 24
# Within a task, a sum (high bits) and a count (low bits) are packed into one int64, so one addition updates both.
COUNT_BITS = 19
# Sentinel range with no features. Its totals hold the per-leaf totals, followed by the squared validation error.
TOTALS_RANGE = (0, 0)
# The range (BUNDLE_MARKER, k) refers to the features of a band's k-th bundle.
BUNDLE_MARKER = -1

_BIN_BITS, _NODE_SHIFT = 8, 40
# Up to this many possible cells per entry, aggregating into a dense array is faster than sorting.
_CELLS_PER_ENTRY = 16
# A node of at least this size typically has more rows than a bundle has bin combinations.
_LARGE_NODE_MIN_ROWS = 1 << 10

type FeatureRange = tuple[int, int]
type Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]
type Grid = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Band(NamedTuple):
    """The binned rows of one partition. ``held_out`` and ``residuals`` have shape models × rows."""

    columns: tuple
    bin_starts: np.ndarray
    row_hashes: np.ndarray
    held_out: np.ndarray
    residuals: np.ndarray
    bundles: tuple[tuple, ...] = ()


class SplitRequest(NamedTuple):
    """One model's request for a pass: find the best split for each ``searched`` node of its ``trees``.

    The leading trees are complete but not yet subtracted from the cached residuals. The rest are still growing, and
    each trains on a ``row_share`` fraction of the rows, sampled with its seed in ``row_draws``. A node may split on a
    feature if its :func:`hash_features` value under the node's seed in ``feature_draws`` is at most the node's
    threshold in ``feature_cuts``.
    """

    model: int
    trees: Trees
    searched: np.ndarray
    row_draws: np.ndarray
    row_share: float
    feature_draws: np.ndarray | None
    feature_cuts: np.ndarray | None
    dense_features: np.ndarray
    uses_terms: bool
    min_leaf_rows: int
    l1: float
    l2: float


def hash_features(features: np.ndarray, seeds: np.ndarray | np.uint64) -> np.ndarray:
    """Return a seeded pseudorandom hash of each feature index."""
    mixed = (features.astype(np.uint64) + 1) * seeds
    return (mixed ^ mixed >> 32) * seeds


def soft_threshold(sums: np.ndarray, l1: float) -> np.ndarray:
    """Shrink residual sums towards zero by the L1 penalty."""
    return sums - sums.clip(-l1, l1) if l1 else sums


def _unpack_sums_and_counts(packed: np.ndarray) -> np.ndarray:
    return np.stack((packed >> COUNT_BITS, packed & (1 << COUNT_BITS) - 1))


def _sum_by_sorted_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_starts = run_start_indices(keys)
    return keys.take(run_starts), np.add.reduceat(values, run_starts, axis=-1)


def _added_by_cell(
    cells: np.ndarray, packed: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    if cell_count > _CELLS_PER_ENTRY * len(cells):
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        nonzero = np.flatnonzero(packed != 0)
        index_bits = len(cells).bit_length()
        sorted_keys = np.sort(cells.take(nonzero) << index_bits | nonzero)
        return _sum_by_sorted_key(
            sorted_keys >> index_bits, packed.take(sorted_keys & (1 << index_bits) - 1)
        )
    totals = np.zeros(cell_count, np.int64)
    np.add.at(totals, cells, packed)
    nonempty_cells = np.flatnonzero(totals != 0)
    return nonempty_cells, totals.take(nonempty_cells)


class _NodeAssignments(NamedTuple):
    """Training rows in searched nodes: each row's index, its node's position in ``searched``, and its packed residual."""

    rows: np.ndarray
    places: np.ndarray
    amounts: np.ndarray


def _assign_rows_to_nodes(
    band: Band, request: SplitRequest
) -> tuple[list[_NodeAssignments], np.ndarray, np.ndarray]:
    """Return each growing tree's assignments, the packed leaf totals, and the validation errors before those trees."""
    trees = request.trees
    held_out = band.held_out[request.model]
    residuals = band.residuals[request.model].copy()
    leaf_totals = np.zeros(len(trees.left), np.int64)
    node_positions = np.full(len(trees.left), -1)
    node_positions[request.searched] = np.arange(len(request.searched))
    leaves_per_tree = predict_leaves(trees, ColumnarBlock(*band.columns))
    assignments = []
    for leaves in islice(leaves_per_tree, len(trees.roots) - len(request.row_draws)):
        residuals -= trees.value.take(leaves)
    errors = np.rint(residuals[held_out])
    for leaves, seed in zip(leaves_per_tree, request.row_draws):
        rows = np.flatnonzero(
            ~held_out & (band.row_hashes * seed >> 32 < request.row_share * 2**32)
        )
        quantized = (
            np.rint(residuals.take(rows))
            .clip(-2 << RESIDUAL_BITS, 2 << RESIDUAL_BITS)
            .astype(np.int64)
        )
        nodes = leaves.take(rows)
        packed = quantized << COUNT_BITS | 1
        np.add.at(leaf_totals, nodes, packed)
        positions = node_positions.take(nodes)
        searched = np.flatnonzero(positions >= 0)
        assignments.append(
            _NodeAssignments(
                rows.take(searched), positions.take(searched), packed.take(searched)
            )
        )
        residuals -= trees.value.take(leaves)
    return assignments, leaf_totals, errors


def _pivot_assignments_by_row(
    visits: list[_NodeAssignments], row_count: int
) -> np.ndarray:
    """Return node positions and packed residuals, each with shape rows × trees and 0 for unassigned rows."""
    tables = np.zeros((2, row_count, len(visits)), np.int64)
    for tree, assigned in enumerate(visits):
        tables[0, assigned.rows, tree], tables[1, assigned.rows, tree] = (
            assigned.places,
            assigned.amounts,
        )
    return tables


def _filter_assignments(
    node_mask: np.ndarray, visits: list[_NodeAssignments]
) -> tuple[np.ndarray, list[_NodeAssignments]]:
    """Return the positions of the nodes in ``node_mask`` and their assignments, reindexed within that subset."""
    new_positions = node_mask.cumsum() - 1
    filtered = []
    for rows, positions, packed in visits:
        selected = np.flatnonzero(node_mask.take(positions))
        filtered.append(
            _NodeAssignments(
                rows.take(selected),
                new_positions.take(positions.take(selected)),
                packed.take(selected),
            )
        )
    return np.flatnonzero(node_mask), filtered


class _GridBuilder:
    """Builds a band's grids for one request. Large nodes are aggregated by bin combination, small ones by feature."""

    def __init__(
        self,
        band: Band,
        request: SplitRequest,
        visits: list[_NodeAssignments],
        totals: np.ndarray,
    ):
        self._band = band
        self._features = request.dense_features
        self._totals = totals
        self._crowded, self._crowded_visits = _filter_assignments(
            totals[1] >= _LARGE_NODE_MIN_ROWS, visits
        )
        self._others, small_node_assignments = _filter_assignments(
            totals[1] < _LARGE_NODE_MIN_ROWS, visits
        )
        self._rows, positions, self._amounts = map(
            np.concatenate, zip(*small_node_assignments)
        )
        self._node_and_bin = (positions << _BIN_BITS).astype("<i8", copy=False)

    def _by_combination(self, bundle: FeatureBundle) -> np.ndarray:
        """Return packed totals as large nodes × combinations, with a leading zero column for bins past the last observed."""
        joint_totals = np.zeros(
            (1 + bundle.bins.shape[1], len(self._crowded)), np.int64
        )
        offsets = (bundle.codes.astype(np.intp) + 1) * len(self._crowded)
        for rows, positions, packed in self._crowded_visits:
            np.add.at(joint_totals.ravel(), offsets.take(rows) + positions, packed)
        return joint_totals.T.copy()

    def _by_bin(self, feature: int) -> np.ndarray:
        """Return packed totals as small nodes × bins."""
        bin_totals = np.zeros((len(self._others), 1 << _BIN_BITS), np.int64)
        self._node_and_bin.view(np.uint8)[::8] = (
            ColumnarBlock(*self._band.columns).dense[feature].take(self._rows)
        )
        np.add.at(bin_totals.ravel(), self._node_and_bin, self._amounts)
        return bin_totals

    def grid(self, bundle: FeatureBundle) -> Grid:
        """Build the grid for the features of ``bundle`` that the model may use."""
        joint_totals = self._by_combination(bundle)
        feature_mask = np.isin(bundle.features, self._features)
        features = bundle.features[feature_mask]
        starts = self._band.bin_starts
        sizes = starts[features + 1] - starts[features]
        packed = np.empty((self._totals.shape[1], sizes.sum()), np.int64)
        for feature, bins, size, end in zip(
            features, bundle.bins[feature_mask], sizes, sizes.cumsum()
        ):
            reversed_view = packed[:, end - size : end][:, ::-1]
            cumulative = joint_totals.take(
                np.append(0, 1 + bins.argsort(kind="stable")[::-1]), axis=1
            ).cumsum(axis=1)
            reversed_view[self._crowded] = cumulative.take(
                np.bincount(bins, minlength=size)[::-1].cumsum(), axis=1
            )
            reversed_view[self._others] = self._by_bin(feature)[
                :, size - 1 :: -1
            ].cumsum(axis=1)
        counts = packed.astype(np.int32) & (1 << COUNT_BITS) - 1
        packed >>= COUNT_BITS
        return concat_ranges(features << _BIN_BITS, sizes), packed, counts, self._totals


def _is_grid(histogram: Histogram | Grid) -> bool:
    return len(histogram) == 4


def build_histograms(
    band: Band, request: SplitRequest, ranges: Iterable[FeatureRange]
) -> Iterator[Histogram | Grid]:
    """Yield a band's histogram for each feature range. Each tree uses the residuals left by all preceding trees."""
    columns, (assignments, leaf_totals, errors) = ColumnarBlock(
        *band.columns
    ), _assign_rows_to_nodes(band, request)
    totals = _unpack_sums_and_counts(leaf_totals[request.searched])
    pivot_by_row = cache(
        partial(_pivot_assignments_by_row, assignments, len(band.row_hashes))
    )
    get_grid_builder = cache(partial(_GridBuilder, band, request, assignments, totals))

    @cache
    def concat_assignments() -> tuple[np.ndarray, ...]:
        rows, positions, packed = map(np.concatenate, zip(*assignments))
        return (
            rows,
            positions,
            packed,
            (positions << _BIN_BITS).astype("<i8", copy=False),
        )

    for low, high in ranges:
        if (low, high) == TOTALS_RANGE:
            squared_error = np.sum(np.divmod(errors**2, 1 << RESIDUAL_BITS), axis=1)
            yield leaf_totals[:0], totals[:, :0], np.column_stack(
                (_unpack_sums_and_counts(leaf_totals), squared_error)
            )
            continue
        if low == BUNDLE_MARKER:
            yield get_grid_builder().grid(FeatureBundle(*band.bundles[high]))
            continue
        assigned_rows, node_positions, packed_residuals, node_and_bin = (
            concat_assignments()
        )
        if high == low + 1 and low in request.dense_features:
            # Across single-feature dense ranges, only the lowest byte of each cell index differs.
            node_and_bin.view(np.uint8)[::8] = columns.dense[low].take(assigned_rows)
            cells, packed = _added_by_cell(
                node_and_bin, packed_residuals, len(request.searched) << _BIN_BITS
            )
            keys = (
                cells >> _BIN_BITS << _NODE_SHIFT
                | low << _BIN_BITS
                | cells & (1 << _BIN_BITS) - 1
            )
            yield keys, _unpack_sums_and_counts(packed), totals
            continue
        starts = band.bin_starts[low : high + 1] - band.bin_starts[low]
        bin_count = int(starts[-1])
        sizes = np.diff(starts)
        if low < len(columns.dense):
            features = request.dense_features[
                slice(*request.dense_features.searchsorted((low, high)))
            ]
            cells = (
                columns.dense[features].take(assigned_rows, axis=1)
                + node_positions * bin_count
            )
            cells += starts[features - low, None]
            packed = np.tile(packed_residuals, len(features))
        else:
            entries = slice(
                *columns.features.searchsorted(
                    np.array((low, high), columns.features.dtype)
                )
            )
            cells, packed = (
                table.take(columns.rows[entries], axis=0) for table in pivot_by_row()
            )
            cells *= bin_count
            cells += (
                starts[columns.features[entries] - low] + columns.values[entries]
            )[:, None]
        cells, packed = _added_by_cell(
            cells.ravel(), packed.ravel(), len(request.searched) * bin_count
        )
        feature_and_bin = ((np.arange(low, high) << _BIN_BITS) - starts[:-1]).repeat(
            sizes
        ) + np.arange(bin_count)
        nodes = cells // bin_count
        yield nodes << _NODE_SHIFT | feature_and_bin.take(
            cells - nodes * bin_count
        ), _unpack_sums_and_counts(packed), totals


def unpack_totals(totals: np.ndarray) -> tuple[np.ndarray, float]:
    """Split the totals of ``TOTALS_RANGE`` into the per-leaf totals and the squared validation error."""
    return totals[:, :-1], totals[0, -1] * (1 << RESIDUAL_BITS) + totals[1, -1]


def merged[H: (Histogram, Grid)](first: H, second: H) -> H:
    """Merge two histograms or two grids by adding their sums and counts."""
    if _is_grid(first):
        return first[0], *(
            np.add(*pair, dtype=np.int64) for pair in zip(first[1:], second[1:])
        )
    keys, cell_totals = (
        np.concatenate(pair, axis=-1) for pair in zip(first[:2], second[:2])
    )
    order = keys.argsort(kind="stable")
    return (
        *_sum_by_sorted_key(keys.take(order), cell_totals.take(order, axis=-1)),
        first[2] + second[2],
    )


def _grid_split_candidates(grid: Grid, request: SplitRequest) -> tuple[np.ndarray, ...]:
    """Return the node, cell, and right-child sum and count of every valid split in a grid."""
    cells, sums, counts, (_, node_counts) = grid
    max_right_counts = (node_counts - request.min_leaf_rows).astype(counts.dtype)
    is_valid = (counts >= request.min_leaf_rows) & (counts <= max_right_counts[:, None])
    # Skip empty cells, which would duplicate the next cell's split.
    is_valid[:, :-1] &= counts[:, :-1] != counts[:, 1:]
    if request.feature_draws is not None:
        features, sizes = np.unique(cells >> _BIN_BITS, return_counts=True)
        feature_hashes = hash_features(features, request.feature_draws[:, None])
        is_valid &= (feature_hashes <= request.feature_cuts[:, None]).repeat(
            sizes, axis=1
        )
    valid_indices = np.flatnonzero(is_valid)
    nodes = valid_indices // max(len(cells), 1)
    return (
        nodes,
        cells.take(valid_indices - nodes * len(cells)),
        sums.take(valid_indices),
        counts.take(valid_indices),
    )


def _histogram_split_candidates(
    histogram: Histogram, request: SplitRequest
) -> tuple[np.ndarray, ...]:
    """Return the node, cell key, and right-child sum and count of every valid split in a sparse histogram."""
    keys, cell_totals, (_, node_counts) = histogram
    run_starts = run_start_indices(keys >> _BIN_BITS)
    lengths = np.diff(run_starts, append=len(keys))
    cumulative = cell_totals.cumsum(axis=1)
    sums, counts = (
        cumulative[:, run_starts + lengths - 1].repeat(lengths, axis=1)
        - cumulative
        + cell_totals
    )
    nodes = keys >> _NODE_SHIFT
    left_counts = node_counts.take(nodes) - counts
    is_valid = np.minimum(counts, left_counts) >= request.min_leaf_rows
    if request.feature_draws is not None:
        feature_hashes = hash_features(
            keys[run_starts] % (1 << _NODE_SHIFT) >> _BIN_BITS,
            request.feature_draws[nodes[run_starts]],
        )
        is_valid &= (feature_hashes <= request.feature_cuts[nodes[run_starts]]).repeat(
            lengths
        )
    valid_indices = np.flatnonzero(is_valid)
    return tuple(array.take(valid_indices) for array in (nodes, keys, sums, counts))


def find_best_splits(histogram: Histogram | Grid, request: SplitRequest) -> np.ndarray:
    """Find each node's best split in a fully merged histogram. A split sends a bin and all higher bins to the right.

    Returns five values per searched node: the gain (0 if there is no split), the feature, the last bin that goes left,
    and the right child's residual sum and row count. Ties are broken by the lowest feature, then the lowest bin.
    """
    get_candidates = (
        _grid_split_candidates if _is_grid(histogram) else _histogram_split_candidates
    )
    (nodes, cells, sums, counts), (node_sums, node_counts) = (
        get_candidates(histogram, request),
        histogram[-1],
    )
    left_counts = node_counts.take(nodes) - counts

    def score(total: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.square(soft_threshold(total, request.l1), dtype=float) / (
            count + request.l2
        )

    scores = score(sums, counts) + score(node_sums.take(nodes) - sums, left_counts)
    run_starts = run_start_indices(nodes)
    best_indices = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, run_starts).repeat(
            np.diff(run_starts, append=len(nodes))
        )
    )
    best_indices = best_indices[best_indices.searchsorted(run_starts)]
    nodes = nodes[run_starts]
    gains = scores[best_indices] - (1 + 1e-9) * score(
        node_sums[nodes], node_counts[nodes]
    )
    features, bins = np.divmod(cells[best_indices] % (1 << _NODE_SHIFT), 1 << _BIN_BITS)
    splits = np.zeros((5, len(node_sums)))
    splits[:, nodes] = (
        gains.clip(0),
        features,
        bins - 1,
        sums[best_indices],
        counts[best_indices],
    )
    return splits


def merge_best_splits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keep the better split per node from the :func:`find_best_splits` results of two feature ranges."""
    return np.where(
        (first[0] > second[0]) | (first[0] == second[0]) & (first[1] < second[1]),
        first,
        second,
    )
