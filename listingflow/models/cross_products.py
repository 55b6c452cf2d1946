"""Single-scan ridge regression for rows with hundreds of dense features.

Such rows are too large to cache and too slow to re-read on every solver iteration. The solver only needs their summed
cross products (the Gram matrix), so each partition computes partial sums and Spark merges them with a tree reduction.
The size of the result is bounded by the number of features, regardless of the row count.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from listingflow.functions.vectors import vector_parts
from listingflow.models.descent import iter_minibatches
from listingflow.models.least_squares import RidgeProblems
from listingflow.runtime import reduce_in_a_tree

# Size limit for the cross products of all features with the dense features.
MAX_PRODUCT_BYTES = 64 << 20

_ROWS_PER_BATCH = 512

# Co-occurring sparse feature pairs, keyed by first * width + second, and the sum of products for each pair.
type Pairs = tuple[np.ndarray, np.ndarray]


def cross_product_bytes(features: int, num_dense_features: int) -> int:
    """Return the size in bytes of the cross products of all features with the dense features, intercept and label."""
    return 8 * (features + 1) * (num_dense_features + 2)


def _merged(*partials: Pairs) -> Pairs:
    keys, sums = map(np.concatenate, zip(*partials))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, sums)


def _densify(
    rows: pa.RecordBatch, head: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix of the first ``head`` columns and the label, the other nonzero column indices, and their matrix."""
    indices, values, labels = rows.columns
    row_indices = np.arange(len(rows)).repeat(values.value_lengths())
    col_indices = indices.flatten().to_numpy() + 1
    data = values.flatten().to_numpy()
    dense = np.zeros((len(rows), head + 1))
    dense[row_indices, col_indices.clip(max=head)] = data
    dense[:, 0], dense[:, head] = 1, np.asarray(labels)
    sparse_entries = np.flatnonzero((col_indices >= head) & (data != 0))
    active_cols, inverse = np.unique(
        col_indices[sparse_entries].astype(np.int64), return_inverse=True
    )
    sparse = np.zeros((len(rows), len(active_cols)))
    sparse[row_indices[sparse_entries], inverse] = data[sparse_entries]
    return dense, active_cols, sparse


def _compute_partial_products(
    width: int, head: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    products = np.zeros((width, head + 1))
    pairs = (np.zeros(0, np.int64), np.zeros(0))
    for batch in batches:
        batch_pairs = []
        for minibatch in iter_minibatches(batch, _ROWS_PER_BATCH):
            dense, active_cols, sparse = _densify(minibatch, head)
            products[:head] += (dense.T @ dense)[:head]
            products[active_cols] += sparse.T @ dense
            sparse_gram = sparse.T @ sparse
            left, right = sparse_gram.nonzero()
            batch_pairs.append(
                (
                    active_cols[left] * width + active_cols[right],
                    sparse_gram[left, right],
                )
            )
        pairs = _merged(pairs, *batch_pairs)
    yield pa.record_batch({"sums": [pickle.dumps((products, pairs))]})


def _add_partial_products(
    first: tuple[np.ndarray, Pairs], second: tuple[np.ndarray, Pairs]
) -> tuple[np.ndarray, Pairs]:
    return first[0] + second[0], _merged(first[1], second[1])


class CrossProducts(RidgeProblems):
    """Ridge problems that each use all rows. The first ``num_dense_features`` features are dense, the rest sparse."""

    def __init__(
        self, rows: DataFrame, num_problems: int, features: int, num_dense_features: int
    ):
        self.shape = (num_problems, 1 + features)
        arrays_df = rows.select(*vector_parts("features"), expr("double(label)")).toDF(
            "columns", "values", "label"
        )
        partials_df = arrays_df.mapInArrow(
            partial(_compute_partial_products, 1 + features, 1 + num_dense_features),
            "sums binary",
        )
        partials_rdd = partials_df.rdd.map(lambda row: pickle.loads(row.sums))
        products, (keys, self._pair_sums) = reduce_in_a_tree(
            partials_rdd,
            _add_partial_products,
            cross_product_bytes(features, num_dense_features),
        )
        self._with_dense = products[:, :-1]
        self._with_label = products[:, -1]
        self._firsts, self._seconds = np.divmod(keys, 1 + features)

    def exact_solution(
        self, alpha: float, feature_indices: Sequence[int]
    ) -> np.ndarray:
        """Solve the ridge normal equations for a subset of the dense features.

        Returns the intercept followed by one coefficient per feature, with 0 for features outside the subset.
        """
        active_cols = np.append(0, np.array(feature_indices, int) + 1)
        solution = np.zeros(self.shape[1])
        hessian = self._with_dense[np.ix_(active_cols, active_cols)] + alpha * np.diag(
            active_cols > 0
        )
        if (
            not np.isfinite(hessian).all()
            or not np.isfinite(self._with_label[active_cols]).all()
        ):
            raise ValueError("features and labels must be finite numbers")
        solution[active_cols] = np.linalg.lstsq(hessian, self._with_label[active_cols])[
            0
        ]
        return solution

    def _at_best_constant(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width, head = self._with_dense.shape
        mean_label = self._with_label[0] / self._with_dense[0, 0]
        is_diagonal = self._firsts == self._seconds
        hessian_diag = np.pad(self._with_dense.diagonal(), (0, width - head))
        hessian_diag[self._firsts[is_diagonal]] = self._pair_sums[is_diagonal]
        coefs = mean_label * (np.arange(width) == 0)
        residual = self._with_label - mean_label * self._with_dense[:, 0]
        return tuple(
            np.tile(array, (self.shape[0], 1))
            for array in (coefs, residual, hessian_diag)
        )

    def _effect_of(self, steps: np.ndarray) -> np.ndarray:
        width, head = self._with_dense.shape
        products = steps[:, :head] @ self._with_dense.T
        products[:, :head] += steps[:, head:] @ self._with_dense[head:]
        return products + [
            np.bincount(self._firsts, self._pair_sums * step[self._seconds], width)
            for step in steps
        ]
