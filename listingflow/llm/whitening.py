"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Each partition maintains an eigendecomposition of its rows through centred rank-one updates, and a tree reduction merges
these decompositions with further updates. A second pass over all rows computes the covariance along the leading
directions, and a Rayleigh-Ritz step removes the rounding error accumulated by the updates. Tasks and the driver hold
only one batch of rows and a few d x d matrices, where d is the vector dimension, and no row is shuffled by value.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    size,
)

from listingflow.arrays import to_lists, to_matrix
from listingflow.llm.spectrum import Spectrum, combined, empty_spectrum, with_rows
from listingflow.runtime import tree_sum, reduce_in_a_tree
from listingflow.sources.files import read_json, write_json

# Number of extra directions refined alongside the requested ones, in case their variances are nearly equal.
_OVERSAMPLING_DIRECTIONS = 8
# A variance below this fraction of the largest is rounding error, so its direction cannot be scaled to unit variance.
_EPSILON = 1e-12


def is_finite_vector(vector_col: str) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite elements."""
    elements = col(vector_col).cast("array<double>")
    # These functions support codegen, unlike a higher-order function over the elements.
    # array_contains returns null if it finds no match and an element is null.
    is_bounded = (array_min(elements) > -np.inf) & (array_max(elements) < np.inf)
    return coalesce(is_bounded & ~array_contains(elements, np.nan), lit(False))


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the finite vectors of length ``dim``."""
    indices = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy() == dim)
    matrix = to_matrix(vectors.take(indices), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def _fold_partitions[R](
    df: DataFrame, vector_col: str, dim: int, fold: Callable[[Iterator[np.ndarray]], R]
) -> RDD[R]:
    """Apply ``fold`` to each partition's blocks of valid vectors, producing one result per partition."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_filter_valid_vectors(batch[0], dim)[1] for batch in batches)
        yield pa.record_batch({"result": [pickle.dumps(fold(filter(len, blocks)))]})

    results_df = df.select(col(vector_col).cast("array<double>")).mapInArrow(
        fold_partition, "result binary"
    )
    return results_df.rdd.map(lambda row: pickle.loads(row.result))


def _covariance_product(
    df: DataFrame, vector_col: str, centre: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and ``covariance @ directions`` in one pass, shifting rows by a ``centre`` near their mean."""

    def sum_moments(blocks: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros(np.add(directions.shape, 1))
        for block in blocks:
            centred = block - centre
            ones = np.ones(len(block))
            total += np.column_stack((centred, ones)).T @ np.column_stack(
                (centred @ directions, ones)
            )
        return total

    total = tree_sum(_fold_partitions(df, vector_col, len(centre), sum_moments))
    means = total / total[-1, -1]
    return centre + means[:-1, -1], means[:-1, :-1] - np.outer(
        means[:-1, -1], means[-1, :-1]
    )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening: the ``mean`` of ``count`` vectors and their principal ``directions``.

    The directions are columns, ordered by descending variance. ``residual`` is the largest
    ``norm(covariance @ direction - variance * direction)``, relative to the largest variance.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whitened(self, vector_col: str = "embedding") -> Column:
        """Return the whitened components as an array, or null if the vector is null, non-finite or the wrong length."""
        mean = self.mean
        projection = self.directions / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            indices, matrix = _filter_valid_vectors(vectors, len(mean))
            components = np.zeros((len(vectors), projection.shape[1]))
            null_mask = np.ones(len(vectors), bool)
            components[indices], null_mask[indices] = (
                matrix - mean
            ) @ projection, False
            return to_lists(components, null_mask)

        return project(col(vector_col).cast("array<double>"))

    def identity_error(self, df: DataFrame, whitened_col: str) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        identity = np.eye(len(self.variances))
        if not len(identity):
            return 0.0
        return float(
            abs(
                _covariance_product(
                    df, whitened_col, np.zeros(len(identity)), identity
                )[1]
                - identity
            ).max()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the whitening as a single JSON file."""
        write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a saved whitening."""
        payload = read_json(spark, path)
        fields = {
            name: np.array(value) if isinstance(value, list) else value
            for name, value in payload.items()
        }
        shape = len(fields["mean"]), len(fields["variances"])
        return cls(**fields | {"directions": fields["directions"].reshape(shape)})


def fit_whitening(
    df: DataFrame, num_components: int, vector_col: str = "embedding"
) -> Whitening:
    """Fit up to ``num_components`` principal components, using the population covariance (divisor n).

    Null, empty and non-finite vectors are skipped, as are those whose length is not the most common one (ties go to
    the longer). Duplicate rows are all counted, and other columns are ignored. Zero-variance directions are dropped,
    so an empty table, a single row or identical rows yield no components. Each direction is signed so that its
    largest-magnitude element is positive; directions with equal variance form an arbitrary orthogonal basis.
    """
    if num_components < 1:
        raise ValueError("at least one component must be asked for")
    widths_df = (
        df.filter(is_finite_vector(vector_col))
        .groupBy(size(vector_col).alias("width"))
        .count()
        .filter("width > 0")
    )
    mode_row = widths_df.orderBy(desc("count"), desc("width")).first()
    if mode_row is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    initial = empty_spectrum(mode_row.width)
    spectra = _fold_partitions(
        df,
        vector_col,
        mode_row.width,
        lambda blocks: tuple(reduce(with_rows, blocks, initial)),
    )
    spectrum = Spectrum(
        *reduce_in_a_tree(
            spectra, lambda *pair: tuple(combined(*map(Spectrum._make, pair)))
        )
    )

    basis = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : num_components + _OVERSAMPLING_DIRECTIONS]
    ).Q
    mean, cov_product = _covariance_product(df, vector_col, spectrum.mean, basis)
    variances, rotation = np.linalg.eigh(basis.T @ cov_product)
    selected = np.flatnonzero(variances > _EPSILON * abs(variances[-1]))[::-1][
        :num_components
    ]
    variances = variances[selected]
    directions = basis @ rotation[:, selected]
    residuals = (
        np.linalg.norm(
            cov_product @ rotation[:, selected] - directions * variances, axis=0
        )
        / variances[:1]
    )
    directions *= np.sign(
        directions[abs(directions).argmax(axis=0), np.arange(len(selected))]
    )
    total_variance = float(spectrum.values.sum() / spectrum.count)
    return Whitening(
        spectrum.count,
        mean,
        directions,
        variances,
        total_variance,
        float(residuals.max(initial=0)),
    )
