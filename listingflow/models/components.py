"""Truncated SVD of a wide sparse matrix, used to project each row onto a few dense components.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011): in each pass, every partition multiplies a basis of about
twice the requested size by its Gram matrix, and Spark sums the partial products. The rows are cached once and never
shuffled, and the size of each transferred product is bounded by the vocabulary size.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from listingflow.arrays import to_lists, to_matrix
from listingflow.functions.vectors import vector_parts
from listingflow.models.least_squares import SharedRows
from listingflow.runtime import core_count

log = logging.getLogger(__name__)

# Eigenvalues below this fraction of the largest are treated as rounding error.
_EPSILON = 1e-12
# Target rows per partition. Each partition returns a product as large as the whole basis, however few rows it has.
_ROWS_PER_PRODUCT = 500_000


@dataclass(frozen=True, eq=False)
class Components:
    """Orthonormal ``directions`` as columns, by descending singular value. Columns beyond the rank are zero."""

    directions: np.ndarray

    def of(self, spark: SparkSession, vector: str = "features") -> Column:
        """Return an array column with the projection of ``vector`` onto each component."""
        broadcast = spark.sparkContext.broadcast(self.directions.T.copy())

        @arrow_udf("array<double>")
        def project(indices: pa.Array, values: pa.Array) -> pa.Array:
            row_indices = np.arange(len(values)).repeat(values.value_lengths())
            col_indices = indices.flatten().to_numpy()
            data = values.flatten().to_numpy()
            projections = [
                np.bincount(row_indices, data * axis[col_indices], len(values))
                for axis in broadcast.value
            ]
            return to_lists(np.column_stack(projections).astype(float))

        return project(*vector_parts(vector))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the components to Parquet, with one row of ``loadings`` per ``column_no``."""
        table = pa.table(
            {
                "column_no": np.arange(len(self.directions)),
                "loadings": to_lists(self.directions),
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Components:
        """Load components written by :meth:`save`."""
        loadings = spark.read.parquet(path).toArrow().sort_by("column_no")["loadings"]
        return cls(to_matrix(loadings, len(loadings[0])))


def _gram_times(rows: SharedRows, basis: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` in one pass. The leading intercept column of the cached rows gets zero weight."""
    padded = np.pad(basis, ((1, 0), (0, 0))).T.copy()
    return rows.total_at(
        padded,
        lambda coefs, block: block.column_sums(block.outputs(coefs), coefs.shape[1]),
    ).T[1:]


def fit_components(
    rows: DataFrame, count: int, tolerance: float = 2e-4, seed: int = 5
) -> Components:
    """Fit the top ``count`` right singular vectors of the ``features`` column.

    The data is not centred. Iteration stops once the relative gain in energy (the sum of squared projections) is at
    most ``tolerance``. A final rotation makes the projections exactly uncorrelated, and signs are chosen so that each
    component's largest-magnitude entry is positive.
    """
    if count < 1:
        raise ValueError("at least one component must be asked for")
    rows = rows.coalesce(
        max(core_count(rows.sparkSession), math.ceil(rows.count() / _ROWS_PER_PRODUCT))
    )
    with SharedRows(rows.withColumn("label", lit(0.0)), [lit(True)]) as cached_rows:
        dim = cached_rows.shape[1] - 1
        sketch, energies = np.random.default_rng(seed).normal(
            size=(dim, min(dim, 2 * count + 10))
        ), [-np.inf]
        while (
            len(energies) < 3 or energies[-1] - energies[-2] > tolerance * energies[-1]
        ):
            basis = np.linalg.qr(sketch).Q
            sketch = _gram_times(cached_rows, basis)
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
            energies.append(eigenvalues[-count:].sum())
            log.debug("pass %d: energy %.6g", len(energies) - 1, energies[-1])
    directions = (
        basis
        @ eigenvectors[:, eigenvalues > _EPSILON * eigenvalues[-1]][:, ::-1][:, :count]
    )
    directions *= np.sign(
        directions[abs(directions).argmax(axis=0), np.arange(directions.shape[1])]
    )
    return Components(np.pad(directions, ((0, 0), (0, count - directions.shape[1]))))
