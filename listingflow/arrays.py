"""Conversions between Arrow list columns and NumPy matrices, for helpers that run on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View a column of equal-length lists as a matrix."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column, with nulls where ``missing`` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if missing is None else pa.array(missing)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis, avoiding BLAS because its threading overhead would dominate."""
    return np.einsum("...k,...k->...", left, right)
