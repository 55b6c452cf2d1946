"""Fixed-point embeddings, whose sums and distances are exact regardless of summation order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode, try_sum

from listingflow.arrays import to_matrix

_LONG_LIMIT = 2.0**63


def quantize(vector_col: str, scale: int, zero_point: int) -> Column:
    """Quantize each element x to ``floor(scale * x) + zero_point``. Values remain doubles to avoid integer overflow."""

    @arrow_udf("array<double>")
    def quantize_batch(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        offsets = pa.array(
            np.append(0, np.cumsum(vectors.value_lengths().fill_null(0))), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.floor(values * scale) + zero_point, mask=vectors.is_null()
        )

    return quantize_batch(vector_col)


def scaled_squared_distances(
    points: np.ndarray, count: int, sums: np.ndarray
) -> pa.Array:
    """Compute ``sum((count * row - sums) ** 2)`` exactly per integer row; null if it or a product overflows a long."""
    in_range = (abs(points) < _LONG_LIMIT / count).all(axis=1)
    points = np.where(in_range[:, None], points, 0)
    deltas = (points.astype(np.int64) * count - sums).view(np.uint64)
    # Unsigned sums are exact modulo 2^64, so an approximate sum in doubles is enough to detect wraparound.
    totals = (deltas * deltas).sum(axis=1).view(np.int64)
    in_range &= (np.square(points * count - sums).sum(axis=1) < 1.5 * _LONG_LIMIT) & (
        totals >= 0
    )
    return pa.array(totals, mask=~in_range)


def exact_squared_deviation(df: DataFrame, vector_col: str, count: int) -> Column:
    """Return each vector's squared distance from the mean, scaled by ``count ** 2``.

    Scans ``df`` once, which must hold ``count`` quantized vectors of equal length. The result is null if it, or the
    sum of any dimension, overflows a long.
    """
    dimension_sums_df = (
        df.select(posexplode(vector_col))
        .groupBy("pos")
        .agg(try_sum(col("col").try_cast("long")))
    )
    sums = [total for _, total in sorted(dimension_sums_df.collect())]
    if None in sums:
        return lit(None).cast("long")

    @arrow_udf("long")
    def compute_deviations(vectors: pa.Array) -> pa.Array:
        return scaled_squared_distances(
            to_matrix(vectors, len(sums)), count, np.array(sums, np.int64)
        )

    return compute_deviations(vector_col)
