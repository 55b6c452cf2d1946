"""Quantile binning of dense features and sparse terms. The bin edges are the candidate split thresholds for trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    ceil,
    col,
    count,
    inline,
    isnan,
    isnotnull,
    percentile_approx,
    posexplode,
    when,
)

from listingflow.arrays import concat_ranges, to_matrix
from listingflow.functions.vectors import array_literal, vector_parts
from listingflow.models.trees import ColumnarBlock

# A term gets one bin per this many rows containing it, so a rare term is binned only as present or absent.
_MIN_ROWS_PER_TERM_BIN = 10


def feature_columns(df: DataFrame) -> list[Column]:
    """Return the ``features`` array and the indices and weights of ``terms``; missing columns become empty arrays."""
    dense = col("features") if "features" in df.columns else array()
    terms, weights = (
        vector_parts("terms") if "terms" in df.columns else (array(), array())
    )
    return [
        dense.cast("array<double>").alias("dense"),
        terms.cast("array<int>").alias("terms"),
        weights.cast("array<double>").alias("weights"),
    ]


def to_columns(dense: pa.Array, terms: pa.Array, weights: pa.Array) -> ColumnarBlock:
    """Convert a batch of :func:`feature_columns` to a columnar block, keeping only terms with a positive weight."""
    matrix = to_matrix(dense, len(dense[0])).T
    features = np.asarray(pc.list_flatten(terms)) + len(matrix)
    values = np.asarray(pc.list_flatten(weights))
    row_indices = np.arange(len(terms), dtype=np.int32).repeat(
        pc.list_value_length(terms)
    )
    present = np.flatnonzero(values > 0)
    order = present[features[present].argsort(kind="stable")]
    return ColumnarBlock(matrix, features[order], row_indices[order], values[order])


class Bins(NamedTuple):
    """Bin edges of all features. Feature ``f`` has bins ``starts[f]:starts[f + 1]`` and occurs in ``entries[f]`` rows.

    A value falls in the last bin whose lower edge (in ``floors``) it exceeds. The first edge is negative infinity, and
    that bin also holds NaN. A term's second edge is 0, so its first bin holds the rows without the term.
    """

    starts: np.ndarray
    floors: np.ndarray
    entries: np.ndarray


def fit_bins(df: DataFrame, width: int, max_bins: int) -> Bins:
    """Fit bins for each of the ``width`` dense features and each term, using approximate quantiles over all rows."""
    terms_df = df.select(inline(arrays_zip("terms", "weights"))).filter("weights > 0")
    values_df = df.select(posexplode("dense")).union(
        terms_df.select(col("terms") + width, "weights")
    )
    levels = array_literal((k / (max_bins - 1) for k in range(max_bins - 1)), "double")
    valid_df = values_df.filter(isnotnull("col") & ~isnan("col"))
    quantile_df = valid_df.groupBy("pos").agg(
        count("*").alias("n"), percentile_approx("col", levels).alias("cuts")
    )
    step = ceil((max_bins - 1) * _MIN_ROWS_PER_TERM_BIN / col("n"))
    term_cuts = array_prepend(
        F.filter("cuts", lambda _, k: (k > 0) & (k % step == 0)), 0.0
    )
    cuts = array_distinct(when(col("pos") < width, col("cuts")).otherwise(term_cuts))
    # Collects at most max_bins values per feature, regardless of the row count.
    cuts_table = quantile_df.select("pos", "n", cuts.alias("cuts")).toArrow()

    features = cuts_table["pos"].to_numpy()
    lengths = np.asarray(pc.list_value_length(cuts_table["cuts"]))
    cut_counts, entries = np.zeros(
        (2, max(width, features.max(initial=-1) + 1)), np.int64
    )
    cut_counts[features], entries[features] = lengths, cuts_table["n"].to_numpy()
    starts = np.append(0, np.cumsum(cut_counts + 1))
    lower_edges = np.full(starts[-1], -np.inf)
    lower_edges[concat_ranges(starts[features] + 1, lengths)] = pc.list_flatten(
        cuts_table["cuts"]
    )
    return Bins(starts, lower_edges, entries)


def _find_bin_indices(
    bins: Bins, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Find each value's bin with a vectorized binary search over its feature's lower edges (at most 256)."""
    first = bins.starts[features]
    last = bins.starts[features + 1] - 1
    indices = first
    for bit in reversed(range(8)):
        candidates = np.minimum(indices + (1 << bit), last)
        indices = np.where(values > bins.floors[candidates], candidates, indices)
    return (indices - first).astype(np.uint8)


def apply_bins(bins: Bins, block: ColumnarBlock) -> ColumnarBlock:
    """Replace each value with its bin index."""
    dense = np.empty(block.dense.shape, np.uint8)
    for feature, values in enumerate(block.dense):
        edges = bins.floors[bins.starts[feature] + 1 : bins.starts[feature + 1]]
        dense[feature] = np.where(np.isnan(values), 0, edges.searchsorted(values))
    return block._replace(
        dense=dense, values=_find_bin_indices(bins, block.features, block.values)
    )
