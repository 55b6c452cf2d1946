"""Binned, cached training data for boosted trees, and the Spark pass that finds the best splits.

Rows are packed into *bands*: blocks of bounded size, one per partition. A pass builds a sparse histogram per band,
model and feature range, reduces the histograms by (model, range), and searches for splits on the reducers. Only one
split per node returns to the driver. With fewer bands than cores, several tasks read the same band and divide its
feature ranges between them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_xor,
    col,
    count_if,
    size,
    when,
    xxhash64,
)

from listingflow.arrays import run_start_indices, to_matrix
from listingflow.models.bins import Bins, apply_bins, feature_columns, to_columns
from listingflow.models.bundles import FeatureBundle, choose_bundles
from listingflow.models.histograms import (
    BUNDLE_MARKER,
    COUNT_BITS,
    RESIDUAL_BITS,
    TOTALS_RANGE,
    Band,
    FeatureRange,
    Histogram,
    SplitRequest,
    find_best_splits,
    merge_best_splits,
    unpack_totals,
    build_histograms,
    merged,
)
from listingflow.models.trees import ColumnarBlock, Trees, predict_leaves
from listingflow.runtime import core_count, materialize_for_training, reduce_in_a_tree

BAND_BYTES_CONFIG_KEY = "spark.listingflow.bandBytes"
DEFAULT_BAND_BYTES = 64 << 20

# Approximate limits on a feature range's entries per band and on its bins, which bound mapper and reducer memory.
_RANGE_ENTRIES, _RANGE_BINS = 1 << 15, 1 << 12
# Number of entry visits that justifies the overhead of launching another task.
_VISITS_PER_TASK = 400_000
# Minimum rows per band for bundling dense features, and the approximate number of values sampled to plan the bundles.
_ROWS_WORTH_BUNDLING = 1 << 15
_SAMPLED_VALUES = 1 << 21
_RENEWALS_PER_CHECKPOINT = 10
_GOLDEN_RATIO = (1 + 5**0.5) / 2
# With a serialized storage level, every task of every pass would decompress its band again.
_UNCOMPRESSED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

type Unit = tuple[int, FeatureRange]


class RowSummary(NamedTuple):
    """Summary statistics of the training data.

    ``bases[k]`` is the initial prediction of model k. Residuals and leaf values are expressed in units of ``unit``.
    """

    count: int
    width: int
    held_out_counts: list[int]
    checksum: int
    bases: list[float]
    unit: float


class PassResult(NamedTuple):
    """The result of a split request: validation RMSE of the finished trees, totals of all leaves, and best splits."""

    error: float
    leaf_totals: np.ndarray
    splits: np.ndarray


def materialize_for_boosting(
    rows: DataFrame, held_out: Sequence[Column]
) -> tuple[DataFrame, RowSummary]:
    """Materialize and summarise rows with an ``id`` and a ``label``. Model k trains where ``held_out[k]`` is false."""
    extra_cols = [
        xxhash64("id").alias("hash"),
        array(*held_out).alias("held_out"),
        col("label").cast("double"),
    ]
    training_df = materialize_for_training(
        rows.select(*feature_columns(rows), *extra_cols), 2_000
    )
    holdout_flags = [col("held_out")[model] for model in range(len(held_out))]
    training_label = when(~array_min("held_out"), col("label"))
    *stats, label_range = training_df.agg(
        F.count("*"),
        F.max(size("dense")),
        array(*map(count_if, holdout_flags)),
        bit_xor(xxhash64("hash", "held_out", "label")),
        array(*(avg(when(~flag, col("label"))) for flag in holdout_flags)),
        F.max(training_label) - F.min(training_label),
    ).first()
    summary = RowSummary(
        *stats, 2.0 ** (math.ceil(math.log2(label_range or 1)) - RESIDUAL_BITS)
    )
    if None in summary.bases or not all(summary.held_out_counts):
        raise ValueError("boosting needs both rows to learn from and held-out rows")
    return training_df, summary


def _plan_feature_bundles(
    training_df: DataFrame, summary: RowSummary, bins: Bins, band_count: int
) -> list[np.ndarray]:
    """Group the dense features into bundles, or return an empty list if the bands are too small to benefit."""
    width = summary.width
    band_rows = summary.count / band_count
    if not width or band_rows < _ROWS_WORTH_BUNDLING:
        return []
    fraction = min(1.0, _SAMPLED_VALUES / (summary.count * width))
    sample_df = training_df.sample(fraction=fraction, seed=0).select(
        col("dense").alias("features")
    )
    sample = apply_bins(
        bins,
        to_columns(*sample_df.select(*feature_columns(sample_df)).toArrow().columns),
    )
    return choose_bundles(sample.dense, np.diff(bins.starts[: width + 1]), band_rows)


def _plan_feature_ranges(
    bins: Bins, width: int, band_count: int, bundles: Sequence[np.ndarray] = ()
) -> dict[FeatureRange, float]:
    """Split the features into dense-only and term-only ranges, and map each range to its entry count per band.

    A term entry costs several times as much as a dense one, so the two kinds of range are interleaved evenly.
    If given, ``bundles`` replace the dense ranges.
    """
    entries = bins.entries / band_count
    loads = np.maximum(entries / _RANGE_ENTRIES, np.diff(bins.starts) / _RANGE_BINS)
    bounds = sorted(
        {0, width, len(loads), *run_start_indices(np.floor(loads.cumsum())).tolist()}
    )
    ranges = [
        ((BUNDLE_MARKER, k), entries[features].max())
        for k, features in enumerate(bundles)
    ]
    ranges += [
        ((low, high), entries[low:high].sum())
        for low, high in pairwise(bounds)
        if low >= width or not bundles
    ]
    return dict(
        pair
        for _, pair in sorted(
            enumerate(ranges), key=lambda indexed: indexed[0] * _GOLDEN_RATIO % 1
        )
    )


def _merge_histograms_by_unit(
    histograms: RDD, units: Sequence[Unit], max_partitions: int
) -> RDD:
    """Merge the per-band histograms by work unit. No task emits a unit twice, so there is no map-side combine."""
    unit_indices = {unit: index for index, unit in enumerate(sorted(units))}

    def merge_groups(
        pairs: Iterable[tuple[Unit, Histogram]],
    ) -> Iterator[tuple[Unit, Histogram]]:
        return (
            (unit, reduce(merged, map(itemgetter(1), group)))
            for unit, group in groupby(pairs, itemgetter(0))
        )

    shuffled = histograms.repartitionAndSortWithinPartitions(
        min(max_partitions, len(units)), unit_indices.get
    )
    return shuffled.mapPartitions(merge_groups)


def _combine_results(
    results: Iterable[tuple[tuple[int, bool], np.ndarray]],
) -> dict[tuple[int, bool], np.ndarray]:
    """Combine partial results, keying each model's totals by (model, True) and its best splits by (model, False)."""
    combined = {}
    for key, result in results:
        combined[key] = (
            merge_best_splits(combined[key], result) if key in combined else result
        )
    return combined


class BinnedRows:
    """Context manager that caches the binned rows of :func:`materialize_for_boosting` with one residual per model."""

    def __init__(self, training_df: DataFrame, summary: RowSummary, bins: Bins):
        self._spark = training_df.sparkSession
        self._summary = summary
        row_bytes = summary.width + 9 * len(summary.bases) + 8
        total_bytes = summary.count * row_bytes + 9 * int(
            bins.entries[summary.width :].sum()
        )
        max_band_bytes = int(
            self._spark.conf.get(BAND_BYTES_CONFIG_KEY, str(DEFAULT_BAND_BYTES))
        )
        self.band_count = math.ceil(
            max(total_bytes / max_band_bytes, summary.count / 2 ** (COUNT_BITS - 1))
        )
        bundles = _plan_feature_bundles(training_df, summary, bins, self.band_count)
        self._ranges = _plan_feature_ranges(
            bins, summary.width, self.band_count, bundles
        )
        broadcast_bins = self._spark.sparkContext.broadcast(tuple(bins))
        bases = np.array(summary.bases)
        unit = summary.unit

        def pack_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not (batch_list := list(batches)):
                return
            table = pa.Table.from_batches(batch_list)
            local_bins = Bins(*broadcast_bins.value)
            columns = apply_bins(local_bins, to_columns(*table.columns[:3]))
            band = (
                tuple(columns),
                local_bins.starts,
                table["hash"].to_numpy().view(np.uint64),
                to_matrix(table["held_out"], len(bases)).T.copy(),
                (table["label"].to_numpy() - bases[:, None]) / unit,
                tuple(
                    tuple(FeatureBundle.of(columns.dense, features))
                    for features in bundles
                ),
            )
            yield pa.record_batch({"band": [pickle.dumps(band)]})

        bands_df = training_df.repartition(self.band_count, "hash").mapInArrow(
            pack_band, "band binary"
        )
        self._bands = bands_df.rdd.map(lambda row: pickle.loads(row.band))
        self._outdated = []
        self._renewals = 0
        self._readers = {}

    def __enter__(self) -> Self:
        # Checkpoint to truncate the lineage, so the upstream plan is not shipped with the tasks of every later pass.
        self._bands.persist(_UNCOMPRESSED_STORAGE_LEVEL).checkpoint()
        return self

    def __exit__(self, *_) -> None:
        for bands in (*self._outdated, self._bands):
            bands.unpersist()

    def _shares(self, requests: Sequence[SplitRequest]) -> list[list[Unit]]:
        """Assign one band's work units to tasks, with the task count limited by the workload and available cores."""
        visits = {}
        for request in requests:
            visits[request.model, TOTALS_RANGE] = 1.0
            for span, entries in self._ranges.items():
                if (
                    len(request.dense_features)
                    if span[0] < self._summary.width
                    else request.uses_terms
                ):
                    visits[request.model, span] = 1.0 + entries * len(request.row_draws)
        *offsets, total = np.cumsum([0.0, *visits.values()])
        num_tasks = math.ceil(
            min(total / _VISITS_PER_TASK, core_count(self._spark) / self.band_count)
        )
        bounds = run_start_indices(
            np.floor(np.array(offsets) * num_tasks / total)
        ).tolist()
        units = list(visits)
        return [units[low:high] for low, high in pairwise([*bounds, len(units)])]

    def search(self, requests: Sequence[SplitRequest]) -> list[PassResult]:
        """Find the best splits for all requests in a single pass over the data."""
        assignments = self._shares(requests)
        band_count = self.band_count
        by_model = {request.model: request for request in requests}

        def build_task_histograms(
            task_index: int, bands: Iterable[tuple]
        ) -> Iterator[tuple[Unit, Histogram]]:
            for band in bands:
                for model, group in groupby(
                    assignments[task_index // band_count], lambda unit: unit[0]
                ):
                    units = list(group)
                    yield from zip(
                        units,
                        build_histograms(
                            Band(*band), by_model[model], (span for _, span in units)
                        ),
                    )

        def evaluate_unit(
            unit: Unit, histogram: Histogram
        ) -> tuple[tuple[int, bool], np.ndarray]:
            model, span = unit
            return (model, span == TOTALS_RANGE), (
                histogram[2]
                if span == TOTALS_RANGE
                else find_best_splits(histogram, by_model[model])
            )

        if len(assignments) not in self._readers:
            self._readers[len(assignments)] = self._spark.sparkContext.union(
                [self._bands] * len(assignments)
            )
        histograms = self._readers[len(assignments)].mapPartitionsWithIndex(
            build_task_histograms
        )
        if band_count > 1:
            histograms = _merge_histograms_by_unit(
                histograms, sum(assignments, []), band_count * len(assignments)
            )
        partials = histograms.mapPartitions(
            lambda pairs: [_combine_results(evaluate_unit(*pair) for pair in pairs)]
        )
        results = reduce_in_a_tree(
            partials,
            lambda left, right: _combine_results([*left.items(), *right.items()]),
        )
        while self._outdated:
            self._outdated.pop().unpersist()
        return [self._answer(request, results) for request in requests]

    def _answer(
        self, request: SplitRequest, results: Mapping[tuple[int, bool], np.ndarray]
    ) -> PassResult:
        totals, squared_error = unpack_totals(results[request.model, True])
        rmse = self._summary.unit * math.sqrt(
            squared_error / self._summary.held_out_counts[request.model]
        )
        return PassResult(
            rmse,
            totals,
            results.get((request.model, False), np.zeros((5, len(request.searched)))),
        )

    def subtract(self, finished_trees: Mapping[int, Trees]) -> None:
        """Subtract the trees' predictions from their models' cached residuals, lazily as part of the next pass.

        If an executor is lost, its bands are recomputed from the last checkpoint and the trees subtracted since.
        """

        def update_residuals(arrays: tuple) -> tuple:
            band = Band(*arrays)
            residuals = band.residuals.copy()
            for model, trees in finished_trees.items():
                for leaves in predict_leaves(trees, ColumnarBlock(*band.columns)):
                    residuals[model] -= trees.value[leaves]
            return tuple(band._replace(residuals=residuals))

        self._outdated.append(self._bands)
        self._bands, self._readers = (
            self._bands.map(update_residuals).persist(_UNCOMPRESSED_STORAGE_LEVEL),
            {},
        )
        self._renewals += 1
        if self._renewals % _RENEWALS_PER_CHECKPOINT == 1:
            self._bands.checkpoint()
