"""Checkpointing, scratch directory and parallelism utilities shared by all operators."""

from __future__ import annotations

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from operator import itemgetter

import numpy as np
from pyspark import RDD, Broadcast, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from listingflow.sources.files import CreatedPathTracker

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Below this many bytes per core, an input has too few row groups to keep every core busy.
_SMALL_BYTES_PER_CORE = 64 << 20
_MAX_CONCURRENT_JOBS = 16
# Limits on the number and total size of the partial results merged by one task or by the driver.
_FAN_IN, _RECEIVED_BYTES = 16, 256 << 20
# Above this total size, partial results are merged on executors and only the final result goes to the driver.
_MAX_DIRECT_RESULT_BYTES = 1 << 20
_BYTES_PER_REDUCER = 16 << 20
# A worker that has imported NumPy holds more objects than this, while a short task allocates far fewer.
_LARGE_OBJECT_COUNT = 20_000

# Each thread's innermost scratch scope is stored in a Spark local property, which child threads inherit.
_SCOPE_PROPERTY = "listingflow.scratchScope"
_scratch_paths_by_scope: dict[str, set[str]] = {}


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    It is configured by ``spark.checkpoint.dir``. Only a local session falls back to a temporary directory.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="listingflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory that is exempt from scratch cleanup."""
    return f"{ensure_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables and checkpoints created in the block when it exits, even on error.

    DataFrames built in the block may depend on these files, so write any output before exiting. Scopes can be nested
    and are isolated between threads. Files created outside any scope are never deleted.
    """
    context = spark.sparkContext
    scope_id = uuid.uuid4().hex
    tracker = CreatedPathTracker(spark)
    outer_scope_id = context.getLocalProperty(_SCOPE_PROPERTY)
    _scratch_paths_by_scope[scope_id] = tracker.made
    context.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE_PROPERTY, outer_scope_id)
        del _scratch_paths_by_scope[scope_id]
        tracker.discard_all()


def _get_scratch_paths(spark: SparkSession) -> set[str] | None:
    return _scratch_paths_by_scope.get(
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory that is cleaned up by the current :func:`scratch_scope`, if any."""
    path = new_shared_path(spark, name)
    if (scratch_paths := _get_scratch_paths(spark)) is not None:
        scratch_paths.add(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_paths := _get_scratch_paths(rows.sparkSession)) is not None:
        scratch_paths.add(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def _stored_at(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that readers of a wide table benefit from column pruning."""
    return _stored_at(new_scratch_path(rows.sparkSession, "table"), rows)


def run_checkpointed_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply stages sequentially, writing each result to the shared directory as Parquet and reading it back.

    Once a result is written, the stage's intermediates and the previous result are deleted, so at most two
    results are stored at a time regardless of the number of stages.
    """
    spark = rows.sparkSession
    previous_tracker = CreatedPathTracker(rows.sparkSession)
    for stage in stages:
        tracker = CreatedPathTracker(spark)
        path = tracker.claim(new_scratch_path(spark, "stage"))
        with scratch_scope(spark):
            rows = _stored_at(path, stage(rows))
        previous_tracker.discard_all()
        previous_tracker = tracker
    return rows


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job; for a scan it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(rows: DataFrame, partition_col: str = "row_no") -> DataFrame:
    """Repartition a small input across all cores by a high-cardinality column, for expensive per-row work.

    An input that is large or has at least one file per core already has enough partitions and is returned unchanged.
    """
    num_cores = core_count(rows.sparkSession)
    is_small = (
        estimated_bytes(rows) < num_cores * _SMALL_BYTES_PER_CORE
        and len(rows.inputFiles()) < num_cores
    )
    return rows.repartition(num_cores, partition_col) if is_small else rows


def materialize_for_training(rows: DataFrame, rows_per_task: int = 5_000) -> DataFrame:
    """Materialize the input for iterative training, capping the partition count by row count to avoid tiny tasks."""
    checkpointed_df = materialize(rows)
    max_partitions = max(1, math.ceil(checkpointed_df.count() / rows_per_task))
    current_partitions = checkpointed_df.rdd.getNumPartitions()
    target_partitions = min(
        max_partitions, max(current_partitions, core_count(rows.sparkSession))
    )
    return (
        checkpointed_df
        if target_partitions == current_partitions
        else materialize(checkpointed_df.repartition(target_partitions))
    )


def with_imports_frozen[T](partition: Iterable[T]) -> Iterable[T]:
    """Exclude the worker's imported modules from garbage collection and return the partition unchanged.

    A Python worker runs GC after every task, and traversing all its modules takes longer than a training iteration
    over a small block.
    """
    if len(gc.get_objects()) > _LARGE_OBJECT_COUNT:
        gc.collect()
        gc.freeze()
    return partition


def _reduce_partition[T](
    combine: Callable[[T, T], T], partition: Iterable[T]
) -> Iterator[T]:
    """Yield the reduced value of a partition, or nothing if it is empty."""
    iterator = iter(partition)
    for first in iterator:
        yield reduce(combine, iterator, first)


def _shuffle_in_order[T](
    parts: RDD[T],
    route: Callable[[int, T], Iterable[tuple[int, T]]],
    num_partitions: int,
) -> RDD[T]:
    """Shuffle values to the partitions chosen by ``route``, ordered by source partition so sums are deterministic."""

    def route_partition(
        source_id: int, partition: Iterable[T]
    ) -> Iterator[tuple[int, tuple[int, T]]]:
        return (
            (target_id, (source_id, value))
            for part in partition
            for target_id, value in route(source_id, part)
        )

    shuffled = (
        parts.mapPartitionsWithIndex(route_partition)
        .partitionBy(num_partitions, int)
        .values()
    )
    return shuffled.mapPartitions(
        lambda partition: map(
            itemgetter(1), sorted(with_imports_frozen(partition), key=itemgetter(0))
        )
    )


def reduce_in_a_tree[T](
    parts: RDD[T], combine: Callable[[T, T], T], part_bytes: int = 1
) -> T:
    """Tree-reduce partial results of up to ``part_bytes`` each, using enough stages to bound each reducer's input.

    For large partial results, the driver receives only the final value, regardless of the partition count.
    """
    fan_in = int(np.clip(_RECEIVED_BYTES // part_bytes, 2, _FAN_IN))
    parts = parts.mapPartitions(with_imports_frozen)
    while (num_partitions := parts.getNumPartitions()) > np.clip(
        _MAX_DIRECT_RESULT_BYTES // part_bytes, 1, _FAN_IN
    ):
        totals = parts.mapPartitions(partial(_reduce_partition, combine))
        parts = _shuffle_in_order(
            totals,
            lambda source_id, total: [(source_id // fan_in, total)],
            math.ceil(num_partitions / fan_in),
        )
    return parts.reduce(combine)


def reduce_by_slices(
    arrays: RDD[np.ndarray], combine: np.ufunc, part_bytes: int = 1
) -> np.ndarray:
    """Reduce arrays of the same shape element-wise. Large arrays are shuffled only once, with one slice per reducer."""
    num_partitions = arrays.getNumPartitions()
    num_slices = min(
        num_partitions, math.ceil(num_partitions * part_bytes / _BYTES_PER_REDUCER)
    )
    if num_slices == 1:
        return reduce_in_a_tree(arrays, combine, part_bytes)
    reduce_partition = partial(_reduce_partition, combine)
    totals = arrays.mapPartitions(with_imports_frozen).mapPartitions(reduce_partition)
    slices = _shuffle_in_order(
        totals,
        lambda _, total: enumerate(np.array_split(total, num_slices, axis=-1)),
        num_slices,
    )
    return np.concatenate(slices.mapPartitions(reduce_partition).collect(), axis=-1)


def sum_by_key(
    arrays: RDD[tuple[int, np.ndarray]], keys: int, part_bytes: int
) -> RDD[tuple[int, np.ndarray]]:
    """Sum the arrays for each key in ``range(keys)`` in a deterministic order, placing key ``k`` in partition ``k``."""
    fan_in = max(2, _RECEIVED_BYTES // part_bytes)
    num_groups = arrays.getNumPartitions()

    def sum_partition(
        pairs: Iterable[tuple[int, np.ndarray]],
    ) -> Iterable[tuple[int, np.ndarray]]:
        totals = {}
        for key, array in with_imports_frozen(pairs):
            totals[key] = totals[key] + array if key in totals else array
        return totals.items()

    def combine_and_route(
        group_size: int, source_id: int, pairs: Iterable[tuple[int, np.ndarray]]
    ) -> list[tuple[int, tuple]]:
        return [
            (source_id // group_size * keys + key, (source_id, (key, total)))
            for key, total in sum_partition(pairs)
        ]

    def merge_partial_sums(
        shuffled: Iterable[tuple[int, tuple]],
    ) -> Iterable[tuple[int, np.ndarray]]:
        return sum_partition(
            pair for _, pair in sorted(map(itemgetter(1), shuffled), key=itemgetter(0))
        )

    group_size = fan_in
    while True:
        num_groups = math.ceil(num_groups / fan_in)
        shuffled_rdd = arrays.mapPartitionsWithIndex(
            partial(combine_and_route, group_size)
        ).partitionBy(num_groups * keys, int)
        arrays, group_size = (
            shuffled_rdd.mapPartitions(merge_partial_sums, preservesPartitioning=True),
            fan_in * keys,
        )
        if num_groups == 1:
            return arrays


def tree_sum(arrays: RDD[np.ndarray], part_bytes: int = 1) -> np.ndarray:
    """Sum arrays of the same shape using a tree reduction."""
    return reduce_in_a_tree(arrays, np.add, part_bytes)


@contextmanager
def shared_value[T](context: SparkContext, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value for the duration of a ``with`` block and destroy the broadcast on exit."""
    broadcast = context.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def map_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``work`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    ensure_shared_dir(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
