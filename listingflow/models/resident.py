"""Iterative solver states cached on the executors, with one partition per problem.

A solver that updates on the driver collects one gradient per problem per pass, which adds up to gigabytes for wide
models. Here the gradients are shuffled to the state partitions, executors apply the updates, and the next pass reads
the new points from the cache. The driver collects only the ids of the unfinished problems.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import Any, Self

import numpy as np
from pyspark import RDD, StorageLevel

from listingflow.models.progress import Record, SolverSnapshots, add_key_prefix
from listingflow.runtime import sum_by_key, with_imports_frozen

_STEPS_PER_CHECKPOINT = 20

type State = dict[str, Any]
type TrialOf = Callable[[State], np.ndarray | None]


def _stack_trial_points(
    trials: Iterable[tuple[int, tuple[int, np.ndarray]]],
) -> Iterator[tuple[list[int], np.ndarray]]:
    if points_by_problem := dict(
        sorted((pair for _, pair in with_imports_frozen(trials)), key=itemgetter(0))
    ):
        yield list(points_by_problem), np.stack(list(points_by_problem.values()))


class DistributedStates:
    """Context manager that caches one state per problem. ``get_trial`` returns the next point, or None when done."""

    def __init__(
        self, blocks: RDD, states: Sequence[State], get_trial: TrialOf, point_bytes: int
    ):
        self._blocks = blocks
        self._trial_of = get_trial
        self._count = len(states)
        self._point_bytes = point_bytes
        self._cached: dict[str, RDD] = {}
        self._steps = 0
        self._renew(
            blocks.context.parallelize(
                list(enumerate(states)), self._count
            ).partitionBy(self._count, int)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for rdd in self._cached.values():
            rdd.unpersist()

    def _renew(self, states: RDD[tuple[int, State]]) -> None:
        """Materialise new states and their trial points. Lost partitions are recomputed from the last checkpoint."""
        get_trial = self._trial_of

        def extract_trials(
            partition: Iterable[tuple[int, State]],
        ) -> list[tuple[int, tuple[int, np.ndarray]]]:
            return [
                (0, (k, trial))
                for k, state in with_imports_frozen(partition)
                if (trial := get_trial(state)) is not None
            ]

        states.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._steps += 1
        if self._steps % _STEPS_PER_CHECKPOINT == 0:
            states.checkpoint()
        trials = (
            states.mapPartitions(extract_trials)
            .partitionBy(1, int)
            .mapPartitions(_stack_trial_points)
        )
        stale_rdds = [
            self._cached[name] for name in ("states", "trials") if name in self._cached
        ]
        self._cached |= {
            "states": states,
            "trials": trials.persist(StorageLevel.MEMORY_AND_DISK_DESER),
        }
        try:
            self.unfinished: list[int] = trials.flatMap(itemgetter(0)).collect()
        finally:
            for rdd in stale_rdds:
                rdd.unpersist()

    def collect[T](self, func: Callable[[State], T]) -> list[T]:
        """Apply ``func`` to each state and collect the results to the driver."""
        return self._cached["states"].values().map(func).collect()

    def provide[K](self, pieces: RDD[tuple[K, np.ndarray]]) -> None:
        """Cache an extra argument for later steps: ``pieces`` (one row per unfinished problem) concatenated by key order."""
        problems = self.unfinished

        def concat_pieces(
            partition: Iterable[tuple[int, tuple[K, np.ndarray]]],
        ) -> Iterator[tuple[int, np.ndarray]]:
            if sorted_pieces := sorted(partition, key=lambda pair: pair[1][0]):
                yield sorted_pieces[0][0], np.concatenate(
                    [piece for _, (_, piece) in sorted_pieces]
                )

        keyed_by_problem = pieces.flatMap(
            lambda pair: [(k, (pair[0], row)) for k, row in zip(problems, pair[1])]
        )
        concatenated = keyed_by_problem.partitionBy(self._count, int).mapPartitions(
            concat_pieces, preservesPartitioning=True
        )
        if "provided" in self._cached:
            self._cached["provided"].unpersist()
        self._cached["provided"] = concatenated.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )

    def advance(
        self,
        part: Callable[[list[int], np.ndarray, Any], np.ndarray],
        step: Callable[..., State],
    ) -> None:
        """Run one pass: sum ``part(problems, points, block)`` over all blocks, then ``step`` each state with its total."""

        def compute_partials(
            pair: tuple[Any, tuple[list[int], np.ndarray]],
        ) -> Iterator[tuple[int, np.ndarray]]:
            block, (problems, points) = pair
            return zip(problems, part(problems, points, block))

        def update_state(
            partition: Iterable[tuple[int, Any]],
        ) -> Iterator[tuple[int, State]]:
            (problem, state), *step_inputs = with_imports_frozen(partition)
            yield problem, (
                step(state, *map(itemgetter(1), step_inputs))
                if problem in unfinished
                else state
            )

        unfinished = self.unfinished
        partials = self._blocks.cartesian(self._cached["trials"]).flatMap(
            compute_partials
        )
        # A union of co-partitioned RDDs merges matching partitions, so the states are not shuffled.
        combined = self._cached["states"].union(
            sum_by_key(partials, self._count, self._point_bytes)
        )
        if "provided" in self._cached:
            combined = combined.union(self._cached["provided"])
        self._renew(combined.mapPartitions(update_state, preservesPartitioning=True))

    def store(self, snapshots: SolverSnapshots, summary: Record) -> None:
        """Save a snapshot. Executors write each state as a separate part, with keys prefixed by its problem id."""
        snapshots.store(
            summary,
            self._cached["states"].map(
                lambda pair: add_key_prefix(str(pair[0]), pair[1])
            ),
        )
