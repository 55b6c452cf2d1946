"""Solve multiple weighted ridge problems over the same rows in shared passes.

Cross-validation folds, or a grid of penalties, differ only in their row weights and penalty.
MLlib would cache the rows and scan them hundreds of times for each one. Here the rows are cached once, and
each pass runs one conjugate gradient iteration (Hestenes and Stiefel, 1952) for all problems: every
partition multiplies its rows by the current search directions, and Spark sums the products in a tree reduction.
"""

from __future__ import annotations

import hashlib
import logging
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, partial
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

from listingflow.arrays import dot, to_matrix
from listingflow.models.progress import Record, SolverSnapshots, extract_by_prefix
from listingflow.models.resident import DistributedStates, State, TrialOf
from listingflow.runtime import reduce_by_slices, shared_value

log = logging.getLogger(__name__)

_MAX_CLOSURE_BYTES = 1 << 18
# Solver state stays on the executors when the coefficients of all problems exceed this size.
_BYTES_STEPPED_LOCALLY = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Preconditioner: multiplies each problem's gradient by its approximate inverse Hessian.
type NewtonStep = Callable[[np.ndarray], np.ndarray]


class Block(NamedTuple):
    """A batch of rows in compressed sparse form; column 0 is the intercept. ``weights`` has shape problems × rows."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def outputs(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of every row with each problem's coefficients."""
        starts = self.lengths.cumsum() - self.lengths
        columns = self.columns.astype(np.intp)
        return np.stack(
            [
                np.add.reduceat(self.values * coef.take(columns), starts)
                for coef in coefficients
            ]
        )

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the column sums for each problem, weighted by that problem's ``row_weights``."""
        columns = self.columns.astype(np.intp)
        return np.stack(
            [
                np.bincount(columns, self.values * weights.repeat(self.lengths), width)
                for weights in row_weights
            ]
        )


class Summary(NamedTuple):
    """Per-problem weighted row counts, label sums and squared-label sums, plus an order-independent checksum."""

    sizes: np.ndarray
    label_sums: np.ndarray
    label_squares: np.ndarray
    checksum: str


def _mix_bits(numbers: np.ndarray) -> np.ndarray:
    for _ in range(2):
        numbers = (numbers ^ numbers >> 32) * _HASH_MULTIPLIER
    return numbers ^ numbers >> 32


def _update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into ``hashes`` as float32, which masks rounding differences in aggregated features across sessions."""
    return _mix_bits(hashes + values.astype(np.float32).view(np.uint32))


def _summarise_block(block: Block) -> np.ndarray:
    """Return each problem's three weighted sums, then the sums of the row hashes' 16-bit words (exact in float64)."""
    entry_hashes = _update_hashes(
        _mix_bits(block.columns.astype(np.uint64)), block.values
    )
    row_hashes = _update_hashes(
        np.add.reduceat(entry_hashes, block.lengths.cumsum() - block.lengths),
        block.labels,
    )
    hash_words = (
        _update_hashes(row_hashes, block.weights)
        .view(np.uint16)
        .reshape(len(block.weights), -1, 4)
    )
    return np.column_stack(
        (block.weights @ np.vander(block.labels, 3, True), hash_words.sum(axis=1))
    )


class _ConjugateGradientState(NamedTuple):
    """Conjugate gradient state of all problems; ``passes`` counts the completed passes over the data."""

    solutions: np.ndarray
    residual: np.ndarray
    direction: np.ndarray
    scaling: np.ndarray
    size: np.ndarray
    goal: np.ndarray
    passes: int

    @classmethod
    def restored(cls, record: Record) -> _ConjugateGradientState:
        """Restore the state from either a combined checkpoint or one with a separate part per problem."""
        if "residual" in record:
            return cls(**record)
        parts = [
            extract_by_prefix(record, str(k)) for k in range(len(record["solutions"]))
        ]
        return cls(
            *(
                np.concatenate([part[name] for part in parts])
                for name in cls._fields[:-1]
            ),
            record["passes"],
        )

    def of_problem(self, k: int) -> _ConjugateGradientState:
        return _ConjugateGradientState(
            *(array[k : k + 1] for array in self[:-1]), self.passes
        )

    @property
    def unfinished(self) -> np.ndarray:
        return self.size > self.goal

    def advanced(
        self, effect: np.ndarray, preconditioner: NewtonStep | None = None
    ) -> _ConjugateGradientState:
        """Return the state after one iteration, given the Hessian times the search direction as ``effect``.

        ``preconditioner`` affects the search directions but not the stopping criterion.
        """
        prev_rho = dot(self.residual, self.direction) if preconditioner else self.size
        step_size = _safe_divide(
            self.unfinished * prev_rho, dot(self.direction, effect)
        )[:, None]
        solutions = self.solutions + step_size * self.direction
        residual = self.residual - step_size * effect
        squared_norm = dot(residual, self.scaling * residual)
        preconditioned = (
            preconditioner(residual) if preconditioner else self.scaling * residual
        )
        direction = (
            preconditioned
            + _safe_divide(self.unfinished * dot(residual, preconditioned), prev_rho)[
                :, None
            ]
            * self.direction
        )
        return _ConjugateGradientState(
            solutions,
            residual,
            direction,
            self.scaling,
            squared_norm,
            self.goal,
            self.passes + 1,
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns, values, labels, weights = batch.columns
        arrays = map(
            np.asarray,
            (columns.value_lengths(), columns.flatten(), values.flatten(), labels),
        )
        block = Block(*arrays, to_matrix(weights, len(weights[0])).T.copy())
        yield pa.record_batch(
            {"block": [pickle.dumps(tuple(block._replace(columns=block.columns + 1)))]}
        )


def feature_count(rows: DataFrame) -> int:
    """Return the size of the ``features`` vectors. Raises ``ValueError`` if there are no rows."""
    first_row = rows.select("features").first()
    if first_row is None:
        raise ValueError("there are no rows to fit a regression on")
    return first_row.features.size


class RidgeProblems(ABC):
    """A batch of least-squares problems. ``shape`` is (number of problems, number of coefficients including intercept)."""

    shape: tuple[int, int]

    @abstractmethod
    def _at_best_constant(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each problem's best intercept-only model, the negative gradient there, and the Hessian diagonal."""

    @abstractmethod
    def _effect_of(self, moves: np.ndarray) -> np.ndarray:
        """Return the product of each problem's unpenalised Hessian with its vector in ``moves``."""

    def _first_gradients(
        self, penalty: np.ndarray, tolerance: float
    ) -> _ConjugateGradientState:
        initial, residual, hessian_diag = self._at_best_constant()
        # Damp the Jacobi preconditioner: the raw diagonal would over-amplify rare terms, which mostly co-occur.
        scaling = 1 / (
            hessian_diag + penalty + 30 * np.median(hessian_diag[hessian_diag > 0])
        )
        squared_norm = dot(residual, scaling * residual)
        return _ConjugateGradientState(
            initial,
            residual,
            scaling * residual,
            scaling,
            squared_norm,
            tolerance**2 * squared_norm,
            passes=2,
        )

    def solve(
        self,
        alphas: np.ndarray | float,
        max_passes: int,
        tolerance: float,
        snapshots: SolverSnapshots,
        preconditioner: NewtonStep | None = None,
    ) -> np.ndarray:
        """Minimise Σweight·error² + alpha·Σcoefficient² per problem; return the coefficients, intercept first.

        A problem converges once its gradient norm falls to ``tolerance`` times that of the best intercept-only model.
        Passes restored from a checkpoint count towards ``max_passes``. A ``preconditioner`` reduces the number of
        passes; it runs on the driver, so the solver state is then kept there too.
        """
        num_problems, width = self.shape
        penalty = np.outer(np.broadcast_to(alphas, num_problems), np.arange(width) > 0)
        checkpoint = snapshots.restored
        state = (
            _ConjugateGradientState.restored(checkpoint)
            if checkpoint
            else self._first_gradients(penalty, tolerance)
        )
        if preconditioner and not checkpoint:
            state = state._replace(direction=preconditioner(state.residual))
        solutions, num_unconverged = self._iterate(
            state, penalty, max_passes, snapshots, preconditioner
        )
        if num_unconverged:
            log.warning(
                "%d of %d fits stopped at the limit of %d passes",
                num_unconverged,
                num_problems,
                max_passes,
            )
        return solutions

    def _iterate(
        self,
        state: _ConjugateGradientState,
        penalty: np.ndarray,
        max_passes: int,
        snapshots: SolverSnapshots,
        preconditioner: NewtonStep | None,
    ) -> tuple[np.ndarray, int]:
        """Iterate until convergence or ``max_passes``; return the solutions and the number that did not converge."""
        while state.unfinished.any() and state.passes < max_passes:
            state = state.advanced(
                penalty * state.direction + self._effect_of(state.direction),
                preconditioner,
            )
            if snapshots.is_due:
                snapshots.store(state._asdict())
        return state.solutions, state.unfinished.sum()


class SharedRows(RidgeProblems):
    """Context manager that caches the ``features`` and ``label`` of each row, with one weight per problem."""

    def __init__(self, rows: DataFrame, weights: Sequence[Column]):
        self.shape = (len(weights), 1 + feature_count(rows))
        weighted_df = rows.withColumns(
            {
                "weights": F.array(*weights).cast("array<double>"),
                "v": unwrap_udt("features"),
            }
        )
        arrays_df = weighted_df.selectExpr(
            "concat(array(-1), coalesce(v.indices, sequence(0, size(v.values) - 1))) AS columns",
            "concat(array(1D), v.values) AS values",
            "double(label)",
            "weights",
        )
        self._blocks = arrays_df.mapInArrow(_pack_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )

    def __enter__(self) -> Self:
        # Unlike the serialized storage level, this one avoids decompressing the blocks on every pass.
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(
        self,
        part: Callable[[Block], np.ndarray],
        part_bytes: int = 1,
        combine: np.ufunc = np.add,
    ) -> np.ndarray:
        """Map ``part`` over all blocks in one pass and reduce the results with ``combine`` (a sum by default)."""
        return reduce_by_slices(
            self._blocks.map(lambda arrays: part(Block(*arrays))), combine, part_bytes
        )

    def totals_by_key[K](
        self, parts: Callable[[Block], Iterator[tuple[K, np.ndarray]]]
    ) -> RDD[tuple[K, np.ndarray]]:
        """Sum the output of ``parts`` by key over all blocks, without collecting the result."""
        return self._blocks.flatMap(lambda arrays: parts(Block(*arrays))).reduceByKey(
            np.add
        )

    def broadcast[T](self, value: T) -> AbstractContextManager[Broadcast[T]]:
        """Broadcast a value for the duration of a ``with`` block."""
        return shared_value(self._blocks.context, value)

    def total_at(
        self, points: np.ndarray, part: Callable[[np.ndarray, Block], np.ndarray]
    ) -> np.ndarray:
        """Sum ``part(points, block)`` over all blocks, where each result is about the size of ``points``.

        Large ``points`` are broadcast, which is faster than shipping them in the task closure.
        """
        if points.nbytes <= _MAX_CLOSURE_BYTES:
            return self.total(partial(part, points))
        with self.broadcast(points) as broadcast_points:
            return self.total(
                lambda block: part(broadcast_points.value, block), points.nbytes
            )

    @property
    def is_wide(self) -> bool:
        """Whether the per-pass aggregate is too large to collect to the driver."""
        return 8 * self.shape[0] * self.shape[1] > _BYTES_STEPPED_LOCALLY

    def resident(
        self, states: Sequence[State], get_trial: TrialOf
    ) -> DistributedStates:
        """Distribute solver states to the executors. Their passes receive each block as a plain tuple of arrays."""
        return DistributedStates(self._blocks, states, get_trial, 8 * self.shape[1])

    @cached_property
    def summary(self) -> Summary:
        """Label statistics and checksum, computed in one pass on first access."""
        totals = self.total(_summarise_block)
        return Summary(
            *totals[:, :3].T, hashlib.sha256(totals[:, 3:].tobytes()).hexdigest()
        )

    def _at_best_constant(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = self.shape[1]
        initial = np.outer(
            _safe_divide(self.summary.label_sums, self.summary.sizes),
            np.arange(width) == 0,
        )

        def compute_derivatives(block: Block) -> np.ndarray:
            weighted_errors = block.weights * (block.labels - block.outputs(initial))
            squared_block = block._replace(values=block.values**2)
            return np.stack(
                [
                    block.column_sums(weighted_errors, width),
                    squared_block.column_sums(block.weights, width),
                ]
            )

        return initial, *self.total(compute_derivatives, 2 * initial.nbytes)

    def _effect_of(self, moves: np.ndarray) -> np.ndarray:
        width = self.shape[1]
        return self.total_at(
            moves,
            lambda directions, block: block.column_sums(
                block.weights * block.outputs(directions), width
            ),
        )

    def _iterate(
        self,
        state: _ConjugateGradientState,
        penalty: np.ndarray,
        max_passes: int,
        snapshots: SolverSnapshots,
        preconditioner: NewtonStep | None,
    ) -> tuple[np.ndarray, int]:
        if preconditioner or not self.is_wide:
            return super()._iterate(
                state, penalty, max_passes, snapshots, preconditioner
            )
        initial_states = [
            state.of_problem(k)._asdict() | {"penalty": problem_penalty}
            for k, problem_penalty in enumerate(penalty)
        ]
        with self.resident(initial_states, _get_search_direction) as states:

            def collect_solutions() -> np.ndarray:
                return np.concatenate(states.collect(itemgetter("solutions")))

            passes = int(state.passes)
            while states.unfinished and passes < max_passes:
                states.advance(_hessian_vector_products, _conjugate_gradient_step)
                passes += 1
                if snapshots.is_due:
                    states.store(
                        snapshots, {"solutions": collect_solutions(), "passes": passes}
                    )
            return collect_solutions(), len(states.unfinished)


def _get_search_direction(state: State) -> np.ndarray | None:
    return state["direction"][0] if state["size"][0] > state["goal"][0] else None


def _hessian_vector_products(
    problems: list[int], moves: np.ndarray, arrays: tuple
) -> np.ndarray:
    block = Block(*arrays)
    return block.column_sums(
        block.weights[problems] * block.outputs(moves), moves.shape[1]
    )


def _conjugate_gradient_step(state: State, effect: np.ndarray) -> State:
    cg_state = _ConjugateGradientState(
        *itemgetter(*_ConjugateGradientState._fields)(state)
    )
    return (
        state
        | cg_state.advanced(state["penalty"] * cg_state.direction + effect)._asdict()
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
