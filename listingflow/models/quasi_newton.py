"""Limited-memory BFGS (Liu and Nocedal, 1989) for multiple problems evaluated in shared Spark passes.

Each step is preconditioned with an approximate Hessian computed from the data, and the L-BFGS history corrects the
approximation error. The Hessian is recomputed at increasing intervals because it stabilises over time. Snapshots
are taken just before it is recomputed, so they do not need to include it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial
from operator import itemgetter
from typing import Protocol

import numpy as np
from numpy.typing import ArrayLike

from listingflow.arrays import dot
from listingflow.models.curvature import (
    FeatureGroups,
    InverseHessian,
    group_features,
    inverse_hessians,
    inverse_ranges,
)
from listingflow.models.least_squares import Block, SharedRows
from listingflow.models.progress import (
    Record,
    SolverSnapshots,
    extract_by_prefix,
    add_key_prefix,
)
from listingflow.models.resident import State

type Preconditioner = Callable[[np.ndarray], np.ndarray]

# Number of steps in the L-BFGS history, and the window size of the convergence check.
_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-6
_ROUNDING_TOLERANCE = 1e-12
# Base number of evaluations between Hessian updates. A fifth of the evaluations so far is added to it.
_FIRST_INTERVAL = 20


@dataclass
class _SearchState:
    """L-BFGS state for one problem: the best ``point``, its gradient (``slope``), the history and the line search."""

    point: np.ndarray
    slope: np.ndarray
    direction: np.ndarray
    step: float = 0.0
    is_done: bool = False
    values: list[float] = field(default_factory=list)
    moves: list[np.ndarray] = field(default_factory=list)
    changes: list[np.ndarray] = field(default_factory=list)
    curvatures: list[float] = field(default_factory=list)

    @classmethod
    def starting_at(cls, point: np.ndarray) -> _SearchState:
        return cls(point, np.zeros_like(point), np.zeros_like(point))

    @classmethod
    def restored(cls, record: Record) -> _SearchState:
        history = {
            name: list(record[name])
            for name in ("values", "moves", "changes", "curvatures")
        }
        return cls(
            **record
            | history
            | {"step": float(record["step"]), "is_done": bool(record["is_done"])}
        )

    @property
    def trial(self) -> np.ndarray:
        """The point to evaluate next."""
        return self.point + self.step * self.direction

    def accept(self, value: float, gradient: np.ndarray) -> bool:
        """Accept the trial point if it satisfies the Armijo condition; otherwise halve the step size."""
        if self.values and not value < self.values[-1] + 1e-4 * self.step * dot(
            self.slope, self.direction
        ):
            self.step /= 2
            self.is_done = self.step < _MIN_STEP_SIZE
            return False
        delta_x = self.step * self.direction
        delta_grad = gradient - self.slope
        if (curvature := dot(delta_x, delta_grad)) > 0:
            self.moves, self.changes = [*self.moves, delta_x][-_HISTORY_SIZE:], [
                *self.changes,
                delta_grad,
            ][-_HISTORY_SIZE:]
            self.curvatures = [*self.curvatures, curvature][-_HISTORY_SIZE:]
        self.point, self.slope, self.values = (
            self.point + delta_x,
            gradient,
            [*self.values[-_HISTORY_SIZE:], value],
        )
        return True

    def aim(
        self, precondition: Preconditioner, max_deltas: np.ndarray, tolerance: float
    ) -> None:
        """Compute the next search direction with the two-loop recursion, or mark the search as converged."""
        if (
            len(self.values) > _HISTORY_SIZE
            and not self.values[0] - self.values[-1] > tolerance * self.values[-1]
        ):
            self.is_done = True
            return
        direction = -self.slope
        alphas = []
        history = list(zip(self.moves, self.changes, self.curvatures))
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(dot(delta_x, direction) / curvature)
            direction -= alphas[-1] * delta_grad
        direction = precondition(direction)
        if history:
            direction *= self.curvatures[-1] / dot(
                self.changes[-1], precondition(self.changes[-1])
            )
        for delta_x, delta_grad, curvature in history:
            direction += (
                alphas.pop() - dot(delta_grad, direction) / curvature
            ) * delta_x
        self.is_done = (
            not -dot(self.slope, direction) > _ROUNDING_TOLERANCE * self.values[-1]
        )
        self.direction, self.step = direction, 1 / max(
            1, (np.abs(direction) / max_deltas).max()
        )


class Objective(Protocol):
    """A positive loss per problem, summed over shared rows, plus a regulariser with second derivative ``penalty``."""

    penalty: float

    def losses(
        self, problems: list[int], points: np.ndarray, block: Block
    ) -> np.ndarray:
        """Return one block's partial loss, followed by its partial gradient, for each problem."""

    def penalised(
        self, point: np.ndarray, total: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return one problem's regularised loss and gradient, given the sum of its :meth:`losses`."""

    def curvatures(
        self, problems: list[int], points: np.ndarray, block: Block
    ) -> np.ndarray:
        """Return the second derivative of the loss for each problem and row."""

    def newton_step(
        self, problem: int, inverse_hessian: InverseHessian, gradient: np.ndarray
    ) -> np.ndarray:
        """Multiply a vector by the approximate inverse Hessian, given the one for the intercept and weights."""


def _restore_search_state(state: State) -> _SearchState:
    return _SearchState.restored(
        {name: value for name, value in state.items() if name != "number"}
    )


def _trial_of(state: State) -> np.ndarray | None:
    return None if state["is_done"] else _restore_search_state(state).trial


class _LocalStates:
    """Driver-side :class:`~listingflow.models.resident.DistributedStates`, with faster passes for narrow problems."""

    def __init__(self, shared: SharedRows, states: Sequence[State]):
        self._shared = shared
        self._states = list(states)
        self._inverses = {}

    @property
    def unfinished(self) -> list[int]:
        return [k for k, state in enumerate(self._states) if not state["is_done"]]

    def collect[T](self, func: Callable[[State], T]) -> list[T]:
        return list(map(func, self._states))

    def provide(self, hessians: Sequence[InverseHessian]) -> None:
        self._inverses = {
            k: hessian.inverses for k, hessian in zip(self.unfinished, hessians)
        }

    def advance(
        self,
        part: Callable[[list[int], np.ndarray, Block], np.ndarray],
        step: Callable[..., State],
    ) -> None:
        problems = self.unfinished
        trial_points = np.stack([_trial_of(self._states[k]) for k in problems])
        for k, total in zip(
            problems, self._shared.total_at(trial_points, partial(part, problems))
        ):
            self._states[k] = step(self._states[k], total, self._inverses[k])

    def store(self, snapshots: SolverSnapshots, summary: Record) -> None:
        for k, state in enumerate(self._states):
            summary = summary | add_key_prefix(str(k), state)
        snapshots.store(summary)


def minimise_objectives(
    shared: SharedRows,
    objective: Objective,
    initial_points: np.ndarray,
    max_deltas: np.ndarray,
    tolerance: float,
    snapshots: SolverSnapshots,
    build_summary: Callable[[np.ndarray], dict[str, ArrayLike]],
) -> np.ndarray:
    """Minimise each problem's objective until its relative improvement over ten steps falls below ``tolerance``.

    ``max_deltas`` caps the change in each coordinate per step. Snapshots also include the result of calling
    ``build_summary`` on the best points so far. For wide problems, the search states and inverse Hessians stay on
    the executors.
    """
    searches, num_evaluations = list(map(_SearchState.starting_at, initial_points)), 0
    if snapshots.restored:
        searches = [
            _restore_search_state(extract_by_prefix(snapshots.restored, str(k)))
            for k in range(len(initial_points))
        ]
        num_evaluations = int(snapshots.restored["evaluations"])
    groups = group_features(shared)
    next_hessian_update = num_evaluations
    initial_states = [vars(search) | {"number": k} for k, search in enumerate(searches)]
    compute_inverses = inverse_ranges if shared.is_wide else inverse_hessians
    group_size = groups.size

    def compute_losses(
        problems: list[int], points: np.ndarray, arrays: tuple
    ) -> np.ndarray:
        return objective.losses(problems, points, Block(*arrays))

    def step(state: State, total: np.ndarray, inverses: np.ndarray) -> State:
        search, (feature_positions, delta_limits) = (
            _restore_search_state(state),
            broadcast_constants.value,
        )
        if search.accept(*objective.penalised(search.trial, total)):
            inverse_hessian = InverseHessian.of(
                FeatureGroups(feature_positions, group_size), inverses
            )
            search.aim(
                partial(objective.newton_step, state["number"], inverse_hessian),
                delta_limits,
                tolerance,
            )
        return state | vars(search)

    with (
        shared.broadcast((groups.places, max_deltas)) as broadcast_constants,
        (
            shared.resident(initial_states, _trial_of)
            if shared.is_wide
            else nullcontext(_LocalStates(shared, initial_states))
        ) as states,
    ):

        def collect_best_points() -> np.ndarray:
            return np.stack(states.collect(itemgetter("point")))

        while problems := states.unfinished:
            if num_evaluations == next_hessian_update:
                if snapshots.is_due:
                    states.store(
                        snapshots,
                        build_summary(collect_best_points())
                        | {"evaluations": num_evaluations},
                    )
                trial_points = np.stack(
                    [trial for trial in states.collect(_trial_of) if trial is not None]
                )
                curvature_fn = partial(objective.curvatures, problems, trial_points)
                states.provide(
                    compute_inverses(shared, groups, curvature_fn, objective.penalty)
                )
                next_hessian_update += _FIRST_INTERVAL + num_evaluations // 5
            num_evaluations += 1
            states.advance(compute_losses, step)
        return collect_best_points()
