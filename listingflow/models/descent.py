"""Mini-batch training of embedding models using local SGD with parameter averaging (McDonald, Hall and Mann, 2010).

In each round, every partition starts from the same weights, runs Adagrad on a subset of its rows, and returns sparse
updates for only the weight rows it touched. Spark sums these with a tree reduction. Each row is averaged over the
partitions that touched it, so updates to rare words are not diluted, and one pass takes many steps where full-batch
gradient descent would take one.

The weights are broadcast, so every model must bound its table sizes with a vocabulary limit or shared category slots.
"""

from __future__ import annotations

import json
import logging
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_if, xxhash64

from listingflow.models.progress import (
    CheckpointStore,
    extract_by_prefix,
    add_key_prefix,
)
from listingflow.runtime import (
    tree_sum,
    core_count,
    materialize,
    reduce_in_a_tree,
    shared_value,
)

log = logging.getLogger(__name__)

# Minimum rows to justify the overhead of a task, and maximum rows a task may hold.
_FEWEST_TASK_ROWS = 500
_MOST_TASK_ROWS = 1_000_000
_SCORING_BATCH_SIZE = 256
# Initial sum of squared gradients for Adagrad, so that a tiny first gradient does not produce a full-size step.
_INITIAL_ACCUMULATOR = 1e-3

# Matrices keyed by name. A gradient pairs unique row indices (or a slice for all rows) with the values for those rows.
type Weights = dict[str, np.ndarray]
type Gradients = dict[str, tuple[np.ndarray | slice, np.ndarray]]


class Objective(Protocol):
    """A model's per-row losses on a batch, and the gradients of their sum."""

    def losses(self, weights: Weights, batch: pa.RecordBatch) -> np.ndarray: ...

    def gradients(
        self, weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> Gradients: ...


class TrainingResult(NamedTuple):
    """The weights from the best epoch, and the mean validation loss before training and after each epoch."""

    weights: Weights
    losses: list[float]

    @property
    def best_epoch(self) -> int:
        """The earliest epoch with the lowest loss; 0 refers to the initial weights."""
        return int(np.argmin(self.losses))


def iter_minibatches[B: (pa.RecordBatch, pa.Array)](
    rows: B, batch_size: int = _SCORING_BATCH_SIZE
) -> Iterator[B]:
    """Split rows into consecutive mini-batches of at most ``batch_size`` rows."""
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def count_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in a small batch of lists and a dense count matrix (lists x IDs)."""
    ids, inverse = np.unique(id_lists.flatten().to_numpy(), return_inverse=True)
    flat_indices = (np.arange(len(id_lists)) * len(ids)).repeat(
        id_lists.value_lengths()
    ) + inverse
    return ids, np.bincount(flat_indices, minlength=len(id_lists) * len(ids)).reshape(
        len(id_lists), -1
    ).astype(np.float32)


def _add_sparse_updates(first: dict, second: dict) -> dict:
    """Sum two sparse updates, each mapping a matrix name to sorted row indices and their values."""
    total = {}
    for name in first:
        merged_indices = np.union1d(first[name][0], second[name][0])
        total[name] = merged_indices, np.zeros(
            (len(merged_indices), first[name][1].shape[1]), np.float32
        )
        for indices, values in (first[name], second[name]):
            total[name][1][merged_indices.searchsorted(indices)] += values
    return total


@dataclass(frozen=True)
class GradientDescent:
    """Train for up to ``max_epochs``, stopping early after ``patience`` epochs without a lower validation loss."""

    learning_rate: float
    max_epochs: int = 20
    patience: int = 2
    batch_rows: int = 32
    rounds_per_epoch: int = 4
    seed: int = 7

    def local_changes(
        self,
        objective: Objective,
        state: tuple[Weights, Weights],
        round_no: int,
        blocks: Iterable[pa.RecordBatch],
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Run one round of Adagrad on a partition and return its sparse updates.

        The update for each touched row holds the weight deltas, the accumulator delta and a count of 1 for averaging.
        """
        weights, accumulators = (
            {name: array.copy() for name, array in arrays.items()} for arrays in state
        )
        epoch, round_in_epoch = divmod(round_no, self.rounds_per_epoch)
        hash_multiplier = (
            np.random.default_rng([self.seed, epoch]).integers(2**64, dtype=np.uint64)
            | 1
        )
        touched = {name: np.zeros(len(array), bool) for name, array in weights.items()}
        for block in blocks:
            shuffle_keys = (
                block["hash"].to_numpy().view(np.uint64) * hash_multiplier >> 32
            )
            selected = np.flatnonzero(
                (shuffle_keys * self.rounds_per_epoch >> 32 == round_in_epoch)
                & ~np.asarray(block["held_out"])
            )
            rng = np.random.default_rng([round_no, shuffle_keys[0]])
            for batch in iter_minibatches(
                block.take(selected[shuffle_keys[selected].argsort()]), self.batch_rows
            ):
                for name, (indices, grads) in objective.gradients(
                    weights, batch, rng
                ).items():
                    accumulators[name][indices] += (
                        np.vecdot(grads, grads) / grads.shape[1]
                    )
                    weights[name][indices] -= (
                        grads
                        * (self.learning_rate / np.sqrt(accumulators[name][indices]))[
                            :, None
                        ]
                    )
                    touched[name][indices] = True
        updates = {}
        for name, mask in touched.items():
            weight_deltas, accumulator_deltas = (
                new[name][mask] - old[name][mask]
                for new, old in zip((weights, accumulators), state)
            )
            updates[name] = np.flatnonzero(mask), np.column_stack(
                (weight_deltas, accumulator_deltas, mask[mask])
            )
        return updates

    def _round(
        self,
        objective: Objective,
        state: tuple[Weights, Weights],
        round_no: int,
        blocks: RDD,
    ) -> None:
        weights, accumulators = state
        with shared_value(blocks.context, state) as broadcast:
            updates = blocks.mapPartitions(
                lambda partition: [
                    self.local_changes(objective, broadcast.value, round_no, partition)
                ]
            )
            total = reduce_in_a_tree(
                updates,
                _add_sparse_updates,
                sum(array.nbytes for array in weights.values()),
            )
        for name, (indices, sums) in total.items():
            weights[name][indices] += sums[:, :-2] / sums[:, -1:]
            accumulators[name][indices] += sums[:, -2] / sums[:, -1]

    def fit(
        self,
        objective: Objective,
        initial_weights: Weights,
        df: DataFrame,
        folder: str | None = None,
    ) -> TrainingResult:
        """Train on the rows that are not ``held_out``, using the rest only for early stopping. ``id`` must be unique.

        The current weights, best weights and losses are checkpointed to ``folder`` after every epoch. If a checkpoint
        exists, training resumes from it and produces the same result as an uninterrupted run.
        """
        hashed_df = materialize(df.withColumn("hash", xxhash64("id")).drop("id"))
        checksum = bit_xor(xxhash64("hash", "held_out", "label"))
        row_count, held_out_count, checksum = hashed_df.agg(
            count("*"), count_if("held_out"), checksum
        ).first()
        if not 0 < held_out_count < row_count:
            raise ValueError("training needs both rows to learn from and held-out rows")
        fingerprint = json.dumps(
            [
                asdict(self),
                row_count,
                checksum,
                {name: array.shape for name, array in initial_weights.items()},
            ]
        )
        store = CheckpointStore(df.sparkSession, folder)
        checkpoint = store.latest() or _build_initial_record(
            fingerprint, initial_weights, row_count, core_count(df.sparkSession)
        )
        if checkpoint["task"] != fingerprint:
            raise ValueError(
                f"{folder} holds a fit of other rows or settings; name a new folder"
            )
        weights, accumulators, best_weights = (
            extract_by_prefix(checkpoint, prefix)
            for prefix in ("weights", "squares", "best")
        )
        losses = checkpoint["losses"].tolist()
        blocks = _shuffle_and_cache_blocks(hashed_df, int(checkpoint["partitions"]))
        try:
            while len(losses) <= min(
                self.max_epochs, np.argmin(losses or [0]) + self.patience
            ):
                for round_in_epoch in range(self.rounds_per_epoch if losses else 0):
                    self._round(
                        objective,
                        (weights, accumulators),
                        len(losses) * self.rounds_per_epoch + round_in_epoch,
                        blocks,
                    )
                losses.append(
                    _validation_loss(objective, weights, blocks) / held_out_count
                )
                log.info("epoch %d: validation loss %.6f", len(losses) - 1, losses[-1])
                if np.argmin(losses) == len(losses) - 1:
                    best_weights = {
                        name: array.copy() for name, array in weights.items()
                    }
                store.supersede(
                    checkpoint
                    | add_key_prefix("best", best_weights)
                    | {"losses": losses}
                )
        finally:
            blocks.unpersist()
        return TrainingResult(best_weights, losses)


def load_best_weights(spark: SparkSession, folder: str) -> TrainingResult:
    """Load the best weights from the latest checkpoint of a running, interrupted or completed training run."""
    checkpoint = CheckpointStore(spark, folder).latest()
    if checkpoint is None:
        raise FileNotFoundError(f"{folder} holds no fit")
    return TrainingResult(
        extract_by_prefix(checkpoint, "best"), checkpoint["losses"].tolist()
    )


def _build_initial_record(
    fingerprint: str, initial_weights: Weights, row_count: int, num_cores: int
) -> dict:
    num_partitions = math.ceil(
        max(min(row_count / _FEWEST_TASK_ROWS, num_cores), row_count / _MOST_TASK_ROWS)
    )
    return {
        "task": fingerprint,
        "partitions": num_partitions,
        "losses": np.zeros(0),
        **add_key_prefix(
            "weights",
            {name: array.astype(np.float32) for name, array in initial_weights.items()},
        ),
        **add_key_prefix(
            "squares",
            {
                name: np.full(len(array), _INITIAL_ACCUMULATOR, np.float32)
                for name, array in initial_weights.items()
            },
        ),
    }


def _shuffle_and_cache_blocks(
    df: DataFrame, num_partitions: int
) -> RDD[pa.RecordBatch]:
    """Repartition and sort by hash for a reproducible pseudo-random order, then cache the rows as Arrow batches."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"block": [pickle.dumps(batch)]}) for batch in batches)

    serialized_df = (
        df.repartition(num_partitions, "hash")
        .sortWithinPartitions("hash")
        .mapInArrow(serialize_batches, "block binary")
    )
    blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks.checkpoint()
    return blocks


def _validation_loss(
    objective: Objective, weights: Weights, blocks: RDD[pa.RecordBatch]
) -> float:
    with shared_value(blocks.context, weights) as broadcast:

        def compute_block_loss(block: pa.RecordBatch) -> float:
            losses = map(
                partial(objective.losses, broadcast.value),
                iter_minibatches(block.filter(block["held_out"])),
            )
            return sum(float(batch_losses.sum()) for batch_losses in losses)

        total_loss = float(tree_sum(blocks.map(compute_block_loss)))
    return total_loss if math.isfinite(total_loss) else math.inf
