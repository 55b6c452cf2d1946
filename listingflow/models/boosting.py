"""Gradient-boosted regression trees with squared error loss (Friedman, 2002), for dense and sparse features.

Rows have a unique ``id``, a ``label``, and an array ``features``, a sparse vector ``terms``, or both. Every round adds
one tree, which is grown best-first over all features and terms and whose leaves are fitted to the current residuals.

MLlib's booster has no early stopping patience, leaf limit or regularization, densifies sparse input, and fits one
model at a time. Here a single Spark pass over the rows finds the next level of splits for *every* model, so all folds
or hyperparameter settings of a job share their scans.
"""

from __future__ import annotations

import json
import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from listingflow.arrays import to_lists
from listingflow.models.binned_rows import (
    PassResult,
    BinnedRows,
    RowSummary,
    materialize_for_boosting,
)
from listingflow.models.bins import Bins, feature_columns, fit_bins, to_columns
from listingflow.models.histograms import SplitRequest, hash_features, soft_threshold
from listingflow.models.progress import (
    CheckpointStore,
    Record,
    extract_by_prefix,
    add_key_prefix,
)
from listingflow.models.saplings import GrowingTree
from listingflow.models.trees import (
    LEAF,
    Trees,
    chunk_trees,
    concat_trees,
    predict_leaves,
)
from listingflow.sources.files import glob_basenames, read_json, write_json

log = logging.getLogger(__name__)

DEFAULT_SAVE_INTERVAL = 20

# Passes apply newly finished trees on the fly until this many accumulate per model; then the residuals are rewritten.
_TREES_APPLIED_ON_THE_FLY = 8


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a boosted model.

    Training stops early after ``patience`` rounds without a lower validation error. A tree always splits the leaf with
    the highest gain, until it has ``max_leaves``; each feature and each term has up to ``max_bins`` bins of its own.
    Each tree uses a new sample of ``feature_share`` of the features, and a sample of ``row_share`` of the rows that is
    redrawn every ``redraw_every`` rounds. ``l1`` and ``l2`` regularize the leaf values.

    A tree takes one pass per level. With ``overlap``, trees are pipelined: each pass starts the next tree one level
    behind the previous one, so a round takes one pass. A tree's splits are then chosen while the preceding trees still
    lack their deepest levels. Its leaf values are set only once those trees are finished, using the exact residuals.
    """

    learning_rate: float = 0.05
    max_depth: int = 13
    max_rounds: int = 10_000
    patience: int = 100
    max_leaves: int = 256
    max_bins: int = 255
    min_leaf_rows: int = 10
    row_share: float = 0.8
    redraw_every: int = 1
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    overlap: bool = False
    seed: int = 19

    def __post_init__(self) -> None:
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "learning_rate, row_share and feature_share must lie in (0, 1]"
            )
        counts = (
            self.max_depth,
            self.max_rounds,
            self.patience,
            self.max_leaves,
            self.min_leaf_rows,
        )
        if min(*counts, self.redraw_every) < 1 or min(self.l1, self.l2) < 0:
            raise ValueError(
                "limits and counts must be 1 or more, and penalties 0 or more"
            )
        if not 2 <= self.max_bins <= 256:
            raise ValueError("max_bins must be from 2 to 256")

    def fit(
        self, rows: DataFrame, checkpoint: CheckpointConfig | None = None
    ) -> BoostedModel:
        """Train on the rows where ``held_out`` is false; the remaining rows are used only for early stopping."""
        return fit_boosted_models(rows, [Trial(self, col("held_out"))], checkpoint)[0]


@dataclass(frozen=True)
class CheckpointConfig:
    """Checkpoint settings. A fit saves to ``folder`` every ``save_every`` rounds and at the end, and resumes from it.

    With ``pause_after``, the fit stops once that round is done, as if it had been interrupted there.
    """

    folder: str
    save_every: int = DEFAULT_SAVE_INTERVAL
    pause_after: int | None = None


@dataclass(frozen=True, eq=False)
class Trial:
    """One model to fit: its hyperparameters, holdout condition, dense features (None for all) and use of terms."""

    settings: BoostingParams
    held_out: Column
    features: Sequence[int] | None = None
    uses_terms: bool = True


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A fitted model: a base prediction, the trees up to the best round, and the validation error of every round."""

    base: float
    trees: Trees
    validation_errors: Sequence[float]

    @property
    def rounds(self) -> int:
        """The best round (1-based)."""
        return len(self.trees.roots)

    @property
    def most_leaves(self) -> int:
        """The leaf count of the largest tree."""
        return (
            int(np.diff(self.trees.roots, append=len(self.trees.left)).max() + 1) // 2
        )

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature; terms are indexed after the dense features."""
        return Counter(self.trees.feature[self.trees.left != LEAF].tolist())

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction`` column."""
        return rows.withColumn("prediction", predict_boosted(rows, [self])[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``."""
        columns = self.trees._asdict()
        metadata = {
            "base": self.base,
            "roots": columns.pop("roots").tolist(),
            "errors": list(self.validation_errors),
        }
        nodes = pa.table({"node": np.arange(len(self.trees.left)), **columns})
        spark.createDataFrame(nodes).write.parquet(f"{path}/nodes")
        write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a saved model onto the driver. Its size is bounded by the round and leaf limits."""
        metadata = read_json(spark, f"{path}/model.json")
        nodes = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("node")
        trees = Trees(
            np.array(metadata["roots"]),
            *(nodes[name].to_numpy() for name in Trees._fields[1:]),
        )
        return cls(metadata["base"], trees, metadata["errors"])


def predict_boosted(rows: DataFrame, models: Sequence[BoostedModel]) -> Column:
    """Return an array column with each model's unclipped prediction for ``rows``."""
    broadcast_models = rows.sparkSession.sparkContext.broadcast(
        [(model.base, *model.trees) for model in models]
    )

    @arrow_udf("array<double>")
    def predict(dense: pa.Array, terms: pa.Array, weights: pa.Array) -> pa.Array:
        block = to_columns(dense, terms, weights)
        block = block._replace(dense=block.dense.copy())
        outputs = np.empty((len(broadcast_models.value), len(dense)))
        for output, (base, *tree_arrays) in zip(outputs, broadcast_models.value):
            output[:], trees = base, Trees(*tree_arrays)
            for leaves in predict_leaves(trees, block):
                output += trees.value[leaves]
        return to_lists(outputs.T)

    return predict(*feature_columns(rows))


class _Booster:
    """Training state of one model. Requests splits for its new leaves and uses them to grow and finish its trees."""

    def __init__(self, number: int, task: dict, summary: RowSummary, bins: Bins):
        self.number = number
        self.settings = BoostingParams(**task["settings"])
        self.bins = bins
        self.base = summary.bases[number]
        self.unit = summary.unit
        self.uses_terms = task["uses_terms"]
        self.dense = (
            np.arange(summary.width)
            if task["features"] is None
            else np.unique(task["features"]).astype(int)
        )
        self.usable = np.append(
            self.dense,
            np.arange(summary.width, len(bins.entries) if self.uses_terms else 0),
        )
        self.trees: list[Trees] = []
        self.saplings: list[GrowingTree] = []
        self.errors: list[float] = []
        self.draws: dict[int, np.ndarray] = {}
        self.best_round = self.subtracted = self.saved = 0

    @property
    def is_done(self) -> bool:
        rounds = len(self.errors)
        return (
            rounds >= self.settings.max_rounds
            or rounds - self.best_round >= self.settings.patience
        )

    def _draws_of(self, round_index: int) -> np.ndarray:
        """Return a round's row sampling seed, feature sampling seed, and the highest hash of a sampled feature."""
        if round_index not in self.draws:
            params, max_hash = self.settings, 0
            seeds = (
                [params.seed, round_index // params.redraw_every, 1],
                [params.seed, round_index, 2],
            )
            row_seed, feature_seed = (
                np.random.default_rng(seed).integers(2**64, dtype=np.uint64) | 1
                for seed in seeds
            )
            if params.feature_share < 1 and len(self.usable):
                kth = math.ceil(params.feature_share * len(self.usable)) - 1
                max_hash = np.partition(hash_features(self.usable, feature_seed), kth)[
                    kth
                ]
            self.draws[round_index] = np.array(
                [row_seed, feature_seed, max_hash], np.uint64
            )
        return self.draws[round_index]

    def request(self) -> SplitRequest:
        """Start a new tree if one is due, and build the split request for the next pass."""
        params = self.settings
        num_finished = len(self.trees)
        if not self.saplings or params.overlap:
            self.saplings.append(GrowingTree.planted())
        trees = concat_trees(
            [
                *self.trees[self.subtracted :],
                *(growing.tree for growing in self.saplings),
            ]
        )
        pending_leaves = [growing.unsearched for growing in self.saplings]
        counts = list(map(len, pending_leaves))
        search_nodes = np.concatenate(pending_leaves) + trees.roots[
            -len(counts) :
        ].repeat(counts)
        draws = np.column_stack(
            [self._draws_of(num_finished + i) for i in range(len(counts))]
        )
        feature_sampling = (
            draws[1:].repeat(counts, axis=1)
            if params.feature_share < 1
            else (None, None)
        )
        constraints = (
            self.dense,
            self.uses_terms,
            params.min_leaf_rows,
            params.l1 / self.unit,
            params.l2,
        )
        return SplitRequest(
            self.number,
            trees,
            search_nodes,
            draws[0],
            params.row_share,
            *feature_sampling,
            *constraints,
        )

    def advance(self, request: SplitRequest, result: PassResult) -> None:
        """Apply a pass result, which also carries the validation error of the tree finished by the previous pass."""
        if len(self.errors) < len(self.trees):
            if not self.errors or result.error < self.errors[self.best_round - 1]:
                self.best_round = len(self.trees)
            self.errors.append(result.error)
            log.debug(
                "model %d, round %d: validation RMSE %.6f",
                self.number,
                len(self.errors),
                result.error,
            )
        values = self._leaf_values(*result.leaf_totals)
        split_offset = 0
        for i, (growing, root) in enumerate(
            zip(self.saplings, request.trees.roots[-len(self.saplings) :])
        ):
            growing = growing._replace(
                value=values[root : root + len(growing.left)].copy()
            )
            if count := len(growing.unsearched):
                splits = result.splits[:, split_offset : split_offset + count]
                split_offset = split_offset + count
                growing = self._grown(
                    growing, result.leaf_totals[:, root + growing.unsearched], splits
                )
            self.saplings[i] = growing
        # Only the oldest growing tree can be finalized: its residuals do not depend on any unfinished tree.
        if not len(self.saplings[0].unsearched):
            self.trees.append(self.saplings.pop(0).tree)

    def _leaf_values(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        params = self.settings
        return (
            params.learning_rate
            * soft_threshold(sums, params.l1 / self.unit)
            / np.maximum(counts + params.l2, 1)
        )

    def _grown(
        self, tree: GrowingTree, totals: np.ndarray, splits: np.ndarray
    ) -> GrowingTree:
        params, has_gain = self.settings, splits[0] > 0
        splits = splits[:, has_gain]
        sums, counts = np.stack((totals[:, has_gain] - splits[3:], splits[3:]), axis=2)
        can_grow = (counts >= 2 * params.min_leaf_rows) & (
            tree.depth + 1 < params.max_depth
        )
        values = self._leaf_values(sums, counts)
        return tree.split(
            tree.unsearched[has_gain], splits[:3], values, can_grow, params.max_leaves
        )

    def unsaved(self) -> Record:
        """Return a checkpoint record of the trees finished since the last call, growing trees and error history."""
        record = {
            "errors": np.array(self.errors),
            "growing": np.array(len(self.saplings)),
        }
        if new_trees := self.trees[self.saved :]:
            record |= add_key_prefix("trees", concat_trees(new_trees)._asdict())
        for i, growing in enumerate(self.saplings):
            record |= add_key_prefix(f"sapling{i}", growing._asdict())
        self.saved = len(self.trees)
        return record

    def restore(self, record: Record) -> None:
        """Replay the next checkpoint record produced by :meth:`unsaved`."""
        if tree_arrays := extract_by_prefix(record, "trees"):
            self.trees += chunk_trees(Trees(**tree_arrays))
        self.saplings = [
            GrowingTree(**extract_by_prefix(record, f"sapling{i}"))
            for i in range(record["growing"])
        ]
        self.errors, self.saved = record["errors"].tolist(), len(self.trees)
        self.best_round = 1 + int(np.argmin(self.errors)) if self.errors else 0

    def model(self) -> BoostedModel:
        """Build a model from the trees up to the best round, converted to the original feature and label units."""
        if not self.best_round:
            raise ValueError("no round has been completed yet")
        trees = concat_trees(self.trees[: self.best_round])
        is_split = trees.left != LEAF
        thresholds = np.zeros(len(trees.left))
        thresholds[is_split] = self.bins.floors[
            self.bins.starts[trees.feature[is_split]] + trees.threshold[is_split] + 1
        ]
        return BoostedModel(
            self.base,
            trees._replace(threshold=thresholds, value=self.unit * trees.value),
            self.errors,
        )


class _JointFit:
    """Trains models together with shared bins and passes. The first checkpoint record describes the tasks and data."""

    def __init__(self, tasks: list[dict], summary: RowSummary, bins: Bins):
        self.tasks = tasks
        self.summary = summary
        self.bins = bins
        self.boosters = [
            _Booster(number, task, summary, bins) for number, task in enumerate(tasks)
        ]

    @classmethod
    def begin(
        cls,
        store: CheckpointStore,
        tasks: list[dict],
        training_df: DataFrame,
        summary: RowSummary,
    ) -> _JointFit:
        bins = fit_bins(training_df, summary.width, tasks[0]["settings"]["max_bins"])
        store.append(
            {
                "tasks": json.dumps(tasks),
                "rows": json.dumps(summary),
                **add_key_prefix("bins", bins._asdict()),
            }
        )
        return cls(tasks, summary, bins)

    @classmethod
    def restore(cls, store: CheckpointStore) -> _JointFit | None:
        records = store.records()
        if (header := next(records, None)) is None:
            return None
        tasks, summary = (json.loads(header[name].item()) for name in ("tasks", "rows"))
        fit = cls(
            tasks, RowSummary(*summary), Bins(**extract_by_prefix(header, "bins"))
        )
        for record in records:
            for booster in fit.boosters:
                booster.restore(extract_by_prefix(record, f"model{booster.number}"))
        return fit

    def _save(self, store: CheckpointStore) -> None:
        records = [
            add_key_prefix(f"model{booster.number}", booster.unsaved())
            for booster in self.boosters
        ]
        store.append(
            {name: array for record in records for name, array in record.items()}
        )

    def run(
        self,
        training_df: DataFrame,
        store: CheckpointStore,
        checkpoint: CheckpointConfig | None,
    ) -> None:
        last_round = checkpoint and checkpoint.pause_after or math.inf

        def get_active() -> list[_Booster]:
            return [
                booster
                for booster in self.boosters
                if not booster.is_done and len(booster.errors) < last_round
            ]

        with BinnedRows(training_df, self.summary, self.bins) as binned:
            while active := get_active():
                new_trees = {
                    b.number: b.trees[b.subtracted :]
                    for b in active
                    if len(b.trees) > b.subtracted
                }
                if sum(map(len, new_trees.values())) >= _TREES_APPLIED_ON_THE_FLY * len(
                    active
                ):
                    binned.subtract(
                        {
                            number: concat_trees(trees)
                            for number, trees in new_trees.items()
                        }
                    )
                    for booster in active:
                        booster.subtracted = len(booster.trees)
                requests = [booster.request() for booster in active]
                for booster, request, result in zip(
                    active, requests, binned.search(requests)
                ):
                    booster.advance(request, result)
                if checkpoint and (
                    not get_active()
                    or max(len(b.trees) - b.saved for b in active)
                    >= checkpoint.save_every
                ):
                    self._save(store)

    def models(self) -> dict[int, BoostedModel]:
        return {
            task["place"]: booster.model()
            for task, booster in zip(self.tasks, self.boosters)
        }


def fit_boosted_models(
    rows: DataFrame, trials: Sequence[Trial], checkpoint: CheckpointConfig | None = None
) -> list[BoostedModel]:
    """Fit one model per trial. Trials with equal ``max_bins`` share passes, with the same results as separate fits.

    With a ``checkpoint``, training resumes from its folder and gives the same result as an uninterrupted run. Raises
    ``ValueError`` if the folder holds a fit with different ids, labels, holdouts or hyperparameters.
    """
    models = {}
    for max_bins in sorted({trial.settings.max_bins for trial in trials}):
        trial_group = {
            i: trial
            for i, trial in enumerate(trials)
            if trial.settings.max_bins == max_bins
        }
        tasks = [_serialize_trial(i, trial) for i, trial in trial_group.items()]
        training_df, summary = materialize_for_boosting(
            rows, [trial.held_out for trial in trial_group.values()]
        )
        store = CheckpointStore(
            rows.sparkSession, checkpoint and f"{checkpoint.folder}/bins-{max_bins}"
        )
        fit = _JointFit.restore(store) or _JointFit.begin(
            store, tasks, training_df, summary
        )
        if (fit.tasks, fit.summary._replace(bases=[])) != (
            tasks,
            summary._replace(bases=[]),
        ):
            raise ValueError(
                f"{checkpoint.folder} holds a fit of other rows or settings; name a new folder"
            )
        fit.run(training_df, store, checkpoint)
        models |= fit.models()
    return [models[i] for i in range(len(trials))]


def _serialize_trial(place: int, trial: Trial) -> dict:
    features = None if trial.features is None else list(map(int, trial.features))
    return {
        "place": place,
        "settings": asdict(trial.settings),
        "features": features,
        "uses_terms": trial.uses_terms,
    }


def load_best_models(spark: SparkSession, folder: str) -> list[BoostedModel]:
    """Load each trial's best model from the checkpoint folder of a running, interrupted or finished fit."""
    models = {}
    for name in glob_basenames(spark, f"{folder}/bins-*"):
        if fit := _JointFit.restore(CheckpointStore(spark, f"{folder}/{name}")):
            models |= fit.models()
    if not models:
        raise FileNotFoundError(f"{folder} holds no fit")
    return [models[i] for i in sorted(models)]
