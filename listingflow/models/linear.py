"""Penalised linear regressors, each documented by its objective function.

All predict ``label`` from the ``features`` vector, leave the features unscaled, do not penalise the intercept,
and return a :class:`LinearModel`.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, get, lit, stddev_pop

from listingflow.arrays import dot, to_lists, to_matrix
from listingflow.functions.vectors import array_literal, vector_parts
from listingflow.models.cross_products import (
    MAX_PRODUCT_BYTES,
    CrossProducts,
    cross_product_bytes,
)
from listingflow.models.curvature import (
    InverseHessian,
    group_features,
    inverse_hessians,
)
from listingflow.models.descent import iter_minibatches
from listingflow.models.least_squares import (
    Block,
    NewtonStep,
    RidgeProblems,
    SharedRows,
    feature_count,
)
from listingflow.models.progress import CheckpointStore, Record, SolverSnapshots
from listingflow.models.quasi_newton import minimise_objectives
from listingflow.runtime import materialize_for_training

log = logging.getLogger(__name__)

# Lower bound for the Huber scale, which tends to 0 when the data can be fitted exactly.
_MIN_SCALE = 1e-9
# Damp scale updates: a small scale makes the loss nearly non-smooth, which would stall the weight updates.
_SCALE_STEP_LIMIT = 0.1
# Errors are binned on a log2 scale covering this many octaves on either side of 1.
_OCTAVES, _BINS_PER_OCTAVE = 40, 32
# From these row and feature counts up, building a ridge preconditioner costs less than the passes it saves.
_MANY_ROWS, _MANY_FEATURES = 50_000, 1_000


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and one coefficient per feature; ``scale`` is the error scale, if the regressor estimates one."""

    intercept: float
    coefficients: np.ndarray
    scale: float = 1.0

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return rows.withColumn("prediction", predict_linear([self])[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``."""
        save_linear_models([self], spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model from ``path``."""
        return load_linear_models(spark, path)[0]


def save_linear_models(
    models: Sequence[LinearModel], spark: SparkSession, path: str
) -> None:
    """Save models as a Parquet table with one row per model."""
    table = pa.Table.from_pylist(
        [{"model_no": model_no, **vars(model)} for model_no, model in enumerate(models)]
    )
    spark.createDataFrame(table).write.parquet(path)


def load_linear_models(spark: SparkSession, path: str) -> list[LinearModel]:
    """Load models saved by :func:`save_linear_models`."""
    table = spark.read.parquet(path).toArrow().sort_by("model_no")
    coefficients = to_matrix(table["coefficients"], len(table["coefficients"][0]))
    return list(
        map(
            LinearModel,
            table["intercept"].to_pylist(),
            coefficients,
            table["scale"].to_pylist(),
        )
    )


def predict_linear(models: Sequence[LinearModel], vector: str = "features") -> Column:
    """Return an array column with each model's prediction for the ``vector`` column."""
    model_params = [(model.intercept, model.coefficients) for model in models]

    def predict_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(values)), values.value_lengths())
        columns = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        predictions = [
            intercept + np.bincount(rows, flat_values * coef[columns], len(values))
            for intercept, coef in model_params
        ]
        return to_lists(np.column_stack(predictions))

    @arrow_udf("array<double>")
    def predict(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(
                map(predict_batch, iter_minibatches(indices), iter_minibatches(values))
            )
        )

    return predict(*vector_parts(vector))


def _models_from_record(record: Record) -> list[LinearModel]:
    """Build models from a record's ``solutions`` (one row per model, intercept first) and optional ``scales``."""
    scales = record.get("scales", np.ones(len(record["solutions"])))
    return [
        LinearModel(float(solution[0]), solution[1:], float(scale))
        for solution, scale in zip(record["solutions"], scales)
    ]


def load_best_linear_models(spark: SparkSession, folder: str) -> list[LinearModel]:
    """Load the best models checkpointed in ``folder`` by a running, interrupted or finished fit; empty if none yet."""
    record = CheckpointStore(spark, folder).latest()
    return _models_from_record(record) if record else []


def _fit_with_mllib(regression: LinearRegression, rows: DataFrame) -> LinearModel:
    fitted = regression.setStandardization(False).fit(rows)
    if fitted.summary.totalIterations >= regression.getMaxIter():
        log.warning(
            "the fit stopped at the limit of %d iterations", regression.getMaxIter()
        )
    return LinearModel(fitted.intercept, fitted.coefficients.toArray())


class SharedPassRegressor(ABC):
    """A regressor that can fit several subsets of the same rows, sharing each pass over the data between them."""

    def fit(self, rows: DataFrame, folder: str | None = None) -> LinearModel:
        """Fit one model on all rows."""
        return self.fit_each(rows, [lit(True)], folder)[0]

    def fit_each(
        self, rows: DataFrame, subsets: Sequence[Column], folder: str | None = None
    ) -> list[LinearModel]:
        """Fit one model per filter condition in ``subsets``, on the rows that match it.

        The solver checkpoints its state to ``folder``. Rerun with the same rows and settings, under any partitioning,
        it resumes and produces the same result as an uninterrupted fit; rerunning a finished fit takes one pass.
        """
        with SharedRows(rows, subsets) as shared:
            snapshots = SolverSnapshots(
                rows.sparkSession,
                folder,
                f"{self} on {shared.shape}, {shared.summary.checksum}",
            )
            if "is_finished" in snapshots.restored:
                return _models_from_record(snapshots.restored)
            fitted = self._fit(shared, snapshots)
        snapshots.store(fitted | {"is_finished": True})
        return _models_from_record(fitted)

    @abstractmethod
    def _fit(self, shared: SharedRows, snapshots: SolverSnapshots) -> Record: ...


@dataclass(frozen=True)
class Ridge(SharedPassRegressor):
    """Minimises Σerror² + alpha·Σweight²; ``alpha`` may also be a sequence with one value per subset."""

    alpha: float | Sequence[float] = 1.0
    tolerance: float = 1e-4
    max_passes: int = 1_000

    def fit_per_alpha(self, rows: DataFrame, dense_features: int) -> list[LinearModel]:
        """Fit one model per ``alpha`` on all rows. The first ``dense_features`` features are dense, the rest sparse.

        The rows are scanned once and not cached, unless the Gram matrix would exceed ``MAX_PRODUCT_BYTES``.
        """
        num_problems = np.size(self.alpha)
        num_features = feature_count(rows)
        if cross_product_bytes(num_features, dense_features) > MAX_PRODUCT_BYTES:
            return self.fit_each(
                materialize_for_training(rows, rows_per_task=1_000),
                [lit(True)] * num_problems,
            )
        products = CrossProducts(rows, num_problems, num_features, dense_features)
        return _models_from_record(
            self._fit(products, SolverSnapshots(rows.sparkSession, None, str(self)))
        )

    def _fit(self, shared: RidgeProblems, snapshots: SolverSnapshots) -> Record:
        alphas = np.asarray(self.alpha)
        preconditioner = self._newton_step(shared)
        return {
            "solutions": shared.solve(
                alphas, self.max_passes, self.tolerance, snapshots, preconditioner
            )
        }

    def _newton_step(self, shared: RidgeProblems) -> NewtonStep | None:
        """Build an inverse-Hessian preconditioner, or return ``None`` if it is not applicable or worth the cost.

        The more the data outweighs the penalty, the more passes are spent on nearly collinear features.
        """
        if not isinstance(shared, SharedRows) or shared.is_wide:
            return None
        if shared.shape[1] < _MANY_FEATURES or shared.summary.sizes.max() < _MANY_ROWS:
            return None
        inv_hessians = inverse_hessians(
            shared,
            group_features(shared),
            lambda block: block.weights,
            np.min(self.alpha),
        )
        return lambda gradients: np.stack(
            [
                inv_hessian.times(gradient)
                for inv_hessian, gradient in zip(inv_hessians, gradients)
            ]
        )


@dataclass(frozen=True)
class ApproximateRidge(SharedPassRegressor):
    """Approximately minimises mean(error²) + alpha·Σweight² in at most ``max_passes`` passes over the rows."""

    alpha: float = 1e-5
    tolerance: float = 1e-2
    max_passes: int = 100

    def _fit(self, shared: SharedRows, snapshots: SolverSnapshots) -> Record:
        alphas = self.alpha * shared.summary.sizes
        return {
            "solutions": shared.solve(
                alphas, self.max_passes, self.tolerance, snapshots
            )
        }


@dataclass(frozen=True)
class Huber(SharedPassRegressor):
    """Minimises Σ(s + s·H(error / s)) + alpha·Σweight² jointly over the weights and the scale s (Owen, 2007).

    H is quadratic up to ``threshold`` and linear beyond it, which reduces the influence of outliers. Steps are
    preconditioned with the curvature among co-occurring terms (see :mod:`listingflow.models.curvature`). There is no
    pass limit: fitting stops once the relative decrease in the objective over ten steps is below ``tolerance``. The
    scale converges more slowly than the weights, so it is then set to its optimum for the final weights.
    """

    threshold: float = 1.35
    alpha: float = 1e-4
    tolerance: float = 4e-3

    def _fit(self, shared: SharedRows, snapshots: SolverSnapshots) -> Record:
        """Optimise one parameter vector per problem, laid out as intercept, weights, log scale."""
        num_problems, width = shared.shape
        counts, label_sums, label_squares, _ = shared.summary
        sizes = np.maximum(counts, 1)
        label_stddevs = np.sqrt(
            np.maximum(label_squares / sizes - (label_sums / sizes) ** 2, _MIN_SCALE**2)
        )
        initial_points = np.column_stack(
            (
                label_sums / sizes,
                np.zeros((num_problems, width - 1)),
                np.log(label_stddevs),
            )
        )
        objective = _HuberObjective(
            self.threshold, 2 * self.alpha, _SCALE_STEP_LIMIT / (sizes * label_stddevs)
        )
        # Cap the log-scale step: a scale that undershoots badly has a vanishing gradient and would never recover.
        max_step_sizes = np.append(np.full(width, np.inf), 0.5)
        best_points = minimise_objectives(
            shared,
            objective,
            initial_points,
            max_step_sizes,
            self.tolerance,
            snapshots,
            _unpack_solutions,
        )
        scales = _solve_scales(
            self.threshold, *shared.total_at(best_points[:, :-1], _error_histograms)
        )
        return {"solutions": best_points[:, :-1], "scales": scales}


def _unpack_solutions(points: np.ndarray) -> Record:
    return {"solutions": points[:, :-1], "scales": np.exp(points[:, -1]) + _MIN_SCALE}


@dataclass(frozen=True, eq=False)
class _HuberObjective:
    """The :class:`Huber` objective; ``scale_steps`` approximates each problem's inverse curvature in the log scale."""

    threshold: float
    penalty: float
    scale_steps: np.ndarray

    def losses(
        self, problems: list[int], points: np.ndarray, block: Block
    ) -> np.ndarray:
        weights = block.weights[problems]
        raw_scales = np.exp(points[:, -1].clip(max=100))
        scales = raw_scales + _MIN_SCALE
        errors = (block.outputs(points[:, :-1]) - block.labels) / scales[:, None]
        clipped_errors = errors.clip(-self.threshold, self.threshold)
        losses = scales * np.vecdot(
            weights, 1 + clipped_errors * (2 * errors - clipped_errors)
        )
        gradients = block.column_sums(2 * weights * clipped_errors, points.shape[1] - 1)
        return np.column_stack(
            (losses, gradients, raw_scales * np.vecdot(weights, 1 - clipped_errors**2))
        )

    def penalised(
        self, point: np.ndarray, total: np.ndarray
    ) -> tuple[float, np.ndarray]:
        weights, gradient = point[1:-1], total[1:].copy()
        gradient[1:-1] += self.penalty * weights
        return total[0] + self.penalty / 2 * dot(weights, weights), gradient

    def curvatures(
        self, problems: list[int], points: np.ndarray, block: Block
    ) -> np.ndarray:
        """Return the curvature of the tightest quadratic upper bound on the loss, per problem and row."""
        scales = np.exp(points[:, -1:]) + _MIN_SCALE
        abs_errors = np.abs(block.outputs(points[:, :-1]) - block.labels)
        return (
            2
            * block.weights[problems]
            / np.maximum(scales, abs_errors / self.threshold)
        )

    def newton_step(
        self, problem: int, inv_hessian: InverseHessian, gradient: np.ndarray
    ) -> np.ndarray:
        return np.append(
            inv_hessian.times(gradient[:-1]), self.scale_steps[problem] * gradient[-1]
        )


def _error_histograms(solutions: np.ndarray, block: Block) -> np.ndarray:
    """Return the weighted count and sum of squared errors, per problem and log-spaced bin of absolute error."""
    abs_errors = np.abs(block.outputs(solutions) - block.labels)
    num_bins = 2 * _OCTAVES * _BINS_PER_OCTAVE + 1
    bins = (
        _BINS_PER_OCTAVE
        * (np.log2(abs_errors.clip(2.0**-_OCTAVES, 2.0**_OCTAVES)) + _OCTAVES)
    ).astype(np.intp)
    row_stats = block.weights, block.weights * abs_errors**2
    return np.array(
        [
            [
                np.bincount(*bins_and_weights, num_bins)
                for bins_and_weights in zip(bins, stat)
            ]
            for stat in row_stats
        ]
    )


def _solve_scales(
    threshold: float, counts: np.ndarray, squared_errors: np.ndarray
) -> np.ndarray:
    """Solve Σmin(error², (threshold·s)²) = n·s² for s. Each candidate outlier cutoff gives an upper bound on s."""
    sizes = counts.sum(axis=1, keepdims=True)
    denominators = sizes - threshold**2 * (sizes - counts.cumsum(axis=1))
    bounds = np.divide(
        squared_errors.cumsum(axis=1),
        denominators,
        out=np.full(denominators.shape, np.inf),
        where=denominators > 0,
    )
    return np.sqrt(np.nan_to_num(bounds.min(axis=1), posinf=0)) + _MIN_SCALE


@dataclass(frozen=True)
class NormalEquationRidge:
    """Minimises the :class:`Ridge` objective exactly by solving the normal equations, for up to 4,096 features."""

    alpha: float = 1.0

    def fit(self, rows: DataFrame) -> LinearModel:
        """Fit one model on all rows. MLlib defines its penalty per row and in units of the label standard deviation."""
        row_count, label_stddev = rows.agg(count("*"), stddev_pop("label")).first()
        if not row_count:
            raise ValueError("there are no rows to fit a regression on")
        return _fit_with_mllib(
            LinearRegression(
                regParam=self.alpha * label_stddev / row_count, solver="normal"
            ),
            rows,
        )

    def fit_per_choice(
        self, rows: DataFrame, choices: Sequence[Sequence[int]]
    ) -> list[LinearModel]:
        """Fit one model per list of feature indices, all in a single scan. Unselected features get a weight of 0."""
        num_features = feature_count(rows)
        products = CrossProducts(rows, len(choices), num_features, num_features)
        return _models_from_record(
            {
                "solutions": [
                    products.exact_solution(self.alpha, indices) for indices in choices
                ]
            }
        )


@dataclass(frozen=True)
class Lasso:
    """Minimises mean(error²) / 2 + alpha·Σ|weight|; unselected features get a weight of exactly 0."""

    alpha: float = 1.0
    max_iterations: int = 500

    def fit(self, rows: DataFrame) -> LinearModel:
        """Fit one model on all rows, with MLlib's solver."""
        lasso = LinearRegression(
            regParam=self.alpha,
            elasticNetParam=1.0,
            maxIter=self.max_iterations,
            solver="l-bfgs",
        )
        return _fit_with_mllib(lasso, rows)


def build_weight_table(
    model: LinearModel, vocabulary: DataFrame, with_scale: bool = False
) -> DataFrame:
    """Return a (term, weight) row for each ``vocabulary`` term, the intercept and, if ``with_scale``, the scale."""
    coefficients = array_literal(model.coefficients.tolist(), "double")
    terms_df = vocabulary.select(
        "term", get(coefficients, col("column_no")).alias("weight")
    )
    constants = {"(intercept)": model.intercept} | (
        {"(scale)": model.scale} if with_scale else {}
    )
    constants_table = pa.table(
        {"term": list(constants), "weight": list(constants.values())}
    )
    return terms_df.unionByName(
        vocabulary.sparkSession.createDataFrame(constants_table)
    )
