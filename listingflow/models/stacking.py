"""Out-of-fold predictions, so that one model's output can be a feature of the next without target leakage.

Input rows have a ``fold`` column: 0 to K - 1 for labelled rows, and null for rows that are only scored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull

from listingflow.models.linear import LinearModel, SharedPassRegressor, predict_linear
from listingflow.runtime import map_concurrently

FOLD = "fold"


class Predictor(Protocol):
    """A model that adds a ``prediction`` column, such as a fitted MLlib model."""

    def transform(self, rows: DataFrame, /) -> DataFrame: ...


class Regressor(Protocol):
    """An estimator that can be fitted on a DataFrame, such as an MLlib estimator or pipeline."""

    def fit(self, rows: DataFrame, /) -> Predictor: ...


def select_fold_value_or_mean(array_col: str, folds: int) -> Column:
    """Select the element for the row's fold from a per-fold array, or the array's mean if the fold is null."""
    sum_expr = " + ".join(f"`{array_col}`[{k}]" for k in range(folds))
    return expr(f"if({FOLD} IS NULL, ({sum_expr}) / {folds}, `{array_col}`[{FOLD}])")


def with_predictions(
    rows: DataFrame, models: Sequence[Predictor], output_col: str
) -> DataFrame:
    """Add an array column with each model's prediction, computed in a single pass over the rows."""
    if all(isinstance(model, LinearModel) for model in models):
        return rows.withColumn(output_col, predict_linear(models))
    temp_cols = [f"_{output_col}_{k}" for k in range(len(models))]
    for model, temp_col in zip(models, temp_cols):
        rows = model.transform(rows).withColumnRenamed("prediction", temp_col)
    return rows.withColumn(output_col, array(*temp_cols)).drop(*temp_cols)


def fit_folds(
    rows: DataFrame, regressor: Regressor, folds: int, folder: str | None = None
) -> list[Predictor]:
    """Fit model k on the labelled rows outside fold k, in shared passes if supported and concurrently otherwise.

    Shared-pass fits checkpoint to ``folder`` and resume from there after an interruption.
    """
    labelled_df = rows.filter(isnotnull(FOLD))
    train_filters = [col(FOLD) != k for k in range(folds)]
    if isinstance(regressor, SharedPassRegressor):
        return regressor.fit_each(labelled_df, train_filters, folder)
    return map_concurrently(
        rows.sparkSession,
        lambda condition: regressor.fit(labelled_df.filter(condition)),
        train_filters,
    )


def with_stacked_predictions(
    rows: DataFrame, fold_models: Mapping[str, Sequence[Predictor]]
) -> DataFrame:
    """Add a column per name with the prediction of the row's fold model, or the mean of all if the fold is null."""
    for name, models in fold_models.items():
        rows = with_predictions(rows, models, name)
    return rows.withColumns(
        {
            name: select_fold_value_or_mean(name, len(models))
            for name, models in fold_models.items()
        }
    )


def with_out_of_fold_predictions(
    rows: DataFrame, regressors: Mapping[str, Regressor], folds: int
) -> DataFrame:
    """Add a column of out-of-fold predictions for each regressor.

    Labelled rows are scored by the model that held out their fold, and all other rows get the mean of the fold
    models' predictions. Every fit scans ``rows``, so it should be cached or cheap to recompute.
    """
    fold_models = map_concurrently(
        rows.sparkSession,
        lambda regressor: fit_folds(rows, regressor, folds),
        regressors.values(),
    )
    return with_stacked_predictions(rows, dict(zip(regressors, fold_models)))
