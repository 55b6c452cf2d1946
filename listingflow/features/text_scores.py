"""Text model predictions used as ad features."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from listingflow.features.terms import (
    DESCRIPTION_TERMS,
    TfidfConfig,
    all_fields_tfidf_config,
)
from listingflow.features.validation import STACKING_FOLDS, fold_of
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.models.linear import (
    Huber,
    Lasso,
    Ridge,
    ApproximateRidge,
    load_linear_models,
    save_linear_models,
)
from listingflow.models.stacking import (
    FOLD,
    Predictor,
    fit_folds,
    with_stacked_predictions,
)
from listingflow.models.stored import StoredModel, linear_term_score, load_term_weights
from listingflow.runtime import map_concurrently, materialize_for_training
from listingflow.schema import AD_KEY, LABEL

TEXT_MODELS = {
    "ridge": Ridge(),
    "sgd": ApproximateRidge(),
    "lasso": Lasso(),
    "huber": Huber(),
}


def transfer_scores(
    ads: DataFrame,
    read_weights: Callable[[], DataFrame],
    model_name: str = "text_linear",
    parts: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Score each description with a pretrained linear model, returning ``score`` and its log1p, ``log_score``."""
    tfidf, vectors_df = DESCRIPTION_TERMS.fit_transform(ads, parts=parts)
    weights = parts.value(
        "weights",
        lambda: load_term_weights(StoredModel(read_weights(), model_name), tfidf),
    )
    scores_df = vectors_df.select(*AD_KEY, linear_term_score(*weights).alias("score"))
    return scores_df.withColumn("log_score", log1p("score"))


def text_matrix(
    ads: DataFrame,
    folds: int = STACKING_FOLDS,
    tfidf_config: TfidfConfig = all_fields_tfidf_config(),
    parts: ArtifactStore = NO_OP_STORE,
) -> tuple[DataFrame, int]:
    """Return each ad's fold, label and TF-IDF ``features`` (title, description, params), plus the vocabulary size."""
    folded_df = ads.withColumns({FOLD: fold_of(ads, folds), "label": col(LABEL)})
    tfidf, matrix_df = tfidf_config.fit_transform(folded_df, [FOLD, "label"], parts)
    return matrix_df, tfidf.term_count


def stacked_text_scores(
    matrix_df: DataFrame,
    folds: int = STACKING_FOLDS,
    parts: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Return out-of-fold predictions from the four linear models on the output of :func:`text_matrix`."""
    input_df = matrix_df if parts.frozen else materialize_for_training(matrix_df)

    def fit_or_load_fold_models(name: str) -> list[Predictor]:
        fit = partial(
            fit_folds, input_df, TEXT_MODELS[name], folds, parts.under(name).training
        )
        return parts.part(name, fit, save_linear_models, load_linear_models)

    models = dict(
        zip(
            TEXT_MODELS,
            map_concurrently(
                input_df.sparkSession, fit_or_load_fold_models, TEXT_MODELS
            ),
        )
    )
    return with_stacked_predictions(input_df, models).select(
        *AD_KEY, FOLD, *TEXT_MODELS
    )
