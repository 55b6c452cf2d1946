"""Jobs that impute a column's missing values with a model trained on ad text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    isnotnull,
    isnull,
    log1p,
    when,
    xxhash64,
)

from listingflow.features.validation import NETWORK_HOLDOUT
from listingflow.features.wording import NULL_TEXT
from listingflow.features.words import WORD_ID_LIMIT, tokenize_ad
from listingflow.functions.numeric import clip
from listingflow.models.calibration import Calibration
from listingflow.models.linear import Ridge
from listingflow.models.word_votes import WordVotes
from listingflow.operators.sequences import WordIndex
from listingflow.operators.splits import FIT, VALID, random_holdout_role
from listingflow.operators.tfidf import TextField, Tfidf
from listingflow.plans.networks import CLASS_TRAINING
from listingflow.runtime import (
    materialize,
    materialize_for_training,
    repartition_if_small,
)
from listingflow.schema import AD_KEY, MODEL_SPLITS
from listingflow.sources.files import write_json
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_ads

# Impute only when the class confidence or the predicted price exceeds its threshold.
MIN_CONFIDENCE = 0.1
MIN_PRICE = 0.1

_CLASS_MODEL = "models/image_class"
_PRICE_TERMS = TextField(
    "words", max_terms=WORD_ID_LIMIT, longest=1, min_docs=2, max_doc_share=1.0
)


def _read_documents(spark: SparkSession, data_dir: str, target_col: str) -> DataFrame:
    """Return each ad's tokens, target and role: 'missing' if the target is null, otherwise 'valid' or 'fit'."""
    ads = read_ads(spark, data_dir, MODEL_SPLITS)
    holdout_role = random_holdout_role(
        ads.filter(isnotnull(target_col)), AD_KEY, *NETWORK_HOLDOUT
    )
    role = when(isnull(target_col), "missing").otherwise(holdout_role)
    return repartition_if_small(ads, "item_id").select(
        *AD_KEY, role.alias("role"), target_col, tokenize_ad(NULL_TEXT).alias("words")
    )


def _publish_imputed(
    output: JobOutput, imputed_df: DataFrame, imputed_col: str, output_col: str
) -> DataFrame:
    result = materialize(imputed_df)
    output.csv(
        imputed_col,
        result.select(*AD_KEY, col(imputed_col).alias(output_col)),
        ["split"],
    )
    return result


def _predict_with_softmax(output: JobOutput, docs: DataFrame) -> DataFrame:
    """Train and save a softmax classifier, and return its predictions with calibrated confidence.

    Early stopping and calibration use 10% of the fit rows, so the validation rows remain an unbiased test set.
    """
    docs = materialize(docs)
    fit_df = docs.filter(col("role") == FIT)
    is_held_out = random_holdout_role(fit_df, AD_KEY, *NETWORK_HOLDOUT) == VALID
    labeled_df = fit_df.withColumns(
        {"id": xxhash64(*AD_KEY), "held_out": is_held_out, "label": col("image_top_1")}
    )
    with output.training() as training_dir:
        model = CLASS_TRAINING.fit(
            labeled_df,
            WordIndex.fit(labeled_df.filter("NOT held_out"), "words", ["id"]),
            training_dir,
        )
    holdout_predictions = model.transform(labeled_df.filter("held_out"), "words")
    confidence = col("confidence")
    calibration = Calibration.fit(
        holdout_predictions, confidence, col("predicted_class") == col("label")
    )
    with output.staged(_CLASS_MODEL) as path:
        model.save(path)
        write_json(output.spark, f"{path}/calibration.json", vars(calibration))
    output.report("validation", log_loss_by_epoch=model.validation_losses)
    return model.transform(docs, "words").withColumn(
        "confidence", calibration.of(confidence)
    )


def _predict_with_voting(output: JobOutput, docs: DataFrame) -> DataFrame:
    model = WordVotes.fit(docs.filter(col("role") == FIT), "words", "image_top_1")
    model.save(output.new_path(_CLASS_MODEL))
    return model.transform(docs, "words")


def impute_image_class_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: str = "softmax",
) -> DataFrame:
    """Train a text classifier and impute missing image classes where its confidence exceeds the threshold.

    The 'softmax' classifier is trained iteratively and reports a calibrated probability as its confidence.
    The 'votes' classifier needs only one counting pass.
    """
    classifiers = {"softmax": _predict_with_softmax, "votes": _predict_with_voting}
    if classifier not in classifiers:
        raise ValueError(
            f"the classifier must be one of {list(classifiers)}, not {classifier!r}"
        )
    output = JobOutput(spark, output_dir)
    predictions = classifiers[classifier](
        output, _read_documents(spark, data_dir, "image_top_1")
    )
    confident_class = when(
        col("confidence") > MIN_CONFIDENCE, col("predicted_class").cast("double")
    )
    imputed_df = predictions.withColumn(
        "filled_class", coalesce("image_top_1", confident_class)
    )
    return _publish_imputed(output, imputed_df, "filled_class", "image_top_1")


def impute_price_from_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression on ad text and impute missing prices with predictions above ``MIN_PRICE``.

    The target is ln(1 + price), since a few extreme outliers would otherwise dominate the loss.
    """
    output = JobOutput(spark, output_dir)
    docs = _read_documents(spark, data_dir, "price")
    tfidf = Tfidf.fit(docs.filter(col("role") == FIT), [_PRICE_TERMS], sublinear=True)
    vectors = materialize_for_training(
        tfidf.transform(docs).withColumn("label", log1p("price"))
    )
    fit_df = vectors.filter(col("role") == FIT)
    model = Ridge(tolerance=1e-3).fit(fit_df)
    tfidf.save(output.new_path("models/price_vocabulary"))
    model.save(spark, output.new_path("models/price"))

    predicted_price = expm1(
        clip(col("prediction"), 0.0, fit_df.agg(F.max("label")).first()[0])
    )
    imputed_df = model.transform(vectors).select(
        *AD_KEY,
        "role",
        "price",
        predicted_price.alias("predicted_price"),
        coalesce("price", when(predicted_price > MIN_PRICE, predicted_price)).alias(
            "filled_price"
        ),
    )
    return _publish_imputed(output, imputed_df, "filled_price", "price")
