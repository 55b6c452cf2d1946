"""Jobs that encode categorical columns and assign the holdout splits and folds used to validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from listingflow.features import categories
from listingflow.features.categories import (
    CODE_COLUMNS,
    MODEL_SMOOTHING,
    SMOOTHING_GRID,
    fill_missing_params,
)
from listingflow.features.validation import (
    BAGGING_FOLDS,
    NETWORK_HOLDOUT,
    STACKING_FOLDS,
    TREE_HOLDOUT,
    fold_of,
    role_of,
)
from listingflow.models.stacking import select_fold_value_or_mean
from listingflow.operators import encoders
from listingflow.operators.encoders import CategoryEncoder
from listingflow.operators.splits import ContiguousFolds
from listingflow.runtime import map_concurrently
from listingflow.schema import AD_KEY, CATEGORIES, LABEL, MODEL_SPLITS, ROW_KEY
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import in_split, read_ads


def save_and_reload_encoder(
    encoder: CategoryEncoder, output: JobOutput, name: str
) -> CategoryEncoder:
    """Save an encoder and return the reloaded copy, so that this job encodes exactly as downstream jobs will."""
    encoder.save(output.new_path(name))
    return CategoryEncoder.load(output.spark, output.path(name))


def fit_and_save_target_encoder(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> CategoryEncoder:
    """Fit and save the target encoder that the models use."""
    train = fill_missing_params(read_ads(spark, data_dir, ["train"]))
    encoder = encoders.fit_target_encoder(train, CATEGORIES, LABEL, MODEL_SMOOTHING)
    return save_and_reload_encoder(encoder, output, "target_encoder")


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the nine category columns with dense integer codes shared by train and test ads."""
    ads = fill_missing_params(read_ads(spark, data_dir, MODEL_SPLITS))
    encoder = encoders.fit_label_encoder(ads, CATEGORIES)
    encoder = save_and_reload_encoder(
        encoder, JobOutput(spark, output_dir), "label_encoder"
    )
    return encoder.transform(ads).select(*AD_KEY, *CODE_COLUMNS)


def cross_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four pairwise feature crosses from the location and category columns, and label-encode each."""
    crosses = categories.category_crosses()
    crossed = (
        read_ads(spark, data_dir, MODEL_SPLITS)
        .withColumns(crosses)
        .select(*AD_KEY, *crosses)
    )
    return encoders.fit_label_encoder(crossed, list(crosses)).transform(crossed)


def target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the categories of all four tables with the smoothed mean label of the train ads."""
    encoder = fit_and_save_target_encoder(spark, data_dir, JobOutput(spark, output_dir))
    return encoder.transform(fill_missing_params(read_ads(spark, data_dir))).select(
        *ROW_KEY, *CODE_COLUMNS
    )


def target_encode_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit target encodings for all sixteen smoothing settings, partitioned so that each can be loaded separately."""
    train = fill_missing_params(read_ads(spark, data_dir, ["train"]))
    grid = encoders.target_code_grid(train, CATEGORIES, LABEL, SMOOTHING_GRID)
    return JobOutput(spark, output_dir).table(
        "target_code_grid", grid, ["leaf", "smoothing"]
    )


def expanding_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories with the mean label of earlier train ads; test ads get their category value's last encoding."""
    return categories.encode_categories(
        read_ads(spark, data_dir, MODEL_SPLITS), "expanding"
    )


def oof_target_encode(
    spark: SparkSession, data_dir: str, folds: int = STACKING_FOLDS
) -> DataFrame:
    """Encode train ads with out-of-fold target encodings, and test ads with the mean across folds."""
    ads = fill_missing_params(read_ads(spark, data_dir, MODEL_SPLITS))
    with_fold = ads.withColumn("fold", fold_of(ads, folds))
    encoded = encoders.with_fold_target_codes(
        with_fold, CATEGORIES, LABEL, "fold", folds, MODEL_SMOOTHING
    )
    return encoded.select(
        *AD_KEY,
        "fold",
        *(
            select_fold_value_or_mean(column, folds).alias(column)
            for column in CODE_COLUMNS
        ),
    )


def encoder_cv_summary(
    spark: SparkSession, data_dir: str, folds: int = STACKING_FOLDS
) -> DataFrame:
    """Cross-validate each category column's target encoding under every smoothing setting, for tuning."""
    train = fill_missing_params(read_ads(spark, data_dir, ["train"]))
    with_fold = train.withColumn("fold", fold_of(train, folds))
    return encoders.cross_validate_target_codes(
        with_fold, CATEGORIES, LABEL, "fold", folds, SMOOTHING_GRID
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category column's distinct values, including null, and the test ads with values unseen in train."""
    ads = read_ads(spark, data_dir, MODEL_SPLITS)
    values = encoders.unpivot_categories(
        ads, [*CATEGORIES, "image_top_1", "user_id"], ["split"]
    )
    counts = values.groupBy(*encoders.CATEGORY).agg(
        *(count_if(in_split(s)).alias(s) for s in MODEL_SPLITS)
    )
    return counts.groupBy(encoders.COLUMN).agg(
        count_if(col("train") > 0).alias("train_values"),
        count("*").alias("all_values"),
        expr("sum(if(train = 0, test, 0))").alias("unseen_test_rows"),
        expr("sum(if(category_value IS NULL, train + test, 0))").alias("null_rows"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign seeded validation holdouts of the train ads: 20% for tree models and 10% for neural networks."""
    train = read_ads(spark, data_dir, ["train"])
    tree_role, network_role = map_concurrently(
        spark, lambda holdout: role_of(train, holdout), [TREE_HOLDOUT, NETWORK_HOLDOUT]
    )
    return train.select(
        "item_id",
        "row_no",
        LABEL,
        tree_role.alias("role_20"),
        network_role.alias("role_10"),
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the train ads, in file order, to 5-fold and 10-fold cross-validation splits."""
    train = read_ads(spark, data_dir, ["train"])
    splitter = ContiguousFolds(train, "row_no")
    folds = [
        splitter.fold(num_folds).alias(f"fold_{num_folds}")
        for num_folds in (STACKING_FOLDS, BAGGING_FOLDS)
    ]
    return train.select("item_id", "row_no", *folds)
