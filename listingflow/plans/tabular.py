"""Jobs that compute tabular features, either for a single feature group or as the full feature table.

The single-group jobs preserve every input row, including duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from listingflow.features import listing, prices, wording
from listingflow.functions.numeric import TREE_SENTINEL
from listingflow.operators.impute import FILL_LEVEL, fill_with_means
from listingflow.runtime import materialize, repartition_if_small
from listingflow.schema import AD_KEY, MODEL_SPLITS, ROW_KEY, SPLITS
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_ads, read_stop_words


def _select_row_features(
    ads_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    return wording.with_clean_texts(ads_df).select(
        *ROW_KEY, *(expr.alias(name) for name, expr in features.items())
    )


def _with_log_price(ads_df: DataFrame) -> DataFrame:
    return ads_df.withColumn(prices.PRICE_VALUE, log1p("price"))


def _compute_price_stats(
    spark: SparkSession, data_dir: str, stats_spec: prices.PriceStats
) -> DataFrame:
    ads_df = _with_log_price(read_ads(spark, data_dir))
    return prices.with_price_stats(ads_df, stats_spec).select(
        *ROW_KEY, *stats_spec.columns
    )


def listing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's weekday, missing-value flags and concatenated params."""
    return _select_row_features(
        read_ads(spark, data_dir),
        {**listing.flag_features(), "params": col("clean_params")},
    )


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character counts, word counts and their ratios for description, title and params."""
    return _select_row_features(
        repartition_if_small(read_ads(spark, data_dir)), wording.length_features()
    )


def char_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the digits, punctuation, uppercase letters and special characters in description, title and params."""
    return _select_row_features(
        repartition_if_small(read_ads(spark, data_dir)), wording.character_features()
    )


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of thirteen decorative symbols in each description."""
    return _select_row_features(
        repartition_if_small(read_ads(spark, data_dir)),
        wording.decorative_symbol_features(),
    )


def word_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum word frequency, uppercase word count and stop word count of each description."""
    ads_df = wording.with_clean_texts(repartition_if_small(read_ads(spark, data_dir)))
    return _select_row_features(
        wording.with_stop_word_count(ads_df, read_stop_words(spark, data_dir)),
        wording.word_usage_features(),
    )


def price_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the category's exact median by city, falling back to region and then overall."""
    return prices.with_filled_price(read_ads(spark, data_dir)).select(
        *ROW_KEY, "filled_price", FILL_LEVEL
    )


def price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two log price variants: missing prices get a sentinel for tree models and are imputed for others."""
    imputed_df = prices.with_filled_price(read_ads(spark, data_dir, MODEL_SPLITS))
    variants_df = prices.with_price_variants(
        imputed_df.withColumn(prices.PRICE_VALUE, log1p("filled_price"))
    )
    return variants_df.select(*AD_KEY, *prices.PRICE_VARIANTS)


def group_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price statistics for each ad's nine category groups, plus the daily count of priced ads."""
    return _compute_price_stats(spark, data_dir, prices.CATEGORY_STATS)


def composite_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price statistics for each ad's two-column groups, plus its region's share of its seller type."""
    return _compute_price_stats(spark, data_dir, prices.COMPOSITE_STATS)


def image_class_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price statistics by image class for train and test ads. Ads in the active splits get 0."""
    return _compute_price_stats(spark, data_dir, prices.IMAGE_CLASS_STATS)


def seller_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price statistics, category shares and text lengths for each ad's seller."""
    ads_df = wording.with_clean_texts(
        _with_log_price(read_ads(spark, data_dir))
    ).withColumns(wording.length_features())
    stats_df = prices.with_price_stats(
        ads_df, prices.SELLER_STATS, prices.SELLER_TEXT_STATS
    )
    return stats_df.select(
        *ROW_KEY, *prices.SELLER_STATS.columns, *prices.SELLER_TEXT_STATS.columns
    )


def _build_listing_features(
    spark: SparkSession, data_dir: str, splits: Sequence[str], log_price: bool = True
) -> DataFrame:
    return listing.listing_features(
        read_ads(spark, data_dir, splits), read_stop_words(spark, data_dir), log_price
    )


def listing_features_usual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_price: bool = True,
) -> DataFrame:
    """Build and write the full tabular feature table from the train and test ads."""
    features_df = _build_listing_features(spark, data_dir, MODEL_SPLITS, log_price)
    return JobOutput(spark, output_dir).table(
        "listing_features_usual", features_df, ["split"]
    )


def listing_features_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_price: bool = True,
) -> DataFrame:
    """Build and write the full tabular feature table from all four splits, so aggregates include the active ads."""
    features_df = _build_listing_features(spark, data_dir, SPLITS, log_price)
    return JobOutput(spark, output_dir).table(
        "listing_features_full", features_df, ["split"]
    )


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the tabular features for non-tree models by imputing missing values with the column mean."""
    features_df = materialize(
        _build_listing_features(spark, data_dir, MODEL_SPLITS).drop("price_tree")
    )
    return fill_with_means(features_df, listing.derived_columns(features_df))


def tree_sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the tabular features for tree models by setting originally missing prices and other nulls to -999."""
    return (
        _build_listing_features(spark, data_dir, MODEL_SPLITS)
        .drop("price_non_tree")
        .fillna(TREE_SENTINEL)
    )
