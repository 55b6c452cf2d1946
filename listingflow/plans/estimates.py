"""Approximate jobs over all four ads tables, with bounded error and memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, log1p, percentile_approx

from listingflow.features.categories import fill_missing_params
from listingflow.features.prices import with_filled_price
from listingflow.features.words import tokenize_ad
from listingflow.operators.encoders import COLUMN, VALUE, unpivot_categories
from listingflow.operators.impute import FILL_LEVEL
from listingflow.operators.sketches import estimate_distinct_counts, frequent_items
from listingflow.runtime import repartition_if_small
from listingflow.schema import CATEGORIES, ROW_KEY
from listingflow.sources.tables import read_ads

# Maximum rank error of an approximate median, as a fraction of its group's row count.
RANK_ERROR = 0.001


def approx_price_medians(
    spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate the median log price of every category value and every seller."""
    priced_ads = fill_missing_params(read_ads(spark, data_dir)).filter(
        isnotnull("price")
    )
    unpivoted = unpivot_categories(
        repartition_if_small(priced_ads), [*CATEGORIES, "user_id"], ["price"]
    ).filter(isnotnull(VALUE))
    return unpivoted.groupBy(COLUMN, col(VALUE).alias("group_value")).agg(
        count("*").alias("priced_rows"),
        log1p(percentile_approx("price", 0.5, round(1 / rank_error))).alias(
            "median_estimate"
        ),
    )


def approx_price_impute(
    spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Impute missing prices with the category's approximate median by city, falling back to region, then overall."""
    return with_filled_price(read_ads(spark, data_dir), rank_error).select(
        *ROW_KEY, "filled_price", FILL_LEVEL
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of ads, sellers and category values per table and overall, to size encoders."""
    ads = read_ads(spark, data_dir).withColumnRenamed("split", "scope")
    return estimate_distinct_counts(
        ads, "scope", ["item_id", "user_id", *CATEGORIES], overall="all"
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the words that make up at least ``share`` of the corpus, without counting the whole vocabulary."""
    corpus = repartition_if_small(read_ads(spark, data_dir)).select(
        tokenize_ad().alias("words")
    )
    return frequent_items(corpus, "words", share, error).toDF(
        "word", "count_estimate", "total_words"
    )
