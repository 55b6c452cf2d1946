"""Tabular ad features: flags, text statistics, prices and seller statistics in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, struct, weekday

from listingflow.features import prices, wording
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.functions.numeric import null_flag
from listingflow.operators.combine import deduplicate, with_duplicate_count
from listingflow.operators.joins import Lookup, pack_numbers
from listingflow.runtime import materialize_columns, repartition_if_small
from listingflow.schema import CATEGORIES, PARAMS, ROW_KEY
from listingflow.sources.tables import split_rank

REPOST_COUNT_COLUMN = "duplicated_item_id"
# Rows that match on these columns are duplicates; the same item at a different price counts as a new ad.
DEDUP_KEY = ("item_id", "user_id", "price")

_LENGTH_COLUMNS = ("len_description", "len_title")
_GROUP_STATS = (
    prices.CATEGORY_STATS,
    prices.COMPOSITE_STATS,
    prices.IMAGE_CLASS_STATS,
    prices.SELLER_STATS,
    prices.SELLER_TEXT_STATS,
)
_NON_DERIVED_COLUMNS = (*ROW_KEY, "image_top_1", *prices.PRICE_VARIANTS)


def with_repost_count(ads: DataFrame, parts: ArtifactStore = NO_OP_STORE) -> DataFrame:
    """Add the count of rows with a non-null price that have the same seller and an identical description."""
    return with_duplicate_count(
        ads, ["user_id", "description"], "price", REPOST_COUNT_COLUMN, parts
    )


def deduplicate_ads(ads: DataFrame, extra_df: DataFrame | None = None) -> DataFrame:
    """Keep the first row per ``DEDUP_KEY``, ordered by split and row_no, and add its columns from ``extra_df``."""
    return deduplicate(ads, DEDUP_KEY, struct(split_rank(), "row_no"), extra_df)


def flag_features() -> dict[str, Column]:
    """Return the weekday (Monday = 0) and 0/1 missing-value indicators, to be applied before imputation."""
    return {
        "weekday": weekday("activation_date"),
        "has_image": 1 - null_flag("image"),
        **{
            f"{column}_is_null": null_flag(column)
            for column in ("price", *PARAMS, "image_top_1")
        },
    }


def listing_features(
    ads: DataFrame,
    stop_words: Lookup,
    log_price: bool = True,
    parts: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Return one row per deduplicated ad, with image_top_1, both price variants and 114 derived columns.

    Step order matters: reposts are counted before deduplication, flags are computed before imputation,
    and group statistics use the imputed price, or its log1p if ``log_price`` is set.
    Text features are computed during the scan and the text columns are then dropped, so later steps don't carry them.
    """
    row_features = {
        **flag_features(),
        **wording.length_features(),
        **wording.character_features(),
        **wording.decorative_symbol_features(),
        **wording.word_usage_features(),
    }
    input_columns = [
        *ROW_KEY,
        *CATEGORIES,
        "user_id",
        "activation_date",
        "price",
        "image_top_1",
    ]
    text_df = wording.with_stop_word_count(
        wording.with_clean_texts(repartition_if_small(ads)), stop_words
    )
    features_df = text_df.withColumns(row_features).select(
        *input_columns, *row_features
    )
    features_df, unpack_exprs = pack_numbers(
        features_df,
        [name for name in row_features if name not in _LENGTH_COLUMNS],
        "own",
    )
    reposts_df = with_repost_count(
        ads.select(*dict.fromkeys([*ROW_KEY, *DEDUP_KEY]), "description"), parts
    )
    deduped_df = materialize_columns(
        deduplicate_ads(features_df, reposts_df.drop("description"))
    )

    price = log1p("filled_price") if log_price else col("filled_price")
    imputed_df = prices.with_filled_price(deduped_df, parts=parts).withColumn(
        prices.PRICE_VALUE, price
    )
    stats_df = prices.with_price_stats(
        prices.with_price_variants(imputed_df, parts), *_GROUP_STATS, parts=parts
    )
    stat_columns = [column for spec in _GROUP_STATS for column in spec.columns]
    result_df = stats_df.withColumns(
        {"image_top_1": prices.image_class(), **unpack_exprs}
    )
    return result_df.select(
        *_NON_DERIVED_COLUMNS, REPOST_COUNT_COLUMN, *row_features, *stat_columns
    )


def derived_columns(features_df: DataFrame) -> list[str]:
    """Return the derived column names of :func:`listing_features` in model input order."""
    return sorted(
        column for column in features_df.columns if column not in _NON_DERIVED_COLUMNS
    )
