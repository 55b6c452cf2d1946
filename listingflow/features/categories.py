"""Feature crosses and encodings for the categorical columns of ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from listingflow.functions.text import fill_null_text
from listingflow.operators import encoders
from listingflow.operators.encoders import SmoothingParams
from listingflow.schema import AD_KEY, CATEGORIES, LABEL, MISSING_PARAM, PARAMS
from listingflow.sources.tables import in_split

CODE_COLUMNS = encoders.code_column_names(CATEGORIES)
ENCODINGS = ("target", "label", "expanding")

# Search grid for target encoding smoothing, and the setting used by the models.
SMOOTHING_GRID = [
    SmoothingParams(leaf, smoothing)
    for leaf in (1, 10, 50, 100)
    for smoothing in (1, 5, 10, 20)
]
MODEL_SMOOTHING = SmoothingParams(leaf=100, smoothing=20)


def fill_missing_params(ads: DataFrame) -> DataFrame:
    """Fill null params with a placeholder so they form a separate category."""
    return ads.fillna(MISSING_PARAM, subset=list(PARAMS))


def category_crosses() -> dict[str, Column]:
    """Return four feature crosses, each concatenating a pair of location or category columns."""
    filled_param = fill_null_text("param_1", "missing")
    return {
        "region_city": concat("region", lit("_"), "city"),
        "parent_category": concat("parent_category_name", lit(" "), "category_name"),
        "parent_param": concat("parent_category_name", lit(" "), filled_param),
        "category_param": concat("category_name", lit(" "), filled_param),
    }


def encode_categories(ads: DataFrame, encoding: str) -> DataFrame:
    """Encode the nine categorical columns using one of ``ENCODINGS``, keyed by split and item_id."""
    ads = fill_missing_params(ads)
    train_df = ads.filter(in_split("train"))
    match encoding:
        case "target":
            encoded_df = encoders.fit_target_encoder(
                train_df, CATEGORIES, LABEL, MODEL_SMOOTHING
            ).transform(ads)
        case "label":
            encoded_df = encoders.fit_label_encoder(ads, CATEGORIES).transform(ads)
        case "expanding":
            inference_encoder = encoders.fit_expanding_encoder(
                train_df, CATEGORIES, LABEL, "row_no"
            )
            encoded_df = encoders.expanding_mean_codes(
                train_df, CATEGORIES, LABEL, "row_no", AD_KEY
            )
            encoded_df = encoded_df.unionByName(
                inference_encoder.transform(ads.filter(~in_split("train"))).select(
                    *encoded_df.columns
                )
            )
        case _:
            raise ValueError(
                f"the category encoding must be one of {ENCODINGS}, not {encoding!r}"
            )
    return encoded_df.select(*AD_KEY, *CODE_COLUMNS)
