"""Price imputation and per-group price statistics.

Statistics are computed on the ``price_value`` column (usually the log price), which the caller must add.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

from listingflow.features.categories import fill_missing_params
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.functions.numeric import TREE_SENTINEL
from listingflow.operators.group_stats import Grouping, output_columns, with_group_stats
from listingflow.operators.impute import fill_with_group_medians, fill_with_means
from listingflow.schema import CATEGORIES, MODEL_SPLITS, MISSING_IMAGE_CLASS, PARAMS
from listingflow.sources.tables import in_split

PRICE_VALUE = "price_value"
PRICE_VARIANTS = ("price_tree", "price_non_tree")

# Grouping keys for imputing missing prices, from most to least specific.
FILL_HIERARCHY = {
    "city": ("city", "category_name"),
    "region": ("region", "category_name"),
    "category": ("category_name",),
}


@dataclass(frozen=True)
class PriceStats:
    """Specification for a set of related group statistics.

    ``shares`` maps each ratio column to its numerator (a sum column) and the keys of the coarser group whose sum is
    the denominator. If ``by_picture`` is set, the statistics only cover splits with images and are 0 elsewhere.
    """

    groupings: Sequence[Grouping]
    shares: Mapping[str, tuple[str, tuple[str, ...]]] = field(default_factory=dict)
    by_picture: bool = False

    @property
    def columns(self) -> list[str]:
        """Names of the output columns."""
        return [*output_columns(self.groupings), *self.shares]


CATEGORY_STATS = PriceStats(
    [
        *(Grouping.named(f"{key}_price", [key]) for key in CATEGORIES),
        Grouping(("activation_date",), {"count": "day_ads_sum"}),
    ]
)
COMPOSITE_STATS = PriceStats(
    [
        Grouping.named(
            "user_type_category_price", ["user_type", "parent_category_name"]
        ),
        Grouping.named("user_type_region_price", ["user_type", "region"]),
        *(
            Grouping.named(
                f"category_name_{param}_price", ["category_name", param], ["mean"]
            )
            for param in PARAMS
        ),
    ],
    shares={
        "user_type_region_price_sum_to_user_type_sum": (
            "user_type_region_price_sum",
            ("user_type",),
        )
    },
)
SELLER_STATS = PriceStats(
    [
        Grouping(
            ("user_id",),
            {
                "mean": "user_price_mean",
                "median": "user_price_median",
                "sum": "user_ad_sum",
            },
        ),
        Grouping.named(
            "user_id_category_name_price", ["user_id", "category_name"], ["sum"]
        ),
    ],
    shares={
        f"user_id_category_name_price_sum_to_{key}_sum": (
            "user_id_category_name_price_sum",
            (key,),
        )
        for key in ("user_id", "category_name")
    },
)
# Not price statistics, but they share a join key with the seller price statistics, so they run in the same step.
SELLER_TEXT_STATS = PriceStats(
    [
        Grouping(
            ("user_id",),
            {statistic: f"user_{length_column}_{statistic}"},
            length_column,
        )
        for statistic in ("mean", "sum")
        for length_column in ("len_description", "len_title")
    ]
)
IMAGE_CLASS_STATS = PriceStats(
    [
        Grouping.named("image_top_1_price", ["image_class"]),
        Grouping.named(
            "category_name_image_top_1_price",
            ["category_name", "image_class"],
            ["mean"],
        ),
        Grouping.named(
            "city_category_name_image_top_1_price",
            ["city", "category_name", "image_class"],
            ["mean"],
        ),
        Grouping.named(
            "user_id_image_top_1_price", ["user_id", "image_class"], ["sum"]
        ),
    ],
    by_picture=True,
)


def with_filled_price(
    ads: DataFrame, rank_error: float | None = None, parts: ArtifactStore = NO_OP_STORE
) -> DataFrame:
    """Impute prices with group medians (approximate if ``rank_error`` is set), adding filled_price and fill_level."""
    return fill_with_group_medians(
        ads, "price", FILL_HIERARCHY, "filled_price", rank_error, parts
    )


def with_price_variants(
    ads: DataFrame, parts: ArtifactStore = NO_OP_STORE
) -> DataFrame:
    """Add price_tree, which uses a sentinel for missing prices, and price_non_tree, which uses imputed values."""
    price_or_sentinel = when(isnull("price"), TREE_SENTINEL).otherwise(col(PRICE_VALUE))
    variants_df = ads.withColumns(
        {"price_tree": price_or_sentinel, "price_non_tree": col(PRICE_VALUE)}
    )
    return fill_with_means(variants_df, ["price_non_tree"], parts)


def image_class() -> Column:
    """Return the image class, treating null as a separate class."""
    return coalesce("image_top_1", lit(MISSING_IMAGE_CLASS))


def with_price_stats(
    ads: DataFrame, *specs: PriceStats, parts: ArtifactStore = NO_OP_STORE
) -> DataFrame:
    """Add the group statistics defined by ``specs``, computed in a single aggregation."""
    has_images = in_split(*MODEL_SPLITS)
    keyed_df = fill_missing_params(ads).withColumn(
        "image_class", when(has_images, image_class())
    )

    groupings, derived_exprs = [], {}
    for spec in specs:
        groupings += spec.groupings
        for name, (numerator, denominator_keys) in spec.shares.items():
            # Aggregate the denominator into the output column, then overwrite it with the ratio.
            groupings.append(Grouping(denominator_keys, {"sum": name}))
            derived_exprs[name] = try_divide(numerator, name)
        if spec.by_picture:
            derived_exprs |= {
                name: when(has_images, col(name)).otherwise(0.0)
                for name in spec.columns
            }
    return (
        with_group_stats(keyed_df, PRICE_VALUE, groupings, parts)
        .withColumns(derived_exprs)
        .drop("image_class")
    )
