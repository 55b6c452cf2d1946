"""Image features for ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from listingflow.functions.numeric import row_mean, row_std
from listingflow.functions.paths import file_stem, folder_name
from listingflow.operators.images import colour_stats, keypoint_count
from listingflow.operators.joins import Lookup, join_one_to_one
from listingflow.schema import AD_KEY, IMAGE_MEASURES, IMAGE_SCORES

# Maps each image statistic column used by the models to its field in the ``measures`` struct.
_IMAGE_STAT_COLUMNS = {
    "img_size_x": "width",
    "img_size_y": "height",
    "img_mean_color": "all_mean",
    "img_std_color": "all_std",
    "img_blue_mean": "blue_mean",
    "img_green_mean": "green_mean",
    "img_red_mean": "red_mean",
    "img_blue_std": "blue_std",
    "image_green_std": "green_std",
    "image_red_std": "red_std",
}


def image_features(
    ads: DataFrame, image_stats: DataFrame, image_scores: DataFrame
) -> DataFrame:
    """Return each ad's ten image statistics, ResNet and NASNet scores, and MobileNet score mean and stddev.

    Missing and null values are treated as 0.
    """
    stats_df = image_stats.select("item_id", *IMAGE_MEASURES).dropDuplicates(
        ["item_id"]
    )
    scores_df = image_scores.select(
        "item_id", *(column for columns in IMAGE_SCORES.values() for column in columns)
    )
    return (
        join_one_to_one([ads.select(*AD_KEY), stats_df, scores_df], ["item_id"])
        .fillna(0.0)
        .select(
            *AD_KEY,
            *IMAGE_MEASURES,
            *IMAGE_SCORES["resnet"],
            *IMAGE_SCORES["nasnet"],
            row_mean(IMAGE_SCORES["mobilenet"]).alias("mobilenet_mean"),
            row_std(IMAGE_SCORES["mobilenet"]).alias("mobilenet_std"),
        )
    )


def keypoints_per_file(pictures: DataFrame) -> DataFrame:
    """Return each file's path, readable flag and keypoint count (0 if unreadable). Supports streaming input."""
    counts_df = pictures.select(
        "file_path", keypoint_count("content").alias("keypoints")
    )
    return counts_df.select(
        "file_path", isnotnull("keypoints").alias("readable"), "keypoints"
    ).fillna(0)


def _aggregate_files_per_ad(
    ads: DataFrame, files_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate files per image and join the result to ads on split directory and case-insensitive image id."""
    file_join_keys = {
        "folder": folder_name("file_path"),
        "stem": file_stem("file_path"),
    }
    ad_join_keys = {"folder": concat("split", lit("_img")), "stem": lower("image")}
    image_lookup = Lookup.of(
        files_df.withColumns(file_join_keys).groupBy(*file_join_keys).agg(*aggregates)
    )
    return image_lookup.attach(
        ads.select(*AD_KEY, "image").withColumns(ad_join_keys), list(ad_join_keys)
    )


def keypoints_per_ad(ads: DataFrame, file_keypoints_df: DataFrame) -> DataFrame:
    """Return the number of image files and the maximum keypoint count for each ad."""
    joined_df = _aggregate_files_per_ad(
        ads,
        file_keypoints_df,
        count("*").cast("int").alias("files"),
        F.max("keypoints").alias("keypoints"),
    )
    return joined_df.select(*AD_KEY, "files", "keypoints").fillna(0)


def measures_per_file(pictures: DataFrame) -> DataFrame:
    """Return each file's path and a ``measures`` struct of size and colour statistics (null if unreadable)."""
    return pictures.select("file_path", colour_stats("content").alias("measures"))


def image_stats_per_ad(ads: DataFrame, file_stats_df: DataFrame) -> DataFrame:
    """Return the path and ten size and colour statistics of each ad's first readable file, or null and 0s if none."""
    first_readable = F.min(
        when(isnotnull("measures"), struct("file_path", "measures"))
    ).alias("first")
    stat_columns = [
        coalesce(f"first.measures.{_IMAGE_STAT_COLUMNS[name]}", lit(0.0)).alias(name)
        for name in IMAGE_MEASURES
    ]
    return _aggregate_files_per_ad(ads, file_stats_df, first_readable).select(
        *AD_KEY, "first.file_path", *stat_columns
    )
