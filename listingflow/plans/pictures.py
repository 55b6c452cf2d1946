"""Jobs that extract image metadata, features and quality scores, and join them to ads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, isnotnull, sha2

from listingflow.features.pictures import (
    keypoints_per_ad,
    keypoints_per_file,
    image_stats_per_ad,
    measures_per_file,
    image_features,
)
from listingflow.functions.numeric import confident_class
from listingflow.functions.paths import file_key, folder_name
from listingflow.models.picture_quality import load_grid_models, score_and_store
from listingflow.operators.images import (
    PictureModel,
    prepare_model_inputs,
    picture_shape,
)
from listingflow.schema import IMAGE_SCORES, MODEL_SPLITS
from listingflow.sources.outputs import JobOutput
from listingflow.sources.pictures import (
    transform_in_batches,
    read_image_files,
    read_image_table,
)
from listingflow.sources.tables import read_ads, read_table

QUALITY_MODELS = ("quality_a", "quality_b", "quality_c")


def _extract_image_metadata(pictures: DataFrame) -> DataFrame:
    return pictures.withColumn("shape", picture_shape("content")).select(
        "file_path",
        folder_name("file_path").alias("folder"),
        file_key("file_path").alias("file_key"),
        "size_bytes",
        isnotnull("shape").alias("readable"),
        "shape.*",
    )


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the images in image_files with their keys, file sizes and dimensions, and flag unreadable files."""
    return transform_in_batches(
        read_image_table(spark, data_dir), _extract_image_metadata
    )


def scan_picture_files(
    spark: SparkSession, folder: str | None = None, paths: Sequence[str] | None = None
) -> DataFrame:
    """Run the same scan as :func:`image_folder_scan` on the files in ``folder``, or on ``paths`` if it is omitted."""
    return transform_in_batches(
        read_image_files(spark, folder, paths), _extract_image_metadata
    )


def _summarize_model_inputs(pictures: DataFrame) -> DataFrame:
    return prepare_model_inputs(pictures).select(
        "file_path",
        "height",
        "width",
        sha2("pixels", 256).alias("pixel_digest"),
        *(
            col("channel_means")[i].alias(f"{channel}_mean")
            for i, channel in enumerate(("red", "green", "blue"))
        ),
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each readable image to the model input size, and return its pixel hash and channel means."""
    return transform_in_batches(
        read_image_table(spark, data_dir), _summarize_model_inputs
    )


def image_keypoint_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the keypoints in each image and write the counts partitioned by folder. Unreadable files get 0."""
    counts_df = transform_in_batches(
        read_image_table(spark, data_dir), keypoints_per_file
    )
    with_folder_df = counts_df.withColumn("folder", folder_name("file_path"))
    return (
        JobOutput(spark, output_dir)
        .table("keypoints", with_folder_df, ["folder"])
        .drop("folder")
    )


def ad_keypoint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ad to the keypoint count of its image."""
    counts_df = transform_in_batches(
        read_image_table(spark, data_dir), keypoints_per_file
    )
    return keypoints_per_ad(read_ads(spark, data_dir, MODEL_SPLITS), counts_df)


def ad_picture_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute size and colour statistics for each ad's image, and write them as a feature block."""
    file_stats_df = transform_in_batches(
        read_image_table(spark, data_dir), measures_per_file
    )
    ad_stats_df = image_stats_per_ad(
        read_ads(spark, data_dir, MODEL_SPLITS), file_stats_df
    )
    return JobOutput(spark, output_dir).blocks.write(
        "picture_measurements", ad_stats_df
    )


def image_quality_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = QUALITY_MODELS,
) -> DataFrame:
    """Score each image with the saved quality models. A restart computes only the missing scores."""
    quality_models = load_grid_models(
        read_table(spark, data_dir, "model_weights"), models
    )
    path = JobOutput(spark, output_dir).path("quality_scores")
    return score_and_store(read_image_table(spark, data_dir), quality_models, path)


def score_picture_files(
    spark: SparkSession,
    models: Mapping[str, PictureModel],
    folder: str | None = None,
    paths: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the images in ``folder``, or ``paths`` if it is omitted, with the given models (e.g. ONNX networks)."""
    images_df = read_image_files(spark, folder, paths)
    return score_and_store(
        images_df, models, JobOutput(spark, output_dir).path("quality_scores")
    )


def image_side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join externally computed image statistics and quality scores to each ad, filling missing values with 0."""
    image_stats_df, image_scores_df = (
        read_table(spark, data_dir, name) for name in ("image_stats", "image_scores")
    )
    return image_features(
        read_ads(spark, data_dir, MODEL_SPLITS), image_stats_df, image_scores_df
    )


def confident_prediction(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Predict the most likely of each network's ten quality classes if its probability exceeds ``threshold``."""
    score_arrays = [
        array(*columns).alias(network) for network, columns in IMAGE_SCORES.items()
    ]
    scores_df = read_table(spark, data_dir, "image_scores").select(
        "item_id", *score_arrays
    )
    return scores_df.unpivot("item_id", list(IMAGE_SCORES), "network", "scores").select(
        "item_id",
        "network",
        array_max("scores").alias("confidence"),
        confident_class(col("scores"), threshold).alias("predicted_class"),
    )
