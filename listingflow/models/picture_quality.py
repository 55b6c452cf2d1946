"""Pretrained image quality models that predict a distribution over ten ratings (Talebi and Milanfar, 2018)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
)

from listingflow.functions.paths import file_key
from listingflow.operators.images import (
    INPUT_SIDE,
    PictureModel,
    picture_scores,
    scale_input,
)
from listingflow.operators.joins import Lookup
from listingflow.runtime import repartition_if_small
from listingflow.sources.files import exists, glob_basenames, read_bytes
from listingflow.sources.pictures import decodable, iter_image_batches

SCORE_SCHEMA = (
    "file_path string, file_key string, scores array<double>, model_name string"
)
GRID_SIDE = 7
GRID_FEATURES = GRID_SIDE * GRID_SIDE * 3

_MIN_SAVES = 4


@dataclass(frozen=True)
class GridModel:
    """Softmax model over the per-channel means of a 7 x 7 grid, flattened in (row, column, channel) order."""

    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, images: np.ndarray) -> np.ndarray:
        cell_size = INPUT_SIDE // GRID_SIDE
        band_sums = images.reshape(-1, GRID_SIDE, cell_size, INPUT_SIDE * 3).sum(
            axis=2, dtype=np.uint32
        )
        cell_means = (
            band_sums.reshape(-1, GRID_SIDE, GRID_SIDE, cell_size, 3).sum(axis=3)
            / cell_size**2
        )
        logits = (
            scale_input(cell_means).reshape(-1, GRID_FEATURES) @ self.weights
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def load_grid_models(
    model_weights: DataFrame, names: Sequence[str]
) -> dict[str, GridModel]:
    """Load grid models (148 rows each) from a table with columns model_name, input_name, feature and weights."""
    cells = [str(cell) for cell in range(GRID_FEATURES)]
    weights_df = model_weights.filter(
        col("model_name").isin(*names) & col("input_name").isin("cell", "bias")
    )
    weights = {
        (row.model_name, row.input_name, row.feature): row.weights
        for row in weights_df.collect()
    }
    if unknown := [name for name in names if (name, "bias", "") not in weights]:
        raise ValueError(f"no such picture model: {unknown}")
    return {
        name: GridModel(
            np.array([weights[name, "cell", cell] for cell in cells]),
            np.array(weights[name, "bias", ""]),
        )
        for name in names
    }


class OnnxModel:
    """ONNX network that maps n x 224 x 224 x 3 floats in [-1, 1] to rating distributions.

    The serialized model is broadcast once and loaded lazily by each task. Requires onnxruntime on the executors.
    """

    def __init__(self, spark: SparkSession, network: bytes):
        self._network = spark.sparkContext.broadcast(bytes(network))
        self._session = None

    def __call__(self, images: np.ndarray) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(self._network.value, options)
        inputs = {
            self._session.get_inputs()[0].name: scale_input(images.astype(np.float32))
        }
        return self._session.run(None, inputs)[0]


def load_onnx_models(spark: SparkSession, folder: str) -> dict[str, OnnxModel]:
    """Load every ``<name>.onnx`` file in ``folder``. The ONNX format limits each model to 2 GB."""
    file_names = glob_basenames(spark, f"{folder}/*.onnx")
    if not file_names:
        raise FileNotFoundError(f"no .onnx network in {folder}")
    return {
        name.removesuffix(".onnx"): OnnxModel(
            spark, read_bytes(spark, f"{folder}/{name}")
        )
        for name in file_names
    }


def score_and_store(
    images_df: DataFrame,
    models: Mapping[str, PictureModel],
    path: str,
    pictures_per_save: int | None = None,
) -> DataFrame:
    """Append missing scores to the table at ``path``, partitioned by model, and return all scores for ``models``.

    Regardless of input size, images are scored in several batches of up to roughly ``pictures_per_save``. Each batch
    is written before the next starts, so an interrupted run loses at most one batch.
    """
    spark = images_df.sparkSession

    def read_scores() -> DataFrame:
        return spark.read.schema(SCORE_SCHEMA).parquet(path)

    scored_lookup = None
    if exists(spark, path):
        scored_lookup = Lookup.of(
            read_scores()
            .groupBy("file_path")
            .agg(collect_set("model_name").alias("scored_by"))
        )

    def filter_pending(batch_df: DataFrame) -> DataFrame:
        batch_df = batch_df.withColumn("due", lit(list(models)))
        if not scored_lookup:
            return batch_df
        pending_models = coalesce(array_except("due", "scored_by"), "due")
        return (
            scored_lookup.attach(batch_df, ["file_path"])
            .withColumn("due", pending_models)
            .filter(size("due") > 0)
        )

    for batch_df in iter_image_batches(images_df, pictures_per_save, _MIN_SAVES):
        with decodable(
            filter_pending(batch_df).select(*batch_df.columns)
        ) as decoded_df:
            scored_df = repartition_if_small(
                filter_pending(decoded_df), "file_path"
            ).withColumn("by_model", picture_scores("content", models))
            scored_df.withColumn("model_name", explode("due")).select(
                "file_path",
                file_key("file_path").alias("file_key"),
                col("by_model")[col("model_name")].alias("scores"),
                "model_name",
            ).write.partitionBy("model_name").parquet(path, mode="append")
    return (
        read_scores()
        .filter(col("model_name").isin(*models))
        .select("model_name", "file_path", "file_key", "scores")
    )
