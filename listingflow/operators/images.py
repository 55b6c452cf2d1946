"""Image feature extraction, preprocessing and scoring.

Each operator is a single Arrow UDF over a column of file contents, with no shuffle. Decoded pixels exist only
inside the UDF, and a file that cannot be decoded yields null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, map_from_arrays
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from listingflow.sources.decoding import decode_picture, decoded_shape

INPUT_SIDE = 224

# An image model maps an (n, 224, 224, 3) uint8 batch of resized images to n rows of scores.
type PictureModel = Callable[[np.ndarray], np.ndarray]

# The FAST corner detector (Rosten and Drummond, 2006) tests a ring of 16 pixels: this quadrant of (row, column)
# offsets and its rotations. A corner has 9 contiguous ring pixels all brighter or all darker than the centre.
_QUARTER_RING = ((0, 3), (1, 3), (2, 2), (3, 1))
_RING_RADIUS, _ARC_LENGTH = 3, 9
CORNER_THRESHOLD = 10

_PICTURES_PER_BATCH = 32
_COLOURS = ("red", "green", "blue", "all")


def _to_rgb(pixels: np.ndarray) -> np.ndarray:
    return pixels[:, :, [0, 0, 0] if pixels.shape[2] < 3 else [0, 1, 2]]


def resize_to_input(pixels: np.ndarray) -> np.ndarray:
    """Resize to 224 x 224 RGB by nearest neighbour, expanding greyscale, dropping alpha and ignoring aspect ratio."""
    height, width, _ = pixels.shape
    centres = 2 * np.arange(INPUT_SIDE) + 1
    rgb = _to_rgb(pixels)
    return rgb.take(centres * width // (2 * INPUT_SIDE), axis=1).take(
        centres * height // (2 * INPUT_SIDE), axis=0
    )


def scale_input(values: np.ndarray) -> np.ndarray:
    """Scale pixel values, or their means, from [0, 255] to the [-1, 1] range that image models expect."""
    return values / 127.5 - 1


def count_corners(pixels: np.ndarray, threshold: int = CORNER_THRESHOLD) -> int:
    """Count FAST corners after strict non-maximum suppression over each pixel's eight neighbours."""
    if min(pixels.shape[:2]) <= 2 * _RING_RADIUS:
        return 0
    grey = (
        pixels[:, :, 0]
        if pixels.shape[2] < 3
        else (pixels[:, :, :3] @ np.array([299, 587, 114]) + 500) // 1000
    )
    patches = sliding_window_view(grey.astype(np.int16), (2 * _RING_RADIUS + 1,) * 2)
    half_ring = [*_QUARTER_RING, *((x, -y) for y, x in _QUARTER_RING)]
    ring = [*half_ring, *((-y, -x) for y, x in half_ring)]
    contrast = np.stack(
        [
            patches[:, :, _RING_RADIUS + y, _RING_RADIUS + x]
            for y, x in ring + ring[: _ARC_LENGTH - 1]
        ]
    )
    contrast -= patches[:, :, _RING_RADIUS, _RING_RADIUS]

    strength = np.zeros(contrast.shape[1:], np.int16)
    for start in range(len(ring)):
        arc = contrast[start : start + _ARC_LENGTH]
        strength = np.maximum(strength, np.maximum(arc.min(axis=0), -arc.max(axis=0)))

    is_corner = strength > threshold
    neighbourhoods = sliding_window_view(np.pad(strength, 1), (3, 3))[is_corner]
    num_at_least_as_strong = (neighbourhoods >= strength[is_corner][:, None, None]).sum(
        axis=(1, 2)
    )
    return int((num_at_least_as_strong == 1).sum())


def measure_colours(pixels: np.ndarray) -> dict[str, float]:
    """Return the image size, plus the mean and population standard deviation per RGB channel and overall."""
    rgb = _to_rgb(pixels)
    histograms = [
        np.bincount(rgb[:, :, channel].ravel(), minlength=256) for channel in range(3)
    ]
    stats = {"height": rgb.shape[0], "width": rgb.shape[1]}
    for name, histogram in zip(_COLOURS, [*histograms, sum(histograms)]):
        stats[f"{name}_mean"] = mean = np.average(np.arange(256), weights=histogram)
        stats[f"{name}_std"] = np.sqrt(
            np.average((np.arange(256) - mean) ** 2, weights=histogram)
        )
    return stats


def _apply_picture_udf(
    content: Column | str,
    result_type: str,
    extract: Callable[[Any], Any],
    decode: Callable[[bytes | None], Any] = decode_picture,
) -> Column:
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def extract_features(contents: pa.Array) -> pa.Array:
        images = (decode(item.as_py()) for item in contents)
        return pa.array(
            [None if image is None else extract(image) for image in images], arrow_type
        )

    return extract_features(content)


def picture_shape(content: Column | str) -> Column:
    """Return a struct of the image's height, width and channel count."""
    return _apply_picture_udf(
        content, "struct<height:int,width:int,channels:int>", tuple, decoded_shape
    )


def colour_stats(content: Column | str) -> Column:
    """Return a struct of height, width, and ``<colour>_mean`` and ``<colour>_std`` for red, green, blue and all."""
    field_names = [
        "height",
        "width",
        *(f"{colour}_{stat}" for colour in _COLOURS for stat in ("mean", "std")),
    ]
    return _apply_picture_udf(
        content, ", ".join(f"{name} double" for name in field_names), measure_colours
    )


def keypoint_count(content: Column | str, threshold: int = CORNER_THRESHOLD) -> Column:
    """Return the number of FAST corner keypoints in the image."""
    return _apply_picture_udf(
        content, "int", lambda pixels: count_corners(pixels, threshold)
    )


def prepare_model_inputs(files_df: DataFrame) -> DataFrame:
    """Return one row per decodable image: file_path, source height and width, resized ``pixels``, ``channel_means``.

    ``pixels`` holds 224 x 224 x 3 bytes in row-major order, which :func:`to_scaled_tensor` converts to a model
    input; the means are of the scaled values. Batches are kept small, as a row can be far larger than its file.
    """
    schema = "file_path string, height int, width int, pixels binary, channel_means array<double>"
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def prepare_image(file_path: str, content: bytes) -> Iterator[dict]:
        if (pixels := decode_picture(content)) is not None:
            resized = resize_to_input(pixels)
            means = scale_input(
                resized.sum(axis=0, dtype=np.uint32).sum(axis=0) / INPUT_SIDE**2
            )
            yield dict(
                zip(
                    arrow_schema.names,
                    (file_path, *pixels.shape[:2], resized.tobytes(), means),
                )
            )

    def prepare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in prepare_image(**file)
        )
        for chunk in batched(rows, _PICTURES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return files_df.select("file_path", "content").mapInArrow(prepare_batches, schema)


def to_scaled_tensor(pixels: bytes) -> np.ndarray:
    """Convert a ``pixels`` value from :func:`prepare_model_inputs` to a 224 x 224 x 3 tensor in [-1, 1]."""
    return scale_input(
        np.frombuffer(pixels, np.uint8)
        .reshape(INPUT_SIDE, INPUT_SIDE, 3)
        .astype(np.float32)
    )


def picture_scores(content: Column | str, models: Mapping[str, PictureModel]) -> Column:
    """Return a map from model name to its scores, or to null. Each image is decoded once for all models."""

    def score_batch(contents: tuple[pa.Scalar, ...]) -> list[list]:
        decoded = (decode_picture(item.as_py()) for item in contents)
        inputs = {
            i: resize_to_input(pixels)
            for i, pixels in enumerate(decoded)
            if pixels is not None
        }
        outputs = (
            [
                model(np.stack(list(inputs.values()))).tolist()
                for model in models.values()
            ]
            if inputs
            else []
        )
        scores_by_index = dict(zip(inputs, zip(*outputs)))
        return [
            list(scores_by_index.get(i, [None] * len(models)))
            for i in range(len(contents))
        ]

    @arrow_udf("array<array<double>>")
    def score_images(contents: pa.Array) -> pa.Array:
        scores = [
            row
            for chunk in batched(contents, _PICTURES_PER_BATCH)
            for row in score_batch(chunk)
        ]
        return pa.array(scores, pa.list_(pa.list_(pa.float64())))

    return map_from_arrays(lit(list(models)), score_images(content))
