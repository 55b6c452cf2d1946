"""Tests for image decoding, corner counting, resizing and scoring against reference implementations."""

import hashlib
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from listingflow.models import picture_quality
from listingflow.models.picture_quality import load_onnx_models, score_and_store
from listingflow.operators.images import (
    count_corners,
    prepare_model_inputs,
    to_scaled_tensor,
)
from listingflow.plans import pictures, streams
from listingflow.sources import pictures as picture_sources
from listingflow.sources.decoding import decode_picture
from listingflow.sources.pictures import read_image_files, read_image_table
from tests.helpers import read_pandas
from tests.picture_files import (
    as_rgb,
    make_channel_mean_model,
    reference_corner_count,
    encode_jpeg,
    encode_png,
    reference_resize,
)

_rng = np.random.default_rng(3)
VALID_IMAGES = {
    "train_img/aa.png": _rng.integers(0, 256, (20, 31, 3), np.uint8),
    "train_img/AA.JPG": _rng.integers(0, 256, (40, 25, 1), np.uint8),
    "test_img/aa.jpeg": _rng.integers(0, 256, (15, 15, 4), np.uint8),
    "test_img/flat one+%41.png": np.full((9, 300, 3), 7, np.uint8),
    "train_img/v1.2.png": np.array([[[200]]], np.uint8),
}
# Synthetic test files that are intentionally corrupt or misnamed.
CORRUPT_FILES = {
    "train_img/empty.png": b"",
    "train_img/cut.png": encode_png(VALID_IMAGES["train_img/aa.png"])[:-3],
    "test_img/noise.jpg": _rng.bytes(90),
}
NON_IMAGE_FILES = {
    "train_img/aa.png.tmp": encode_png(VALID_IMAGES["train_img/aa.png"]),
    "test_img/note.txt": b"moved",
}
FILES = (
    {path: encode_png(pixels, range(5)) for path, pixels in VALID_IMAGES.items()}
    | CORRUPT_FILES
    | NON_IMAGE_FILES
)

pixel_arrays = arrays(
    np.uint8, st.tuples(st.integers(1, 14), st.integers(1, 14), st.integers(1, 4))
)


@pytest.fixture(scope="module")
def packed_dir(tmp_path_factory, tiny_dir):
    folder = tmp_path_factory.mktemp("packed")
    files = pa.table({"file_path": list(FILES), "content": list(FILES.values())})
    pq.write_table(files, folder / "image_files.parquet")
    for split, images in {
        "train": ["aA", None, "cut", "v1.2", "nowhere"],
        "test": ["aa", "cut"],
    }.items():
        ads = pa.table(
            {"item_id": [f"{split}{k}" for k in range(len(images))], "image": images}
        )
        pq.write_table(ads, folder / f"ads_{split}.parquet")
    shutil.copyfile(
        f"{tiny_dir}/model_weights.parquet", folder / "model_weights.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def loose_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("loose")
    for path, content in FILES.items():
        (folder / path).parent.mkdir(exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def by_path(df):
    rows = df.collect()
    assert len({row.file_path for row in rows}) == len(rows)
    return {row.file_path: row for row in rows}


@settings(database=None, deadline=None)
@given(pixel_arrays, st.lists(st.integers(0, 4), min_size=1))
def test_png_round_trip(pixels, filters):
    assert np.array_equal(decode_picture(encode_png(pixels, filters)), pixels)


def test_decoder_rejects_truncated_and_bit_flipped_pngs():
    content = encode_png(VALID_IMAGES["test_img/aa.jpeg"][:4, :4])
    for k in range(len(content)):
        assert decode_picture(content[:k]) is None
        assert (
            decode_picture(content[:k] + bytes([content[k] ^ 0x80]) + content[k + 1 :])
            is None
        )


@pytest.mark.parametrize("levels", [2, 4, 256])
@pytest.mark.parametrize("shape", [(6, 30, 1), (7, 7, 1), (25, 18, 3), (12, 40, 4)])
def test_corner_count_matches_reference(shape, levels):
    pixels = (
        np.random.default_rng(levels).integers(0, levels, shape)
        * (1 if levels == 256 else 11)
    ).astype(np.uint8)
    assert count_corners(pixels) == reference_corner_count(pixels)


def test_corner_count_includes_isolated_pixel_but_not_ties_or_low_contrast():
    pixels = np.zeros((16, 16, 1), np.uint8)
    pixels[8, 8] = 10
    assert count_corners(pixels) == 0
    pixels[8, 8] = 11
    assert count_corners(pixels) == 1
    pixels[8, 9] = 11
    assert count_corners(pixels) == 0


def test_scan_lists_corrupt_images_and_skips_non_image_files(spark, packed_dir):
    actual = by_path(pictures.image_folder_scan(spark, packed_dir))
    assert actual.keys() == VALID_IMAGES.keys() | CORRUPT_FILES.keys()
    for path, row in actual.items():
        folder, name = path.split("/")
        shape = VALID_IMAGES[path].shape if path in VALID_IMAGES else (None, None, None)
        assert tuple(row) == (
            path,
            folder,
            name.lower(),
            len(FILES[path]),
            path in VALID_IMAGES,
            *shape,
        )


def test_folder_scan_matches_parquet_table_scan(spark, packed_dir, loose_dir):
    scan_df = pictures.scan_picture_files(
        spark, folder=str(loose_dir), paths=["ignored.png"]
    )
    assert by_path(scan_df) == by_path(pictures.image_folder_scan(spark, packed_dir))


def test_scan_accepts_explicit_paths_and_raises_without_input(spark, loose_dir):
    paths = [
        str(loose_dir / "train_img/aa.png"),
        str(loose_dir / "train_img/empty.png"),
    ]
    actual = by_path(pictures.scan_picture_files(spark, paths=paths))
    assert [actual[path].readable for path in paths] == [True, False]
    with pytest.raises(ValueError, match="folder or a list"):
        pictures.scan_picture_files(spark)


def test_keypoints_in_batch_and_stream(spark, packed_dir, tmp_path):
    expected = {
        path: reference_corner_count(pixels) for path, pixels in VALID_IMAGES.items()
    } | dict.fromkeys(CORRUPT_FILES, 0)
    batch_rows = by_path(pictures.image_keypoint_counts(spark, packed_dir, tmp_path))
    stream_rows = by_path(streams.stream_image_keypoints(spark, packed_dir))
    assert {path: row.keypoints for path, row in batch_rows.items()} == expected
    assert {path: row.keypoints for path, row in stream_rows.items()} == expected
    assert {
        path for path, row in batch_rows.items() if row.readable
    } == VALID_IMAGES.keys()
    assert (tmp_path / "keypoints/folder=test_img").is_dir()


def test_ad_keypoints_use_max_over_matching_files_in_same_split(spark, packed_dir):
    corner_counts = {
        path: reference_corner_count(pixels) for path, pixels in VALID_IMAGES.items()
    }
    rows = pictures.ad_keypoint_features(spark, packed_dir).collect()
    assert {row.item_id: (row.files, row.keypoints) for row in rows} == {
        "train0": (
            2,
            max(corner_counts["train_img/aa.png"], corner_counts["train_img/AA.JPG"]),
        ),
        "train1": (0, 0),
        "train2": (1, 0),
        "train3": (1, 0),
        "train4": (0, 0),
        "test0": (1, corner_counts["test_img/aa.jpeg"]),
        "test1": (0, 0),
    }


def test_model_inputs(spark, packed_dir):
    report = by_path(pictures.preprocess_images(spark, packed_dir))
    inputs = by_path(prepare_model_inputs(read_image_table(spark, packed_dir)))
    assert report.keys() == VALID_IMAGES.keys()
    for path, pixels in VALID_IMAGES.items():
        resized = reference_resize(pixels)
        assert report[path][1:4] == (
            *pixels.shape[:2],
            hashlib.sha256(resized.tobytes()).hexdigest(),
        )
        assert report[path][4:] == pytest.approx(
            (resized / 127.5 - 1).mean(axis=(0, 1))
        )
        assert np.allclose(
            to_scaled_tensor(inputs[path].pixels), resized / 127.5 - 1, atol=1e-6
        )


def test_grid_scores(spark, packed_dir):
    weights = (
        read_pandas(packed_dir, "model_weights")
        .set_index(["model_name", "input_name", "feature"])
        .weights
    )
    scores = pictures.image_quality_scores(spark, packed_dir).collect()
    assert len(scores) == 3 * (len(VALID_IMAGES) + len(CORRUPT_FILES))
    for row in scores:
        if row.file_path in CORRUPT_FILES:
            assert row.scores is None
            continue
        scaled = reference_resize(VALID_IMAGES[row.file_path]) / 127.5 - 1
        logits = weights[row.model_name, "bias", ""].copy()
        for y, x, channel in np.ndindex(7, 7, 3):
            mean = scaled[32 * y : 32 * y + 32, 32 * x : 32 * x + 32, channel].mean()
            logits += (
                mean * weights[row.model_name, "cell", str(21 * y + 3 * x + channel)]
            )
        assert row.scores == pytest.approx(np.exp(logits) / np.exp(logits).sum())


def test_restart_keeps_saved_scores_and_adds_only_missing_ones(
    spark, loose_dir, tmp_path
):
    files_df = read_image_files(spark, str(loose_dir))
    scores_path = str(tmp_path / "scores")

    def make_constant_model(value):
        return lambda batch: np.full((len(batch), 1), value)

    score_and_store(
        files_df.where("file_path LIKE 'train%'"),
        {"a": make_constant_model(1.0)},
        scores_path,
    )
    rows = score_and_store(
        files_df,
        {"a": make_constant_model(2.0), "b": make_constant_model(3.0)},
        scores_path,
        pictures_per_save=2,
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (model, path) for model in "ab" for path in VALID_IMAGES | CORRUPT_FILES
    )
    for row in rows:
        if row.file_path in VALID_IMAGES:
            assert row.scores == [
                (
                    3.0
                    if row.model_name == "b"
                    else 1.0 if "train" in row.file_path else 2.0
                )
            ]


def test_scoring_resumes_after_failure_midway_through_single_file_table(
    spark, data_dir, tmp_path, monkeypatch
):
    original_scorer = picture_quality.picture_scores
    calls = []

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise ConnectionError("made-up failure")
        return original_scorer(*args)

    monkeypatch.setattr(picture_quality, "picture_scores", fail_on_third_call)
    with pytest.raises(ConnectionError):
        pictures.image_quality_scores(spark, data_dir, tmp_path, ["quality_a"])
    saved_rows = by_path(spark.read.parquet(f"{tmp_path}/quality_scores"))

    monkeypatch.setattr(
        pictures,
        "load_grid_models",
        lambda *_: {"quality_a": lambda batch: np.zeros((len(batch), 1))},
    )
    final_rows = by_path(
        pictures.image_quality_scores(spark, data_dir, tmp_path, ["quality_a"])
    )
    assert (
        0.3 < len(saved_rows) / len(final_rows) < 0.7
        and len(final_rows) == read_image_table(spark, data_dir).count()
    )
    for path, row in final_rows.items():
        assert (
            row.scores == saved_rows[path].scores
            if path in saved_rows
            else row.scores in ([0.0], None)
        )


def test_ad_measurements_use_first_readable_file(spark, packed_dir):
    actual = {
        row.item_id: row
        for row in pictures.ad_picture_measurements(spark, packed_dir).collect()
    }
    first_paths = {
        "train0": "train_img/AA.JPG",
        "train3": "train_img/v1.2.png",
        "test0": "test_img/aa.jpeg",
    }
    assert len(actual) == 7 and all(
        row[2:] == (None, *[0] * 10)
        for item_id, row in actual.items()
        if item_id not in first_paths
    )
    for item_id, path in first_paths.items():
        bgr = np.array(as_rgb(VALID_IMAGES[path]))[:, :, ::-1]
        expected = (
            *bgr.shape[1::-1],
            bgr.mean(),
            bgr.std(),
            *bgr.mean(axis=(0, 1)),
            *bgr.std(axis=(0, 1)),
        )
        assert actual[item_id].file_path == path and actual[item_id][
            3:
        ] == pytest.approx(expected)


def test_jpeg_is_read_from_folders_tables_and_streams(spark, tmp_path):
    colour, grey = (
        encode_jpeg(spark, np.full((24, 40, len(pixel)), pixel, np.uint8))
        for pixel in ([200, 100, 30], [77])
    )
    files = {
        "train_img/ä 1%.png": colour,
        f"train_img/{'g' * 200}.jpg": grey,
        "train_img/cut.jpg": colour[:-9],
    }
    files["train_img/plain.png"] = FILES["train_img/aa.png"]
    (tmp_path / "loose/train_img").mkdir(parents=True)
    for path, content in files.items():
        (tmp_path / "loose" / path.replace("ä", "a")).write_bytes(content)
    pq.write_table(
        pa.table({"file_path": list(files), "content": list(files.values())}),
        tmp_path / "image_files.parquet",
    )

    expected = sorted(
        zip(
            map(len, files.values()),
            (24, 24, None, 20),
            (40, 40, None, 31),
            (3, 1, None, 3),
        )
    )
    for scan_df in (
        pictures.scan_picture_files(spark, f"{tmp_path}/loose"),
        pictures.image_folder_scan(spark, tmp_path),
    ):
        assert (
            sorted(
                scan_df.select("size_bytes", "height", "width", "channels").collect()
            )
            == expected
        )
    means = by_path(pictures.preprocess_images(spark, tmp_path))["train_img/ä 1%.png"][
        4:
    ]
    assert (np.array(means) + 1) * 127.5 == pytest.approx([200, 100, 30], abs=3)
    assert (
        by_path(streams.stream_image_keypoints(spark, tmp_path)).keys() == files.keys()
    )


@pytest.fixture
def copies(spark, monkeypatch):
    """Record the number of image copies staged in the shared directory at each Spark decode call."""
    counts = []
    original_decode = picture_sources._decoded_by_spark

    def count_and_decode(*args):
        counts.append(
            len(
                list(
                    Path(spark.conf.get("spark.checkpoint.dir")).glob(
                        "pictures-*/**/*.picture"
                    )
                )
            )
        )
        return original_decode(*args)

    monkeypatch.setattr(picture_sources, "_decoded_by_spark", count_and_decode)
    return counts


def test_jpeg_folder_is_decoded_without_staging_copies(spark, tmp_path, copies):
    for height in (8, 9, 10):
        (tmp_path / f"{height} +%41.jpg").write_bytes(
            encode_jpeg(spark, np.full((height, 8, 3), 90, np.uint8))
        )
    (tmp_path / "plain.png").write_bytes(FILES["train_img/aa.png"])
    actual = dict(
        pictures.scan_picture_files(spark, str(tmp_path))
        .select("file_path", "height")
        .collect()
    )
    assert actual == {
        "plain.png": 20,
        **{f"{height} +%41.jpg": height for height in (8, 9, 10)},
    } and not any(copies)


def test_parquet_jpegs_are_staged_in_batches_and_restart_stages_only_unscored_ones(
    spark, tmp_path, copies
):
    content = encode_jpeg(spark, np.full((8, 8, 3), 90, np.uint8))
    models = {"red": lambda batch: batch[:, 0, :1, 0].astype(float)}
    table = pa.table(
        {
            "file_path": [f"train_img/{k:02}.jpg" for k in range(20)],
            "content": [content] * 20,
        }
    )
    pq.write_table(table, tmp_path / "image_files.parquet")
    files_df = read_image_table(spark, tmp_path)
    score_and_store(
        files_df.where("file_path < 'train_img/12'"), models, f"{tmp_path}/scores"
    )
    scores = [
        row.scores[0]
        for row in score_and_store(files_df, models, f"{tmp_path}/scores").collect()
    ]
    assert (
        scores == pytest.approx([90] * 20, abs=2)
        and sum(copies) <= 20
        and max(copies, default=0) < 8
    )


def test_onnx_models_receive_scaled_images(spark, loose_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    with pytest.raises(FileNotFoundError):
        load_onnx_models(spark, tmp_path)
    (tmp_path / "means.onnx").write_bytes(make_channel_mean_model())
    actual = by_path(
        pictures.score_picture_files(
            spark, load_onnx_models(spark, tmp_path), str(loose_dir)
        )
    )
    for path, pixels in VALID_IMAGES.items():
        assert actual[path].model_name == "means"
        assert actual[path].scores == pytest.approx(
            (reference_resize(pixels) / 127.5 - 1).mean(axis=(0, 1)), abs=1e-3
        )


def test_nearly_all_sample_images_decode(spark, data_dir):
    readable = [
        row.readable for row in pictures.image_folder_scan(spark, data_dir).collect()
    ]
    assert 0.95 < np.mean(readable) < 1
