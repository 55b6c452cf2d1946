"""Tests for imputing image classes and prices from text."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from listingflow.models.calibration import Calibration
from listingflow.models.word_votes import WordVotes
from listingflow.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from listingflow.plans import text_imputation
from tests.helpers import read_ads_pandas


def split_by_role(result, data_dir, column):
    ads = read_ads_pandas(data_dir, ["train", "test"])
    assert (
        len(result) == len(ads) == len(result.merge(ads[["split", "item_id", column]]))
    )
    assert list(result.role == "missing") == list(result[column].isna())
    train, valid, missing = (
        result[result.role == role] for role in ("fit", "valid", "missing")
    )
    assert len(valid) == math.ceil(ads[column].count() / 10)
    return train, valid, missing


def test_imputes_image_class_from_text(spark, data_dir, tmp_path):
    result = text_imputation.impute_image_class_from_text(
        spark, data_dir, tmp_path
    ).toPandas()
    train, valid, missing = split_by_role(result, data_dir, "image_top_1")
    assert (
        valid.predicted_class == valid.image_top_1
    ).mean() > 4 * train.image_top_1.value_counts(normalize=True).max()
    assert result.confidence.between(0, 1, inclusive="right").all()
    assert list(train.filled_class) == list(train.image_top_1)
    np.testing.assert_array_equal(
        missing.filled_class, missing.predicted_class.where(missing.confidence > 0.1)
    )
    written = spark.read.csv(f"{tmp_path}/filled_class/split=test", header=True)
    assert (
        written.columns == ["item_id", "image_top_1"]
        and written.count() == (result.split == "test").sum()
    )


def test_softmax_outperforms_word_votes_and_is_calibrated(spark, large_dir):
    softmax, votes = (
        text_imputation.impute_image_class_from_text(spark, large_dir, classifier=name)
        .where("role = 'valid'")
        .orderBy("confidence", "item_id")
        .selectExpr("confidence", "double(predicted_class = image_top_1) AS is_right")
        .toPandas()
        for name in ("softmax", "votes")
    )
    assert softmax.is_right.mean() > votes.is_right.mean()
    quintiles = softmax.groupby(softmax.index * 5 // len(softmax)).mean()
    assert (quintiles.confidence - quintiles.is_right).abs().max() < 0.1


def test_calibration_pools_non_monotonic_bins(spark):
    df = spark.range(300).selectExpr(
        "if(id < 100, 0.31D, 0.36D) AS raw", "id % 100 < if(id < 100, 80, 20) AS ok"
    )
    probs = Calibration.fit(df, col("raw"), col("ok")).chances
    assert (
        probs[6] == probs[7] == pytest.approx(120.7 / 302)
        and probs == sorted(probs)
        and probs[0] == 0.025
    )


def test_imputes_price_from_text(spark, data_dir):
    result = text_imputation.impute_price_from_text(spark, data_dir).toPandas()
    train, valid, missing = split_by_role(result, data_dir, "price")

    def median_absolute_log_error(prediction):
        return np.abs(np.log1p(prediction) - np.log1p(valid.price)).median()

    assert median_absolute_log_error(
        valid.predicted_price
    ) < 0.8 * median_absolute_log_error(train.price.median())
    assert result.predicted_price.between(0, np.inf, inclusive="left").all()
    assert list(train.filled_price) == list(train.price)
    np.testing.assert_array_equal(
        missing.filled_price,
        missing.predicted_price.where(missing.predicted_price > 0.1),
    )


def test_word_votes_use_discriminative_words_and_fall_back_to_majority_class(
    spark, at_any_size, tmp_path
):
    labelled = [(["the", "cat"], 1.0)] * 4 + [(["the", "car"], 2.0)] * 6 + [([], 3.0)]
    model = WordVotes.fit(
        spark.createDataFrame(labelled, "words array<string>, y double"), "words", "y"
    )
    model.save(str(tmp_path / "m"))
    texts = [
        (0, ["cat", "the"]),
        (1, ["the", "cat", "cat", "new"]),
        (2, ["car"]),
        (3, ["new"]),
        (4, []),
    ]
    docs = spark.createDataFrame(texts, "id int, words array<string>")
    result = sorted(
        WordVotes.load(spark, str(tmp_path / "m")).transform(docs, "words").collect()
    )
    assert [row.predicted_class for row in result] == [1, 1, 2, 2, 2]
    assert result[0].confidence == result[1].confidence
    assert result[2].confidence > result[3].confidence == result[4].confidence


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1500", "1000000"])
def test_vote_confidence_is_normalized_over_all_classes(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_CONFIG_KEY: broadcast_bytes})
    labelled = [(["the"], k) for k in range(1, 49)] + [(["the", "cat"], 0)] * 2
    model = WordVotes.fit(
        spark.createDataFrame(labelled, "words array<string>, y int"),
        "words",
        "y",
        doubt=0,
    )
    docs = spark.createDataFrame(
        [(0, ["the"]), (1, ["the", "cat"])], "id int, words array<string>"
    )
    # 'the' and the prior each have weight 0.04**2 and P(class 0) = 0.04. 'cat' has weight 1 and P(class 0) = 1.
    expected = [0.04, (2 * 0.04**3 + 1) / (2 * 0.04**2 + 1)]
    assert [
        row.confidence for row in sorted(model.transform(docs, "words").collect())
    ] == pytest.approx(expected, rel=1e-4)
