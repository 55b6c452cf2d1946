"""Tests for the jobs that turn raw ads into predictions, evaluated on held-out ads."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from listingflow.features import text_scores
from listingflow.features.matrix import FoldMatrix
from listingflow.features.validation import fold_of
from listingflow.models.linear import Huber
from listingflow.sources.tables import read_ads, read_table
from tests.helpers import read_ads_pandas, rmse

KEY = ["split", "item_id"]
# Enough rounds to meet the accuracy thresholds; early stopping is covered by the sweep and in test_boosting.
ROUNDS = 12


@pytest.fixture(autouse=True)
def rough_huber_scores(monkeypatch):
    """Loosen the Huber tolerance to save passes; full convergence is covered in test_linear_models."""
    monkeypatch.setitem(text_scores.TEXT_MODELS, "huber", Huber(tolerance=0.5))


def normalized_rmse(pdf):
    return rmse(pdf.prediction, pdf.label) / pdf.label.std(ddof=0)


def report(folder, name):
    return json.loads((folder / f"reports/{name}.json").read_text())


def assert_submission_matches(folder, result):
    actual = pd.concat(
        pd.read_csv(path, dtype={"item_id": str})
        for path in (folder / "submission").glob("*.csv")
    )
    expected = result[result.split == "test"].set_index("item_id").prediction
    assert list(actual.columns) == ["item_id", "deal_probability"] and sorted(
        actual.item_id
    ) == sorted(expected.index)
    np.testing.assert_allclose(
        actual.deal_probability.astype(float), expected[actual.item_id]
    )


def with_labels(result, data_dir):
    labels = (
        read_ads_pandas(data_dir, ["train", "test"])
        .set_index(KEY)
        .deal_probability.rename("label")
    )
    assert sorted(zip(result.split, result.item_id)) == sorted(labels.index)
    assert result.prediction.notna().all() and list(result.fold.isna()) == list(
        result.split == "test"
    )
    return result.join(labels, on=KEY).dropna()


def test_held_out_labels_do_not_leak_into_fold_features(spark, tiny_dir):
    ads_df = read_ads(spark, tiny_dir, ["train", "test"])
    fold = fold_of(ads_df, 3)
    perturbed_df = ads_df.withColumn(
        "deal_probability", when(fold == 1, 1.0).otherwise(col("deal_probability"))
    )
    before, after = (
        FoldMatrix.build(df, fold, 3, [ads_df.select(*KEY, "price")])
        for df in (ads_df, perturbed_df)
    )

    def collect_features(matrix, fold_index):
        return np.stack(matrix.for_fold(fold_index).orderBy(*KEY).toPandas().features)

    assert np.allclose(collect_features(before, 1), collect_features(after, 1))
    assert not np.allclose(collect_features(before, 0), collect_features(after, 0))
