"""Tests for models trained by gradient descent: gradient checks, resuming training, and reference scoring in NumPy."""

import json
import math
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, sin

from listingflow.arrays import to_lists
from listingflow.features.words import NETWORK_CATEGORIES, NETWORK_NUMERIC_COLUMNS
from listingflow.models import demand_network, descent, text_softmax
from listingflow.operators.encoders import CategorySlots
from listingflow.plans import networks
from listingflow.schema import TEXT_COLUMNS
from tests.helpers import read_ads_pandas, column

WORD_PATTERN = re.compile(
    "[^ \t\n" + re.escape(string.punctuation.replace("'", "")) + "]+"
)


@pytest.mark.parametrize(
    ("objective", "shapes", "labels"),
    [
        (
            demand_network._SquaredError(),
            {
                "words": (6, 3),
                "slots": (5, 3),
                "numbers": (2, 3),
                "out": (1, 3),
                "out_bias": (1, 1),
            },
            [0.1, 0.9, 0.4],
        ),
        (
            text_softmax._LogLoss(0.0, 0.0),
            {"words": (6, 3), "classes": (4, 7)},
            [3, 0, 1],
        ),
    ],
)
def test_gradients_match_finite_differences(objective, shapes, labels):
    rng = np.random.default_rng(2)
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    index_columns = {"slots": [[0, 2, 4], [], [2]], "word_ids": [[1, 5, 1, 3], [3], []]}
    numeric_features = to_lists(rng.normal(size=(3, 2)))
    batch = pa.record_batch(
        {
            **index_columns,
            "numbers": numeric_features,
            "offset": [0.2, 0.0, 0.5],
            "label": labels,
        }
    )
    gradients = objective.gradients(weights, batch, rng)
    for name, param in weights.items():
        dense_gradient = np.zeros_like(param)
        dense_gradient[gradients[name][0]] = gradients[name][1]
        for step, derivative in zip(1e-6 * np.eye(param.size), dense_gradient.ravel()):
            perturbed_weights = (
                weights | {name: param + sign * step.reshape(param.shape)}
                for sign in (1, -1)
            )
            loss_plus, loss_minus = (
                objective.losses(w, batch).sum() for w in perturbed_weights
            )
            assert derivative == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-5
            )


@pytest.fixture(scope="module")
def crossed(spark):
    """Return data whose label depends on an XOR interaction of city and category, so neither is predictive alone."""
    df = spark.range(4_000).selectExpr(
        "id", "pmod(hash(id), 20) AS city", "pmod(hash(id, 1), 12) AS category"
    )
    label_expr = "0.5D + if(city % 2 = category % 2, 0.2D, -0.2D) + pmod(hash(id, 2), 100) / 1e3 AS label"
    df = df.selectExpr("*", label_expr, "if(id % 5 = 0, 'valid', 'fit') AS role")
    return df.withColumn("text", array_to_vector(array(sin("id"))))


def test_only_infrequent_categories_share_slots_when_limit_is_exceeded(
    spark, at_any_size
):
    df = spark.createDataFrame(
        [(f"{k:02}",) for k in range(20) for _ in range(20 - k)] + [(None,)],
        "city string",
    )
    encoder = CategorySlots.fit(df, ["city"], limit=8)
    actual = dict(encoder.transform(df.distinct()).collect())
    assert encoder.count == 8 and actual.pop(None) == []
    assert all(
        slots == [int(city)] if int(city) < 8 else 4 <= slots[0] < 8
        for city, slots in actual.items()
    )


def test_class_and_word_vectors_are_accurate_calibrated_and_reloadable(
    spark, large_dir, tmp_path
):
    result_df = networks.train_class_word_vectors(spark, large_dir, tmp_path)
    assert result_df.dtypes == [
        ("kind", "string"),
        ("name", "string"),
        ("weights", "array<float>"),
    ]
    weights = result_df.toPandas().set_index(["kind", "name"]).weights
    vectors = weights["word"].to_dict()
    class_weights = np.stack(weights["class"][list(map(str, range(3_067)))])
    ads = read_ads_pandas(large_dir, ["train", "test"]).dropna(subset="image_top_1")
    ads = ads.sort_values(["split", "row_no"], ascending=[False, True])
    docs = [
        WORD_PATTERN.findall(" ".join(row).lower())
        for row in ads[list(TEXT_COLUMNS)].fillna("nan").to_numpy()
    ]
    assert (
        vectors.keys() == {word for words in docs for word in words}
        and len(weights) == len(vectors) + 3_067
    )

    holdout_size = math.ceil(len(ads) / 10)
    embeddings = [
        np.array([vectors[word] for word in words[-100:]], float)
        for words in docs[-holdout_size:]
    ]
    exp_logits = np.exp(
        np.array([[*emb.mean(axis=0), *emb.max(axis=0), 1] for emb in embeddings])
        @ class_weights.T
    )
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    labels = ads.image_top_1.to_numpy(int)[-holdout_size:]
    is_correct = probs.argmax(axis=1) == labels
    confidence = probs.max(axis=1)
    losses = json.loads((tmp_path / "reports/validation.json").read_text())[
        "log_loss_by_epoch"
    ]
    assert -np.log(probs[np.arange(holdout_size), labels]).mean() == pytest.approx(
        min(losses), rel=1e-3
    )
    assert (
        is_correct.mean() > 0.61
        and min(losses) < 2.7
        and abs(confidence.mean() - is_correct.mean()) < 0.05
    )

    docs_df = spark.createDataFrame(
        list(enumerate(docs[-holdout_size:])), "id int, words array<string>"
    )
    actual = (
        text_softmax.TextSoftmax.load(spark, f"{tmp_path}/model")
        .transform(docs_df, "words")
        .orderBy("id")
        .toPandas()
    )
    assert list(actual.predicted_class) == list(probs.argmax(axis=1))
    assert list(actual.confidence) == pytest.approx(list(confidence), abs=1e-8)
