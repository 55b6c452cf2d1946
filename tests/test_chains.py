"""Tests for pipelines refitted per fold and for dense text components, validated against exact NumPy solutions."""

import json
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.ml.linalg import Vectors

from listingflow.features.terms import all_fields_tfidf_config
from listingflow.models.components import fit_components
from listingflow.schema import CATEGORIES, LABEL
from listingflow.sources.tables import read_table
from tests.helpers import column

KEY = ["split", "item_id"]


def reference_chain_predictions(ads, train_mask):
    """Fit a reference pipeline on the ``train_mask`` rows; return predictions for all ads and the vocabulary size."""
    tokens = [
        regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
        for text in ads.description.fillna("nan")
    ]
    term_counts = [
        Counter(
            " ".join(words[k : k + n])
            for n in (1, 2, 3)
            for k in range(len(words) - n + 1)
        )
        for words in tokens
    ]
    doc_freqs = Counter(
        term
        for counts, is_train in zip(term_counts, train_mask)
        if is_train
        for term in counts
    )
    num_train = train_mask.sum()
    y = ads[LABEL][train_mask]
    idf = {
        term: np.log((1 + num_train) / (1 + n)) + 1
        for term, n in doc_freqs.items()
        if 5 <= n <= 0.9 * num_train
    }
    x = np.array(
        [
            [counts.get(term, 0) * weight for term, weight in idf.items()]
            for counts in term_counts
        ]
    )
    columns = [x / np.linalg.norm(x, axis=1, keepdims=True).clip(1e-30)]
    for _, values in ads[list(CATEGORIES)].fillna("-1").items():
        category_stats = y.groupby(values[train_mask]).agg(["size", "mean"])
        lift = (category_stats["mean"] - y.mean()) / (
            1 + np.exp(-(category_stats["size"] - 100) / 20)
        )
        columns.append(y.mean() + values.map(lift).fillna(0))
    x = np.column_stack(
        [*columns, np.log1p(ads.price).fillna(np.log1p(ads.price[train_mask]).mean())]
    )
    x -= x[train_mask].mean(axis=0)
    return x @ np.linalg.solve(
        x[train_mask].T @ x[train_mask] + np.eye(x.shape[1]), x[train_mask].T @ y
    ) + y.mean(), len(idf)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        (
            [{7: 3.0}, {}, {2: -1.0}, {7: 3.0}],
            [[3, 0, 0], [0, 0, 0], [0, -1, 0], [3, 0, 0]],
        ),
        ([{}, {}], [[0, 0, 0]] * 2),
    ],
)
def test_components_beyond_the_rank_are_zero(spark, vectors, expected):
    df = spark.createDataFrame(
        [(k, Vectors.sparse(40, entries)) for k, entries in enumerate(vectors)],
        ["id", "features"],
    )
    result_df = df.withColumn("components", fit_components(df, 3).of(spark))
    np.testing.assert_allclose(
        column(result_df, "components", "id"), expected, atol=1e-12
    )
