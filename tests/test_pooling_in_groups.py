"""Tests for pooling with an embedding table too large to broadcast, and for averaging document vectors per token."""

import numpy as np
import pytest

from listingflow.operators import pooling
from listingflow.operators.joins import BROADCAST_BYTES_CONFIG_KEY


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    monkeypatch.setattr(pooling, "_NUMBERS_PER_GROUP", 20)


def test_grouped_pooling_matches_broadcast_pooling(spark, configure):
    rng = np.random.default_rng(0)
    data = [(str(k), rng.normal(size=3).tolist()) for k in range(8)]
    vectors_df = spark.createDataFrame(data, "word string, embedding array<float>")
    token_lists = [
        None,
        [],
        ["unknown"],
        *(list(map(str, rng.integers(10, size=7))) for _ in range(12)),
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(token_lists)), "doc int, words array<string>"
    )
    expected = sorted(
        pooling.pool_vectors(
            docs_df, "words", vectors_df, pooling.POOLING_METHODS
        ).collect()
    )
    configure({BROADCAST_BYTES_CONFIG_KEY: "-1"})
    pooled_df = pooling.pool_vectors(
        docs_df, "words", vectors_df, pooling.POOLING_METHODS
    )
    assert sorted(pooled_df.collect()) == expected
    assert (
        "ObjectHashAggregate"
        not in pooled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mean_per_token_averages_documents_containing_token(spark):
    data = [
        (["a", "b"], [1.0, 2.0]),
        (["a"], [3.0, 6.0]),
        ([], [9.0, 9.0]),
        (["c", "a"], [5.0, 1.0]),
    ]
    docs_df = spark.createDataFrame(data, "pieces array<string>, vector array<float>")
    assert dict(pooling.mean_per_token(docs_df, "pieces", "vector").collect()) == {
        "a": [3, 3],
        "b": [1, 2],
        "c": [5, 1],
    }
    assert pooling.mean_per_token(docs_df.limit(0), "pieces", "vector").collect() == []
