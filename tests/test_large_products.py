"""Tests for multiplying a matrix with many tiles by word vectors."""

import numpy as np
import pyarrow as pa

from listingflow.arrays import to_lists
from listingflow.operators import neighbours


def test_partial_products_are_summed_without_object_hash_aggregate(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LINKS_PER_TILE", 60)
    rng = np.random.default_rng(0)
    ids = np.arange(-20, 20)
    weights = (rng.integers(1, 9, (40, 40)) * (rng.random((40, 40)) < 0.3)).astype(
        np.float32
    )
    weights[0], vectors = 0, rng.integers(-9, 9, (40, 5)).astype(np.float32)
    row_idx, col_idx = weights.nonzero()
    edges = pa.table(
        {
            "id": ids[row_idx],
            "neighbour": ids[col_idx],
            "weight": weights[row_idx, col_idx],
        }
    )

    with neighbours.TiledMatrix(spark.createDataFrame(edges), vectors.size) as matrix:
        product_df = matrix.times(
            spark.createDataFrame(pa.table({"id": ids, "vector": to_lists(vectors)}))
        )
        assert (
            sorted(product_df.collect())
            == list(zip(ids.tolist(), (weights @ vectors).tolist()))[1:]
        )
        assert (
            "ObjectHashAggregate"
            not in product_df._jdf.queryExecution().executedPlan().toString()
        )
