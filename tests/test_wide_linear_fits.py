"""Compare linear fits that keep solver state on the executors with fits that update it on the driver."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from listingflow import runtime
from listingflow.models import least_squares, quasi_newton, resident
from listingflow.models.linear import (
    Huber,
    Ridge,
    ApproximateRidge,
    load_best_linear_models,
)
from listingflow.models.progress import SNAPSHOT_SECONDS_CONFIG_KEY
from tests.test_curvature import make_training_df
from tests.test_resumed_linear_fits import get_model_parameters


def test_bytes_collected_to_driver_do_not_grow_with_pass_count(spark, monkeypatch):
    rng = np.random.default_rng(0)
    collected_bytes = []
    original_collect = RDD.collect
    rows = [
        (rng.normal(), Vectors.sparse(70_000, range(k, k + 9), rng.random(9)))
        for k in range(30)
    ]
    train_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(2)

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        collected_bytes[-1] += len(pickle.dumps(result))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    for passes in (3, 7):
        collected_bytes.append(0)
        ApproximateRidge(tolerance=0, max_passes=passes).fit_each(
            train_df, [lit(True), col("label") > 0]
        )
    assert collected_bytes[1] - collected_bytes[0] < 1_000


@pytest.mark.parametrize("regressor", [Ridge(tolerance=0.01), Huber(tolerance=100)])
def test_distributed_fit_matches_driver_fit_after_cache_loss_and_restart(
    spark, monkeypatch, configure, tmp_path, regressor
):
    rng = np.random.default_rng(0)
    snapshot_dir = str(tmp_path)
    x = (rng.random((160, 80)) < 0.08) * rng.uniform(0.5, 1, (160, 80))
    train_df = make_training_df(
        spark, x, x @ rng.normal(size=80) + 0.2 * rng.standard_t(2, 160), 2
    )
    subsets = [lit(False), lit(True), col("id") % 4 > 0]
    monkeypatch.setattr(quasi_newton, "_FIRST_INTERVAL", 3)
    expected = get_model_parameters(regressor.fit_each(train_df, subsets))
    calls = []
    original_advance = resident.DistributedStates.advance

    def advance_with_failures(states, *args):
        calls.append(1)
        if len(calls) == 3:
            states.__exit__()
        if len(calls) == 5:
            raise InterruptedError
        original_advance(states, *args)

    configure({SNAPSHOT_SECONDS_CONFIG_KEY: "0"})
    monkeypatch.setattr(least_squares, "_BYTES_STEPPED_LOCALLY", 0)
    monkeypatch.setattr(resident, "_STEPS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(resident.DistributedStates, "advance", advance_with_failures)
    with pytest.raises(InterruptedError):
        regressor.fit_each(train_df, subsets, snapshot_dir)
    assert (
        load_best_linear_models(spark, snapshot_dir)[1].coefficients.any()
        and len(list(tmp_path.glob("parts-*"))) == 1
    )
    configure({SNAPSHOT_SECONDS_CONFIG_KEY: "600"})
    np.testing.assert_array_equal(
        get_model_parameters(regressor.fit_each(train_df, subsets, snapshot_dir)),
        expected,
    )


@pytest.mark.parametrize("part_bytes", [16, 128 << 20])
def test_sum_by_key_uses_key_as_partition_index(spark, part_bytes):
    pair_rdd = spark.sparkContext.parallelize(range(10), 5).flatMap(
        lambda k: [(0, np.full(2, k)), (2, np.ones(2))]
    )
    sums = runtime.sum_by_key(pair_rdd, 3, part_bytes).mapValues(np.ndarray.tolist)
    assert sums.glom().collect() == [[(0, [45, 45])], [], [(2, [10, 10])]]
