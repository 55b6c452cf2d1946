"""Tests for rank-one updates and whitening, validated against NumPy's dense eigensolver."""

import math
from functools import reduce

import numpy as np
import pytest

from listingflow.llm.fixed_point import scaled_squared_distances
from listingflow.llm.jobs import whitened_embeddings
from listingflow.llm.spectrum import (
    combined,
    empty_spectrum,
    rank_one_update,
    with_rows,
)
from listingflow.llm.whitening import Whitening, fit_whitening, is_finite_vector

SCHEMA = "vec_id long, embedding array<float>, x string, n string, width string, count string"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [None] * 24,
    [math.nan] * 24,
    [0.5] * 23 + [-math.inf],
]


def embeddings(spark, vectors, num_partitions=3):
    rows = [(k or None, vector, "a", "b", "c", "d") for k, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(num_partitions)


def make_correlated_vectors(count, dim=24, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim)) / 20).astype(
        np.float32
    )


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize(
    "values",
    [
        np.zeros(12),
        np.ones(12),
        np.repeat([0.0, 1, 2], 4),
        1 + 1e-14 * np.arange(12),
        np.logspace(-18, 9, 12),
        [3.0],
    ],
)
def test_rank_one_update_is_accurate_for_repeated_clustered_and_graded_eigenvalues(
    values, seed
):
    rng = np.random.default_rng(seed)
    values = np.array(values)
    vectors = np.linalg.qr(rng.normal(size=(len(values),) * 2)).Q
    for scale in (0, 1e-20, 1e-7, 1, 1e9):
        update = vectors @ (
            scale
            * rng.normal(size=len(values))
            * rng.choice([0, 1e-13, 1e-6, 1], len(values))
        )
        expected = vectors * values @ vectors.T + np.outer(update, update)
        new_values, new_vectors = rank_one_update(values, vectors, update)
        assert np.all(np.diff(new_values) >= 0)
        assert abs(new_vectors.T @ new_vectors - np.eye(len(values))).max() < 1e-13
        assert (
            abs(new_vectors * new_values @ new_vectors.T - expected).max()
            <= 1e-13 * abs(expected).max()
        )


@pytest.mark.parametrize("blocks", [1, 7, 100])
def test_merged_incremental_spectra_match_covariance_with_large_offset(blocks):
    rows = np.floor(1_000 * make_correlated_vectors(300).astype(float))
    spectra = [
        reduce(with_rows, np.array_split(chunk, blocks), empty_spectrum(24))
        for chunk in np.split(rows + 1e8, 3)
    ]
    spectrum = reduce(combined, [empty_spectrum(24), empty_spectrum(24), *spectra])
    assert spectrum.count == 300 and spectrum.mean - 1e8 == pytest.approx(
        rows.mean(axis=0), abs=1e-6
    )
    assert spectrum.values / 300 == pytest.approx(
        np.linalg.eigvalsh(np.cov(rows.T, ddof=0)), rel=1e-7
    )


def test_whitening_job_matches_reference_with_duplicate_and_invalid_vectors(
    spark, tmp_path
):
    vectors = np.vstack(
        (
            make_correlated_vectors(400),
            np.tile(make_correlated_vectors(1, seed=2), (200, 1)),
        )
    )
    embeddings(spark, [*vectors.tolist(), *INVALID_EMBEDDINGS]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = whitened_embeddings(spark, tmp_path).orderBy("vec_id", "component")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = {
        name: values.to_numpy().reshape(600, 8)
        for name, values in result_df.toPandas().items()
    }

    x = np.floor(1_024 * vectors.astype(float)).astype(np.int64) + 100_000
    scaled = 600 * x - x.sum(axis=0)
    variances, directions = np.linalg.eigh(scaled.T @ scaled / 600**3)
    expected = (scaled / 600 @ directions / np.sqrt(variances))[:, :-9:-1]
    assert (actual["component"] == np.arange(1, 9)).all() and (actual["n"] == 600).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    assert (
        abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-10
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:-9:-1] / variances.sum(), rel=1e-11
    )
    assert 0 <= actual["identity_error"].max() < 1e-11


def test_is_finite_vector_rejects_invalid_element_at_any_position(spark):
    invalid_vectors = [
        [*[0.5] * k, value, *[0.5] * (2 - k)]
        for value in (None, math.nan, math.inf, -math.inf)
        for k in range(3)
    ]
    valid_df = embeddings(spark, [*invalid_vectors, None, [], [0.0, -2.0, 4.0]]).where(
        is_finite_vector("embedding")
    )
    assert [row.embedding for row in valid_df.collect()] == [[0.0, -2.0, 4.0]]


def test_squared_distances_are_exact_within_int64_and_null_on_overflow():
    root = math.isqrt(2**63 - 1)
    points = [
        [root + 7, 76_996],
        [root + 7, 76_997],
        [7 - root, 0],
        [2**32 + 7, 1],
        [2**62, 0],
        [10**40, 0],
        [7, 0],
    ]
    exact = [(x - 7) ** 2 + y**2 for x, y in points]
    actual = scaled_squared_distances(np.array(points, float), 1, np.array([7, 0]))
    assert exact[0] < 2**63 <= exact[1]
    assert actual.to_pylist() == [total if total < 2**63 else None for total in exact]


def test_whitening_is_partition_invariant_and_round_trips(spark, tmp_path):
    vectors = [*make_correlated_vectors(200).tolist(), *INVALID_EMBEDDINGS]
    baseline, partitioned = (
        fit_whitening(embeddings(spark, vectors, num_partitions), 5)
        for num_partitions in (1, 20)
    )
    assert (
        abs(baseline.directions - partitioned.directions).max() < 1e-11
        and partitioned.residual < 1e-13
    )
    partitioned.save(spark, f"{tmp_path}/whitening.json")
    columns = (
        partitioned.whitened(),
        Whitening.load(spark, f"{tmp_path}/whitening.json").whitened(),
    )
    pairs = embeddings(spark, vectors).select(*columns).collect()
    assert all(original == reloaded for original, reloaded in pairs)
    assert sum(original is None for original, _ in pairs) == len(INVALID_EMBEDDINGS)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None, [math.nan]], 0),
        ([[0.1, 0.7]] * 5, 0),
        ([[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [4.0, 8.0, 0.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
        ([[3e38], [-3e38]], 1),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    embeddings(spark, vectors, 2).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, tmp_path).collect()
    assert len(rows) == components * len(vectors)
    assert all(
        row.identity_error < 1e-12 and row.explained == pytest.approx(1 / components)
        for row in rows
    )
