"""Tests that linear fits resumed from a checkpoint match uninterrupted fits."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from listingflow.models.least_squares import SharedRows
from listingflow.models.linear import (
    Huber,
    Ridge,
    ApproximateRidge,
    load_best_linear_models,
)
from listingflow.models.progress import SNAPSHOT_SECONDS_CONFIG_KEY
from listingflow.sources.files import read_bytes, write_bytes
from tests.test_curvature import make_training_df


class PassCounter:
    """Tracks passes over the data so that a driver failure can be simulated after ``limit`` passes."""

    made, limit = 0, None

    def restart(self, limit=None):
        previous_count, self.made, self.limit = self.made, 0, limit
        return previous_count


@pytest.fixture
def passes(monkeypatch, configure):
    configure({SNAPSHOT_SECONDS_CONFIG_KEY: "0"})
    counter = PassCounter()
    original_total = SharedRows.total

    def count_pass_or_fail(*args):
        if counter.limit is not None and counter.made >= counter.limit:
            raise InterruptedError
        counter.made += 1
        return original_total(*args)

    monkeypatch.setattr(SharedRows, "total", count_pass_or_fail)
    return counter


@pytest.fixture(scope="module")
def problem():
    rng = np.random.default_rng(0)
    x = (rng.random((160, 80)) < 0.08) * rng.uniform(0.5, 1, (160, 80))
    return x, x @ rng.normal(size=80) + 0.2 * rng.standard_t(2, 160)


def get_model_parameters(models):
    return np.array(
        [[model.intercept, model.scale, *model.coefficients] for model in models]
    )


# Every fit recomputes the checksum. Huber also repeats its grouping and the four steps since its last curvature update.
@pytest.mark.parametrize(
    ("regressor", "stop", "most_repeated"),
    [
        (Ridge(), 6, 1),
        (ApproximateRidge(tolerance=0, max_passes=10), 6, 1),
        (Huber(tolerance=0.05), 26, 6),
    ],
)
def test_resumed_fit_matches_uninterrupted_fit(
    spark, problem, passes, tmp_path, regressor, stop, most_repeated
):
    (x, y), checkpoint_dir = problem, str(tmp_path)
    df = make_training_df(spark, x, y, 2)
    subsets = [lit(True), col("id") % 4 > 0, lit(False)]
    expected = regressor.fit_each(df, subsets)
    total_passes = passes.restart(stop)
    assert load_best_linear_models(spark, checkpoint_dir) == []
    with pytest.raises(InterruptedError):
        regressor.fit_each(df, subsets, checkpoint_dir)

    partial_model = load_best_linear_models(spark, checkpoint_dir)[0]
    assert np.std(
        x @ partial_model.coefficients + partial_model.intercept - y
    ) < 0.5 * np.std(y)
    passes.restart()
    np.testing.assert_array_equal(
        get_model_parameters(regressor.fit_each(df, subsets, checkpoint_dir)),
        get_model_parameters(expected),
    )
    assert passes.restart() <= total_passes - stop + most_repeated

    np.testing.assert_array_equal(
        get_model_parameters(regressor.fit_each(df, subsets, checkpoint_dir)),
        get_model_parameters(expected),
    )
    assert passes.made == 1


def test_checksum_depends_on_values_but_not_row_order(spark, problem):
    def get_checksum(x, y, partitions=1, subset="true"):
        with SharedRows(
            make_training_df(spark, x, y, partitions), [expr(subset)]
        ) as shared_rows:
            return shared_rows.summary.checksum

    x, y = problem
    perturbed_x = x.copy()
    perturbed_x[7, 3] += 0.001
    baseline = get_checksum(x, y)
    assert get_checksum(x[::-1], y[::-1], 3) == baseline
    variants = (
        get_checksum(perturbed_x, y),
        get_checksum(x[:, ::-1], y),
        get_checksum(x, y[::-1]),
        get_checksum(x, y, subset="id > 0"),
    )
    assert len({baseline, *variants}) == 5


def test_checkpoint_is_ignored_when_data_or_params_change(spark, tmp_path, caplog):
    x = np.arange(1.0, 9)[:, None]
    for slope, alpha in [(2, 0), (3, 0), (3, 42)]:
        model = Ridge(alpha, tolerance=1e-9).fit(
            make_training_df(spark, x, slope * x[:, 0], 1), str(tmp_path)
        )
        assert model.coefficients == pytest.approx([slope * 42 / (42 + alpha)])
    assert caplog.text.count("starts anew") == 2


@pytest.mark.parametrize("size", [0, 5, (4 << 20) + 1])
def test_file_bytes_round_trip(spark, tmp_path, size):
    content = np.random.default_rng(0).bytes(size)
    write_bytes(spark, f"{tmp_path}/file", content)
    assert read_bytes(spark, f"{tmp_path}/file") == content
