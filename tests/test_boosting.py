"""Tests for gradient-boosted trees, using small synthetic datasets and a brute-force reference learner."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lit, sin

from listingflow.arrays import to_lists
from listingflow.functions.vectors import sparse_vector
from listingflow.models import binned_rows, boosting, histograms, progress
from listingflow.models.boosting import (
    BoostedModel,
    BoostingParams,
    CheckpointConfig,
    Trial,
    load_best_models,
    predict_boosted,
    fit_boosted_models,
)
from listingflow.models.trees import ColumnarBlock, predict_leaves
from listingflow.runtime import materialize
from tests.helpers import column, rmse

FAST_BOOSTING_CONFIG = BoostingParams(learning_rate=0.2, max_depth=3, max_rounds=12)
PREDICTIVE_TERM_INDEX = 40_000
COLUMNS = ["id", "held_out", "label", "features", "terms"]


@pytest.fixture(scope="module")
def rows(spark):
    """Rows labelled by a step function of feature 1 and one sparse term. Each feature has fewer values than bins."""
    rng, records = np.random.default_rng(5), []
    for k in range(600):
        features = (rng.integers(-4, 5, 3) / 2).tolist()
        has_term = rng.random() < 0.3
        terms = {int(t): 0.3 for t in rng.integers(0, 30, 3)} | (
            {PREDICTIVE_TERM_INDEX: 0.5} if has_term else {}
        )
        label = (features[1] > 0) + has_term + rng.normal(0, 0.1)
        records.append(
            (
                k,
                k % 4 == 0,
                float(label),
                features,
                Vectors.sparse(50_000, terms if k else {}),
            )
        )
    return materialize(spark.createDataFrame(records, COLUMNS))


def same_trees(first, second):
    return all(
        map(np.array_equal, first.trees[:-1], second.trees[:-1])
    ) and np.allclose(*(m.trees.value for m in (first, second)))


def reference_tree_outputs(x, residuals, train_mask, params, depth):
    def compute_regularized_stats(mask):
        total = residuals[mask & train_mask].sum()
        return (
            np.sign(total) * max(abs(total) - params.l1, 0),
            (mask & train_mask).sum() + params.l2,
        )

    def score(mask):
        total, size = compute_regularized_stats(mask)
        return total**2 / size

    all_rows = np.ones(len(x), bool)
    splits = (
        [feature > value for feature in x.T for value in np.unique(feature)]
        if depth
        else []
    )
    splits = [
        right
        for right in splits
        if min((right & train_mask).sum(), (~right & train_mask).sum())
        >= params.min_leaf_rows
    ]
    best = max(splits, key=lambda right: score(right) + score(~right), default=None)
    outputs = np.full(len(x), np.divide(*compute_regularized_stats(all_rows)))
    if best is not None and score(best) + score(~best) > score(all_rows):
        for side in (best, ~best):
            outputs[side] = reference_tree_outputs(
                x[side], residuals[side], train_mask[side], params, depth - 1
            )
    return outputs


def test_each_round_fits_best_tree_to_current_residuals(rows):
    params = replace(FAST_BOOSTING_CONFIG, max_rounds=6, row_share=1.0, l1=0.3, l2=2.0)
    pdf = rows.orderBy("id").toPandas()
    x = np.hstack(
        [
            np.stack(pdf.features),
            np.stack(
                [v.toArray()[[*range(30), PREDICTIVE_TERM_INDEX]] for v in pdf.terms]
            ),
        ]
    )
    y = pdf.label.to_numpy()
    train_mask = ~pdf.held_out.to_numpy()
    expected = np.full(len(y), y[train_mask].mean())
    for _ in range(params.max_rounds):
        expected += params.learning_rate * reference_tree_outputs(
            x, y - expected, train_mask, params, params.max_depth
        )
    predicted = np.array(column(params.fit(rows).transform(rows), "prediction", "id"))
    assert predicted[train_mask] == pytest.approx(expected[train_mask], abs=1e-6)


def test_default_params_reduce_step_function_error_five_percent_per_round(spark):
    step_df = spark.range(400).selectExpr(
        "id",
        "id % 5 = 0 AS held_out",
        "double(id % 2) AS label",
        "array(id % 2) AS features",
    )
    errors = BoostingParams(max_rounds=20).fit(step_df).validation_errors
    assert errors == pytest.approx(
        [0.5 * 0.95**rounds for rounds in range(1, 21)], rel=1e-6
    )


def test_default_params_split_on_rare_term(spark):
    def make_row(k):
        terms = {k % 3_000: 0.7} | (
            {PREDICTIVE_TERM_INDEX: 0.1} if k % 500 == 1 else {}
        )
        return k, k % 7 == 0, float(k % 500 == 1), Vectors.sparse(50_000, terms)

    df = spark.createDataFrame(
        map(make_row, range(15_000)), ["id", "held_out", "label", "terms"]
    )
    assert BoostingParams(max_rounds=2).fit(df).split_counts() == {
        PREDICTIVE_TERM_INDEX: 2
    }


def test_model_learns_dense_and_sparse_signals_and_round_trips(spark, rows, tmp_path):
    model = FAST_BOOSTING_CONFIG.fit(rows)
    scored_pdf = (
        model.transform(rows)
        .select("id", "held_out", "label", "prediction")
        .orderBy("id")
        .toPandas()
    )
    validation_pdf = scored_pdf[scored_pdf.held_out]
    assert len(model.validation_errors) == 12
    assert rmse(validation_pdf.prediction, validation_pdf.label) == pytest.approx(
        min(model.validation_errors)
    )
    assert min(model.validation_errors) < 0.25
    assert {1, 3 + PREDICTIVE_TERM_INDEX} <= model.split_counts().keys()

    model.save(spark, str(tmp_path))
    reloaded = BoostedModel.load(spark, str(tmp_path))
    assert column(reloaded.transform(rows), "prediction", "id") == list(
        scored_pdf.prediction
    )


def test_batched_trials_match_individual_fits_and_respect_constraints(rows):
    params = replace(FAST_BOOSTING_CONFIG, max_rounds=5)
    trials = [
        Trial(
            replace(
                params, max_leaves=5, max_depth=9, feature_share=0.7, redraw_every=2
            ),
            col("id") % 3 == 0,
        ),
        Trial(params, col("held_out"), features=[]),
        Trial(params, col("held_out"), features=[1, 2], uses_terms=False),
    ]
    leaf_limited, terms_only, dense_only = models = fit_boosted_models(rows, trials)
    assert all(
        same_trees(model, fit_boosted_models(rows, [trial])[0])
        for model, trial in zip(models, trials)
    )
    assert (
        leaf_limited.most_leaves == 5
        and min(terms_only.split_counts()) >= 3
        and set(dense_only.split_counts()) == {1, 2}
    )


def test_early_stopping_respects_patience_and_keeps_best_round(rows):
    noise_df = rows.drop("terms").withColumn("label", sin(col("id") * col("id")))
    model = replace(FAST_BOOSTING_CONFIG, max_rounds=10_000, patience=7).fit(noise_df)
    assert model.rounds == 1 + np.argmin(model.validation_errors)
    assert len(model.validation_errors) == model.rounds + 7


@pytest.mark.parametrize("overlap", [False, True])
def test_model_is_invariant_to_partitioning_checkpointing_and_cache_eviction(
    rows, monkeypatch, configure, overlap
):
    params = replace(
        FAST_BOOSTING_CONFIG, max_rounds=5, feature_share=0.8, overlap=overlap
    )
    expected = params.fit(rows)
    search = binned_rows.BinnedRows.search

    def evict_cache_and_search(binned, *args):
        assert binned.band_count == 3
        binned._bands.unpersist(blocking=True).cache()
        return search(binned, *args)

    configure({binned_rows.BAND_BYTES_CONFIG_KEY: "10000"})
    monkeypatch.setattr(binned_rows.BinnedRows, "search", evict_cache_and_search)
    monkeypatch.setattr(binned_rows, "_RENEWALS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(binned_rows, "_VISITS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "_TREES_APPLIED_ON_THE_FLY", 1)
    monkeypatch.setattr(histograms, "_CELLS_PER_ENTRY", 0)
    actual = params.fit(rows)
    assert (
        same_trees(actual, expected)
        and actual.validation_errors == expected.validation_errors
    )


def make_dense_df(spark, x, y, held_out):
    columns = {
        "id": np.arange(len(y)),
        "held_out": held_out,
        "label": y.astype(float),
        "features": to_lists(x * 1.0),
    }
    return spark.createDataFrame(pa.table(columns))


def reference_leafwise_leaves(x, y, max_leaves, min_leaf_rows):
    def find_best_split(indices):
        candidates = []
        for side in (
            feature[indices] > value for feature in x.T for value in np.unique(feature)
        ):
            if min(side.sum(), (~side).sum()) >= min_leaf_rows:
                children = indices[side], indices[~side]
                candidates.append(
                    (
                        sum(
                            len(child) * (y[child].mean() - y[indices].mean()) ** 2
                            for child in children
                        ),
                        children,
                    )
                )
        return max(candidates, key=lambda candidate: candidate[0], default=(0, None))

    leaves = [np.arange(len(y))]
    while len(leaves) < max_leaves:
        splits = list(map(find_best_split, leaves))
        best = int(np.argmax([gain for gain, _ in splits]))
        leaves[best : best + 1] = splits[best][1]
    return leaves


def test_trees_match_leafwise_growth_reference(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 12, (900, 4))
    y = np.exp(x[:, 0] / 4) + 3 * ((x[:, 1] > 5) ^ (x[:, 2] > 5)) + rng.normal(size=900)
    df = make_dense_df(spark, x, y, np.arange(900) >= 800)
    leaf_limits = (1, 2, 7, 30)
    params = BoostingParams(learning_rate=1, max_depth=30, max_rounds=1, row_share=1)
    models = fit_boosted_models(
        df,
        [
            Trial(replace(params, max_leaves=limit), col("held_out"))
            for limit in leaf_limits
        ],
    )
    outputs = np.array(
        column(df.withColumn("outputs", predict_boosted(df, models)), "outputs", "id")
    )
    for limit, model, predicted in zip(leaf_limits, models, outputs.T):
        assert model.most_leaves == limit
        for indices in reference_leafwise_leaves(
            x[:800], y[:800], limit, params.min_leaf_rows
        ):
            assert predicted[indices] == pytest.approx(y[indices].mean(), abs=1e-5)


def test_default_leaves_and_bins_learn_depth_nine_rule_and_99th_percentile_step(spark):
    rng = np.random.default_rng(3)
    held_out = np.arange(20_000) % 5 == 0
    x = np.column_stack((rng.random((20_000, 9)) < 0.7, rng.normal(size=20_000)))
    y = x[:, :9].all(axis=1) + 1.0 * (x[:, 9] > np.quantile(x[:, 9], 0.99))
    params = BoostingParams(learning_rate=1, max_rounds=1)
    trials = [
        Trial(replace(params, **overrides), col("held_out"))
        for overrides in ({}, {"max_bins": 32}, {"max_depth": 6})
    ]
    models = fit_boosted_models(make_dense_df(spark, x, y, held_out), trials)
    default_error, coarse_error, shallow_error = (
        model.validation_errors[0] for model in models
    )
    assert default_error < 0.05 and coarse_error > 0.07 and shallow_error > 0.1
    assert (
        params.fit(make_dense_df(spark, x, x.sum(axis=1), held_out)).most_leaves == 256
    )


def test_terms_are_binned_independently(spark):
    def make_row(k):
        return (
            k,
            k % 7 == 0,
            float(k % 100 >= 90),
            Vectors.sparse(9, {2: (1 + k % 100) / 1e6, 5: 1.0 + k % 13}),
        )

    df = spark.createDataFrame(
        map(make_row, range(3_000)), ["id", "held_out", "label", "terms"]
    )
    assert (
        BoostingParams(learning_rate=1, max_rounds=1).fit(df).validation_errors[0]
        < 1e-6
    )


def test_overlap_uses_one_pass_per_round_and_fits_leaves_to_exact_residuals(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    passes = []
    search = binned_rows.BinnedRows.search
    x = rng.normal(size=(2_000, 4))
    train_mask = np.arange(2_000) % 4 > 0
    y = np.sin(2 * x[:, 0]) + x[:, 1] * (1 + x[:, 2]) + rng.normal(0, 0.3, 2_000)
    df = make_dense_df(spark, x, y, ~train_mask)
    params = replace(FAST_BOOSTING_CONFIG, max_depth=5, max_rounds=20, row_share=1)
    sequential_model = params.fit(df)
    monkeypatch.setattr(
        binned_rows.BinnedRows,
        "search",
        lambda *args: passes.append(1) or search(*args),
    )
    model = replace(params, overlap=True).fit(df)
    assert len(passes) == 20 + 5 and min(model.validation_errors) < 1.03 * min(
        sequential_model.validation_errors
    )

    residuals = y[train_mask] - model.base
    no_terms = np.zeros(0, int)
    for leaves in predict_leaves(
        model.trees, ColumnarBlock(x[train_mask].T, no_terms, no_terms, no_terms)
    ):
        means = np.bincount(leaves, residuals)[leaves] / np.bincount(leaves)[leaves]
        assert model.trees.value[leaves] == pytest.approx(
            params.learning_rate * means, abs=1e-6
        )
        residuals -= model.trees.value[leaves]


def test_task_results_stay_small_with_many_terms_models_and_bands(
    spark, configure, monkeypatch
):
    terms_expr = "array_sort(array_distinct(transform(sequence(1, 40), k -> int(pmod(xxhash64(id, k), 109999)))))"
    df = spark.range(16_000).selectExpr(
        "id",
        "double(id % 16 = 0) AS label",
        f"concat({terms_expr}, if(id % 16 = 0, array(109999), array())) AS terms",
    )
    weights = array_repeat(lit(0.2), F.size("terms"))
    df = df.withColumn("terms", sparse_vector(110_000, col("terms"), weights))
    result_sizes = []
    original_reduce = binned_rows.reduce_in_a_tree

    def record_sizes_and_reduce(partials, combine):
        result_sizes.append(
            partials.map(lambda partial: len(pickle.dumps(partial))).collect()
        )
        return original_reduce(partials, combine)

    configure({binned_rows.BAND_BYTES_CONFIG_KEY: "510000"})
    monkeypatch.setattr(binned_rows, "reduce_in_a_tree", record_sizes_and_reduce)
    models = fit_boosted_models(
        df,
        [Trial(BoostingParams(max_rounds=1), col("id") % 15 == k) for k in range(15)],
    )
    assert all(model.split_counts() == {109_999: 1} for model in models)
    assert all(
        len(pass_sizes) == 16 and sum(pass_sizes) < 100_000
        for pass_sizes in result_sizes
    )


@pytest.mark.parametrize("overlap", [False, True])
def test_resume_after_failed_checkpoint_matches_uninterrupted_fit(
    spark, rows, tmp_path, monkeypatch, overlap
):
    params = replace(
        FAST_BOOSTING_CONFIG, feature_share=0.8, redraw_every=5, overlap=overlap
    )
    trials = [
        Trial(params, col("held_out")),
        Trial(replace(params, max_rounds=2), col("id") < 99),
    ]
    checkpoint = CheckpointConfig(str(tmp_path), save_every=4)
    passes = []
    search = binned_rows.BinnedRows.search
    write_bytes = progress.write_bytes

    def fail_on_fourth_checkpoint(session, path, content):
        is_fourth = len(list(tmp_path.glob("*/*.npz"))) == 3
        write_bytes(session, path, content[:100] if is_fourth else content)
        if is_fourth:
            raise ConnectionError

    monkeypatch.setattr(
        binned_rows.BinnedRows,
        "search",
        lambda *args: passes.append(1) or search(*args),
    )
    baseline = fit_boosted_models(rows, trials)
    baseline_passes = len(passes)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(progress, "write_bytes", fail_on_fourth_checkpoint)
        fit_boosted_models(rows, trials, checkpoint)
    partial_model, _ = load_best_models(spark, checkpoint.folder)
    validation_pdf = (
        partial_model.transform(rows.where("held_out"))
        .select("prediction", "label")
        .toPandas()
    )
    assert partial_model.validation_errors == baseline[0].validation_errors[:7]
    assert rmse(validation_pdf.prediction, validation_pdf.label) == pytest.approx(
        min(partial_model.validation_errors)
    )

    passes.clear()
    resumed = fit_boosted_models(rows.repartition(5), trials, checkpoint)
    assert len(passes) < 0.4 * baseline_passes
    for models in (resumed, load_best_models(spark, checkpoint.folder)):
        assert (
            all(map(same_trees, models, baseline))
            and models[0].validation_errors == baseline[0].validation_errors
        )


def test_rejects_checkpoint_with_mismatched_data_or_params(rows, tmp_path):
    checkpoint = CheckpointConfig(str(tmp_path), pause_after=1)
    assert len(FAST_BOOSTING_CONFIG.fit(rows, checkpoint).validation_errors) == 1
    for params, df in (
        (replace(FAST_BOOSTING_CONFIG, l2=1), rows),
        (FAST_BOOSTING_CONFIG, rows.withColumn("label", -col("label"))),
    ):
        with pytest.raises(ValueError, match="other rows or settings"):
            params.fit(df, checkpoint)


def test_held_out_labels_do_not_leak_into_training(rows):
    relabelled_df = rows.withColumn("label", expr("if(held_out, 9 - label, label)"))
    first, second = (
        replace(FAST_BOOSTING_CONFIG, max_rounds=1).fit(df)
        for df in (rows, relabelled_df)
    )
    assert first.base == pytest.approx(second.base) and same_trees(first, second)


def test_constant_label_yields_constant_predictions(rows):
    model = replace(FAST_BOOSTING_CONFIG, patience=3).fit(
        rows.withColumn("label", lit(0.5))
    )
    assert model.rounds == 1 and set(
        column(model.transform(rows), "prediction", "id")
    ) == {0.5}


def test_rejects_invalid_params_and_missing_held_out_rows(rows):
    with pytest.raises(ValueError, match="learning_rate"):
        BoostingParams(learning_rate=1.5)
    with pytest.raises(ValueError, match="held-out"):
        FAST_BOOSTING_CONFIG.fit(rows.where("NOT held_out"))
