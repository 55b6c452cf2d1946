"""Linear fits against exact solutions in NumPy, and out-of-fold stacking."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql.functions import expr

from listingflow.features.terms import DESCRIPTION_TERMS
from listingflow.features.text_scores import TEXT_MODELS
from listingflow.models.least_squares import SharedRows
from listingflow.models.linear import Huber, Lasso, LinearModel, Ridge
from listingflow.models.stacking import with_out_of_fold_predictions
from listingflow.operators.tfidf import Tfidf
from listingflow.plans import text_sql
from listingflow.sources.tables import read_ads
from tests.helpers import read_ads_pandas, run_sql

KEY_COLUMNS = ["split", "item_id"]


@pytest.fixture(scope="module")
def ads(data_dir):
    ads = (
        read_ads_pandas(data_dir, ["train", "test"])
        .sort_values("row_no")
        .set_index(KEY_COLUMNS)
    )
    is_train = ads.deal_probability.notna()
    parts = np.array_split(np.arange(is_train.sum()), 5)
    ads.loc[is_train, "fold"] = np.repeat(range(5), [len(part) for part in parts])
    return ads


def build_term_matrix(data_dir, statement, by, ads):
    weights = run_sql(data_dir, statement).to_pandas()
    return (
        weights.pivot(index=KEY_COLUMNS, columns=by, values="weight")
        .reindex(ads.index)
        .fillna(0)
    )


@pytest.fixture(scope="module")
def problem(data_dir, ads):
    train = ads[ads.fold.notna()]
    return (
        build_term_matrix(data_dir, text_sql.DESCRIPTION_TFIDF, "term", train),
        train.deal_probability.to_numpy(),
    )


def solve_ridge_exact(x, y, alpha):
    x = np.asarray(x)
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
    )
    return weights, y.mean() - x.mean(axis=0) @ weights


def compute_exact_stacking(x, ads):
    x = np.asarray(x)
    y = ads.deal_probability.to_numpy()
    fold = ads.fold.to_numpy()
    stacked = np.zeros(len(x))
    for k in range(5):
        fit = (fold >= 0) & (fold != k)
        weights, intercept = solve_ridge_exact(x[fit], y[fit], 1.0)
        stacked += (x @ weights + intercept) * np.where(np.isnan(fold), 0.2, fold == k)
    return stacked


def get_weights_and_intercept(rows, terms):
    weights = rows.toPandas().set_index("term").weight
    assert weights.index.is_unique and set(weights.index) - {
        "(intercept)",
        "(scale)",
    } == set(terms)
    return weights[terms].to_numpy(), weights["(intercept)"]


def assert_reloaded_predictions_match(spark, data_dir, folder, x, weights, intercept):
    (saved,) = (folder / "models").iterdir()
    documents = DESCRIPTION_TERMS.documents(read_ads(spark, data_dir, ["train"]))
    vectors = Tfidf.load(spark, f"{folder}/vocabulary").transform(documents)
    again = (
        LinearModel.load(spark, str(saved))
        .transform(vectors)
        .drop("features")
        .toPandas()
        .set_index(KEY_COLUMNS)
    )
    np.testing.assert_allclose(
        again.prediction[x.index], x @ weights + intercept, rtol=0, atol=1e-9
    )


def relative_objective_improvement(objective, model, best, y):
    constant = objective(0 * best[0], y.mean())
    return (constant - objective(*model)) / (constant - objective(*best))


@pytest.fixture
def passes(monkeypatch):
    """Gets an entry for every pass over shared rows."""
    made = []

    def counted(method):
        return lambda *arguments: made.append(method.__name__) or method(*arguments)

    for method in (SharedRows.total, SharedRows.totals_by_key):
        monkeypatch.setattr(SharedRows, method.__name__, counted(method))
    return made


def test_huber_shrugs_off_outliers_and_finds_the_minimum_that_mllib_finds(spark):
    random = np.random.default_rng(0)
    x = random.normal(size=(400, 3))
    y = (
        x @ [1, -2, 0]
        + 3
        + random.normal(0, 0.1, 400)
        + 50 * (np.arange(400) % 20 == 0)
    )
    rows = spark.createDataFrame(
        zip(y.tolist(), map(Vectors.dense, x)), ["label", "features"]
    ).coalesce(2)
    ours = Huber().fit(rows)
    theirs = LinearRegression(loss="huber", epsilon=1.35).fit(rows)
    assert [ours.intercept, *ours.coefficients] == pytest.approx(
        [theirs.intercept, *theirs.coefficients], abs=2e-3
    )
    assert ours.scale == pytest.approx(
        theirs.scale, rel=0.02
    ) and ours.intercept == pytest.approx(3, abs=0.05)


@pytest.mark.parametrize(
    "regressor", [Ridge(max_passes=3), Lasso(alpha=1e-4, max_iterations=1)]
)
def test_a_solver_that_reaches_its_limit_says_so(spark, caplog, regressor):
    table = [(k * k / 100, Vectors.dense(k, k % 4, k % 7)) for k in range(30)]
    regressor.fit(spark.createDataFrame(table, ["label", "features"]).coalesce(1))
    assert "stopped at the limit" in caplog.text


@pytest.mark.parametrize("regressor", [Ridge, DecisionTreeRegressor])
def test_a_folds_labels_never_reach_its_own_predictions(spark, regressor):
    table = [
        (k, k % 3 if k < 30 else None, k * k / 100, Vectors.dense(k, k % 4))
        for k in range(34)
    ]
    rows = spark.createDataFrame(table, ["id", "fold", "label", "features"])
    changed = rows.withColumn("label", expr("if(fold = 1, 50 - label, label)"))
    before, after = (
        with_out_of_fold_predictions(r, {"score": regressor()}, 3)
        .orderBy("id")
        .toPandas()
        for r in (rows, changed)
    )
    assert list(np.isclose(before.score, after.score)) == list(before.fold == 1)
