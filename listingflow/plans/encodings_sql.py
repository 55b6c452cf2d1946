"""DuckDB reference queries for the jobs in :mod:`listingflow.plans.encodings`."""

from listingflow.plans.common_sql import (
    ALL_ADS,
    CATEGORIES,
    FILLED_PARAMS,
    MODEL_ADS,
    expand_template,
    unpivot_categories,
    smoothed_target_code,
)

_CROSS_COLUMNS = ("region_city", "parent_category", "parent_param", "category_param")
_PIVOTED_CODES = expand_template(
    "avg(code) FILTER (column_name = '$') AS $_code", CATEGORIES
)


def _expand_by_settings(table: str) -> str:
    by_leaf = f"SELECT *, unnest([1, 10, 50, 100]) AS leaf FROM {table}"
    return f"(SELECT *, unnest([1, 5, 10, 20]) AS smoothing FROM ({by_leaf}))"


LABEL_CODES = f"""
SELECT split, item_id,
    {expand_template("(dense_rank() OVER (ORDER BY coalesce($::VARCHAR, '-1')) - 1)::INT AS $_code", CATEGORIES)}
FROM {MODEL_ADS}
"""

CROSS_CODES = f"""
SELECT *, {expand_template("(dense_rank() OVER (ORDER BY $) - 1)::INT AS $_code", _CROSS_COLUMNS)}
FROM (
    SELECT split, item_id, region || '_' || city AS region_city,
        parent_category_name || ' ' || category_name AS parent_category,
        parent_category_name || ' ' || coalesce(param_1, 'missing') AS parent_param,
        category_name || ' ' || coalesce(param_1, 'missing') AS category_param
    FROM {MODEL_ADS}
)
"""

_TARGET_CODE = smoothed_target_code(
    "count(deal_probability) OVER (PARTITION BY $)",
    "avg(deal_probability) OVER (PARTITION BY $)",
    "prior",
)
TARGET_CODES = f"""
SELECT split, row_no, item_id, {expand_template(f"coalesce({_TARGET_CODE}, prior) AS $_code", CATEGORIES)}
FROM (SELECT {FILLED_PARAMS}, avg(deal_probability) OVER () AS prior FROM {ALL_ADS})
"""

TARGET_CODE_GRID = f"""
WITH stats AS (
    SELECT column_name, category_value, count(*) AS n, avg(deal_probability) AS label_mean,
        (SELECT avg(deal_probability) FROM ads_train) AS prior
    FROM {unpivot_categories("ads_train")} GROUP BY column_name, category_value
)
SELECT column_name, category_value, leaf, smoothing, n, label_mean, prior,
    {smoothed_target_code("n", "label_mean", "prior", "leaf", "smoothing")} AS code
FROM {_expand_by_settings("stats")}
"""

EXPANDING_MEAN_CODES = f"""
WITH running AS (
    SELECT *, avg(deal_probability) OVER (
        PARTITION BY column_name, category_value, split ORDER BY row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_mean
    FROM {unpivot_categories(MODEL_ADS)}
), coded AS (
    SELECT *, coalesce(
        CASE WHEN split = 'train' THEN earlier_mean
            ELSE arg_max(earlier_mean, row_no) OVER (PARTITION BY column_name, category_value) END,
        (SELECT avg(deal_probability) FROM ads_train)
    ) AS code
    FROM running
)
SELECT split, item_id, {_PIVOTED_CODES} FROM coded GROUP BY split, item_id
"""

# One row per ad, category column and fold k, with statistics computed on the train ads outside fold k.
_OUT_OF_FOLD_CTES = f"""
folded AS (
    SELECT *, CASE WHEN split = 'train' THEN (ntile(5) OVER (PARTITION BY split ORDER BY row_no) - 1)::INT END AS fold
    FROM {MODEL_ADS}
), outside AS (
    SELECT split, item_id, fold, k, column_name, deal_probability,
        count(*) FILTER (fold <> k) OVER (PARTITION BY k, column_name, category_value) AS n,
        avg(deal_probability) FILTER (fold <> k) OVER (PARTITION BY k, column_name, category_value) AS label_mean,
        avg(deal_probability) FILTER (fold <> k) OVER (PARTITION BY k, column_name) AS prior
    FROM (SELECT *, unnest(range(5)) AS k FROM {unpivot_categories("folded")})
)"""

OUT_OF_FOLD_TARGET_CODES = f"""
WITH {_OUT_OF_FOLD_CTES}
SELECT split, item_id, fold, {_PIVOTED_CODES}
FROM (SELECT *, coalesce({smoothed_target_code("n", "label_mean", "prior")}, prior) AS code FROM outside)
WHERE fold IS NULL OR fold = k
GROUP BY split, item_id, fold
"""

TARGET_CODE_ERRORS = f"""
WITH {_OUT_OF_FOLD_CTES}, errors AS (
    SELECT *, coalesce({smoothed_target_code("n", "label_mean", "prior", "leaf", "smoothing")}, prior) - deal_probability AS error
    FROM {_expand_by_settings("outside WHERE fold = k")}
)
SELECT column_name, leaf, smoothing, avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std
FROM (SELECT column_name, leaf, smoothing, fold, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY ALL)
GROUP BY ALL
"""

_VALUE_AS_TEXT = f"SELECT '$' AS column_name, $::VARCHAR AS v, split FROM {MODEL_ADS}"
CATEGORY_CARDINALITY = f"""
SELECT column_name, count(DISTINCT [v]) FILTER (split = 'train') AS train_values, count(DISTINCT [v]) AS all_values,
    count(*) FILTER (NOT seen) AS unseen_test_rows, count(*) FILTER (v IS NULL) AS null_rows
FROM (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY column_name, v) AS seen
    FROM ({expand_template(_VALUE_AS_TEXT, (*CATEGORIES, "image_top_1", "user_id"), " UNION ALL ")})
)
GROUP BY column_name
"""

CONTIGUOUS_FOLDS = f"""
SELECT item_id, row_no, {expand_template("(ntile($) OVER (ORDER BY row_no) - 1)::INT AS fold_$", (5, 10))} FROM ads_train
"""
