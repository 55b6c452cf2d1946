"""DuckDB reference queries for the jobs in :mod:`listingflow.plans.predictions`."""

from listingflow.plans.common_sql import clip_to_unit_interval, expand_template

_DISTINCT_PREDICTIONS = "(SELECT DISTINCT file_name, item_id, deal_probability AS guess FROM prediction_files)"
_MEMBER_JOIN = f"LEFT JOIN (SELECT item_id, guess AS dp$ FROM {_DISTINCT_PREDICTIONS} WHERE file_name = 'test_$') USING (item_id)"


def _join_members_sql(base_file: str) -> str:
    return f"(SELECT item_id FROM {_DISTINCT_PREDICTIONS} WHERE file_name = '{base_file}') {expand_template(_MEMBER_JOIN, range(1, 8), ' ')}"


FILLED_TEMPLATE = f"SELECT item_id, {clip_to_unit_interval('dp2')} AS deal_probability FROM {_join_members_sql('template')}"

FOUR_FILE_BLEND = f"""
SELECT item_id, dp1, dp2, dp3, dp4, (dp1 + dp2 + dp3 + dp4) / 4 AS deal_probability FROM {_join_members_sql("test_1")}
"""

TEMPLATE_BLENDS = f"""
SELECT item_id, {clip_to_unit_interval("(dp1 + dp2 + dp3 + dp4 + dp5 + dp6 + dp7) / 7")} AS equal_blend,
    0.2 * dp1 + 0.2 * dp2 + 0.2 * dp3 + 0.2 * dp4 + 0.1 * dp5 + 0.1 * dp6 AS weighted_blend
FROM {_join_members_sql("template")}
"""

FILE_SCORES = f"""
SELECT file_name, count(*) AS item_count, count(guess) AS predicted_count, avg(guess) AS prediction_mean,
    count(guess + deal_probability) AS labelled_count, sqrt(avg(pow(guess - deal_probability, 2))) AS rmse,
    sqrt(avg(pow({clip_to_unit_interval("guess")} - deal_probability, 2))) AS rmse_clipped
FROM {_DISTINCT_PREDICTIONS} LEFT JOIN ads_train USING (item_id)
GROUP BY file_name
"""

FILE_AUC = f"""
SELECT file_name, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT file_name, deal_probability > 0 AS positive,
        rank() OVER (PARTITION BY file_name ORDER BY guess)
            + (count(*) OVER (PARTITION BY file_name, guess) - 1) / 2 AS mean_rank
    FROM {_DISTINCT_PREDICTIONS} JOIN ads_train USING (item_id) WHERE guess IS NOT NULL
)
GROUP BY file_name
"""

FILE_CORRELATIONS = f"""
WITH pairs AS (
    SELECT file_a, unnest((SELECT list(DISTINCT file_name) FROM prediction_files)) AS file_b
    FROM (SELECT DISTINCT file_name AS file_a FROM prediction_files)
), shared AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, a.guess AS x, b.guess AS y
    FROM {_DISTINCT_PREDICTIONS} a JOIN {_DISTINCT_PREDICTIONS} b USING (item_id) WHERE a.guess IS NOT NULL AND b.guess IS NOT NULL
)
SELECT file_a, file_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN shared USING (file_a, file_b)
GROUP BY file_a, file_b
"""
