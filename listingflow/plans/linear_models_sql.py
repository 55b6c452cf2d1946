"""DuckDB reference queries for the jobs in :mod:`listingflow.plans.linear_models` that do not fit a model."""

from listingflow.plans.common_sql import (
    ALL_ADS,
    CATEGORIES,
    MODEL_ADS,
    expand_template,
    split_sequence_words,
)
from listingflow.plans.text_sql import DESCRIPTION_TFIDF

TRANSFER_TEXT_SCORES = f"""
WITH model AS (SELECT input_name, feature, weights[1] AS w FROM model_weights WHERE model_name = 'text_linear')
SELECT *, CASE WHEN score > -1 THEN ln(1 + score) END AS log_score
FROM (
    SELECT split, item_id, (SELECT w FROM model WHERE input_name = 'bias') + coalesce(sum(weight * w), 0) AS score
    FROM {MODEL_ADS}
    LEFT JOIN ({DESCRIPTION_TFIDF}) USING (split, item_id)
    LEFT JOIN model ON input_name = 'term' AND feature = term
    GROUP BY split, item_id
)
"""

_NUMERIC_COLUMNS = ("price", "item_seq_number")
STORED_NETWORK_PREDICTIONS = f"""
WITH ads AS MATERIALIZED {ALL_ADS}, model AS MATERIALIZED (
    SELECT input_name, feature, unnest(weights) AS w, unnest(range(len(weights))) AS unit
    FROM model_weights WHERE model_name = 'demand_net'
), inputs AS (
    SELECT split, row_no, item_id, 'bias' AS input_name, '' AS feature, 1::DOUBLE AS amount FROM ads
    {expand_template("UNION ALL SELECT split, row_no, item_id, '$', $, 1 FROM ads", CATEGORIES[:6], " ")}
    {expand_template("UNION ALL SELECT split, row_no, item_id, '$', '', ln(1 + $::DOUBLE) FROM ads", _NUMERIC_COLUMNS, " ")}
    UNION ALL SELECT split, row_no, item_id, 'word', unnest({split_sequence_words("description")}), 1 FROM ads
), hidden AS (
    SELECT split, row_no, item_id, unit, greatest(sum(contribution), 0) AS h
    FROM (
        SELECT split, row_no, item_id, unit, input_name, avg(amount * w) AS contribution
        FROM inputs JOIN model USING (input_name, feature) GROUP BY ALL
    ) GROUP BY split, row_no, item_id, unit
)
SELECT split, row_no, item_id,
    1 / (1 + exp(-sum(h * w) - (SELECT w FROM model WHERE input_name = 'out_bias'))) AS prediction
FROM hidden JOIN model USING (unit) WHERE input_name = 'out'
GROUP BY split, row_no, item_id
"""
