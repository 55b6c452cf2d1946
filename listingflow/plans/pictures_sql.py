"""DuckDB reference queries for the jobs in :mod:`listingflow.plans.pictures` that do not decode images."""

from listingflow.plans.common_sql import MODEL_ADS, expand_template

_GRADES = range(10)

PICTURE_SIDE_FEATURES = rf"""
SELECT * EXCLUDE (mobilenet), list_avg(mobilenet) AS mobilenet_mean, list_stddev_samp(mobilenet) AS mobilenet_std
FROM (
    SELECT split, item_id, coalesce(COLUMNS('^(?:img|image|resnet|nasnet)_.*'), 0) AS "\0",
        [{expand_template("coalesce(mobilenet_score_$, 0)", _GRADES)}] AS mobilenet
    FROM (SELECT split, item_id FROM {MODEL_ADS})
    LEFT JOIN (SELECT DISTINCT * FROM image_stats) USING (item_id)
    LEFT JOIN image_scores USING (item_id)
)
"""

_SCORES_BY_NETWORK = " UNION ALL ".join(
    f"SELECT item_id, '{network}' AS network, [{expand_template(f'{network}_score_$', _GRADES)}] AS scores FROM image_scores"
    for network in ("resnet", "nasnet", "mobilenet")
)
CONFIDENT_GRADES = f"""
SELECT item_id, network, list_max(scores) AS confidence,
    CASE WHEN confidence > 0.1::DOUBLE THEN (list_position(scores, confidence) - 1)::INT END AS predicted_class
FROM ({_SCORES_BY_NETWORK})
"""
