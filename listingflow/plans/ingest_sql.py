"""DuckDB reference queries for the jobs in :mod:`listingflow.plans.ingest`."""

from listingflow.plans.common_sql import ALL_ADS, MODEL_ADS


def deduplicate_listings_sql(ads_sql: str) -> str:
    """Return a subquery that keeps the first row per ad and price and adds the seller's repost count."""
    return f"""(
        SELECT *, CASE WHEN description IS NOT NULL THEN count(price) OVER (PARTITION BY user_id, description)
            END AS duplicated_item_id
        FROM {ads_sql}
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id, price ORDER BY split_rank, row_no) = 1
    )"""


COMBINED_LISTINGS = f"""
SELECT split, row_no, item_id, user_id, price, activation_date, image, image_top_1, deal_probability,
    duplicated_item_id
FROM {deduplicate_listings_sql(ALL_ADS)}
"""

BASE_FEATURE_BLOCKS = f"""
SELECT split, item_id, ln(1 + price) AS log_price, ln(1 + item_seq_number::DOUBLE) AS log_seq, title, description
FROM {MODEL_ADS}
"""
