"""DuckDB reference queries for the final tables produced by :mod:`listingflow.plans.streams`."""

from listingflow.plans.common_sql import clean_description
from listingflow.plans.encodings_sql import TARGET_CODE_GRID, TARGET_CODES
from listingflow.plans.text_sql import TEXT_CORPUS

FIRST_RUNNING_LISTINGS = """
SELECT row_no, user_id, item_id, price, activation_date, title, count(*) OVER same_ad AS copies
FROM ads_train_active
WINDOW same_ad AS (PARTITION BY user_id, item_id, price)
QUALIFY row_no = min(row_no) OVER same_ad
"""

DAILY_COUNTS = """
SELECT activation_date, count(*) AS ad_rows, count(price) AS day_ads_sum
FROM (SELECT * FROM ads_train_active UNION ALL BY NAME SELECT * FROM ads_test_active)
WHERE activation_date IS NOT NULL
GROUP BY activation_date
"""

SELLER_TOTALS = f"""
SELECT user_id, count(*) AS ad_rows, count(price) AS priced_rows,
    coalesce(sum(ln(1 + price)), 0) AS user_ad_sum, avg(ln(1 + price)) AS user_price_mean,
    sum(length({clean_description()}))::BIGINT AS user_len_description_sum,
    sum(length(coalesce(title, '')))::BIGINT AS user_len_title_sum
FROM ads_train_active
GROUP BY user_id
"""

TARGET_STATISTICS = f"""
SELECT column_name, category_value, n, label_mean, code FROM ({TARGET_CODE_GRID}) WHERE leaf = 100 AND smoothing = 20
"""

ENCODED_STREAM_ADS = (
    f"SELECT * EXCLUDE (split) FROM ({TARGET_CODES}) WHERE split = 'test_active'"
)

VOCABULARY = f"""
SELECT word, count(*) AS word_count, count(DISTINCT (split, row_no)) AS doc_count
FROM (SELECT split, row_no, unnest(words) AS word FROM ({TEXT_CORPUS}))
GROUP BY word HAVING word_count >= 5
"""
