"""DuckDB SQL equivalents of the jobs in :mod:`listingflow.plans.tabular`."""

from listingflow.plans.common_sql import (
    ALL_ADS,
    CATEGORIES,
    FILLED_PARAMS,
    MODEL_ADS,
    PARAMS,
    STRIPPED_PARAMS,
    clean_description,
    expand_template,
    split_on_whitespace,
)
from listingflow.plans.ingest_sql import deduplicate_listings_sql

_TEXT_FIELDS = ("description", "title", "params")


def _with_clean_texts(ads: str) -> str:
    return f"""(
        SELECT *, {clean_description()} AS text_description, coalesce(title, '') AS text_title,
            {STRIPPED_PARAMS} AS text_params
        FROM {ads}
    )"""


_FLAGS = f"""
    (isodow(activation_date) - 1)::INT AS weekday, (image IS NOT NULL)::INT AS has_image,
    {expand_template("($ IS NULL)::INT AS $_is_null", ("price", *PARAMS, "image_top_1"))}
"""

_LENGTHS = f"""
    {expand_template(f"length(text_$)::INT AS len_$, len({split_on_whitespace('text_$')})::INT AS words_$", _TEXT_FIELDS)},
    len_description / nullif(words_description, 0) AS average_description_word_length,
    len_title / nullif(words_title, 0) AS average_title_word_length,
    coalesce(len_params / nullif(words_params, 0), 0) AS average_params_word_length,
    len_title / nullif(len_params, 0) AS title_to_params_length,
    words_title / nullif(words_params, 0) AS title_to_params_words
"""

_CHARACTER_CLASS_TEMPLATE = r"""
    len(regexp_extract_all(text_$, '\d'))::INT AS digit_count_$,
    len(regexp_extract_all(text_$, '[.,!?"''():;-]'))::INT AS punctuation_count_$,
    (len(regexp_extract_all(text_$, '[^A-Za-zА-яё \n/]')) - digit_count_$ - punctuation_count_$)::INT
        AS symbols_count_$,
    len(regexp_extract_all(text_$, '[A-ZА-Я]'))::INT AS uppercase_symbol_count_$
"""
_CHARACTER_CLASSES = f"""
    {expand_template(_CHARACTER_CLASS_TEMPLATE, _TEXT_FIELDS)},
    uppercase_symbol_count_description / nullif(length(text_description), 0)
        AS uppercase_symbol_count_description_to_len
"""

# Regex patterns for symbol1_count through symbol13_count.
_SYMBOL_PATTERNS = (
    "↓",
    r"\*",
    "✔",
    "❀",
    "➚",
    "ஜ",
    r"[^\n]",
    "!",
    r"\?",
    "  ",
    "-",
    ",",
    "/",
)
_SYMBOL_COUNT_COLUMNS = ", ".join(
    f"len(regexp_extract_all(text_description, '{pattern}'))::INT AS symbol{index}_count"
    for index, pattern in enumerate(_SYMBOL_PATTERNS, 1)
)

_WORDS = f"(SELECT unnest({split_on_whitespace('text_description')}) AS w)"
_WORD_USAGE = rf"""
    (SELECT coalesce(max(n), 0)::INT FROM (SELECT count(*) AS n FROM {_WORDS} GROUP BY lower(w)))
        AS max_repeats_description,
    (SELECT count(*)::INT FROM {_WORDS} WHERE regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '\p{{Ll}}'))
        AS upper_case_word_count,
    (SELECT count(*)::INT FROM {_WORDS} JOIN stop_words ON word = lower(w)) AS stopword_count
"""


def _window_stat_sql(statistic: str, *keys: str) -> str:
    """Build a window aggregate of the log price ``p`` partitioned by ``keys``; null if any key is null."""
    expr = f"{statistic}(p) OVER (PARTITION BY {', '.join(keys)})"
    expr = f"coalesce({expr}, 0)" if statistic == "sum" else expr
    return (
        f"CASE WHEN {expand_template('$ IS NOT NULL', keys, ' AND ')} THEN {expr} END"
    )


def _summary(prefix: str, *keys: str) -> dict[str, str]:
    return {
        f"{prefix}_price_{name}": _window_stat_sql(name, *keys)
        for name in ("mean", "median", "max", "sum")
    }


def _select_list_sql(expressions: dict[str, str], template: str = "$") -> str:
    return ", ".join(
        f"{template.replace('$', sql)} AS {name}" for name, sql in expressions.items()
    )


_CATEGORY_STATS = _select_list_sql(
    {name: sql for key in CATEGORIES for name, sql in _summary(key, key).items()}
    | {"day_ads_sum": _window_stat_sql("count", "activation_date")}
)
_COMPOSITE_STATS = _select_list_sql(
    {
        **_summary("user_type_category", "user_type", "parent_category_name"),
        **_summary("user_type_region", "user_type", "region"),
        **{
            f"category_name_{param}_price_mean": _window_stat_sql(
                "mean", "category_name", param
            )
            for param in PARAMS
        },
        "user_type_region_price_sum_to_user_type_sum": (
            f"user_type_region_price_sum / nullif({_window_stat_sql('sum', 'user_type')}, 0)"
        ),
    }
)
_SELLER_STATS = f"""
    {_window_stat_sql("mean", "user_id")} AS user_price_mean,
    {_window_stat_sql("median", "user_id")} AS user_price_median,
    {_window_stat_sql("sum", "user_id")} AS user_ad_sum,
    {_window_stat_sql("sum", "user_id", "category_name")} AS user_id_category_name_price_sum,
    user_id_category_name_price_sum / nullif(user_ad_sum, 0) AS user_id_category_name_price_sum_to_user_id_sum,
    user_id_category_name_price_sum / nullif({_window_stat_sql("sum", "category_name")}, 0)
        AS user_id_category_name_price_sum_to_category_name_sum,
    {expand_template("avg(length(text_$)) OVER (PARTITION BY user_id) AS user_len_$_mean", _TEXT_FIELDS[:2])},
    {expand_template("(sum(length(text_$)) OVER (PARTITION BY user_id))::BIGINT AS user_len_$_sum", _TEXT_FIELDS[:2])}
"""
_IMAGE_CLASS_KEY = (
    "CASE WHEN split IN ('train', 'test') THEN coalesce(image_top_1, -1) END"
)
_IMAGE_CLASS_STATS = _select_list_sql(
    {
        **_summary("image_top_1", _IMAGE_CLASS_KEY),
        "category_name_image_top_1_price_mean": _window_stat_sql(
            "mean", "category_name", _IMAGE_CLASS_KEY
        ),
        "city_category_name_image_top_1_price_mean": _window_stat_sql(
            "mean", "city", "category_name", _IMAGE_CLASS_KEY
        ),
        "user_id_image_top_1_price_sum": _window_stat_sql(
            "sum", "user_id", _IMAGE_CLASS_KEY
        ),
    },
    template="CASE WHEN split IN ('train', 'test') THEN $ ELSE 0 END",
)


def _with_filled_price(ads: str) -> str:
    return f"""(
        SELECT *, coalesce(by_region, median(by_region) OVER (PARTITION BY category_name)) AS filled_price
        FROM (
            SELECT *, coalesce(by_city, median(by_city) OVER (PARTITION BY region, category_name)) AS by_region
            FROM (
                SELECT *, coalesce(price, median(price) OVER (PARTITION BY city, category_name)) AS by_city FROM {ads}
            )
        )
    )"""


_PRICE_VARIANTS = """
    CASE WHEN price IS NULL THEN -999 ELSE p END AS price_tree, coalesce(p, avg(p) OVER ()) AS price_non_tree
"""


def _row_features_sql(columns: str) -> str:
    return f"SELECT split, row_no, item_id, {columns} FROM {_with_clean_texts(ALL_ADS)}"


def _group_features_sql(columns: str) -> str:
    return f"""
        SELECT split, row_no, item_id, {columns}
        FROM (SELECT {FILLED_PARAMS}, ln(1 + price) AS p FROM {_with_clean_texts(ALL_ADS)})
    """


def _listing_features_sql(ads: str) -> str:
    return f"""
        WITH ads AS MATERIALIZED (
            SELECT *, ln(1 + filled_price) AS p FROM {_with_filled_price(_with_clean_texts(deduplicate_listings_sql(ads)))}
        ), per_row AS (
            SELECT split, row_no, item_id, coalesce(ads.image_top_1, -1) AS image_top_1, {_PRICE_VARIANTS},
                duplicated_item_id, {_FLAGS}, {_LENGTHS}, {_CHARACTER_CLASSES}, {_SYMBOL_COUNT_COLUMNS}, {_WORD_USAGE}
            FROM ads
        ), per_group AS (
            SELECT split, row_no, {_CATEGORY_STATS}, {_COMPOSITE_STATS}, {_IMAGE_CLASS_STATS}, {_SELLER_STATS}
            FROM (SELECT {FILLED_PARAMS} FROM ads)
        )
        SELECT * FROM per_row JOIN per_group USING (split, row_no)
    """


LISTING_FLAGS = _row_features_sql(f"{_FLAGS}, text_params AS params")
TEXT_LENGTHS = _row_features_sql(_LENGTHS)
CHARACTER_CLASS_COUNTS = _row_features_sql(_CHARACTER_CLASSES)
SYMBOL_COUNTS = _row_features_sql(_SYMBOL_COUNT_COLUMNS)
WORD_USAGE_COUNTS = _row_features_sql(_WORD_USAGE)

CATEGORY_PRICE_STATS = _group_features_sql(_CATEGORY_STATS)
COMPOSITE_PRICE_STATS = _group_features_sql(_COMPOSITE_STATS)
SELLER_STATS = _group_features_sql(_SELLER_STATS)
IMAGE_CLASS_PRICE_STATS = _group_features_sql(_IMAGE_CLASS_STATS)

MEDIAN_FILLED_PRICES = f"""
SELECT split, row_no, item_id, filled_price,
    CASE WHEN price IS NOT NULL THEN 'given' WHEN by_city IS NOT NULL THEN 'city'
        WHEN by_region IS NOT NULL THEN 'region' WHEN filled_price IS NOT NULL THEN 'category'
        ELSE 'none' END AS fill_level
FROM {_with_filled_price(ALL_ADS)}
"""

PRICE_VARIANTS = f"""
SELECT split, item_id, {_PRICE_VARIANTS}
FROM (SELECT *, ln(1 + filled_price) AS p FROM {_with_filled_price(MODEL_ADS)})
"""

MODEL_AD_FEATURES = _listing_features_sql(MODEL_ADS)
ALL_AD_FEATURES = _listing_features_sql(ALL_ADS)

_NON_TREE_NUMERIC_COLUMNS = "COLUMNS(* EXCLUDE (split, row_no, item_id, price_tree))"
MEAN_FILLED_FEATURES = rf"""
SELECT split, row_no, item_id, coalesce({_NON_TREE_NUMERIC_COLUMNS}, avg({_NON_TREE_NUMERIC_COLUMNS}) OVER ()) AS "\0"
FROM ({MODEL_AD_FEATURES})
"""

SENTINEL_FILLED_FEATURES = rf"""
SELECT split, row_no, item_id, coalesce(COLUMNS(* EXCLUDE (split, row_no, item_id, price_non_tree)), -999) AS "\0"
FROM ({MODEL_AD_FEATURES})
"""
