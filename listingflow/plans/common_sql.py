"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The queries favour readability over scalability and share no code with the jobs, so they are an independent check.
"""

from collections.abc import Iterable

PARAMS = ("param_1", "param_2", "param_3")
CATEGORIES = (
    "region",
    "city",
    "parent_category_name",
    "category_name",
    "user_type",
    *PARAMS,
    "item_seq_number",
)


def expand_template(template: str, items: Iterable, separator: str = ", ") -> str:
    """Substitute each item for ``$`` in a SQL template and join the results with ``separator``."""
    return separator.join(template.replace("$", str(item)) for item in items)


MODEL_ADS = """(
    SELECT 'train' AS split, 0 AS split_rank, * FROM ads_train
    UNION ALL BY NAME SELECT 'test' AS split, 1 AS split_rank, * FROM ads_test
)"""
ALL_ADS = f"""(
    SELECT * FROM {MODEL_ADS}
    UNION ALL BY NAME
    SELECT 'train_active' AS split, 2 AS split_rank, *, '0' AS image, 0::DOUBLE AS image_top_1 FROM ads_train_active
    UNION ALL BY NAME
    SELECT 'test_active' AS split, 3 AS split_rank, *, '0' AS image, 0::DOUBLE AS image_top_1 FROM ads_test_active
)"""

FILLED_PARAMS = "* REPLACE ({})".format(
    expand_template("coalesce($, '-1') AS $", PARAMS)
)

WHITE_SPACE = r"\t-\r\x85\p{Z}"
JOINED_PARAMS = "coalesce(param_1, '') || ' ' || coalesce(param_2, '') || ' ' || coalesce(param_3, '')"
STRIPPED_PARAMS = (
    f"regexp_replace({JOINED_PARAMS}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
)


def clean_description(null_text: str = "nan") -> str:
    """Replace the description's line-break markers and no-break spaces with spaces, and add one after '.' and ','."""
    normalized = f"replace(replace(coalesce(description, '{null_text}'), '/' || chr(10), ' '), chr(160), ' ')"
    return f"replace(replace({normalized}, '.', '. '), ',', ', ')"


def split_on_whitespace(text: str) -> str:
    """Split ``text`` into whitespace-delimited tokens."""
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def split_sequence_words(text: str) -> str:
    """Lowercase ``text`` and split it on spaces, tabs, line feeds and ASCII punctuation except the apostrophe."""
    return rf"regexp_extract_all(lower({text}), '(?:[^ \t\n[:punct:]]|'')+')"


def ad_text(null_text: str = "") -> str:
    """Concatenate the params, title and description, separated by spaces."""
    return expand_template(
        f"coalesce($, '{null_text}')", (*PARAMS, "title", "description"), " || ' ' || "
    )


def clip_to_unit_interval(value: str) -> str:
    """Clip ``value`` to [0, 1], preserving nulls."""
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 1 THEN 1 ELSE {value} END"


def smoothed_target_code(
    n: str, mean: str, prior: str, leaf: str = "100", smoothing: str = "20"
) -> str:
    """Compute the smoothed target encoding of a category value with ``n`` rows."""
    return f"{prior} + ({mean} - {prior}) / (1 + exp(({leaf} - {n}) / {smoothing}))"


def unpivot_categories(table: str) -> str:
    """Unpivot the category columns of ``table`` into column_name and category_value, keeping all original columns."""
    select = f"SELECT '$' AS column_name, coalesce($::VARCHAR, '-1') AS category_value, * FROM {table}"
    return f"({expand_template(select, CATEGORIES, ' UNION ALL ')})"
