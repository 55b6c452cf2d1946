"""Text style features for ads.

Each feature function maps output column names to expressions over the columns added by :func:`with_clean_texts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, lower, size, try_divide

from listingflow.functions import text
from listingflow.operators.joins import Lookup
from listingflow.operators.word_lists import with_word_list_count
from listingflow.schema import PARAMS

# Placeholder for a null description, so that models can distinguish it from an empty one.
NULL_TEXT = "nan"
TEXT_FIELDS = ("description", "title", "params")

CHARACTER_CLASSES = {
    "digit_count": text.DIGITS,
    "punctuation_count": text.PUNCTUATION,
    "symbols_count": text.SYMBOLS,
    "uppercase_symbol_count": text.CAPITALS,
}
# The symbols counted by symbol1_count to symbol13_count. None matches any character except a line feed.
DECORATIVE_SYMBOLS = ("↓", "*", "✔", "❀", "➚", "ஜ", None, "!", "?", "  ", "-", ",", "/")


def concat_params() -> Column:
    """Concatenate the three param columns; a null middle param leaves two spaces."""
    return text.strip(text.join_texts(PARAMS))


def with_clean_texts(ads: DataFrame) -> DataFrame:
    """Add non-null ``clean_<field>`` and derived ``marks_<field>`` columns for description, title and params."""
    cleaned = ads.withColumns(
        {
            "clean_description": text.clean_text("description", NULL_TEXT),
            "clean_title": text.fill_null_text("title"),
            "clean_params": concat_params(),
        }
    )
    return cleaned.withColumns(
        {
            f"marks_{field}": text.strip_lowercase_and_spaces(_clean_text_column(field))
            for field in TEXT_FIELDS
        }
    )


def _clean_text_column(field: str) -> Column:
    return col(f"clean_{field}")


def length_features() -> dict[str, Column]:
    """Return character counts, word counts and their ratios.

    Division by zero yields null, except for the average word length of empty params, which is 0.
    """
    char_counts = {field: length(_clean_text_column(field)) for field in TEXT_FIELDS}
    word_counts = {
        field: size(text.split_on_space(_clean_text_column(field)))
        for field in TEXT_FIELDS
    }
    avg_word_lengths = {
        field: try_divide(char_counts[field], word_counts[field])
        for field in TEXT_FIELDS
    }
    avg_word_lengths["params"] = coalesce(avg_word_lengths["params"], lit(0.0))
    return {
        **{
            f"{name}_{field}": counts[field]
            for field in TEXT_FIELDS
            for name, counts in (("len", char_counts), ("words", word_counts))
        },
        **{
            f"average_{field}_word_length": avg_word_lengths[field]
            for field in TEXT_FIELDS
        },
        "title_to_params_length": try_divide(
            char_counts["title"], char_counts["params"]
        ),
        "title_to_params_words": try_divide(
            word_counts["title"], word_counts["params"]
        ),
    }


def character_features() -> dict[str, Column]:
    """Return digit, punctuation, symbol and uppercase counts per field, plus the description's uppercase ratio."""
    counts = {
        f"{name}_{field}": text.count_char_class(col(f"marks_{field}"), char_class)
        for field in TEXT_FIELDS
        for name, char_class in CHARACTER_CLASSES.items()
    }
    uppercase_column = "uppercase_symbol_count_description"
    return {
        **counts,
        f"{uppercase_column}_to_len": try_divide(
            counts[uppercase_column], length(_clean_text_column("description"))
        ),
    }


def decorative_symbol_features() -> dict[str, Column]:
    """Return the count of each of the ``DECORATIVE_SYMBOLS`` in the description."""
    description = _clean_text_column("description")

    def count_symbol(symbol: str | None) -> Column:
        if symbol is None:
            return length(description) - text.count_literal(description, "\n")
        return text.count_literal(
            description if symbol.isspace() else col("marks_description"), symbol
        )

    return {
        f"symbol{number}_count": count_symbol(symbol)
        for number, symbol in enumerate(DECORATIVE_SYMBOLS, 1)
    }


def _description_words() -> Column:
    return text.split_on_space(lower(_clean_text_column("description")))


def with_stop_word_count(ads: DataFrame, stop_words: Lookup) -> DataFrame:
    """Add ``stopword_count`` to the output of :func:`with_clean_texts`."""
    return with_word_list_count(ads, _description_words(), stop_words, "stopword_count")


def word_usage_features() -> dict[str, Column]:
    """Return the description's maximum word frequency, uppercase word count and stop word count.

    Requires the column added by :func:`with_stop_word_count`.
    """
    return {
        "max_repeats_description": text.max_word_frequency(_description_words()),
        "upper_case_word_count": text.count_upper_case_words(
            _clean_text_column("description")
        ),
        "stopword_count": col("stopword_count"),
    }
