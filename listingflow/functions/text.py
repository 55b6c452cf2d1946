"""Column expressions for cleaning, concatenating and counting text. Lengths and counts are in code points."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    when,
)

# Regex character class body for Unicode whitespace; Java's \s matches only ASCII.
WHITE_SPACE = r"\t-\r\x85\p{Z}"

# Applied in order: replace line-break markers and no-break spaces, then add a space after periods and commas.
CLEANUP_REPLACEMENTS = (
    ("/\n", " "),
    ("\N{NO-BREAK SPACE}", " "),
    (".", ". "),
    (",", ", "),
)

# Character classes for the ad text features. A symbol is any character other than a digit, punctuation, a capital,
# plain text, a line feed or a slash; the capital Ё lies outside А-Я and therefore counts as a symbol.
DIGITS = "0-9"
PUNCTUATION = r""".,!?"'():;\-"""
CAPITALS = "A-ZА-Я"
PLAIN_TEXT_CHARS = "а-яёa-z "
SYMBOLS = rf"^{PLAIN_TEXT_CHARS}\n/{DIGITS}{PUNCTUATION}{CAPITALS}"


def fill_null_text(text: Column | str, null_text: str = "") -> Column:
    """Replace nulls with ``null_text``."""
    return coalesce(text, lit(null_text))


def clean_text(
    text: Column | str,
    null_text: str = "",
    replacements: Sequence[tuple[str, str]] = CLEANUP_REPLACEMENTS,
) -> Column:
    """Fill nulls, then apply the literal ``replacements`` in order."""
    cleaned = fill_null_text(text, null_text)
    for old, new in replacements:
        cleaned = replace(cleaned, lit(old), lit(new))
    return cleaned


def join_texts(columns: Iterable[Column | str], null_text: str = "") -> Column:
    """Concatenate columns with single spaces; nulls are replaced with ``null_text`` rather than skipped."""
    return concat_ws(" ", *(fill_null_text(column, null_text) for column in columns))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def split_on_space(text: Column) -> Column:
    """Split on whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def strip_lowercase_and_spaces(text: Column) -> Column:
    """Remove lowercase letters and spaces. Counting other characters in the shorter result is much faster."""
    return regexp_replace(text, f"[{PLAIN_TEXT_CHARS}]+", "")


def count_char_class(text: Column, char_class: str) -> Column:
    """Count the characters that match a regex character class, given without its brackets."""
    return regexp_count(text, lit(f"[{char_class}]"))


def count_literal(text: Column, literal: str) -> Column:
    """Count non-overlapping occurrences of ``literal``, using UTF-8 byte lengths instead of a regex."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(literal)))
    return (removed_bytes / len(literal.encode())).cast("int")


def count_upper_case_words(text: Column) -> Column:
    """Count the words with at least one uppercase letter and no lowercase letters, in any script."""
    word_start = f"(?:^|[{WHITE_SPACE}])"
    word_end = f"(?![^{WHITE_SPACE}])"
    caseless = rf"[^\p{{Ll}}\p{{Lu}}{WHITE_SPACE}]"
    not_lower = rf"[^\p{{Ll}}{WHITE_SPACE}]"
    return regexp_count(
        text, lit(rf"{word_start}{caseless}*+\p{{Lu}}{not_lower}*+{word_end}")
    )


def count_words_in_list(words: Column, word_list: Sequence[str]) -> Column:
    """Count the words that are in ``word_list``, including duplicates."""
    return size(F.filter(words, lambda word: word.isin(*word_list)))


def max_word_frequency(words: Column) -> Column:
    """Return the count of the most frequent word (the longest run in the sorted array), or 0 for an empty array."""

    def make_state(word: Column, run_length: Column, max_run_length: Column) -> Column:
        return struct(
            word.alias("word"), run_length.alias("run"), max_run_length.alias("longest")
        )

    def update_state(acc: Column, word: Column) -> Column:
        run_length = when(word == acc["word"], acc["run"] + 1).otherwise(1)
        return make_state(word, run_length, greatest(run_length, acc["longest"]))

    return aggregate(
        sort_array(words), make_state(lit(""), lit(0), lit(0)), update_state
    )["longest"]
