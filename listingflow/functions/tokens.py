"""Tokenizers, n-grams and padding. A tokenizer is any function from a text column to an array of strings."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from listingflow.functions.text import WHITE_SPACE

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
# Space, tab, line feed and all ASCII punctuation and symbols except the apostrophe.
_WORD_SEPARATORS = r" \t\n" + re.escape(string.punctuation.replace("'", ""))
# Token patterns in priority order. Repeated groups are possessive to avoid a JVM stack overflow on long matches.
_SOCIAL_TOKEN_KINDS = {
    "link": rf"https?://[^{WHITE_SPACE}]+",
    "emoticon": r"[:;=]-?[()dp]",
    "markup": rf"<[^{WHITE_SPACE}<>]++>",
    "tag": rf"[#@]{_WORD_CHARACTER}+",
    "number": r"[0-9]++(?:[.,:/\-][0-9]++)++",
    "word": rf"{_WORD_CHARACTER}++(?:['\-]{_WORD_CHARACTER}++)*+",
    "ellipsis": r"\.{2,}",
    "other": rf"[^{WHITE_SPACE}]",
}


def _extract_lowercase_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(lower(text), lit(pattern), 0)


def word_sequence(text: Column) -> Column:
    """Tokenize into lowercase words for sequence models and word embeddings, splitting only on ASCII separators."""
    return _extract_lowercase_matches(text, f"[^{_WORD_SEPARATORS}]+")


def word_tokens(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores."""
    return _extract_lowercase_matches(text, f"{_WORD_CHARACTER}{{2,}}")


def social_tokens(text: Column) -> Column:
    """Extract lowercase tokens, preserving URLs, emoticons, tags, numbers and punctuation."""
    return _extract_lowercase_matches(text, "|".join(_SOCIAL_TOKEN_KINDS.values()))


def ngrams(tokens_column: str, shortest: int, longest: int) -> Column:
    """Return all space-joined n-grams of ``shortest`` to ``longest`` tokens.

    ``tokens_column`` is a column name, because an expression would be re-evaluated for every n-gram.
    """
    if not 1 <= shortest <= longest:
        raise ValueError(f"not a range of n-gram lengths: {shortest} to {longest}")

    def ngrams_of_length(length: int) -> Column:
        if length == 1:
            return col(tokens_column)
        start_tokens = F.slice(
            tokens_column, 1, greatest(size(tokens_column) - (length - 1), lit(0))
        )
        return transform(
            start_tokens,
            lambda token, i: concat_ws(
                " ", token, *(get(tokens_column, i + k) for k in range(1, length))
            ),
        )

    return concat(
        *(ngrams_of_length(length) for length in range(shortest, longest + 1))
    )


def word_pieces(word: Column | str, shortest: int = 3, longest: int = 6) -> Column:
    """Return the distinct n-grams of ``shortest`` to ``longest`` characters in '<word>' (Bojanowski et al., 2017)."""
    bracketed_word = concat(lit("<"), word, lit(">"))
    char_ngrams = [
        regexp_extract_all(bracketed_word, lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in range(shortest, longest + 1)
    ]
    return array_distinct(concat(*char_ngrams))


def pad_left(ids: Column, length: int) -> Column:
    """Keep the last ``length`` ids, left-padding shorter arrays with 0."""
    return F.slice(concat(array_repeat(lit(0), length), ids), -length, length)
