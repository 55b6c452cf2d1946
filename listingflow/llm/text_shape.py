"""Text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listingflow.llm import blocks

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)
# Ratios between 0 and 1, each defined by its (numerator, denominator) count columns.
RATIO_COLUMNS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
}


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words that lie in a window of three which their text holds more than once."""
    word_ids, vocabulary = blocks.factorize(words)
    row_ids = blocks.offsets_to_row_ids(offsets)
    starts = np.flatnonzero(row_ids[2:] == row_ids[:-2])
    bigram_ids, _ = blocks.factorize(
        word_ids[starts] * len(vocabulary) + word_ids[starts + 1]
    )
    trigram_keys = bigram_ids * len(vocabulary) + word_ids[starts + 2]
    row_trigram_ids, _ = blocks.factorize(
        trigram_keys * (len(offsets) - 1) + row_ids[starts]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(row_trigram_ids)[row_trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return blocks.count_true(is_repeated, offsets)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.values), "")
    row_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids, _ = blocks.factorize(lines.values.filter(has_word))
    n_lines = np.bincount(row_ids, minlength=len(texts))
    return n_lines, n_lines - np.diff(
        blocks.distinct_per_row(row_ids, line_ids, len(texts))[1]
    )


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text. Words are split on ASCII whitespace; characters are code points."""
    words, offsets = blocks.split_words(texts)
    n_lines, n_dup_lines = _line_counts(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": blocks.row_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_symbols": blocks.count_bytes(texts, SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words, offsets),
        "n_lines": n_lines,
        "n_capitals": blocks.count_bytes(texts, string.ascii_uppercase.encode()),
        "n_digits": blocks.count_bytes(texts, string.digits.encode()),
    }
