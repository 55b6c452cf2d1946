"""Word-level suffix array for a single shard, with vectorized binary search over many patterns.

Words are positive integer ids. 0 is a sentinel that ends a sequence and never matches; every word array must end with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from listingflow.llm.blocks import run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 14


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the positions of all non-sentinel words, sorted by the suffix starting at each position.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the suffixes that are still tied.
    Every sentinel gets a unique rank, so no comparison runs past one.
    """
    suffix_array = np.flatnonzero(words)
    n_sentinels = len(words) - len(suffix_array)
    rank = np.cumsum(words == 0) - 1
    indices = np.arange(len(suffix_array))
    positions = suffix_array
    keys = words[suffix_array]
    prefix_length = 1
    while len(indices):
        sort_order = np.argsort(keys)
        positions = positions[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        suffix_array[indices] = positions
        rank[positions] = n_sentinels + np.maximum.accumulate(indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_tied]
        positions = positions[is_tied]
        keys = rank[positions] * len(words) + rank[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def _lower_bound(
    words: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """For each suffix array range ``[low, high)``, return the first index whose word is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = words[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def matching_ranges(
    words: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    max_length: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Search for the suffixes of ``patterns`` at ``starts``, one word at a time, up to ``max_length`` words.

    Yields ``(length, starts, low, high)`` for each prefix length from 1: the start positions of the patterns that
    still match, and for each one the ``suffix_array`` range ``[low, high)`` containing all of its occurrences.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    length = 0
    while len(starts) and length < max_length:
        shifted_words = words[length:]
        targets = patterns[starts + length]
        low = _lower_bound(shifted_words, suffix_array, low, high, targets)
        high = _lower_bound(shifted_words, suffix_array, low, high, targets + 1)
        has_match = (low < high) & (targets > 0)
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        length = length + 1
        yield length, starts, low, high


def _build_lcp_array(words: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    If both suffixes are preceded by the same word, their LCP is one less than that of the pair starting at that word.
    Only the remaining (irreducible) pairs are compared directly, which takes O(n log n) steps in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = np.append(len(words) - 1, suffix_array[:-1])
    is_irreducible = (
        (words[suffix_array - 1] != words[previous - 1])
        | (words[suffix_array - 1] == 0)
        | (words[previous] == 0)
    )
    starts = suffix_array[is_irreducible]
    deltas = (previous - suffix_array)[is_irreducible]
    match_ends = np.arange(len(words))
    while len(starts):
        window = match_ends[starts, None] + np.arange(
            max(1, _COMPARISON_BATCH_SIZE // len(starts))
        )
        ids = words.take(window, mode="clip")
        matches = np.logical_and.accumulate(
            (ids > 0) & (ids == words.take(window + deltas[:, None], mode="clip")),
            axis=1,
        )
        match_ends[starts] += matches.sum(axis=1)
        starts = starts[matches[:, -1]]
        deltas = deltas[matches[:, -1]]
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def group_equal_windows(
    words: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and ascending group ids. Suffixes with the same first ``length`` words share an id."""
    suffix_array = build_suffix_array(words)
    return suffix_array, (
        np.cumsum(_build_lcp_array(words, suffix_array) < length)
        if len(suffix_array)
        else suffix_array
    )


def _lcp_with_previous_marked(
    lcp: np.ndarray, is_marked: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding marked suffix, and the position of that marked suffix."""
    segment_offsets = (int(lcp.max()) + 1) * np.cumsum(np.append(False, is_marked[:-1]))
    nearest_marked = np.maximum.accumulate(np.arange(len(lcp)) * is_marked)
    return np.array(
        [
            np.minimum.accumulate(lcp - segment_offsets) + segment_offsets,
            positions[nearest_marked],
        ]
    )


def longest_matches(
    words: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's position, the length of the longest match starting there, and its position in ``patterns``.

    In a suffix array over both inputs, the best match is the nearest pattern suffix on either side. The runtime is
    therefore near linear, however long or repetitive the matches are.
    """
    combined = np.concatenate((patterns, words))
    kept_indices = np.flatnonzero((combined > 0) | run_start_mask(combined))
    suffix_array = build_suffix_array(combined[kept_indices])
    if not len(suffix_array):
        return suffix_array, suffix_array, suffix_array
    lcp = _build_lcp_array(combined[kept_indices], suffix_array)
    positions = kept_indices[suffix_array]
    is_pattern = positions < len(patterns)
    prev_match = _lcp_with_previous_marked(lcp, is_pattern, positions)
    next_match = _lcp_with_previous_marked(
        np.append(0, lcp[:0:-1]), is_pattern[::-1], positions[::-1]
    )[:, ::-1]
    lengths, pattern_positions = np.where(
        prev_match[0] >= next_match[0], prev_match, next_match
    )[:, ~is_pattern]
    return positions[~is_pattern] - len(patterns), lengths, pattern_positions
