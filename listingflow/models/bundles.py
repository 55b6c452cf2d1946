"""Bundling of dense features with few distinct bin combinations, such as flags or the statistics of one category.

Rows are aggregated once per bundle, grouped by combination, and each member's histogram is derived exactly from those
totals. Bundling therefore affects only the runtime of a pass, never the resulting trees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Aggregating this many rows costs about as much as adding one combination to one member's histograms for a whole pass.
_ROWS_PER_COMBINATION = 60
# These limits bound the per-node memory used by a bundle's totals.
_MOST_COMBINATIONS, _MOST_BINS = 1 << 11, 1 << 12
# Only this many of the most recently extended bundles are considered for each feature.
_MAX_CANDIDATE_BUNDLES = 64


class FeatureBundle(NamedTuple):
    """A bundle's sorted ``features``, their ``bins`` in each observed combination, and each row's combination code."""

    features: np.ndarray
    bins: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray, features: np.ndarray) -> FeatureBundle:
        """Dictionary-encode the bin combinations of ``features`` in a binned matrix of shape (features, rows)."""
        codes = np.zeros(dense.shape[1], np.intp)
        for feature in features:
            codes = _compact_codes(codes << 8 | dense[feature])
        example_rows = np.empty(codes.max() + 1, np.intp)
        example_rows[codes] = np.arange(len(codes))
        return cls(
            features,
            dense[np.ix_(features, example_rows)],
            codes.astype(np.min_scalar_type(len(example_rows) - 1)),
        )


def _presence_mask(codes: np.ndarray) -> np.ndarray:
    mask = np.zeros(int(codes.max()) + 1, bool)
    mask[codes] = True
    return mask


def _compact_codes(codes: np.ndarray) -> np.ndarray:
    return _presence_mask(codes).cumsum().take(codes) - 1


def choose_bundles(
    sample: np.ndarray, bin_counts: np.ndarray, band_rows: float
) -> list[np.ndarray]:
    """Greedily assign each feature to the bundle where it adds the least cost, or else to a new bundle.

    ``sample`` is a binned matrix of shape (features, rows).
    """
    bundles: list[tuple[list[int], np.ndarray, int]] = []
    for feature in np.argsort(-bin_counts, kind="stable").tolist():
        feature_codes = _compact_codes(sample[feature])
        cardinality = int(feature_codes.max()) + 1
        best_index = None
        min_cost = band_rows / _ROWS_PER_COMBINATION
        for index, (members, codes, count) in list(enumerate(bundles))[
            -_MAX_CANDIDATE_BUNDLES:
        ]:
            joint_count = np.count_nonzero(
                _presence_mask(codes * cardinality + feature_codes)
            )
            cost = (
                (len(members) + 2) * joint_count
                - (len(members) + 1) * count
                - 2 * cardinality
            )
            if (
                cost < min_cost
                and joint_count <= _MOST_COMBINATIONS
                and bin_counts[[*members, feature]].sum() <= _MOST_BINS
            ):
                best_index, min_cost = index, cost
        members, codes, _ = (
            ([], 0, 1) if best_index is None else bundles.pop(best_index)
        )
        codes = _compact_codes(codes * cardinality + feature_codes)
        bundles.append(([*members, feature], codes, int(codes.max()) + 1))
    return [np.sort(members) for members, _, _ in bundles]
