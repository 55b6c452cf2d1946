"""Isotonic calibration (Zadrozny and Elkan, 2002): map a classifier's confidence to its probability of being correct."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, get, least, lit

from listingflow.functions.vectors import array_literal

_NUM_BINS = 20


def _confidence_bin(confidence: Column) -> Column:
    return least(floor(confidence * _NUM_BINS), lit(_NUM_BINS - 1)).cast("int")


@dataclass(frozen=True)
class Calibration:
    """Non-decreasing calibrated probabilities (``chances``), one for each of 20 equal-width bins of raw confidence."""

    chances: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, confidence: Column, is_correct: Column) -> Calibration:
        """Fit on rows the classifier was not trained on, smoothing each bin with one pseudo-count at its midpoint."""
        counts = np.ones(_NUM_BINS)
        correct_counts = (np.arange(_NUM_BINS) + 0.5) / _NUM_BINS
        for bin_index, count, correct in (
            df.groupBy(_confidence_bin(confidence))
            .agg(F.count("*"), count_if(is_correct))
            .collect()
        ):
            counts[bin_index] += count
            correct_counts[bin_index] += correct

        def pooled_accuracy(first: int, last: int) -> float:
            return float(
                correct_counts[first : last + 1].sum() / counts[first : last + 1].sum()
            )

        def isotonic_estimate(bin_index: int) -> float:
            return max(
                min(
                    pooled_accuracy(first, last) for last in range(bin_index, _NUM_BINS)
                )
                for first in range(bin_index + 1)
            )

        return cls(list(map(isotonic_estimate, range(_NUM_BINS))))

    def of(self, confidence: Column) -> Column:
        """Return the calibrated confidence, which is never 0."""
        return get(array_literal(self.chances, "double"), _confidence_bin(confidence))
