"""Holdout splits and cross-validation folds for labelled ads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from listingflow.operators.splits import ContiguousFolds, random_holdout_role
from listingflow.sources.tables import in_split

STACKING_FOLDS = 5
BAGGING_FOLDS = 10


class HoldoutConfig(NamedTuple):
    """Validation fraction and random seed for a holdout split."""

    share: float
    seed: int


TREE_HOLDOUT = HoldoutConfig(0.2, 42)
NETWORK_HOLDOUT = HoldoutConfig(0.1, 23)


def role_of(ads: DataFrame, holdout: HoldoutConfig) -> Column:
    """Return an expression over split and item_id that assigns 'valid' or 'fit' to train ads and 'test' otherwise."""
    role = random_holdout_role(ads.filter(in_split("train")), ["item_id"], *holdout)
    return when(in_split("train"), role).otherwise("test")


def fold_of(ads: DataFrame, folds: int) -> Column:
    """Return an expression over split and row_no that assigns contiguous folds to train ads and null otherwise."""
    return when(
        in_split("train"),
        ContiguousFolds(ads.filter(in_split("train")), "row_no").fold(folds),
    )
