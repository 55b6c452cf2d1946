"""Assemble feature blocks into model input matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from listingflow.features import prices, wording
from listingflow.features.categories import MODEL_SMOOTHING, fill_missing_params
from listingflow.features.listing import (
    REPOST_COUNT_COLUMN,
    derived_columns,
    flag_features,
    listing_features,
)
from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.functions.numeric import TREE_SENTINEL
from listingflow.functions.vectors import array_literal, feature_array
from listingflow.models.boosting import (
    BoostedModel,
    BoostingParams,
    CheckpointConfig,
    Trial,
    fit_boosted_models,
)
from listingflow.models.stacking import FOLD
from listingflow.operators.encoders import code_column_names, with_fold_target_codes
from listingflow.operators.joins import Lookup, join_one_to_one
from listingflow.operators.splits import FIT, VALID
from listingflow.runtime import materialize
from listingflow.schema import AD_KEY, CATEGORIES, LABEL
from listingflow.sources.files import read_json, write_json

# Fold id for labelled rows that are in every model's training set.
NEVER_HELD_OUT = -1

_MIN_STDDEV = 1e-9


def listing_block(
    ads: DataFrame,
    stop_words: Lookup,
    price_variant: str = "price_tree",
    parts: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Return each ad's selected price variant, image class and 114 derived columns, in model input order."""
    if price_variant not in prices.PRICE_VARIANTS:
        raise ValueError(
            f"the price variant must be one of {prices.PRICE_VARIANTS}, not {price_variant!r}"
        )
    features_df = listing_features(ads, stop_words, parts=parts)
    return features_df.select(
        *AD_KEY, price_variant, "image_top_1", *derived_columns(features_df)
    )


def feature_names(blocks: Sequence[DataFrame]) -> list[str]:
    """Return the non-key column names of the blocks, in order."""
    return [
        column for block in blocks for column in block.columns if column not in AD_KEY
    ]


def assemble_features(
    df: DataFrame, blocks: Sequence[DataFrame], join_keys: Sequence[str] = AD_KEY
) -> DataFrame:
    """Join the blocks on ``join_keys`` and add their values as a ``features`` array; missing values become -999."""
    packed_blocks, block_arrays = [], []
    for index, block in enumerate(blocks):
        names = feature_names([block])
        array_column = f"_block_{index}"
        packed_blocks.append(
            block.select(
                *join_keys, feature_array(names, TREE_SENTINEL).alias(array_column)
            )
        )
        block_arrays.append(
            coalesce(array_column, array_repeat(lit(TREE_SENTINEL), len(names)))
        )
    return join_one_to_one([df, *packed_blocks], join_keys).select(
        *df.columns, concat(*block_arrays).alias("features")
    )


def select_features(names: Sequence[str], selected_names: Sequence[str]) -> Column:
    """Extract ``selected_names``, in order, from a ``features`` array whose elements correspond to ``names``."""
    indices = array_literal(map(list(names).index, selected_names), "int")
    return transform(indices, lambda index: col("features")[index])


def feature_groups() -> dict[str, list[str]]:
    """Return the standard matrix's feature names grouped by topic; each feature is in exactly one group."""
    count_features = (
        wording.length_features()
        | wording.character_features()
        | wording.decorative_symbol_features()
    )
    return {
        "transfer": ["log_score"],
        "price": ["price_tree"],
        "codes": code_column_names(CATEGORIES),
        "wording": [*count_features, *wording.word_usage_features()],
        "groups": [*prices.CATEGORY_STATS.columns, *prices.COMPOSITE_STATS.columns],
        "seller": [
            *prices.SELLER_STATS.columns,
            *prices.SELLER_TEXT_STATS.columns,
            REPOST_COUNT_COLUMN,
        ],
        "picture": [*prices.IMAGE_CLASS_STATS.columns, "image_top_1"],
        "flags": list(flag_features()),
    }


def standardise_features(
    df: DataFrame, names: Sequence[str], fit_filter: Column
) -> tuple[DataFrame, list[str]]:
    """Standardise ``features`` using the mean and standard deviation of the rows matching ``fit_filter``.

    The -999 sentinel is excluded from the statistics and mapped to 0. Features that are constant in those rows are
    dropped, so the remaining feature names are also returned.
    """
    observed_df = (
        df.filter(fit_filter)
        .select(posexplode("features"))
        .filter(col("col") != TREE_SENTINEL)
    )
    moments_df = observed_df.groupBy("pos").agg(
        avg("col").alias("mean"), stddev_pop("col").alias("deviation")
    )
    non_constant_stats = sorted(
        moments_df.filter(col("deviation") > _MIN_STDDEV).collect()
    )

    def scale(stats: Column) -> Column:
        value = col("features")[stats["pos"]]
        return when(
            value != TREE_SENTINEL, (value - stats["mean"]) / stats["deviation"]
        ).otherwise(0.0)

    stats_array = array_literal(
        (row.asDict() for row in non_constant_stats),
        "struct<pos:int,mean:double,deviation:double>",
    )
    return df.withColumn("features", transform(stats_array, scale)), [
        names[row.pos] for row in non_constant_stats
    ]


@dataclass(frozen=True)
class FoldMatrix:
    """A feature matrix that is materialized once and shared by all per-fold models.

    The ``features`` array holds the ``shared`` features followed by each fold's ``codes``: target encodings fitted
    without that fold, so a held-out row's label never leaks into its own features. Any stacked text scores among the
    shared features are only out-of-fold per row: other rows' scores may come from models trained on the held-out rows.
    """

    rows: DataFrame
    shared: Sequence[str]
    codes: Sequence[str]
    folds: int

    @classmethod
    def build(
        cls,
        ads: DataFrame,
        fold_col: Column,
        folds: int,
        blocks: Sequence[DataFrame],
        encoded: Sequence[str] = CATEGORIES,
        terms_df: DataFrame | None = None,
        parts: ArtifactStore = NO_OP_STORE,
    ) -> FoldMatrix:
        """Assemble ``blocks``, target encodings of the ``encoded`` columns, and optional sparse term vectors."""
        folded_df = fill_missing_params(ads).withColumn(FOLD, fold_col)
        code_columns = code_column_names(encoded)
        encoded_df = with_fold_target_codes(
            folded_df, encoded, LABEL, FOLD, folds, MODEL_SMOOTHING, parts
        )
        codes_by_fold = expr(
            f"array({', '.join(f'{code}[{k}]' for k in range(folds) for code in code_columns)})"
        )
        matrix_df = assemble_features(
            encoded_df.select(
                *AD_KEY, FOLD, col(LABEL).alias("label"), codes_by_fold.alias("codes")
            ),
            blocks,
        )
        matrix_df = matrix_df.withColumn("features", concat("features", "codes")).drop(
            "codes"
        )
        if terms_df is not None:
            matrix_df = join_one_to_one([matrix_df, terms_df], AD_KEY)
        return cls(materialize(matrix_df), feature_names(blocks), code_columns, folds)

    def save(self, path: str) -> None:
        """Write the rows and the feature layout under ``path``."""
        self.rows.write.parquet(f"{path}/rows")
        layout = {
            "shared": list(self.shared),
            "codes": list(self.codes),
            "folds": self.folds,
        }
        write_json(self.rows.sparkSession, f"{path}/layout.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FoldMatrix:
        """Load a matrix written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/rows"),
            **read_json(spark, f"{path}/layout.json"),
        )

    @property
    def input_names(self) -> list[str]:
        """Names of each model's input features."""
        return [*self.shared, *self.codes]

    @property
    def names(self) -> list[str]:
        """Names of all elements in the stored ``features`` array."""
        return [
            *self.shared,
            *(name for fold in range(self.folds) for name in self._codes_of(fold)),
        ]

    def _codes_of(self, fold: int) -> list[str]:
        return [
            f"{code}_without_fold_{fold}" if self.folds > 1 else code
            for code in self.codes
        ]

    def for_fold(self, fold: int) -> DataFrame:
        """Return all rows with only the input features of ``fold``'s model, flagging that fold as ``held_out``."""
        features = select_features(self.names, [*self.shared, *self._codes_of(fold)])
        return self.rows.withColumns(
            {"features": features, "held_out": col(FOLD) == fold}
        )

    def with_roles(self) -> DataFrame:
        """Return the rows with a ``role`` column, assuming the holdout set is the only fold."""
        return self.rows.withColumn(
            "role",
            when(isnull(FOLD), "test").when(col(FOLD) == 0, VALID).otherwise(FIT),
        )

    def trial(
        self,
        params: BoostingParams,
        fold: int,
        uses_features: bool = True,
        uses_terms: bool = True,
    ) -> Trial:
        """Create a boosting trial that uses ``fold`` only for early stopping and excludes other folds' encodings."""
        input_features = [*self.shared, *self._codes_of(fold)] if uses_features else []
        return Trial(
            params,
            col(FOLD) == fold,
            list(map(self.names.index, input_features)),
            uses_terms,
        )

    def boost(
        self, trials: Sequence[Trial], checkpoint: CheckpointConfig | None = None
    ) -> list[BoostedModel]:
        """Fit the trials on the labelled rows, sharing passes over the data."""
        return fit_boosted_models(
            self.rows.filter(isnotnull(FOLD)).withColumnRenamed("item_id", "id"),
            trials,
            checkpoint,
        )
