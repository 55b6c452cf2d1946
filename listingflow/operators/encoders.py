"""Numeric encoders for categorical columns.

All columns are fitted together in long format, as (column_name, category_value) pairs, so the input is
scanned and shuffled once regardless of the number of columns. Values are compared as strings. Null is not a
category: fill nulls first to encode them. The encoded column for K is named ``K_code``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    try_divide,
    var_pop,
    when,
)

from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.functions.numeric import logistic
from listingflow.functions.vectors import array_literal
from listingflow.operators.joins import Lookup, join_lookups
from listingflow.operators.metrics import fold_summary
from listingflow.operators.ordering import (
    BLOCK,
    POSITION,
    rank_rows,
    with_preceding_sums,
    with_order_blocks,
)
from listingflow.sources.files import read_json, write_json

COLUMN, VALUE = CATEGORY = ("column_name", "category_value")
MAX_SLOTS = 1 << 20


def code_column_names(columns: Sequence[str]) -> list[str]:
    """Return the encoded column name for each categorical column."""
    return [f"{column}_code" for column in columns]


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and categorical column, casting values to string and retaining ``keep_cols``."""
    pairs = ", ".join(f"'{column}', string(`{column}`)" for column in columns)
    return df.select(
        *keep_cols, expr(f"stack({len(columns)}, {pairs})").alias(COLUMN, VALUE)
    )


def _unpivot_non_null_categories(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    return unpivot_categories(df, columns, keep_cols).filter(isnotnull(VALUE))


def _with_codes(
    df: DataFrame, codes: Lookup, columns: Sequence[str], default: Column
) -> DataFrame:
    """Look up each column in a table of (column_name, category_value, code), falling back to ``default``."""
    code_cols = code_column_names(columns)
    values = [col(column).cast("string") for column in columns]
    joined = join_lookups(
        df, dict(zip(code_cols, zip(values, codes.parts(COLUMN, columns))))
    )
    return joined.select(
        *df.columns, *(coalesce(name, default).alias(name) for name in code_cols)
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted lookup of (column_name, category_value, code), with a default code for unseen values."""

    columns: Sequence[str]
    codes: Lookup
    unseen: float | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns. ``df`` does not need a label column."""
        return _with_codes(df, self.codes, self.columns, lit(self.unseen))

    def save(self, path: str) -> None:
        """Save the encoder to ``path``."""
        self.codes.rows.write.parquet(f"{path}/codes")
        settings = {"columns": list(self.columns), "unseen": self.unseen}
        write_json(self.codes.rows.sparkSession, f"{path}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        """Load a saved encoder from ``path``."""
        codes = Lookup.of_stored(spark.read.parquet(f"{path}/codes"))
        return cls(codes=codes, **read_json(spark, f"{path}/settings.json"))


def fit_label_encoder(df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
    """Index each column's distinct values from 0, sorted as strings by code point; unseen values encode to null."""
    ranked = rank_rows(
        _unpivot_non_null_categories(df, columns).distinct(), *CATEGORY
    ).rows
    offsets = ranked.groupBy(COLUMN).agg(F.min(POSITION).alias("start"))
    code = (col(POSITION) - col("start")).cast("int")
    # Safe to broadcast: offsets has one row per column.
    codes = ranked.join(broadcast(offsets), COLUMN).select(
        *CATEGORY, code.alias("code")
    )
    return CategoryEncoder(columns, Lookup.of(codes))


@dataclass(frozen=True)
class CategorySlots:
    """Maps the values of all columns to row indices (slots) in a shared weight table of ``count`` rows."""

    encoder: CategoryEncoder
    count: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], limit: int = MAX_SLOTS
    ) -> CategorySlots:
        """Assign slots to values in descending order of frequency.

        With more than ``limit`` values, the rarer ones share the upper half of the slots. Every value therefore has
        weights, and the model size is bounded regardless of cardinality.
        """
        ranking = rank_rows(
            _unpivot_non_null_categories(df, columns).groupBy(*CATEGORY).count(),
            desc("count"),
            *CATEGORY,
        )
        rank = col(POSITION)
        slot = (
            when(rank < limit, rank)
            .otherwise(limit - 1 - rank % (limit // 2))
            .cast("int")
            .alias("code")
        )
        codes = Lookup.of_stored(ranking.rows.select(*CATEGORY, slot))
        return cls(CategoryEncoder(columns, codes), max(1, min(ranking.count, limit)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``slots``: the distinct slots of the row's known values, in ascending order."""
        slots = array_sort(
            array_distinct(
                array_compact(array(*code_column_names(self.encoder.columns)))
            )
        )
        return self.encoder.transform(df).select(*df.columns, slots.alias("slots"))

    def save(self, path: str) -> None:
        """Save the slot mapping to ``path``."""
        self.encoder.save(path)
        write_json(
            self.encoder.codes.rows.sparkSession, f"{path}/count.json", self.count
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategorySlots:
        """Load a saved slot mapping from ``path``."""
        return cls(
            CategoryEncoder.load(spark, path), read_json(spark, f"{path}/count.json")
        )


@dataclass(frozen=True)
class SmoothingParams:
    """Controls how a category's mean label is weighted against the prior (Micci-Barreca, 2001).

    The weights are equal at ``leaf`` rows, and a larger ``smoothing`` makes the transition more gradual.
    """

    leaf: int = 1
    smoothing: int = 1


def smoothed_mean(
    n: Column,
    mean: Column,
    prior: Column | float,
    leaf: Column | int,
    smoothing: Column | int,
) -> Column:
    """Blend the mean label of ``n`` rows with the prior, falling back to the prior if the mean is null."""
    weight = logistic((n - leaf) / smoothing)
    return coalesce((1 - weight) * prior + weight * mean, lit(prior))


def _mean_label(df: DataFrame, label_col: str) -> float:
    prior = df.agg(avg(label_col)).first()[0]
    if prior is None:
        raise ValueError(
            f"cannot fit a target encoder: no row has a value in {label_col}"
        )
    return prior


def label_statistics(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return the label count ``n`` and ``label_mean`` per category value; ``df`` may be a streaming DataFrame."""
    by_category = _unpivot_non_null_categories(df, columns, [label_col]).groupBy(
        *CATEGORY
    )
    return by_category.agg(
        F.count(label_col).alias("n"), avg(label_col).alias("label_mean")
    )


def target_code(prior: Column | float, params: SmoothingParams) -> Column:
    """Return the target encoding for a row of :func:`label_statistics`."""
    return smoothed_mean(
        col("n"), col("label_mean"), prior, params.leaf, params.smoothing
    )


def fit_target_encoder(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    params: SmoothingParams = SmoothingParams(),
) -> CategoryEncoder:
    """Encode each value as its smoothed mean label in ``df``; unseen values get the global mean."""
    prior = _mean_label(df, label_col)
    codes = label_statistics(df, columns, label_col).select(
        *CATEGORY, target_code(prior, params).alias("code")
    )
    return CategoryEncoder(columns, Lookup.of(codes), prior)


def _expand_by_settings(
    df: DataFrame, param_grid: Sequence[SmoothingParams]
) -> DataFrame:
    """Repeat each (n, label_mean, prior) row for every entry in ``param_grid`` and add the resulting ``code``."""
    grid = array_literal(map(asdict, param_grid), "struct<leaf:int,smoothing:int>")
    code = smoothed_mean(*map(col, ("n", "label_mean", "prior", "leaf", "smoothing")))
    return df.select("*", inline(grid)).withColumn("code", code)


def target_code_grid(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    param_grid: Sequence[SmoothingParams],
) -> DataFrame:
    """Compute the target encoding of every value for every entry in ``param_grid`` from a single aggregation."""
    stats = label_statistics(df, columns, label_col).withColumn(
        "prior", lit(_mean_label(df, label_col))
    )
    return _expand_by_settings(stats, param_grid).select(
        *CATEGORY, "leaf", "smoothing", "n", "label_mean", "prior", "code"
    )


def encoder_from_grid(
    grid: DataFrame, columns: Sequence[str], params: SmoothingParams
) -> CategoryEncoder:
    """Build the encoder for ``params`` from a saved :func:`target_code_grid`, reading only the matching files."""
    codes = grid.filter(
        (col("leaf") == params.leaf) & (col("smoothing") == params.smoothing)
    )
    first_row = codes.select("prior").first()
    if first_row is None:
        raise ValueError(f"the grid has no codes for {params}")
    return CategoryEncoder(
        columns, Lookup.of_stored(codes.select(*CATEGORY, "code")), first_row.prior
    )


def _out_of_fold_priors(
    df: DataFrame,
    label_col: str,
    fold_col: str,
    num_folds: int,
    store: ArtifactStore = NO_OP_STORE,
) -> Column:
    """Return an array literal with the out-of-fold mean label for each fold."""
    means = df.agg(
        *(avg(when(col(fold_col) != k, col(label_col))) for k in range(num_folds))
    )
    return array_literal(store.value("priors", means.first), "double")


def with_fold_target_codes(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    fold_col: str,
    num_folds: int,
    params: SmoothingParams,
    store: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Add an array of out-of-fold target encodings per column, where element k is fitted with fold k held out.

    Rows with a null fold are encoded but not fitted on. Folds outside 0 to ``num_folds`` - 1 are never held out.
    """
    labelled = df.filter(isnotnull(fold_col))
    priors = _out_of_fold_priors(labelled, label_col, fold_col, num_folds, store)

    def encode_out_of_fold(k: int) -> Column:
        train_label = when(col(fold_col) != k, col(label_col))
        return smoothed_mean(
            F.count(train_label),
            avg(train_label),
            priors[k],
            params.leaf,
            params.smoothing,
        )

    by_category = _unpivot_non_null_categories(
        labelled, columns, [label_col, fold_col]
    ).groupBy(*CATEGORY)
    codes = by_category.agg(
        array(*map(encode_out_of_fold, range(num_folds))).alias("code")
    )
    return _with_codes(
        df, store.table("codes", Lookup, lambda: Lookup.of(codes)), columns, priors
    )


def cross_validate_target_codes(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    fold_col: str,
    num_folds: int,
    param_grid: Sequence[SmoothingParams],
) -> DataFrame:
    """Score each column and parameter set by the RMSE of its out-of-fold encoding as the sole predictor of the label.

    Rows with the same value and fold share a code, so their squared error can be derived from their count, mean and
    variance. The input rows are aggregated once and never replicated per parameter set.
    """
    fold_stats = unpivot_categories(df, columns, [label_col, fold_col]).groupBy(
        *CATEGORY, fold_col
    )
    fold_stats = fold_stats.agg(
        F.count(label_col).alias("size"),
        F.sum(label_col).alias("total"),
        var_pop(label_col).alias("var"),
    )
    category_window = Window.partitionBy(*CATEGORY)
    n = F.sum("size").over(category_window) - col("size")
    out_of_fold_stats = {
        "n": n,
        "label_mean": when(
            isnotnull(VALUE),
            try_divide(F.sum("total").over(category_window) - col("total"), n),
        ),
        "prior": get(
            _out_of_fold_priors(df, label_col, fold_col, num_folds), col(fold_col)
        ),
    }
    scores = (
        _expand_by_settings(fold_stats.withColumns(out_of_fold_stats), param_grid)
        .groupBy(COLUMN, "leaf", "smoothing", fold_col)
        .agg(
            expr(
                "sqrt(sum(size * (var + pow(total / size - code, 2))) / sum(size))"
            ).alias("rmse")
        )
    )
    return scores.groupBy(COLUMN, "leaf", "smoothing").agg(*fold_summary("rmse"))


def expanding_mean_codes(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    order_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Encode each labelled row as the mean label of preceding rows with the same value, or the prior if none exist.

    ``order_col`` must be numeric and unique. The result has the codes and ``id_cols``, which must identify a row.
    Rows are repartitioned by block of ``order_col``, and all later steps stay within a block.
    """
    blocked_df = with_order_blocks(
        df.select(*dict.fromkeys([*id_cols, order_col, label_col, *columns])), order_col
    )
    long_df = unpivot_categories(
        blocked_df.repartition(BLOCK),
        columns,
        list(dict.fromkeys([BLOCK, *id_cols, order_col, label_col])),
    )
    preceding_sums = with_preceding_sums(
        long_df, CATEGORY, order_col, {"_sum": col(label_col), "_count": lit(1)}
    )
    code = when(isnotnull(VALUE), try_divide("_sum", "_count"))
    prior = lit(_mean_label(df, label_col))
    codes = [
        coalesce(F.max(when(col(COLUMN) == column, code)), prior).alias(name)
        for column, name in zip(columns, code_column_names(columns))
    ]
    return preceding_sums.groupBy(BLOCK, *id_cols).agg(*codes).drop(BLOCK)


def fit_expanding_encoder(
    df: DataFrame, columns: Sequence[str], label_col: str, order_col: str
) -> CategoryEncoder:
    """Encode each value as the expanding mean code of its last labelled row, for use on later rows."""
    prior = _mean_label(df, label_col)
    mean_excluding_last = try_divide(
        F.sum(label_col) - max_by(label_col, order_col), F.count(label_col) - 1
    )
    codes = (
        _unpivot_non_null_categories(df, columns, [label_col, order_col])
        .groupBy(*CATEGORY)
        .agg(mean_excluding_last.alias("code"))
    )
    return CategoryEncoder(columns, Lookup.of(codes), prior)
