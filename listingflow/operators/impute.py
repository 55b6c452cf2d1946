"""Missing-value imputation with group medians and column means."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import StringType

from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.operators.joins import Lookup
from listingflow.operators.medians import (
    LEVEL,
    WEIGHT,
    clamp_large_groups,
    median_from_counts,
    is_high_cardinality,
)
from listingflow.runtime import materialize

FILL_LEVEL = "fill_level"


def _iter_level_medians(
    df: DataFrame,
    value_col: str,
    hierarchy: Mapping[str, Sequence[str]],
    relative_error: float | None,
) -> Iterator[Lookup]:
    """Yield a lookup of group medians for each hierarchy level, in order."""
    keys = list(
        dict.fromkeys(key for level_keys in hierarchy.values() for key in level_keys)
    )
    values_df = df.select(*keys, col(value_col).alias(LEVEL))
    if relative_error is None:
        values_df = materialize(
            values_df.groupBy(*keys, LEVEL).agg(count("*").alias(WEIGHT))
        )
        median = median_from_counts()
        needs_clamping = is_high_cardinality(values_df, LEVEL)
    else:
        median = percentile_approx(LEVEL, 0.5, round(1 / relative_error))
        needs_clamping = False
    for level_keys in hierarchy.values():
        bounded_df = (
            clamp_large_groups(values_df, level_keys) if needs_clamping else values_df
        )
        medians = Lookup.of(
            bounded_df.groupBy(*level_keys).agg(median.alias("_median"))
        )
        yield medians
        values_df = (
            medians.attach(values_df, level_keys)
            .withColumn(LEVEL, coalesce(LEVEL, "_median"))
            .drop("_median")
        )


def fill_with_group_medians(
    df: DataFrame,
    value_col: str,
    hierarchy: Mapping[str, Sequence[str]],
    output_col: str,
    relative_error: float | None = None,
    store: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Add ``output_col``: ``value_col`` with nulls imputed by the first available group median in ``hierarchy``.

    ``hierarchy`` maps level names to grouping keys, from finest to coarsest. Each level's medians include the
    values imputed by earlier levels. ``fill_level`` names the level that supplied the value, or is 'given' or 'none'.

    Medians are exact, and all come from a single scan that counts rows per key and value. With
    ``relative_error`` they come from quantile sketches, and their rank may be off by that fraction of the group size.
    """
    level_medians = _iter_level_medians(df, value_col, hierarchy, relative_error)
    source_cols = {"given": value_col} | {
        level: f"_median_by_{level}" for level in hierarchy
    }
    result_df = df
    for level, level_keys in hierarchy.items():
        medians = store.table(f"median_by_{level}", Lookup, lambda: next(level_medians))
        result_df = medians.renamed(*level_keys, source_cols[level]).attach(
            result_df, level_keys
        )

    fill_level = coalesce(
        *(when(isnotnull(column), name) for name, column in source_cols.items()),
        lit("none"),
    )
    return result_df.select(
        *df.columns,
        coalesce(*source_cols.values()).alias(output_col),
        fill_level.alias(FILL_LEVEL),
    )


def fill_with_means(
    df: DataFrame, columns: Sequence[str], store: ArtifactStore = NO_OP_STORE
) -> DataFrame:
    """Impute numeric columns with their mean, as doubles, and strings with ''. All-null numeric columns stay null."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    numeric_cols = [name for name in columns if name not in string_cols]
    fill_values: dict[str, str | float] = dict.fromkeys(string_cols, "")
    if numeric_cols:
        df = df.withColumns({name: expr(f"double(`{name}`)") for name in numeric_cols})
        means = store.value(
            "means", df.selectExpr(*(f"avg(`{name}`)" for name in numeric_cols)).first
        )
        fill_values |= {
            name: mean for name, mean in zip(numeric_cols, means) if mean is not None
        }
    return df.fillna(fill_values) if fill_values else df
