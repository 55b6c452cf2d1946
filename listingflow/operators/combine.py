"""Union tables, and count or remove duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.operators.joins import Lookup


def union_tables(tables: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each table's key in ``source_col``; missing columns are null."""
    labelled = [
        table.select(lit(name).alias(source_col), "*") for name, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    extra_df: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key; null keys compare equal.

    Map-side aggregation means each task shuffles only one row per key. ``extra_df`` may supply additional columns for
    the same rows, which are merged in the same shuffle. It must contain the keys and the columns ``order_by`` uses.
    """
    value_cols = [column for column in df.columns if column not in keys]
    if extra_df is None:
        first_rows = df.groupBy(*keys).agg(
            min_by(struct(*value_cols), order_by).alias("_first")
        )
        return first_rows.select(*keys, "_first.*").select(*df.columns)
    extra_cols = [column for column in extra_df.columns if column not in df.columns]
    base_df = df.select(
        *keys, order_by.alias("_order"), struct(*value_cols).alias("_own")
    )
    unioned = base_df.unionByName(
        extra_df.select(
            *keys, order_by.alias("_order"), struct(*extra_cols).alias("_further")
        ),
        True,
    )
    first_rows = (
        min_by(name, when(isnotnull(name), col("_order"))).alias(name)
        for name in ("_own", "_further")
    )
    return (
        unioned.groupBy(*keys)
        .agg(*first_rows)
        .select(*keys, "_own.*", "_further.*")
        .select(*df.columns, *extra_cols)
    )


def with_duplicate_count(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    store: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Add ``output_col``: the number of non-null ``value_col`` values among the rows with the same keys.

    The count is null if any key is null. Keys may be long strings, because only their SHA-256 digest is shuffled,
    and the lookup table holds only duplicated keys.
    """
    keys_not_null = reduce(Column.__and__, (isnotnull(key) for key in keys))
    hashed = df.withColumn(
        "_digest", when(keys_not_null, unhex(sha2(to_json(struct(*keys)), 256)))
    )
    counts = hashed.groupBy("_digest").agg(
        count("_digest").alias("_rows"), count(value_col).alias(output_col)
    )
    duplicates = store.table(
        output_col,
        Lookup,
        lambda: Lookup.of(counts.filter(col("_rows") > 1).drop("_rows")),
    )
    default_count = when(isnotnull("_digest"), isnotnull(value_col).cast("long"))
    return duplicates.attach(hashed, ["_digest"]).select(
        *df.columns, coalesce(output_col, default_count).alias(output_col)
    )
