"""Approximate aggregations with bounded error and memory, for tables too large to aggregate exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from listingflow.runtime import materialize

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
_HLL_PRECISION = 15
# Pre-merge the per-task sketches in this many groups, so that one task per scope does not merge them all.
_MERGE_GROUPS = 256


def estimate_distinct_counts(
    df: DataFrame, scope_col: str, columns: Sequence[str], overall: str
) -> DataFrame:
    """Estimate each column's distinct count per ``scope_col`` value, plus a grand total labelled ``overall``.

    The input is scanned once, and only sketches are shuffled. The grand total merges the per-scope sketches.
    """
    sketches = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("rows"),
            # Hash first so that the sketch accepts any type and counts empty strings, which it would otherwise skip.
            hll_sketch_agg(
                when(isnotnull(column), xxhash64(column)), _HLL_PRECISION
            ).alias("sketch"),
        )
        for column in columns
    ]
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        scope_col, "_group"
    )
    partial_sketches = grouped.agg(array(*sketches).alias("sketches")).select(
        scope_col, inline("sketches")
    )
    with_overall = partial_sketches.withColumn(
        scope_col, explode(array(scope_col, lit(overall)))
    )
    # An unmerged sketch's estimate depends on insertion order; a union with itself removes that dependence.
    merged = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    return with_overall.groupBy(scope_col, "column_name").agg(
        F.sum("rows").alias("non_null_rows"),
        hll_sketch_estimate(merged).alias("distinct_estimate"),
    )


def frequent_items(
    df: DataFrame, items_col: str, share: float, error: float
) -> DataFrame:
    """Find the strings that make up at least ``share`` of all elements of the array column ``items_col``.

    The result has ``item``, ``count_estimate`` and the exact ``total``. Estimates undercount by at most
    ``error`` times the total, and no item below ``share`` - ``error`` is reported. Each task keeps a summary
    of 1 / ``error`` counters (Misra and Gries, 1982), and the summaries are summed by item.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and below the share")
    capacity = math.ceil(1 / error)
    schema = pa.schema([("item", pa.string()), ("count", pa.int64())])

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, item_count = schema.empty_table(), 0
        for batch in batches:
            items = pc.list_flatten(batch.column(0)).drop_null()
            item_count += len(items)
            batch_counts = pa.table(pc.value_counts(items).flatten(), schema=schema)
            merged = pa.concat_tables([counters, batch_counts]).group_by(
                "item", use_threads=False
            )
            merged = merged.aggregate([("count", "sum")])
            counts = merged["count_sum"].to_numpy()
            if len(counts) > capacity:
                counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
            counters = pa.table([merged["item"], counts], schema=schema).filter(
                counts > 0
            )
        yield from counters.to_batches()
        # A sentinel row with a null item holds the partition's total item count.
        yield pa.record_batch([[None], [item_count]], schema=schema)

    summaries = df.select(items_col).mapInArrow(
        summarize_partition, "item string, count long"
    )
    counts = materialize(
        summaries.groupBy("item").agg(F.sum("count").alias("count_estimate"))
    )
    total = counts.filter(isnull("item")).agg(F.sum("count_estimate")).first()[0] or 0
    frequent = counts.filter(
        isnotnull("item") & (col("count_estimate") >= (share - error) * total)
    )
    return frequent.withColumn("total", lit(total).cast("long"))
