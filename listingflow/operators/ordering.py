"""Row numbering, slicing and cumulative sums that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from listingflow.functions.vectors import array_literal
from listingflow.operators.joins import Lookup
from listingflow.runtime import materialize

POSITION = "position"
BLOCK = "order_block"


@dataclass(frozen=True)
class Ranking:
    """A DataFrame with a zero-based ``position`` column, and its row count."""

    rows: DataFrame
    count: int

    def rows_at(self, positions: Iterable[int]) -> list[Row]:
        """Collect the rows at a few positions, sorted by position; out-of-range positions are ignored."""
        collected = self.rows.filter(col(POSITION).isin(*positions)).collect()
        return sorted(collected, key=lambda row: row[POSITION])


def rank_rows(df: DataFrame, *order_by: Column | str) -> Ranking:
    """Assign global row numbers according to a total order.

    Rows are numbered within each partition of a range sort, then offset by the sizes of the preceding
    partitions. They are checkpointed first, since recomputing the sort could choose different range boundaries.
    """
    local_id_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered_df = materialize(df.orderBy(*order_by).withColumns(local_id_cols))
    partition_stats = sorted(
        numbered_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, total = {}, 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = total - min_row_id
        total += row_count
    offset_array = array_literal(
        (
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ),
        "bigint",
    )
    position = col("_serial") + get(offset_array, col("_part"))
    return Ranking(
        numbered_df.withColumn(POSITION, position).drop(*local_id_cols), total
    )


def slice_rows(df: DataFrame, order_col: str, offset: int, count: int) -> DataFrame:
    """Return ``count`` rows starting at ``offset``, ordered by a unique column, with their zero-based ``position``.

    Only the order column is sorted. The bounds of the slice are then pushed down as a filter on the scan.
    """
    if offset < 0 or count < 0:
        raise ValueError("offset and count must not be negative")
    ranked_df = rank_rows(df.select(order_col), order_col).rows
    slice_df = ranked_df.filter(col(POSITION).between(offset, offset + count - 1))
    lower_bound, upper_bound = slice_df.agg(F.min(order_col), F.max(order_col)).first()
    return df.filter(col(order_col).between(lower_bound, upper_bound)).join(
        slice_df, order_col
    )


def with_order_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``order_block``, the approximate quantile bucket of a numeric column; two buckets per shuffle partition."""
    num_blocks = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = array_literal(
        (i / num_blocks for i in range(1, num_blocks)), "double"
    )
    quantiles = df.agg(
        percentile_approx(col(order_col).cast("double"), probabilities, 10 * num_blocks)
    ).first()[0]
    splits = sorted({float("-inf"), *(quantiles or [0.0]), float("inf")})
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=BLOCK).transform(df)


def with_preceding_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each measure over the preceding rows of the same group, 0 for its first row.

    ``df`` must come from :func:`with_order_blocks`, with non-null keys and ``order_col`` unique within each group.
    A window runs within each block of a group, and the totals of the preceding blocks are added as an offset.
    """

    def preceding_window(partition_by: Sequence[str], order_by: str) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def null_to_zero(total: Column | str) -> Column:
        return coalesce(total, lit(0))

    block_keys = [BLOCK, *keys]
    offset_cols = {name: f"_carried_{name}" for name in measures}
    totals_df = df.groupBy(*block_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = totals_df.select(
        *block_keys,
        *(
            F.sum(n).over(preceding_window(keys, BLOCK)).alias(offset_cols[n])
            for n in measures
        ),
    )
    local_sums_df = df.withColumns(
        {
            n: F.sum(measure).over(preceding_window(block_keys, order_col))
            for n, measure in measures.items()
        }
    )
    joined_df = Lookup.of(offsets_df).attach(local_sums_df, block_keys)
    return joined_df.withColumns(
        {n: null_to_zero(offset_cols[n]) + null_to_zero(n) for n in measures}
    ).drop(*offset_cols.values())
