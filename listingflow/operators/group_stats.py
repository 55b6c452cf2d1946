"""Compute statistics of a value column over many groupings and join them back to every row.

A window function would send each group through a single task, once per grouping. Instead, all groupings share one
aggregation with map-side combining. The result is partitioned by key set, and each key set is joined back once.
Key sets that are too large to broadcast and have the same leading key, such as the seller, share a single join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegralType

from listingflow.fitted import NO_OP_STORE, ArtifactStore
from listingflow.operators.combine import union_tables
from listingflow.operators.joins import Lookup, join_lookups
from listingflow.operators.medians import (
    LEVEL,
    WEIGHT,
    clamp_large_groups,
    median_from_counts,
    is_high_cardinality,
)

SUMMARY_STATS = ("mean", "median", "max", "sum")

# Key sets share a join only if no leading key value has more groups than this, since each row scans them linearly.
_MAX_NESTED_GROUPS = 5_000
# SQL templates that roll partial aggregates up into each statistic; {0} is the index of the value column.
_ROLLUP_SQL_BY_STAT = {
    "mean": "try_divide(sum(sum_{0}), sum(count_{0}))",
    "max": "max(max_{0})",
    "sum": "coalesce(sum(sum_{0}), 0)",
    "count": "sum(count_{0})",
}


@dataclass(frozen=True)
class Grouping:
    """Group-by keys and the output column for each requested statistic: mean, median, max, sum or count.

    Set ``column`` to aggregate a column other than the shared value column; the median is not supported in that case.
    """

    keys: tuple[str, ...]
    outputs: Mapping[str, str]
    column: str | None = None

    def __post_init__(self) -> None:
        if self.column and "median" in self.outputs:
            raise ValueError("only the common value has medians")

    @classmethod
    def named(
        cls, prefix: str, keys: Sequence[str], statistics: Sequence[str] = SUMMARY_STATS
    ) -> Grouping:
        """Create a grouping whose output columns are named ``<prefix>_<statistic>``."""
        return cls(
            tuple(keys),
            {statistic: f"{prefix}_{statistic}" for statistic in statistics},
        )


def output_columns(groupings: Sequence[Grouping]) -> list[str]:
    """List the columns that the groupings add."""
    return [name for grouping in groupings for name in grouping.outputs.values()]


def _composite_group_key(keys: Sequence[str]) -> Column:
    """Concatenate the keys, or return null if any is null; length prefixes distinguish ('a', 'bc') from ('ab', 'c')."""
    *leading, last = (f"string(`{key}`)" for key in keys)
    return expr(
        " || ".join(
            [*(f"length({key_sql}) || ':' || {key_sql}" for key_sql in leading), last]
        )
    )


def _build_statistics_table(
    rows: DataFrame,
    value: str,
    stats_by_keys: Mapping[tuple[str, ...], list[tuple[str, str]]],
) -> DataFrame:
    """Return one row per ``key_set`` and ``group``, with an array of the requested (column, statistic) values."""
    columns = list(
        dict.fromkeys(
            [
                value,
                *(column for pairs in stats_by_keys.values() for column, _ in pairs),
            ]
        )
    )
    median_key_sets = [
        key_set
        for key_set, pairs in enumerate(stats_by_keys.values())
        if (value, "median") in pairs
    ]
    groups = posexplode(F.array(*map(_composite_group_key, stats_by_keys))).alias(
        "key_set", "group"
    )
    exploded = rows.select(
        *(col(column).alias(f"value_{k}") for k, column in enumerate(columns)), groups
    )
    partial_aggs = [
        expr(f"{func}(value_{k}) AS {func}_{k}")
        for k in range(len(columns))
        for func in ("count", "sum", "max")
    ]
    level = when(col("key_set").isin(median_key_sets), col("value_0")).alias(LEVEL)
    counts = (
        exploded.filter(isnotnull("group"))
        .groupBy("group", "key_set", level)
        .agg(*partial_aggs)
    )
    counts = counts.withColumn(WEIGHT, col("count_0"))
    if median_key_sets and is_high_cardinality(rows, value):
        counts = clamp_large_groups(counts, ["group", "key_set"])

    def aggregate(column: str, statistic: str) -> Column:
        if statistic == "median":
            return median_from_counts()
        return expr(_ROLLUP_SQL_BY_STAT[statistic].format(columns.index(column)))

    # One array per group keeps the chain of joins narrow enough for whole-stage code generation.
    arrays = [
        F.array(*(aggregate(*pair) for pair in pairs)).cast("array<double>")
        for pairs in stats_by_keys.values()
    ]
    stats_array = coalesce(
        *(
            when(col("key_set") == key_set, array)
            for key_set, array in enumerate(arrays)
        )
    )
    return counts.groupBy("group", "key_set").agg(stats_array.alias("statistics"))


def _build_nested_lookup(
    key_sets: Mapping[str, tuple[tuple[str, ...], Lookup]],
) -> Lookup | None:
    """Merge key sets into one lookup on their shared leading key, with a map per key set keyed by its other keys."""
    without_prefix = "substr(`group`, instr(`group`, ':') + 1)"
    length = "int(substring_index(`group`, ':', 1))"
    single_key_exprs = "`group` AS head", "'' AS rest"
    multi_key_exprs = (
        f"left({without_prefix}, {length}) AS head",
        f"substr({without_prefix}, {length} + 1) AS rest",
    )
    tables = {
        name: lookup.rows.selectExpr(
            *(multi_key_exprs if keys[1:] else single_key_exprs), "statistics"
        )
        for name, (keys, lookup) in key_sets.items()
    }
    by_leading_key = union_tables(tables, "set").groupBy("head")
    if not by_leading_key.count().filter(col("count") > _MAX_NESTED_GROUPS).isEmpty():
        return None
    entries_by_set = {
        name: collect_list(when(col("set") == name, struct("rest", "statistics")))
        for name in key_sets
    }
    maps = struct(
        *(
            map_from_entries(entries).alias(name)
            for name, entries in entries_by_set.items()
        )
    )
    return Lookup(
        by_leading_key.agg(maps),
        sum(lookup.size_bytes for _, lookup in key_sets.values()),
    )


def _with_key_set_stats(
    rows: DataFrame, key_sets: Mapping[str, tuple[tuple[str, ...], Lookup]]
) -> DataFrame:
    """Add one array column of statistics per named key set."""
    lookups = {
        name: (_composite_group_key(keys), lookup)
        for name, (keys, lookup) in key_sets.items()
    }
    unnest_exprs = {}
    large_sets = sorted(
        (keys[0], name)
        for name, (keys, lookup) in key_sets.items()
        if not lookup.is_small
    )
    for leading_key, group in groupby(large_sets, lambda pair: pair[0]):
        related_sets = {name: key_sets[name] for _, name in group}
        if len(related_sets) > 1 and (
            nested_lookup := _build_nested_lookup(related_sets)
        ):
            nested_col = f"_nest_{len(unnest_exprs)}"
            lookups[nested_col] = _composite_group_key([leading_key]), nested_lookup
            for name, ((_, *other_keys), _) in related_sets.items():
                del lookups[name]
                map_key = _composite_group_key(other_keys) if other_keys else lit("")
                unnest_exprs.setdefault(nested_col, {})[name] = try_element_at(
                    col(nested_col)[name], map_key
                )
    return join_lookups(rows, lookups, unnest_exprs)


def with_group_stats(
    rows: DataFrame,
    value: str,
    groupings: Sequence[Grouping],
    parts: ArtifactStore = NO_OP_STORE,
) -> DataFrame:
    """Add to each row the statistics of ``value`` over all rows with the same keys, including the row itself.

    Null values are ignored: an all-null group has a count and sum of 0, and null for the other statistics.
    A row with a null key belongs to no group and gets nulls. Medians are exact.
    """
    stats_by_keys: dict[tuple[str, ...], list[tuple[str, str]]] = {}
    outputs = []
    for grouping in groupings:
        pairs = stats_by_keys.setdefault(grouping.keys, [])
        column = grouping.column or value
        for statistic, name in grouping.outputs.items():
            element = f"_set_{list(stats_by_keys).index(grouping.keys)}[{len(pairs)}]"
            is_integer_sum = statistic == "sum" and isinstance(
                rows.schema[column].dataType, IntegralType
            )
            sql_type = "bigint" if statistic == "count" or is_integer_sum else "double"
            outputs.append(expr(f"{sql_type}({element})").alias(name))
            pairs.append((column, statistic))

    stats_table = parts.partitioned(
        "group_statistics",
        "key_set",
        lambda: _build_statistics_table(rows, value, stats_by_keys),
    )
    key_sets = zip(
        stats_by_keys,
        Lookup.of_parts(stats_table, "key_set", range(len(stats_by_keys))),
    )
    return _with_key_set_stats(
        rows, {f"_set_{k}": key_set for k, key_set in enumerate(key_sets)}
    ).select(*rows.columns, *outputs)
