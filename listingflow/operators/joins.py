"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from listingflow.runtime import core_count, materialize

BROADCAST_BYTES_CONFIG_KEY = "spark.listingflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Keys that hold more than this fraction of the rows are salted, so at most 1 / fraction keys are salted.
_HOT_KEY_FRACTION = 0.001
_MIN_SALTS = 64
_KEY, _SALT = "_key", "_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with an upper bound on its in-memory size.

    The bound selects the join strategy: a broadcast join up to ``spark.listingflow.broadcastBytes``, and a
    shuffle join with salted hot keys above that.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` and estimate its size."""
        return cls.of_stored(materialize(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> Lookup:
        """Estimate the size of a DataFrame that is cheap to rescan, such as a stored table."""
        return cls(df, df.agg(_total_bytes(df)).first()[0] or 0)

    @classmethod
    def of_parts(
        cls, df: DataFrame, column: str, values: Iterable[str | int]
    ) -> list[Lookup]:
        """Split ``df`` into one lookup per given value of ``column``, dropping that column. One scan sizes them all."""
        split_values = list(values)
        sizes = dict(
            df.filter(col(column).isin(split_values))
            .groupBy(column)
            .agg(_total_bytes(df))
            .collect()
        )
        return [
            cls(df.filter(col(column) == value).drop(column), sizes.get(value, 0))
            for value in split_values
        ]

    def save(self, path: str) -> None:
        """Write the table to ``path`` as Parquet."""
        self.rows.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lookup:
        """Load a saved table from ``path``."""
        return cls.of_stored(spark.read.parquet(path))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    def parts(self, column: str, values: Iterable[str | int]) -> list[Lookup]:
        """Split the table like :meth:`of_parts`, skipping size estimation if it is already broadcastable."""
        if not self.is_small:
            return Lookup.of_parts(self.rows, column, values)
        return [
            Lookup(self.rows.filter(col(column) == value).drop(column), self.size_bytes)
            for value in values
        ]

    def renamed(self, *names: str) -> Lookup:
        """Return the same table with its columns renamed."""
        return Lookup(self.rows.toDF(*names), self.size_bytes)

    def attach(
        self,
        facts_df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        hot_keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table onto ``facts_df``: 'left', 'inner', 'left_semi' or 'left_anti'. Null keys never match.

        For a large table, hot keys are detected in ``facts_df``, or in ``hot_keys_from``, a cheaper table with
        the same keys.
        """
        if self.is_small:
            return facts_df.join(broadcast(self.rows), list(keys), how)
        [hot_hashes] = _find_hot_key_hashes(
            hot_keys_from or facts_df, [[col(key) for key in keys]]
        )
        return _salted_join(facts_df, self.rows, keys, how, hot_hashes)


def _total_bytes(df: DataFrame) -> Column:
    return expr(
        f"sum({' + '.join(_bytes_sql(f'`{field.name}`', field.dataType) for field in df.schema)})"
    )


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in a row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(_bytes_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16L + 8L * coalesce(array_size({value_sql}), 0)"
    if isinstance(data_type, AtomicType):
        return "8L"
    return f"16L + 8L * coalesce(length(string({value_sql})), 0)"


def join_lookups(
    facts_df: DataFrame,
    lookups: Mapping[str, tuple[Column, Lookup]],
    projections: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Left-join each (key, value) lookup on its key expression, adding one value column per entry.

    A single scan detects the hot keys for all large tables, which are joined first, while the rows are narrow.
    A column named in ``projections`` is replaced by its derived columns right after its join, so it is not
    carried through later shuffles.
    """

    def apply_projections(df: DataFrame, name: str) -> DataFrame:
        return (
            df.withColumns(projections[name]).drop(name)
            if name in (projections or {})
            else df
        )

    large_names = [name for name, (_, lookup) in lookups.items() if not lookup.is_small]
    result_df = facts_df
    for name, hot_hashes in zip(
        large_names,
        _find_hot_key_hashes(facts_df, [[lookups[name][0]] for name in large_names]),
    ):
        key, lookup = lookups[name]
        result_df = _salted_join(
            result_df.withColumn(_KEY, key),
            lookup.rows.toDF(_KEY, name),
            [_KEY],
            "left",
            hot_hashes,
        )
        result_df = apply_projections(result_df, name)
    for name, (key, lookup) in lookups.items():
        if name not in large_names:
            result_df = apply_projections(
                lookup.renamed(_KEY, name).attach(
                    result_df.withColumn(_KEY, key), [_KEY]
                ),
                name,
            )
    return result_df.drop(_KEY)


def _key_hash(key_cols: Sequence[Column]) -> Column:
    return xxhash64(*(column.cast("string") for column in key_cols))


def _find_hot_key_hashes(
    facts_df: DataFrame, keys: Sequence[Sequence[Column]]
) -> list[list[int]]:
    """Return the hashes of each join key's hot values from a bounded-size sketch; false positives are possible."""
    hashes_df = facts_df.select(
        *(_key_hash(key).alias(f"key_{i}") for i, key in enumerate(keys))
    )
    return (
        list(hashes_df.freqItems(hashes_df.columns, _HOT_KEY_FRACTION).first())
        if keys
        else []
    )


def _salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Shuffle-join ``facts_df`` to a table with few rows per key, spreading each hot key across all cores.

    Fact rows with hot keys are salted, and only their lookup rows are replicated once per salt. The salt is
    derived from a row's partition id and integer columns, such as its row number. Unlike a random salt, it is
    stable across task retries, and unlike a hash of the whole row it lets Spark prune unused string columns.
    """
    key_hash = _key_hash([col(key) for key in keys])
    is_hot = expr(f"{_SALT} IN ({', '.join(map(str, hot_hashes)) or 'NULL'})")
    num_salts = when(
        is_hot, max(_MIN_SALTS, core_count(facts_df.sparkSession))
    ).otherwise(1)
    row_hash = F.hash(
        spark_partition_id(),
        *(name for name, dtype in facts_df.dtypes if dtype in ("int", "bigint")),
    )
    salted_df = facts_df.withColumn(_SALT, key_hash).withColumn(
        _SALT, pmod(row_hash, num_salts)
    )
    replicated_df = lookup_df.withColumn(_SALT, key_hash).withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` if a key occurs twice; ``name`` says in the message what was checked."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).select(*keys).first()
    if duplicate is not None:
        raise ValueError(
            f"{table_name} holds the key {duplicate.asDict()} more than once"
        )


def join_one_to_one(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join DataFrames with unique keys. 'left' keeps the rows of the first one; 'full' keeps all rows.

    All inputs grow with the data, so none is broadcast; each is shuffled once, and the joins reuse that partitioning.
    """
    column_counts = Counter(
        column for df in dfs for column in df.columns if column not in keys
    )
    if duplicate_cols := sorted(
        name for name, count in column_counts.items() if count > 1
    ):
        raise ValueError(f"columns occur in more than one table: {duplicate_cols}")
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys), how), dfs
    )


def pack_numbers(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Pack numeric columns into one array of doubles; also return the expressions that unpack them.

    Spark disables whole-stage codegen for rows with over 100 fields, and then copies every field at every
    join. Pass-through columns are therefore far cheaper to carry through many joins as a single array.
    """
    packed_df = df.withColumn(
        output_col, expr(f"array({', '.join(f'double(`{c}`)' for c in columns)})")
    )
    dtypes = dict(df.dtypes)
    return packed_df.drop(*columns), {
        c: expr(f"cast({output_col}[{i}] AS {dtypes[c]})")
        for i, c in enumerate(columns)
    }
