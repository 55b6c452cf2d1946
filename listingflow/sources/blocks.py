"""Named feature blocks, partitioned by split and joined by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from listingflow.operators.joins import join_one_to_one, require_unique
from listingflow.schema import AD_KEY
from listingflow.sources.buckets import bucket_count, read_bucketed, write_bucketed
from listingflow.sources.files import (
    CreatedPathTracker,
    exists,
    archive_existing_path,
    glob_basenames,
    move,
    read_json,
    write_json,
)

_SCHEMA_FILE = "_schema.json"
# The value Spark uses for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Combine = Callable[[list[DataFrame]], DataFrame]


class BlockStore:
    """A folder with one Parquet table per block, partitioned by the first key column and bucketed by the others.

    All blocks in a store share the same bucketing. Each block is shuffled once, on write, after which any
    number of blocks can be joined without a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = AD_KEY):
        self.spark = spark
        self.folder = str(folder)
        self.keys = list(keys)

    @cached_property
    def buckets(self) -> int:
        """The bucket count of the stored blocks, or the number of shuffle partitions for a new store."""
        paths = (f"{self.folder}/{name}" for name in self.names())
        counts = (
            bucket_count(self.spark, f"{path}/{partition}")
            for path in paths
            for partition in self._parts(path)
        )
        return next(
            filter(None, counts),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def _parts(self, path: str) -> list[str]:
        return glob_basenames(self.spark, f"{path}/*=*")

    def _per_split(
        self, paths: Sequence[str], combine: Combine = lambda blocks: blocks[0]
    ) -> DataFrame:
        split_col = self.keys[0]
        schemas = [
            StructType.fromJson(read_json(self.spark, f"{path}/{_SCHEMA_FILE}"))
            for path in paths
        ]

        def read_partition(folder: str, schema: StructType) -> DataFrame:
            data_schema = StructType(
                [field for field in schema if field.name != split_col]
            )
            if exists(self.spark, folder):
                return read_bucketed(self.spark, folder, data_schema)
            return self.spark.createDataFrame([], data_schema).limit(0)

        def combine_partition(partition: str) -> DataFrame:
            value = partition.partition("=")[2]
            literal = lit(None if value == _NULL_PARTITION else unquote(value)).cast(
                schemas[0][split_col].dataType
            )
            blocks = [
                read_partition(f"{path}/{partition}", schema)
                for path, schema in zip(paths, schemas)
            ]
            return combine(blocks).select(literal.alias(split_col), "*")

        partitions = sorted({name for path in paths for name in self._parts(path)}) or [
            f"{split_col}={_NULL_PARTITION}"
        ]
        return reduce(DataFrame.union, map(combine_partition, partitions))

    def write(self, name: str, block: DataFrame) -> DataFrame:
        """Overwrite only the split partitions present in ``block`` and return the stored block.

        The block is computed once. If it has duplicate keys, it is rejected and nothing is stored. Each partition is
        committed only once it is fully written, and the previous version is archived in ``_earlier``.
        """
        tracker = CreatedPathTracker(self.spark)
        staging_dir = tracker.claim(f"{self.folder}/_staging-{uuid.uuid4().hex}")
        staged_path = f"{staging_dir}/block"
        try:
            write_bucketed(
                block, staged_path, self.keys[0], self.keys[1:], self.buckets
            )
            write_json(
                self.spark, f"{staged_path}/{_SCHEMA_FILE}", block.schema.jsonValue()
            )
            require_unique(self._per_split([staged_path]), self.keys, f"block {name!r}")
            for entry in (*self._parts(staged_path), _SCHEMA_FILE):
                move(
                    self.spark,
                    f"{staged_path}/{entry}",
                    archive_existing_path(self.spark, self.folder, f"{name}/{entry}"),
                )
        finally:
            tracker.discard(staging_dir)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read one block with the schema it was written with, even if it has no rows."""
        return self._per_split([f"{self.folder}/{name}"])

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted block names that match a glob pattern."""
        return [
            name
            for name in glob_basenames(self.spark, f"{self.folder}/{pattern}")
            if not name.startswith("_")
        ]

    def combined(self, names: Sequence[str], combine: Combine) -> DataFrame:
        """Apply ``combine`` to the named blocks within each split and union the results.

        ``combine`` receives the blocks without the partition column. Joins on the remaining keys need no shuffle.
        """
        return self._per_split([f"{self.folder}/{name}" for name in names], combine)

    def load(self, pattern: str = "*") -> DataFrame:
        """Return the full outer join of the matching blocks: one row per key, with nulls where a block lacks it."""
        names = self.names(pattern)
        if not names:
            raise FileNotFoundError(f"no block in {self.folder} matches {pattern!r}")

        def join_blocks(blocks: list[DataFrame]) -> DataFrame:
            # A full outer join would lose the bucket partitioning; a union of the keys plus left joins preserves it.
            keys = reduce(
                DataFrame.union, (block.select(*self.keys[1:]) for block in blocks)
            ).distinct()
            return join_one_to_one([keys, *blocks], self.keys[1:])

        return self.combined(names, join_blocks)
