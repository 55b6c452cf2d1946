"""Parquet folders bucketed and sorted by a join key, so that joins on it need no shuffle.

Spark keeps a table's bucket spec in its catalog. Here it is stored in the folder instead, and a catalog entry exists
only while writing or opening the table. A folder can therefore be moved, and read by any session, without a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingflow.sources.files import (
    exists,
    glob_basenames,
    qualify_path,
    read_json,
    write_json,
)

_BUCKET_SPEC_FILE = "_buckets.json"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files in place."""
    table_name = f"listingflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, partition_by: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write Parquet partitioned by ``partition_by``, with one sorted file per non-empty bucket in each partition."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.partitionBy(partition_by)
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_external_table(spark := df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
    for partition in glob_basenames(spark, f"{path}/*=*"):
        write_json(
            spark,
            f"{path}/{partition}/{_BUCKET_SPEC_FILE}",
            {"keys": list(keys), "buckets": num_buckets},
        )


def bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the bucket count of a partition folder, or None for unbucketed Parquet."""
    return (
        read_json(spark, f"{folder}/{_BUCKET_SPEC_FILE}")["buckets"]
        if exists(spark, f"{folder}/{_BUCKET_SPEC_FILE}")
        else None
    )


def read_bucketed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a partition folder with its bucketing visible to the planner, or as plain Parquet if it is unbucketed."""
    if not bucket_count(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    bucket_spec = read_json(spark, f"{folder}/{_BUCKET_SPEC_FILE}")
    keys = ", ".join(f"`{key}`" for key in bucket_spec["keys"])
    location = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {bucket_spec['buckets']} BUCKETS LOCATION '{location}'"
        )
        # This always-true filter is a workaround. Without it, Spark 4.1 concatenates the columnar batches of bucketed
        # scans in a union, but plans as if matching buckets had been merged.
        return spark.table(table_name).filter(F.hash(*bucket_spec["keys"]) >= -(2**31))
