"""List, read and write raw files inside tasks, for formats that Spark's readers cannot stream.

A file is identified by its ``store``, such as ``hdfs://host:8020/``, and its ``path`` from the store's root. Tasks
access stores through PyArrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from listingflow.runtime import core_count
from listingflow.sources.files import split_store_path

_LISTING_SCHEMA = "store string, path string, size_bytes long"


def open_filesystem(store: str) -> fs.FileSystem:
    """Return a filesystem that resolves paths from the root of ``store``."""
    file_system, root = fs.FileSystem.from_uri(store.replace("s3a://", "s3://"))
    return fs.SubTreeFileSystem(root, file_system) if root.strip("/") else file_system


def _expand_listing(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row with a null size by its file's metadata or, for a directory, by its entries."""
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for row in batch.filter(batch["size_bytes"].is_null()).to_pylist():
            file_system = open_filesystem(row["store"])
            entries = [file_system.get_file_info(row["path"])]
            if not entries[0].is_file:
                entries = file_system.get_file_info(
                    fs.FileSelector(row["path"], recursive=recursive)
                )
            rows = [
                {**row, "path": "/" + entry.path.lstrip("/"), "size_bytes": entry.size}
                for entry in entries
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Recursively list the store, path and size_bytes of the files in ``roots``, including empty files.

    The listing is distributed across tasks by subdirectory and is never collected to a single node.
    """
    listing_df = spark.createDataFrame(
        [(*split_store_path(spark, root), None) for root in roots], _LISTING_SCHEMA
    )
    for recursive in (False, True):
        listing_df = listing_df.repartition(core_count(spark), "path").mapInArrow(
            partial(_expand_listing, recursive), _LISTING_SCHEMA
        )
    return listing_df.filter("size_bytes IS NOT NULL")
