"""Read Parquet tables as streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listingflow.runtime import core_count, estimated_bytes
from listingflow.sources.files import (
    exists,
    is_file,
    archive_existing_path,
    read_json,
    get_file_version,
    write_json,
)

DEFAULT_BATCHES = 3

_MIN_SLICE_BYTES = 64 << 10
_MAX_FILES_PER_CORE_AND_BATCH = 16


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    staging_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the columns in ``schema`` from a table, spreading its backlog over several micro-batches.

    A directory is monitored in place, so a restarted stream picks up newly arrived files. A single file
    cannot be read incrementally, so it is first split into slices under ``staging_dir``, once. Raises
    ``ValueError`` if that file has since changed, because new rows cannot be distinguished from old ones.
    """
    df = spark.read.schema(schema).parquet(path)
    if is_file(spark, path):
        path = _stage_slices_once(
            df, get_file_version(spark, path), staging_dir, batches
        )
        df = spark.read.schema(schema).parquet(path)
    target_files_per_batch = math.ceil(len(df.inputFiles()) / batches)
    files_per_batch = max(
        1,
        min(target_files_per_batch, _MAX_FILES_PER_CORE_AND_BATCH * core_count(spark)),
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _stage_slices_once(
    df: DataFrame, version: list[int], staging_dir: str, batches: int
) -> str:
    """Stage ``df`` as Parquet slices and return their directory.

    A marker file prevents completed slices from being rewritten, as the stream would treat them as new data.
    """
    spark = df.sparkSession
    slices_dir = f"{staging_dir}/slices"
    marker_path = f"{staging_dir}/sliced.json"
    if not exists(spark, marker_path):
        files_per_batch = min(
            core_count(spark), 1 + estimated_bytes(df) // (batches * _MIN_SLICE_BYTES)
        )
        df.repartition(batches * files_per_batch).write.parquet(
            archive_existing_path(spark, staging_dir, "slices")
        )
        write_json(spark, marker_path, {"batches": batches, "version": version})
    elif read_json(spark, marker_path).get("version") != version:
        raise ValueError(
            "the input file changed after it was streamed; deliver new rows as new files in a folder"
        )
    return slices_dir
