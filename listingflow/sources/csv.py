"""Read and write CSV files with a header, quotes escaped by doubling, and multiline fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

# Strings that represent a missing value in delivered files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replace_null_markers(
    text: Column, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace values listed in ``null_markers`` with null."""
    return when(~text.isin(*null_markers), text)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read trusted files whose header lists the columns of ``schema`` in order. Fail on any invalid record.

    For zipped or dirty deliveries see :mod:`listingflow.sources.archives`.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), schema=string_schema).select(
        [
            replace_null_markers(col(f.name), null_markers)
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a folder of CSV files, one per task and each with a header."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(str(path))
