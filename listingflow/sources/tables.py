"""Readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from listingflow.operators.combine import union_tables
from listingflow.operators.joins import Lookup
from listingflow.runtime import map_concurrently
from listingflow.schema import SPLITS

# Name of the prediction file that lists the ads required in a submission.
TEMPLATE = "template"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def with_picture_columns(ads: DataFrame) -> DataFrame:
    """Add missing image columns with a default of 0, for tables such as the active-ad dumps."""
    defaults = {"image": "0", "image_top_1": 0.0}
    return ads.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in ads.columns
        }
    )


def read_ads(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Union the ads tables for ``splits``, recording each row's source in the ``split`` column.

    The active-ad dumps have no image columns, so both default to 0. The label is null outside the train split.
    """
    split_dfs = map_concurrently(
        spark, lambda split: read_table(spark, data_dir, f"ads_{split}"), splits
    )
    return union_tables(
        dict(zip(splits, map(with_picture_columns, split_dfs))), "split"
    )


def in_split(*splits: str) -> Column:
    """Return a predicate that filters the unioned ads by split, pruning the scans of all other splits."""
    return col("split").isin(*splits)


def split_rank() -> Column:
    """Return a sort key for the splits: train, test, then the two active-ad dumps."""
    return array_position(lit(list(SPLITS)), col("split"))


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pretrained word vectors as ``word`` and ``embedding`` columns."""
    return read_table(spark, data_dir, "word_vectors").select("word", "embedding")


def read_stop_words(spark: SparkSession, data_dir: str) -> Lookup:
    """Read the lowercase stop words as a lookup table."""
    return Lookup.of_stored(read_table(spark, data_dir, "stop_words").select("word"))


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct item_ids in the submission template."""
    predictions_df = read_table(spark, data_dir, "prediction_files")
    return (
        predictions_df.filter(col("file_name") == TEMPLATE).select("item_id").distinct()
    )
