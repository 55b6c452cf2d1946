"""Ingestion jobs for delivered files and the four ads tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, log1p, regexp_extract

from listingflow.features.listing import (
    REPOST_COUNT_COLUMN,
    deduplicate_ads,
    with_repost_count,
)
from listingflow.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    repartition_if_small,
)
from listingflow.schema import AD_KEY, AD_SCHEMA, LABEL, MODEL_SPLITS, ROW_KEY
from listingflow.sources import archives
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_ads, read_table


def check_ads(files_df: DataFrame) -> DataFrame:
    """Parse delivered files and validate their records against the ad schema."""
    return archives.validate_records(files_df, AD_SCHEMA, "item_id")


def delivered_ads(
    checked: DataFrame, columns: Sequence[str] = tuple(AD_SCHEMA.names)
) -> DataFrame:
    """Return the valid records, deriving the split from the file name without its numeric suffix and extension."""
    split = regexp_extract("file_name", r"\A(.*?)(_\d+)?\.csv", 1).alias("split")
    return archives.get_valid_records(checked).select(
        "file_name", "record_no", split, *columns
    )


def load_deliveries(
    files_df: DataFrame,
    output_dir: str | None = None,
    columns: Sequence[str] = tuple(AD_SCHEMA.names),
) -> DataFrame:
    """Write valid records to the 'ads' table and invalid records to 'quarantine', and return the ads.

    All fields are validated, regardless of which ``columns`` are selected. A rerun overwrites both tables.
    """
    output = JobOutput(files_df.sparkSession, output_dir)
    checked_df = materialize(check_ads(repartition_if_small(files_df, "file_name")))
    ads_df, _ = run_concurrently(
        files_df.sparkSession,
        lambda: output.table("ads", delivered_ads(checked_df, columns), ["split"]),
        lambda: output.table("quarantine", archives.quarantined(checked_df)),
    )
    return ads_df


def load_delivery_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`load_deliveries` on the files in a folder, such as full table dumps named '<split>.csv.zip'."""
    return load_deliveries(archives.list_delivery_files(spark, folder), output_dir)


def ingest_listing_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = tuple(AD_SCHEMA.names),
) -> DataFrame:
    """Load the zipped and plain CSV files in ad_archives into a typed table, quarantining invalid records."""
    return load_deliveries(
        read_table(spark, data_dir, "ad_archives"), output_dir, columns
    )


def archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records and errors by type for each file, to check a delivery before loading it."""
    return archives.build_load_report(
        check_ads(
            repartition_if_small(
                read_table(spark, data_dir, "ad_archives"), "file_name"
            )
        )
    )


def combine_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the four ads tables, count each seller's reposts, and keep the first row per ad and price."""
    output_cols = [
        *ROW_KEY,
        "user_id",
        "price",
        "activation_date",
        "image",
        "image_top_1",
        LABEL,
    ]
    ads_df = with_repost_count(
        read_ads(spark, data_dir).select(*output_cols, "description")
    )
    return JobOutput(spark, output_dir).table(
        "combined",
        deduplicate_ads(ads_df.select(*output_cols, REPOST_COUNT_COLUMN)),
        ["split"],
    )


def feature_block_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "base_*",
) -> DataFrame:
    """Write four basic feature blocks per split, then load and join those whose name matches ``pattern``."""
    ads_df = read_ads(spark, data_dir, MODEL_SPLITS)
    blocks = {
        "base_price": ads_df.filter(isnotnull("price")).select(
            *AD_KEY, log1p("price").alias("log_price")
        ),
        "base_seq": ads_df.select(*AD_KEY, log1p("item_seq_number").alias("log_seq")),
        "base_text": ads_df.select(*AD_KEY, "title", "description"),
        "extra_place": ads_df.select(*AD_KEY, "region", "city"),
    }
    store = JobOutput(spark, output_dir).blocks
    map_concurrently(spark, lambda name: store.write(name, blocks[name]), blocks)
    return store.load(pattern)
