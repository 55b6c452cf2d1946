"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the available files in micro-batches and returns the table it maintains. A rerun with the same
``output_dir`` resumes from the checkpoint. Results do not depend on batching, arrival order or restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    log1p,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from listingflow.features.categories import (
    CODE_COLUMNS,
    MODEL_SMOOTHING,
    fill_missing_params,
)
from listingflow.features.listing import DEDUP_KEY
from listingflow.features.pictures import keypoints_per_file
from listingflow.features.wording import NULL_TEXT
from listingflow.features.words import tokenize_ad
from listingflow.functions.paths import file_key
from listingflow.functions.text import clean_text, fill_null_text
from listingflow.operators import encoders
from listingflow.operators.combine import union_tables
from listingflow.operators.tfidf import term_counts
from listingflow.plans.encodings import fit_and_save_target_encoder
from listingflow.plans.ingest import check_ads, delivered_ads
from listingflow.runtime import map_concurrently, materialize
from listingflow.schema import (
    ACTIVE_SPLITS,
    AD_SCHEMA,
    CATEGORIES,
    LABEL,
    SPLITS,
    TEXT_COLUMNS,
)
from listingflow.sources import archives, pictures
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import table_path
from listingflow.streaming.sinks import route_stream, upsert_stream
from listingflow.streaming.sources import stream_table

_STORED_AD_SCHEMA = StructType([*AD_SCHEMA, StructField("row_no", LongType())])


def _read_table_stream(
    output: JobOutput,
    data_dir: str,
    table: str,
    schema: StructType | str,
    job_name: str,
) -> DataFrame:
    return stream_table(
        output.spark,
        table_path(data_dir, table),
        schema,
        output.path(f"staging/{job_name}/{table}"),
    )


def _read_ads_stream(
    output: JobOutput,
    data_dir: str,
    splits: Sequence[str],
    columns: Sequence[str],
    job_name: str,
) -> DataFrame:
    schema = StructType([_STORED_AD_SCHEMA[column] for column in columns])
    streams = map_concurrently(
        output.spark,
        lambda split: _read_table_stream(
            output, data_dir, f"ads_{split}", schema, job_name
        ),
        splits,
    )
    return union_tables(dict(zip(splits, streams)), "split")


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each incoming CSV file into the ads table exactly once, and quarantine invalid records."""
    output = JobOutput(spark, output_dir)
    job_name = "deliveries"
    checked_df = check_ads(
        _read_table_stream(
            output, data_dir, "ad_archives", archives.FILE_SCHEMA, job_name
        )
    )
    tables = route_stream(
        checked_df,
        output.path(job_name),
        {"ads": delivered_ads, "quarantine": archives.quarantined},
    )
    return tables["ads"].select(
        "file_name",
        "record_no",
        "split",
        "item_id",
        "user_id",
        "description",
        "price",
        "activation_date",
    )


def stream_first_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate active ads by ad and price, keeping the row with the lowest row_no and the occurrence count."""
    output = JobOutput(spark, output_dir)
    job_name = "first_listings"
    value_cols = ["row_no", "activation_date", "title"]
    grouped_by_key = _read_ads_stream(
        output, data_dir, ["train_active"], [*DEDUP_KEY, *value_cols], job_name
    ).groupBy(*DEDUP_KEY)
    deduplicated_df = grouped_by_key.agg(
        F.min(struct(*value_cols)).alias("first"), count("*").alias("copies")
    )
    output_cols = [
        "first.row_no",
        "user_id",
        "item_id",
        "price",
        "first.activation_date",
        "first.title",
        "copies",
    ]
    return upsert_stream(
        deduplicated_df.select(*output_cols), DEDUP_KEY, output.path(job_name)
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of active ads and of those with a price. Late-arriving rows are never dropped."""
    output = JobOutput(spark, output_dir)
    job_name = "daily_counts"
    ads_df = _read_ads_stream(
        output, data_dir, ACTIVE_SPLITS, ["activation_date", "price"], job_name
    )
    grouped_by_date = ads_df.filter(isnotnull("activation_date")).groupBy(
        "activation_date"
    )
    counts_df = grouped_by_date.agg(
        count("*").alias("ad_rows"), count("price").alias("day_ads_sum")
    )
    return upsert_stream(counts_df, ["activation_date"], output.path(job_name))


def stream_seller_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running log price and text length aggregates per seller."""
    output = JobOutput(spark, output_dir)
    job_name = "seller_totals"
    ads_df = _read_ads_stream(
        output,
        data_dir,
        ["train_active"],
        ["user_id", "price", "title", "description"],
        job_name,
    )
    totals_df = ads_df.groupBy("user_id").agg(
        count("*").alias("ad_rows"),
        count("price").alias("priced_rows"),
        coalesce(F.sum(log1p("price")), lit(0.0)).alias("user_ad_sum"),
        avg(log1p("price")).alias("user_price_mean"),
        F.sum(length(clean_text("description", NULL_TEXT))).alias(
            "user_len_description_sum"
        ),
        F.sum(length(fill_null_text("title"))).alias("user_len_title_sum"),
    )
    return upsert_stream(totals_df, ["user_id"], output.path(job_name))


def stream_target_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain label statistics per category value, and return them with the resulting target encodings.

    Each batch changes the prior and therefore every encoding, so encodings are computed on read instead of stored.
    """
    output = JobOutput(spark, output_dir)
    job_name = "label_statistics"
    ads_df = fill_missing_params(
        _read_ads_stream(output, data_dir, ["train"], [*CATEGORIES, LABEL], job_name)
    )
    updates_df = encoders.label_statistics(ads_df, CATEGORIES, LABEL)
    stats_df = materialize(
        upsert_stream(updates_df, encoders.CATEGORY, output.path(job_name))
    )
    prior = stats_df.selectExpr("sum(n * label_mean) / sum(n)").first()[0]
    return stats_df.withColumn(
        "code", encoders.target_code(lit(prior), MODEL_SMOOTHING)
    )


def stream_encode_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode incoming ads with a saved target encoder. A restart reuses the encoder from the first run."""
    output = JobOutput(spark, output_dir)
    job_name = "encoded_listings"
    if output.has("target_encoder/settings.json"):
        encoder = encoders.CategoryEncoder.load(spark, output.path("target_encoder"))
    else:
        encoder = fit_and_save_target_encoder(spark, data_dir, output)
    ads_df = _read_ads_stream(
        output, data_dir, ["test_active"], ["row_no", "item_id", *CATEGORIES], job_name
    )

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        return encoder.transform(fill_missing_params(batch_df)).select(
            "row_no", "item_id", *CODE_COLUMNS
        )

    return route_stream(ads_df, output.path(job_name), {"codes": encode_batch})["codes"]


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_count: int = 5,
) -> DataFrame:
    """Update the word embedding vocabulary. Rare words are also stored, as they may reach ``min_count`` later."""
    output = JobOutput(spark, output_dir)
    job_name = "word_counts"
    tokens_df = _read_ads_stream(
        output, data_dir, SPLITS, TEXT_COLUMNS, job_name
    ).select(tokenize_ad().alias("words"))
    counts_df = term_counts(tokens_df, "words").selectExpr(
        "term AS word", "total_count AS word_count", "doc_count"
    )
    return upsert_stream(counts_df, ["word"], output.path(job_name)).filter(
        col("word_count") >= min_count
    )


def stream_image_keypoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the keypoints in incoming images without reprocessing completed files."""
    output = JobOutput(spark, output_dir)
    job_name = "arrived_keypoints"
    files_df = _read_table_stream(
        output, data_dir, "image_files", pictures.FILE_SCHEMA, job_name
    ).filter(pictures.is_image_path())

    def count_keypoints(batch_df: DataFrame) -> DataFrame:
        counts_df = pictures.transform_in_batches(
            pictures.to_image_df(batch_df, lit(job_name)), keypoints_per_file
        )
        return counts_df.select(
            "file_path", file_key("file_path").alias("file_key"), "keypoints"
        )

    return route_stream(files_df, output.path(job_name), {"counts": count_keypoints})[
        "counts"
    ]
