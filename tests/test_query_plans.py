"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.types import StructType

from listingflow import runtime
from listingflow.features import words
from listingflow.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from listingflow.plans import encodings, pictures, predictions, tabular, text
from listingflow.sources.archives import scan_csv
from listingflow.sources.tables import read_ads
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def inputs_count_as_large(monkeypatch):
    monkeypatch.setattr(runtime, "_SMALL_BYTES_PER_CORE", 0)


def find_shuffle_partitionings(plan):
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    "job",
    [
        tabular.listing_flags,
        tabular.text_length_stats,
        tabular.char_class_counts,
        tabular.symbol_counts,
        tabular.word_usage_counts,
        tabular.price_median_impute,
        tabular.group_price_stats,
        encodings.target_encode,
        encodings.oof_target_encode,
        encodings.holdout_split,
        encodings.kfold_assign,
        text.social_tokens,
    ],
)
def test_ad_plans_have_no_shuffle_or_python_udf(spark, tiny_dir, job):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert "FileScan parquet" in plan and not find_shuffle_partitionings(plan)
    assert "Python" not in plan and "Arrow" not in plan


def test_images_are_decoded_once_without_shuffle(spark, tiny_dir):
    plan = get_physical_plan(pictures.image_folder_scan(spark, tiny_dir))
    assert not find_shuffle_partitionings(plan) and plan.count("measure_pictures(") == 1


def test_lookup_joins_allow_pruning_text_columns(spark, tiny_dir, at_any_size):
    assert "description#" not in get_physical_plan(
        encodings.target_encode(spark, tiny_dir)
    )


def test_large_feature_table_lookups_use_partition_pruning(spark, tiny_dir, configure):
    configure(
        {BROADCAST_BYTES_CONFIG_KEY: "-1", "spark.sql.maxMetadataStringLength": "1000"}
    )
    plan = get_physical_plan(tabular.tree_sentinel_fill(spark, tiny_dir))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "group_statistics" in line
    ]
    partitions = [
        int(re.search(r"PartitionFilters: \[[^\]]*key_set#\d+ = (\d+)", scan)[1])
        for scan in scans
    ]
    assert sorted(partitions) == list(range(21))
    assert len(re.findall(r"[ \[]user_id#\d+ AS _key", plan)) == 1


def test_word_id_lookup_does_not_shuffle(spark, tiny_dir):
    ads_df = read_ads(spark, tiny_dir, ["train"])
    assert not find_shuffle_partitionings(
        get_physical_plan(
            words.description_sequences(ads_df, words.fit_word_index(ads_df))
        )
    )


def test_filtered_csv_scan_parses_records_once(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("item,price\na,1.5\nb,7\n")
    filtered_df = scan_csv(
        spark, str(tmp_path), StructType.fromDDL("item string, price double"), "item"
    ).filter("price > 2")
    assert (
        str(filtered_df._jdf.queryExecution().optimizedPlan()).count(
            "regexp_extract_all(concat(record#"
        )
        == 1
    )
    assert filtered_df.select("record_no", "item", "price").collect() == [(2, "b", 7.0)]


def test_row_range_filter_is_pushed_down(spark, tiny_dir):
    assert "GreaterThanOrEqual(row_no" in get_physical_plan(
        text.corpus_row_range(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        encodings.expanding_mean_encode,
        encodings.encoder_cv_summary,
        predictions.prediction_auc,
        predictions.prediction_correlation,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, tiny_dir, job):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert (
        "SinglePartition" not in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )
