"""Tests for ingesting delivered CSV files. The malformed files here are synthetic."""

import csv
import io
import random
import zipfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructType

from listingflow.plans import ingest, streams
from listingflow.schema import AD_SCHEMA
from listingflow.sources import archives, records
from listingflow.sources.csv import NULL_MARKERS, read_csv, write_csv
from tests.helpers import read_pandas

DIRTY_CSV = (
    "price,item_id,description,activation_date,item_seq_number\r\n"
    '1.5,a,"two\r\nlines, ""quoted"" \\",2024-02-29,7\r\n'
    "NA,b, lone\rreturn ,,\n"
    '1e3,c,"",null,-0\n'
    "1,d,too,few\n"
    "\n"
    "oops,N/A,no id and no number,2024-01-01,1\n"
    "12d,e,x,2024-01-01,1\n"
    "1e999,f,x,2024-01-01,1\n"
    "1,g,x,2023-02-29,1\n"
    "1,h,x,2024-1-1,1\n"
    "1,i,x,2024-01-01,1.0\n"
    "1,j,x,2024-01-01,3000000000\n"
    '2,k,"""",2024-01-01,1'
)


def zip_csv(text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("ads.csv", text)
    return buffer.getvalue()


FILES = {
    "train_active_1.csv": DIRTY_CSV.encode(),
    "test_2.csv.zip": zip_csv("\N{BYTE ORDER MARK}item_id\nz\nz\n"),
    "test_3.csv": b"item_id,price\n",
    "test_4.csv.zip": zip_csv(DIRTY_CSV)[:-30],
    "test_5.csv.zip": zip_csv(DIRTY_CSV).replace(b"oops", b"OOPS"),
}


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in {**FILES, "notes.txt": b"not a delivery"}.items():
        (tmp_path / "in" / name).write_bytes(content)
    return archives.list_delivery_files(spark, tmp_path / "in")


def test_load_report_counts_only_first_error_per_record(files):
    assert sorted(
        map(tuple, archives.build_load_report(ingest.check_ads(files)).collect())
    ) == [
        ("test_2.csv.zip", True, 2, 2, 0, 0, 0),
        ("test_3.csv", True, 0, 0, 0, 0, 0),
        ("test_4.csv.zip", False, 0, 0, 0, 0, 0),
        ("test_5.csv.zip", False, 0, 0, 0, 0, 0),
        ("train_active_1.csv", True, 13, 4, 2, 1, 6),
    ]


def test_load_casts_valid_records_quarantines_invalid_and_is_idempotent(
    spark, files, tmp_path
):
    columns = ["item_id", "description", "price", "activation_date", "title"]
    for _ in range(2):
        ads_df = ingest.load_deliveries(files, tmp_path / "out", columns)
    assert sorted(map(tuple, ads_df.collect())) == [
        ("test_2.csv.zip", 1, "test", "z", None, None, None, None),
        ("test_2.csv.zip", 2, "test", "z", None, None, None, None),
        (
            "train_active_1.csv",
            1,
            "train_active",
            "a",
            'two\r\nlines, "quoted" \\',
            1.5,
            date(2024, 2, 29),
            None,
        ),
        (
            "train_active_1.csv",
            2,
            "train_active",
            "b",
            " lone\rreturn ",
            None,
            None,
            None,
        ),
        ("train_active_1.csv", 3, "train_active", "c", None, 1000.0, None, None),
        (
            "train_active_1.csv",
            13,
            "train_active",
            "k",
            '"',
            2.0,
            date(2024, 1, 1),
            None,
        ),
    ]
    quarantine = set(
        map(tuple, spark.read.parquet(str(tmp_path / "out/quarantine")).collect())
    )
    assert len(quarantine) == 11
    assert ("train_active_1.csv", 4, "wrong_width", "1,d,too,few") in quarantine
    assert ("test_4.csv.zip", 0, "unreadable_archive", None) in quarantine


def test_chunked_archive_read_preserves_record_numbers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_CHUNK_BYTES", 300)
    (tmp_path / "train_active.csv.zip").write_bytes(
        zip_csv("title,item_id\n" + "".join(f'"a\nb",{k}\n' for k in range(1, 901)))
    )
    assert "content" not in archives.list_delivery_files(spark, tmp_path).columns
    loaded = (
        ingest.load_delivery_folder(spark, tmp_path)
        .select("split", "record_no", "item_id", "title")
        .collect()
    )
    assert sorted(loaded) == [
        ("train_active", k, str(k), "a\nb") for k in range(1, 901)
    ]


def validate_parallel_and_serial(spark, folder):
    contents = [(path.name, path.read_bytes()) for path in folder.glob("*.csv*")]
    sources = archives.list_delivery_files(spark, folder), spark.createDataFrame(
        contents, archives.FILE_SCHEMA
    )
    return [
        sorted(ingest.check_ads(files_df).collect(), key=lambda row: row[:2])
        for files_df in sources
    ]


@pytest.mark.parametrize("range_bytes", ["7", "100"])
def test_byte_range_read_matches_serial_record_numbers_and_errors(
    spark, files, tmp_path, configure, range_bytes
):
    rng = random.Random(1)
    symbols = ["\n", "\r\n", '"', '""', ",", "я", "😀", "1"]
    texts = ["", "item_id", "\n\n", '"item\n_id",item_id\n1,2\n']
    texts += [
        "title,item_id\n" + "".join(rng.choices(symbols, k=150)) for _ in range(4)
    ]
    for file_no, text in enumerate(texts, 10):
        (tmp_path / f"in/train_{file_no}.csv").write_bytes(text.encode())
    configure({records.RANGE_SETTING: range_bytes})
    parallel, serial = validate_parallel_and_serial(spark, tmp_path / "in")
    assert parallel == serial and len(serial) > 80


def test_uncompressed_file_is_read_in_parallel(spark, tmp_path):
    ads = [(str(k), f'line\r\n"{k}",\n' * (k % 9 + 1)) for k in range(1, 15_001)]
    with (tmp_path / "train.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("item_id", "title"), *ads])
    schema = StructType([AD_SCHEMA["item_id"], AD_SCHEMA["title"]])
    df = archives.scan_csv(spark, tmp_path / "train.csv", schema, "item_id")
    actual = sorted(
        df.select("record_no", "item_id", "title", spark_partition_id()).collect()
    )
    assert [row[:3] for row in actual] == [
        (record_no, *ad) for record_no, ad in enumerate(ads, 1)
    ]
    assert len({row[3] for row in actual}) >= min(
        8, spark.sparkContext.defaultParallelism
    )

    (tmp_path / "test.csv").write_text("item_id,title\n1,a\n2\n")
    with pytest.raises(Exception, match="record 2 of test.csv: wrong_width"):
        archives.scan_csv(spark, tmp_path / "test.csv", schema, "item_id").collect()


def test_unbalanced_quote_does_not_buffer_rest_of_file(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 50)
    monkeypatch.setattr(records, "_READ_BYTES", 8)
    configure({records.RANGE_SETTING: "90"})
    (tmp_path / "train.csv").write_text(
        'item_id,title\n1,яяяяя\n2,5" disk\n' + "3,x\n" * 99 + '4,7" disk\n5,last'
    )
    parallel, serial = validate_parallel_and_serial(spark, tmp_path)
    assert (
        parallel == serial
        and parallel[2].record.startswith('2,5" disk')
        and len(parallel[2].record) <= 50
    )
    assert [row.fault or row.title for row in parallel[1:]] == [
        "яяяяя",
        archives.OVERSIZED_RECORD,
        "last",
    ]


def reference_valid_records(data_dir):
    parsers = {
        DoubleType(): float,
        IntegerType(): int,
        DateType(): date.fromisoformat,
        StringType(): str,
    }
    for name, content in read_pandas(data_dir, "ad_archives").itertuples(index=False):
        if name.endswith(".zip"):
            if not zipfile.is_zipfile(io.BytesIO(content)):
                continue
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.namelist()[0])
        header, *rows = csv.reader(io.StringIO(content.decode(), newline=""))
        for record_no, fields in enumerate(rows, 1):
            try:
                raw = {
                    key: text
                    for key, text in zip(header, fields, strict=True)
                    if text not in NULL_MARKERS
                }
                ad = {
                    f.name: parsers[f.dataType](raw[f.name]) if f.name in raw else None
                    for f in AD_SCHEMA
                }
            except ValueError:
                continue
            if ad["item_id"] is not None:
                yield {
                    "file_name": name,
                    "record_no": record_no,
                    "split": name.rsplit("_", 1)[0],
                    **ad,
                }


@pytest.mark.parametrize(
    "job", [ingest.ingest_listing_archives, streams.stream_ingest_archives]
)
def test_loaded_sample_deliveries_match_stdlib_csv_reference(spark, data_dir, job):
    loaded_df = job(spark, data_dir)
    expected = [
        tuple(ad[name] for name in loaded_df.columns)
        for ad in reference_valid_records(data_dir)
    ]
    assert sorted(map(tuple, loaded_df.collect())) == sorted(expected)


def test_load_report_counts_match_reference(spark, data_dir):
    valid_counts = Counter(ad["file_name"] for ad in reference_valid_records(data_dir))
    report = ingest.archive_load_report(spark, data_dir).collect()
    assert len(report) == len(read_pandas(data_dir, "ad_archives"))
    for row in report:
        assert row.good == valid_counts[row.file_name]
        assert (
            row.records == row.good + row.wrong_width + row.missing_id + row.bad_value
        )


def test_plain_csv_round_trip(spark, tmp_path):
    rows = [(1, ' a "b",\nc\\ ', 0.1), (2, None, None), (3, "NA", 1e-9)]
    df = spark.createDataFrame(rows, "id int, text string, value double")
    write_csv(df, tmp_path / "out")
    assert (
        sorted(
            read_csv(spark, tmp_path / "out", df.schema, null_markers=[""]).collect()
        )
        == rows
    )
    assert (
        sorted(read_csv(spark, tmp_path / "out", df.schema).collect())[2].text is None
    )


def test_partition_count_scales_with_archive_size(spark, tmp_path, monkeypatch):
    with zipfile.ZipFile(tmp_path / "prices.csv.zip", "w") as archive:
        archive.writestr("prices.csv", "item,price\n" + "a,1.5\n" * 1_000)
    monkeypatch.setattr(archives, "_ZIPPED_BYTES_PER_TASK", 100)
    df = archives.scan_csv(
        spark, str(tmp_path), StructType.fromDDL("item string, price double"), "item"
    )
    assert df.rdd.getNumPartitions() >= 60 and df.count() == 1_000
