"""Streaming jobs must produce the same table regardless of micro-batch boundaries and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listingflow.plans import streams, streams_sql
from listingflow.streaming import sinks
from listingflow.streaming.sources import stream_table
from tests.helpers import assert_matches_sql, column


def crash_once_after_batch(monkeypatch, batch_no):
    """Fail once after a batch is written but before Spark commits it, when a retry could duplicate rows."""
    original_write = sinks.BatchTable.write
    pending_failures = {batch_no}

    def write_then_crash(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id in pending_failures:
            pending_failures.clear()
            raise ConnectionError("made-up failure")

    monkeypatch.setattr(sinks.BatchTable, "write", write_then_crash)


@pytest.mark.parametrize(
    ("job", "statement", "key"),
    [
        (streams.stream_seller_totals, streams_sql.SELLER_TOTALS, "user_id"),
        (streams.stream_encode_listings, streams_sql.ENCODED_STREAM_ADS, "row_no"),
    ],
    ids=["upsert", "append"],
)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, statement, key
):
    crash_once_after_batch(monkeypatch, 1)
    with pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, tmp_path)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, tmp_path), awkward_dir, statement, [key]
        )


def test_late_arriving_earlier_rows_replace_stored_rows(spark, awkward_dir, tmp_path):
    ads = pq.read_table(f"{awkward_dir}/ads_train_active.parquet").sort_by(
        [("row_no", "descending")]
    )
    input_dir = tmp_path / "data/ads_train_active.parquet"
    input_dir.mkdir(parents=True)
    for file_index, rows in enumerate([ads.slice(0, 200), ads.slice(200)]):
        pq.write_table(rows, input_dir / f"{file_index}.parquet")
        result = streams.stream_first_listings(
            spark, tmp_path / "data", tmp_path / "out"
        )
    assert_matches_sql(
        result, awkward_dir, streams_sql.FIRST_RUNNING_LISTINGS, ["row_no"]
    )


def test_snapshots_retain_keys_absent_from_later_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_INTERVAL", 2)
    (tmp_path / "in").mkdir()
    for k in range(6):
        pq.write_table(pa.table({"key": [k, -1]}), tmp_path / f"in/{k}.parquet")
    stream = stream_table(
        spark, f"{tmp_path}/in", "key long", f"{tmp_path}/staging", batches=6
    )
    table = sinks.upsert_stream(
        stream.groupBy("key").count(), ["key"], f"{tmp_path}/out"
    )
    assert column(table, "count", "key") == [6, 1, 1, 1, 1, 1, 1]
    assert {path.split("/")[-2] for path in table.inputFiles()} == {
        "batch_no=4",
        "batch_no=5",
    }
    assert len(list((tmp_path / "out").glob("batch_no=*"))) == 2
    assert list(
        (tmp_path / "out/_progress/state").rglob("*.changelog")
    ), "the state is not in RocksDB"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_append_compaction_deletes_only_batches_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_INTERVAL", 2)
    for batch_ids in (range(1), range(1, 7)):
        table = sinks.BatchTable(spark, str(tmp_path), spark.range(0).schema)
        for batch_id in batch_ids:
            table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert column(table.read(), "id", "id") == list(range(7))
    assert {path.split("/")[-2][-1] for path in table.read().inputFiles()} == set("356")
    assert {batch_dir.name[-1] for batch_dir in tmp_path.glob("batch_no=*")} == set(
        "0356"
    )


def test_uncommitted_batch_is_rewritten_after_restart(spark, tmp_path):
    spark.range(5, 9).write.parquet(f"{tmp_path}/batch_no=0")
    table = sinks.BatchTable(spark, str(tmp_path), spark.range(0).schema)
    table.write(spark.range(2), 0)
    assert column(table.read(), "id", "id") == [0, 1] and list(
        tmp_path.glob("_earlier/batch_no=0/*/part-*")
    )


def test_rejects_modified_single_file_input(spark, tmp_path):
    pq.write_table(pa.table({"key": [1]}), tmp_path / "in.parquet")
    stream_table(spark, f"{tmp_path}/in.parquet", "key long", f"{tmp_path}/staging")
    pq.write_table(pa.table({"key": [1, 2]}), tmp_path / "in.parquet")
    with pytest.raises(ValueError, match="changed"):
        stream_table(spark, f"{tmp_path}/in.parquet", "key long", f"{tmp_path}/staging")


def test_single_file_is_split_into_micro_batches(spark, tiny_dir, tmp_path):
    stream = stream_table(
        spark, f"{tiny_dir}/ads_test.parquet", "row_no long", f"{tmp_path}/staging"
    )
    assert sinks.append_stream(stream, f"{tmp_path}/out").distinct().count() == 40
    assert len(list((tmp_path / "out").glob("batch_no=*"))) == 3


def test_empty_input_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = stream_table(spark, f"{tmp_path}/in", "key long", f"{tmp_path}/staging")
    assert (
        sinks.upsert_stream(
            stream.groupBy("key").count(), ["key"], f"{tmp_path}/out"
        ).collect()
        == []
    )
