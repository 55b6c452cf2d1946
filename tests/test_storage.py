"""Tests for feature block storage, job outputs and the CLI."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from listingflow import cli
from listingflow.models.progress import CheckpointStore
from listingflow.plans import encodings, predictions, text
from listingflow.runtime import materialize, ensure_shared_dir
from listingflow.sources.blocks import BlockStore
from listingflow.sources.outputs import JobOutput
from tests.helpers import get_physical_plan


@pytest.fixture
def block(spark):
    return spark.createDataFrame(
        [("train", "1", 1), ("test", "1", 2)], "split string, item_id string, x int"
    )


def test_overwriting_split_preserves_other_splits_and_blocks(spark, block, tmp_path):
    store = BlockStore(spark, tmp_path)
    store.write("a", block)
    store.write("b", block.withColumnRenamed("x", "y"))
    store.write("empty", block.withColumnRenamed("x", "z").where(lit(False)))
    store.write("a", block.where("split = 'test'").withColumn("item_id", lit("2")))
    assert sorted(store.load().collect()) == [
        ("test", "1", None, 2, None),
        ("test", "2", 2, None, None),
        ("train", "1", 1, 1, None),
    ]
    (backup_dir,) = (tmp_path / "_earlier/a/split=test").iterdir()
    assert spark.read.parquet(str(backup_dir)).collect() == [("1", 2)] and not list(
        tmp_path.glob("_staging*")
    )


def test_stored_blocks_join_without_shuffle_across_sessions(spark, tmp_path):
    def make_block(session, step):
        df = session.range(0, 300, step).selectExpr(
            "if(id < 200, 'train', 'a/b') AS split", "string(id) AS item_id"
        )
        return df.withColumn(f"x{step}", col("item_id").cast("int"))

    folder = tmp_path / "it's here"
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    for session, step in ((spark, 2), (spark, 3), (new_session, 5)):
        BlockStore(session, folder).write(f"every_{step}", make_block(session, step))
    loaded_df = BlockStore(new_session, folder).load()
    assert (
        "Exchange" not in get_physical_plan(loaded_df)
        and get_physical_plan(loaded_df).count("SortMergeJoin") == 2 * 3
    )
    values_by_id = {
        k: [None if k % step else k for step in (2, 3, 5)] for k in range(300)
    }
    expected = [
        ("train" if k < 200 else "a/b", str(k), *values)
        for k, values in values_by_id.items()
        if k in values
    ]
    assert sorted(loaded_df.collect()) == sorted(expected)
    assert sorted(loaded_df.where("item_id = '30'").collect()) == [
        ("train", "30", 30, 30, 30)
    ]
    keys_per_file = [
        pq.read_table(path)["item_id"].to_pylist()
        for path in folder.glob("every_5/split=train/*.parquet")
    ]
    assert len(keys_per_file) == 8 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_stored_block_groups_and_joins_correctly_across_splits(spark, block, tmp_path):
    stored_df = BlockStore(spark, tmp_path).write("a", block)
    assert stored_df.groupBy("item_id").sum("x").collect() == [("1", 3)]
    assert (
        stored_df.select("item_id").join(block.hint("merge"), "item_id", "left").count()
        == 4
    )


def test_failed_rerun_preserves_existing_table(spark, block, tmp_path):
    output = JobOutput(spark, tmp_path)
    output.table("result", block)
    with pytest.raises(Exception, match="no luck"):
        output.table(
            "result", block.withColumn("x", raise_error("no luck").cast("int"))
        )
    assert sorted(spark.read.parquet(output.path("result")).collect()) == sorted(
        block.collect()
    )


def test_next_run_sees_checkpoint_only_after_interrupted_training(spark, tmp_path):
    with pytest.raises(ConnectionError), JobOutput(
        spark, tmp_path
    ).training() as checkpoint_dir:
        CheckpointStore(spark, checkpoint_dir).append({"round": 3})
        raise ConnectionError
    for expected in ({"round": 3}, None):
        with JobOutput(spark, tmp_path).training() as checkpoint_dir:
            assert CheckpointStore(spark, checkpoint_dir).latest() == expected


def test_duplicate_key_is_rejected_and_nothing_is_written(spark, block, tmp_path):
    store = BlockStore(spark, tmp_path)
    with pytest.raises(ValueError, match="more than once"):
        store.write("twice", block.union(block))
    with pytest.raises(FileNotFoundError):
        store.load("tw*")


def test_checkpoints_and_default_outputs_use_shared_dir(spark, block):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        JobOutput(spark).folder.startswith(shared_dir)
        and JobOutput(spark).folder != JobOutput(spark).folder
    )
    assert (
        materialize(block).count() == 2
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(cluster_session)


def test_rejects_output_dir_containing_unrelated_files(spark, tiny_dir, tmp_path):
    (tmp_path / "submission").write_text("someone's notes")
    with pytest.raises(FileExistsError):
        predictions.write_submission(spark, tiny_dir, tmp_path)
    assert (tmp_path / "submission").read_text() == "someone's notes"


def test_rerun_replaces_submission(spark, tiny_dir, tmp_path):
    first_rows = sorted(
        predictions.write_submission(spark, tiny_dir, tmp_path, "test_1").collect()
    )
    second_rows = sorted(
        predictions.write_submission(spark, tiny_dir, tmp_path).collect()
    )
    assert len(first_rows) == len(second_rows) == 40 and first_rows != second_rows
    headers = {
        path.read_text().splitlines()[0]
        for path in (tmp_path / "submission").glob("*.csv")
    }
    assert headers == {"item_id,deal_probability"}
    (backup_dir,) = (tmp_path / "_earlier/submission").iterdir()
    assert spark.read.csv(str(backup_dir), header=True).count() == 40


@pytest.mark.parametrize("job", [encodings.label_encode, text.word_index])
def test_rerun_preserves_previously_fitted_artifacts(spark, tiny_dir, tmp_path, job):
    def list_part_files():
        return {path.name for path in tmp_path.rglob("part-*")}

    first_rows = sorted(job(spark, tiny_dir, tmp_path).collect())
    files_before = list_part_files()
    assert sorted(job(spark, tiny_dir, tmp_path).collect()) == first_rows
    assert files_before and files_before < list_part_files()


def test_cli_runs_job_with_parameters(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "blend_four_files",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            'weights={"test_3": 2}',
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/result").toPandas()
    assert list(result.columns) == ["item_id", "dp1", "deal_probability"]
    report = json.loads((tmp_path / "reports/blend.json").read_text())
    assert report["mean_prediction"] == pytest.approx(2 * result.dp1.mean())


def test_cli_rejects_unknown_parameters(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["listing_flags", "--data", "in", "--output", "out", "--set", "folds=3"]
        )
    assert "has no parameter folds" in capsys.readouterr().err
