"""Tests that a scratch scope deletes its own intermediate files on exit, and nothing else."""

from pathlib import Path
from threading import Thread

import pytest

from listingflow import cli
from listingflow.runtime import (
    map_concurrently,
    materialize,
    materialize_columns,
    scratch_scope,
    ensure_shared_dir,
    run_checkpointed_stages,
)
from listingflow.sources.outputs import JobOutput


@pytest.fixture
def new_tables(spark):
    """Return a function that lists tables and checkpoints created in the shared directory since the test began."""

    def list_table_dirs():
        return {
            part_file.parent
            for part_file in Path(ensure_shared_dir(spark)).rglob("part-*")
        }

    existing_dirs = list_table_dirs()
    return lambda: list_table_dirs() - existing_dirs


def test_scope_removes_own_intermediates_and_keeps_outputs(spark, new_tables):
    df = spark.range(10)
    unscoped_dfs = materialize(df), materialize_columns(df)
    with scratch_scope(spark):
        outer_df = materialize(unscoped_dfs[0])
        with scratch_scope(spark):
            inner_dfs = map_concurrently(
                spark, lambda fn: fn(outer_df), [materialize, materialize_columns]
            )
            result_df = JobOutput(spark).table(
                "result", inner_dfs[0].union(inner_dfs[1])
            )
            assert len(new_tables()) == 6
        assert len(new_tables()) == 4 and outer_df.count() == 10
    assert len(new_tables()) == 3 and [
        table.count() for table in (*unscoped_dfs, result_df)
    ] == [10, 10, 20]


def test_scope_cleans_up_on_error_without_affecting_other_threads(spark, new_tables):
    thread_results = []
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        materialize_columns(spark.range(3))
        thread = Thread(
            target=lambda: thread_results.append(materialize_columns(spark.range(5)))
        )
        thread.start()
        thread.join()
        raise ZeroDivisionError
    assert len(new_tables()) == 1 and thread_results[0].count() == 5


def test_stages_keep_only_latest_checkpoint_and_preserve_input(spark, new_tables):
    source_df = materialize_columns(spark.range(10))
    table_counts = []

    def drop_smallest(df):
        table_counts.append(len(new_tables()))
        return materialize(df).filter(f"id >= {len(table_counts)}")

    result_df = run_checkpointed_stages(source_df, [drop_smallest] * 4)
    assert table_counts == [1, 2, 2, 2] and len(new_tables()) == 2
    assert result_df.count() == 6 and source_df.count() == 10


@pytest.mark.parametrize("job", ["price_median_impute", "label_encode"])
def test_cli_cleans_up_intermediates(spark, tiny_dir, tmp_path, new_tables, job):
    cli.main([job, "--data", tiny_dir, "--output", str(tmp_path)])
    assert not new_tables() and spark.read.parquet(f"{tmp_path}/result").count() >= 190
