"""Test helpers for collecting and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')"
            )
        return connection.sql(query).to_arrow_table()


def read_pandas(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_ads_pandas(data_dir, splits=("train", "test", "train_active", "test_active")):
    split_dfs = [
        read_pandas(data_dir, f"ads_{split}").assign(split=split) for split in splits
    ]
    return pd.concat(split_dfs, ignore_index=True)


def column(df, name, order_by):
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rmse(prediction, label):
    return float(np.sqrt(np.mean((np.asarray(prediction) - np.asarray(label)) ** 2)))


def is_close(actual, expected):
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(expected, dict) and isinstance(actual, dict):
        return list(actual) == list(expected) and is_close(
            list(actual.values()), list(expected.values())
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_matches_sql(df, data_dir, query, keys):
    """Assert that ``df`` has the same schema and rows as the query result; ``keys`` must uniquely identify a row."""
    expected = run_sql(data_dir, query)
    expected_schema = df.sparkSession.createDataFrame(expected.slice(0, 1)).schema
    assert df.schema.simpleString() == expected_schema.simpleString()

    def index_by_key(table):
        rows_by_key = {
            tuple(row[key] for key in keys): row for row in table.to_pylist()
        }
        assert len(rows_by_key) == len(table), "a key occurs twice"
        return rows_by_key

    actual_rows = index_by_key(df.toArrow())
    expected_rows = index_by_key(expected)
    assert expected_rows, "the statement returns no rows"
    assert actual_rows.keys() == expected_rows.keys()
    for key, row in expected_rows.items():
        for name, value in row.items():
            assert is_close(
                actual_rows[key][name], value
            ), f"{name} of {key} is {actual_rows[key][name]!r}, not {value!r}"
