"""Streaming sinks that process all available data, stop, and resume from their checkpoint on restart.

Each micro-batch is written to a directory named after its batch ID and then marked as committed. A batch
replayed after a failure therefore replaces its own output, and readers never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from listingflow.operators.combine import deduplicate
from listingflow.sources.files import (
    CreatedPathTracker,
    archive_existing_path,
    glob_basenames,
    write_json,
)

_BATCH_COLUMN = "batch_no"
# Number of batches compacted into one directory at a time.
SNAPSHOT_INTERVAL = 10

# Keep keyed state on disk in RocksDB and upload only its changelog, unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchTable:
    """An append-only Parquet table partitioned by batch ID.

    Compaction is tiered: every tenth batch merges the previous nine, every hundredth the previous nine groups of ten,
    and so on, so readers open a few dozen directories at most. Superseded ones are deleted only if this run wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own = CreatedPathTracker(spark)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. An already committed batch is only evaluated, to restore its streaming state."""
        if batch_id < self.batch_count():
            rows.write.format("noop").mode("append").save()
            return
        ids_to_compact = sorted(
            set(self._current(batch_id)) - set(self._current(batch_id + 1))
        )
        if ids_to_compact:
            rows = self._merged(
                rows.withColumn(_BATCH_COLUMN, lit(batch_id)).unionByName(
                    self._batches(ids_to_compact)
                )
            )
        rows.write.parquet(
            self._own.claim(
                archive_existing_path(
                    self.spark, self.path, f"{_BATCH_COLUMN}={batch_id}"
                )
            )
        )
        write_json(self.spark, self._own.claim(f"{self.path}/_commits/{batch_id}"), {})
        for superseded_path in (
            f"{self.path}/_commits/{batch_id - 1}",
            *map(self._folder, ids_to_compact),
        ):
            self._own.discard(superseded_path)

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return 1 + max(
            map(int, glob_basenames(self.spark, f"{self.path}/_commits/[0-9]*")),
            default=-1,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(self._batches(self._current(self.batch_count())))

    def _current(self, count: int) -> Sequence[int]:
        """Return the IDs of the batch directories that make up the table after ``count`` batches."""
        numbers, span = [], 1
        while count:
            while count % (span * SNAPSHOT_INTERVAL) == 0:
                span *= SNAPSHOT_INTERVAL
            numbers.append(count - 1)
            count -= span
        return numbers

    def _merged(self, batches: DataFrame) -> DataFrame:
        return batches.drop(_BATCH_COLUMN)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_id}"

    def _batches(self, numbers: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not numbers:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, numbers))
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch is applied as an upsert.

    A batch writes only its changed rows, and every tenth writes a full snapshot. The latest row per key is read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def _current(self, count: int) -> Sequence[int]:
        return range(max(count - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL, count)

    def _merged(self, batches: DataFrame) -> DataFrame:
        return deduplicate(batches, self.keys, -col(_BATCH_COLUMN)).drop(_BATCH_COLUMN)


def _run_until_drained(
    stream: DataFrame,
    mode: str,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run a streaming query until all available data is processed.

    A query copies the session config on start, so the state store defaults are set only during startup.
    """
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    try:
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    query.awaitTermination()


def append_stream(stream: DataFrame, path: str) -> DataFrame:
    """Append the rows of a stream to the table at ``path``, exactly once, and return the table."""
    table = BatchTable(stream.sparkSession, path, stream.schema)
    _run_until_drained(stream, "append", f"{path}/_progress", table.write)
    return table.read()


def route_stream(
    stream: DataFrame,
    folder: str,
    routes: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, DataFrame]:
    """Compute each micro-batch once and append each route's output to the table named after that route.

    Routes receive a batch DataFrame, so they can use any batch operator.
    """
    spark = stream.sparkSession
    empty_df = spark.createDataFrame([], stream.schema)
    tables = {
        name: BatchTable(spark, f"{folder}/{name}", route(empty_df).schema)
        for name, route in routes.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, route in routes.items():
                tables[name].write(route(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    _run_until_drained(stream, "append", f"{folder}/_progress", write_batch)
    return {name: table.read() for name, table in tables.items()}


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Upsert a streaming aggregation by ``keys`` into the table at ``path`` and return the table.

    There is no watermark, so late data is never dropped; the RocksDB state store holds one entry per key.
    """
    table = KeyedTable(aggregated_df.sparkSession, path, aggregated_df.schema, keys)
    _run_until_drained(aggregated_df, "update", f"{path}/_progress", table.write)
    return table.read()
