"""Checkpointing for iterative training, so that a new Spark session can resume an interrupted fit."""

from __future__ import annotations

import io
import logging
import time
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark import RDD
from pyspark.sql import SparkSession

from listingflow.sources.files import (
    CreatedPathTracker,
    glob_basenames,
    move,
    read_bytes,
    write_bytes,
)

log = logging.getLogger(__name__)

type Record = dict[str, np.ndarray]

SNAPSHOT_SECONDS_CONFIG_KEY = "spark.listingflow.snapshotSeconds"
DEFAULT_SNAPSHOT_SECONDS = 60


def _to_bytes(arrays: Mapping[str, ArrayLike]) -> bytes:
    content = io.BytesIO()
    np.savez(content, **arrays)
    return content.getvalue()


def _from_bytes(content: bytes) -> Record:
    return dict(np.load(io.BytesIO(content)))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write named arrays to a single file in NumPy's ``.npz`` format."""
    write_bytes(spark, path, _to_bytes(arrays))


def read_arrays(spark: SparkSession, path: str) -> Record:
    """Read named arrays written by :func:`write_arrays`."""
    return _from_bytes(read_bytes(spark, path))


class CheckpointStore:
    """Directory of sequentially numbered records of named arrays, on any file system that Spark supports.

    Each record is written to a temporary path and renamed once complete, so an interrupted write leaves earlier
    records intact. If ``folder`` is not set, writes are no-ops.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self._folder = folder
        self._own = CreatedPathTracker(spark)
        self._names = glob_basenames(spark, f"{folder}/[0-9]*.npz") if folder else []

    def _read(self, file_name: str) -> Record:
        return read_arrays(self._spark, f"{self._folder}/{file_name}")

    def records(self) -> Iterator[Record]:
        """Read all records, oldest first."""
        return map(self._read, list(self._names))

    def latest(self) -> Record | None:
        """Return the latest record, or None if the store is empty."""
        return self._read(self._names[-1]) if self._names else None

    def append(self, record: Mapping[str, ArrayLike]) -> None:
        """Write an incremental record, keeping all earlier ones."""
        if not self._folder:
            return
        file_name = f"{int(self._names[-1].removesuffix('.npz')) + 1 if self._names else 0:08d}.npz"
        temp_path = f"{self._folder}/_unfinished-{uuid.uuid4().hex}"
        write_arrays(self._spark, temp_path, record)
        move(self._spark, temp_path, self._own.claim(f"{self._folder}/{file_name}"))
        self._names.append(file_name)

    def supersede(self, record: Mapping[str, ArrayLike]) -> None:
        """Write a full-state record, then delete the previous record if this session created it."""
        self.append(record)
        if len(self._names) > 1:
            self._own.discard(f"{self._folder}/{self._names.pop(-2)}")


class SolverSnapshots:
    """Snapshots of a solver's full state, taken roughly every ``spark.listingflow.snapshotSeconds``.

    ``problem`` is a fingerprint of the settings and training data. ``restored`` holds the state that an earlier
    session saved for the same fingerprint, and is empty otherwise: snapshots of other problems are ignored. If
    ``folder`` is not set, a snapshot is never due.
    """

    def __init__(self, spark: SparkSession, folder: str | None, problem: str):
        self._progress = CheckpointStore(spark, folder)
        self._problem = problem
        self._stored_at = time.monotonic()
        self._seconds = (
            float(
                spark.conf.get(
                    SNAPSHOT_SECONDS_CONFIG_KEY, str(DEFAULT_SNAPSHOT_SECONDS)
                )
            )
            if folder
            else np.inf
        )
        self.restored = self._progress.latest() or {}
        if self.restored and self.restored.pop("problem", None) != problem:
            log.warning(
                "%s holds the state of other rows or settings, so this fit starts anew",
                folder,
            )
            self.restored = {}
        self._spark = spark
        self._folder = folder
        self._own_parts = CreatedPathTracker(spark)
        if "parts" in self.restored:
            for row in spark.read.parquet(
                f"{folder}/{self.restored.pop('parts')}"
            ).toLocalIterator():
                self.restored |= _from_bytes(row.arrays)

    @property
    def is_due(self) -> bool:
        """Whether the snapshot interval has elapsed since the last snapshot."""
        return time.monotonic() - self._stored_at >= self._seconds

    def store(
        self, state: Mapping[str, ArrayLike], parts: RDD[Record] | None = None
    ) -> None:
        """Replace the saved state. Executors write any extra ``parts`` before the record that references them."""
        record = {**state, "problem": self._problem}
        previous_parts = self._own_parts
        self._own_parts = CreatedPathTracker(self._spark)
        if parts is not None and self._folder:
            record["parts"] = f"parts-{uuid.uuid4().hex}"
            parts_df = self._spark.createDataFrame(
                parts.map(lambda part: (_to_bytes(part),)), "arrays binary"
            )
            parts_df.write.parquet(
                self._own_parts.claim(f"{self._folder}/{record['parts']}")
            )
        self._progress.supersede(record)
        previous_parts.discard_all()
        self._stored_at = time.monotonic()


def add_key_prefix(
    prefix: str, arrays: Mapping[str, ArrayLike]
) -> dict[str, ArrayLike]:
    """Prepend ``<prefix>.`` to each key to namespace the arrays within a record."""
    return {f"{prefix}.{name}": array for name, array in arrays.items()}


def extract_by_prefix(record: Record, prefix: str) -> Record:
    """Return the arrays under ``prefix``, with the prefix stripped. Inverse of :func:`add_key_prefix`."""
    return {
        name[len(prefix) + 1 :]: array
        for name, array in record.items()
        if name.startswith(f"{prefix}.")
    }
