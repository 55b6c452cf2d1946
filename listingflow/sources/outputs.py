"""The output folder for a job's tables, models, prediction files and reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from listingflow import __version__
from listingflow.runtime import new_shared_path
from listingflow.sources.blocks import BlockStore
from listingflow.sources.csv import read_csv, write_csv
from listingflow.sources.files import (
    CreatedPathTracker,
    exists,
    archive_existing_path,
    move,
    require_empty,
    write_json,
)

log = logging.getLogger(__name__)

_MARKER_FILE = "_listingflow.json"
_FINISHED_FILE = "_finished.json"


class JobOutput:
    """Writes a job's named artefacts. A rerun replaces each one and archives the previous version in ``_earlier``.

    To protect unrelated files, the folder must be new, be empty, or contain the marker file from a previous run.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )
        self.blocks = BlockStore(spark, self.path("blocks"))
        if folder and not self.has(_MARKER_FILE):
            require_empty(spark, self.folder)
            write_json(spark, self.path(_MARKER_FILE), {"version": __version__})

    def path(self, name: str) -> str:
        """Return the path of an artefact."""
        return f"{self.folder}/{name}"

    def new_path(self, name: str) -> str:
        """Return the path of an artefact after archiving any existing version."""
        return archive_existing_path(self.spark, self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the artefact already exists."""
        return exists(self.spark, self.path(name))

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a staging path for an artefact and commit it as ``name`` only if the ``with`` block succeeds."""
        tracker = CreatedPathTracker(self.spark)
        staging_dir = tracker.claim(self.path(f"_staging-{uuid.uuid4().hex}"))
        try:
            yield f"{staging_dir}/new"
            move(self.spark, f"{staging_dir}/new", self.new_path(name))
        finally:
            tracker.discard(staging_dir)

    @contextmanager
    def training(self, name: str = "model") -> Iterator[str]:
        """Yield a training checkpoint folder. If the ``with`` block does not complete, a rerun reuses its contents."""
        name = f"training/{name}"
        folder = (
            self.new_path(name)
            if self.has(f"{name}/{_FINISHED_FILE}")
            else self.path(name)
        )
        yield folder
        write_json(self.spark, f"{folder}/{_FINISHED_FILE}", {})

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        with self.staged(name) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write CSV with a header and read it back."""
        with self.staged(name) as path:
            write_csv(df, path, partition_by)
        return read_csv(self.spark, self.path(name), df.schema, null_markers=[""])

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and save them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        write_json(self.spark, self.new_path(f"reports/{name}.json"), metrics)
