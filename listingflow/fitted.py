"""Persistence for fitted artifacts, so that the same feature code can later be applied to new data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listingflow.runtime import new_scratch_path
from listingflow.sources.files import read_json, write_json


@dataclass(frozen=True)
class ArtifactStore:
    """Fits, saves and loads named artifacts such as vocabularies, statistics and models.

    Without a ``folder``, artifacts are only fitted. With one, they are also saved there. When ``frozen``, nothing is
    fitted: every artifact is loaded and is independent of the current input. Iteratively trained models write
    checkpoints to the ``training`` directory and resume from them.
    """

    spark: SparkSession | None = None
    folder: str | None = None
    frozen: bool = False
    training: str | None = None

    def under(self, name: str) -> ArtifactStore:
        """Return a store scoped to one step, with its own artifact and checkpoint subdirectories."""
        artifact_dir, checkpoint_dir = (
            path and f"{path}/{name}" for path in (self.folder, self.training)
        )
        return replace(self, folder=artifact_dir, training=checkpoint_dir)

    def part[P](
        self,
        name: str,
        fit: Callable[[], P],
        save: Callable[[P, SparkSession, str], None],
        load: Callable[[SparkSession, str], P],
    ) -> P:
        """Fit or load an artifact using the given ``fit``, ``save`` and ``load`` callbacks."""
        path = f"{self.folder}/{name}"
        if self.frozen:
            return load(self.spark, path)
        artifact = fit()
        if self.folder:
            save(artifact, self.spark, path)
        return artifact

    def table[P](self, name: str, artifact_type: type[P], fit: Callable[[], P]) -> P:
        """Fit or load a table-backed artifact with ``save(path)`` and ``load(spark, path)``, such as a lookup."""
        return self.part(
            name, fit, lambda artifact, _, path: artifact.save(path), artifact_type.load
        )

    def value(self, name: str, fit: Callable[[], Any]) -> Any:
        """Fit or load a small JSON-serializable value."""
        return self.part(
            f"{name}.json",
            fit,
            lambda artifact, spark, path: write_json(spark, path, artifact),
            read_json,
        )

    def partitioned(
        self, name: str, partition_column: str, fit: Callable[[], DataFrame]
    ) -> DataFrame:
        """Fit or load a DataFrame stored as Parquet, partitioned by ``partition_column`` for partition pruning."""
        spark, path = self.spark, f"{self.folder}/{name}"
        if not self.frozen:
            df = fit()
            spark = df.sparkSession
            path = path if self.folder else new_scratch_path(df.sparkSession, name)
            df.write.partitionBy(partition_column).parquet(path)
            write_json(spark, f"{path}/_schema.json", df.schema.jsonValue())
        return spark.read.schema(
            StructType.fromJson(read_json(spark, f"{path}/_schema.json"))
        ).parquet(path)


NO_OP_STORE = ArtifactStore()
