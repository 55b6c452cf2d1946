"""Path operations and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import json
from contextlib import closing
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers ignore names that begin with an underscore.
PREVIOUS_VERSIONS_DIR = "_earlier"
# Bytes are transferred to and from the JVM as text, so an unchunked file would use several times its size in memory.
_IO_CHUNK_BYTES = 4 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_file_version(spark: SparkSession, path: str) -> list[int]:
    """Return a file's size and modification time, for change detection."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any context."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def split_store_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its file system URI and the absolute path within that file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}/", uri.getPath()


class CreatedPathTracker:
    """Tracks the files and folders created by this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.made: set[str] = set()

    def claim(self, path: str) -> str:
        """Track a path that is about to be written, unless it already exists."""
        if not exists(self._spark, path):
            self.made.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path if this run created it."""
        if path in self.made:
            self.made.remove(path)
            file_system, hadoop_path = _get_fs_and_path(self._spark, path)
            file_system.delete(hadoop_path, True)

    def discard_all(self) -> None:
        """Delete all tracked paths."""
        for path in list(self.made):
            self.discard(path)


def glob_basenames(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` unless the folder is new or empty."""
    if glob_basenames(spark, f"{folder}/*"):
        raise FileExistsError(
            f"{folder} already holds files; name a new or empty folder"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def archive_existing_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``folder/name`` after moving any existing version to ``folder/_earlier/name/<timestamp>``."""
    path = f"{folder}/{name}"
    if exists(spark, path):
        move(
            spark,
            path,
            f"{folder}/{PREVIOUS_VERSIONS_DIR}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
        )
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file that fits in memory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        for start in range(0, len(content), _IO_CHUNK_BYTES):
            stream.write(content[start : start + _IO_CHUNK_BYTES])


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write settings, a schema or a report as one JSON file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read one file that fits in memory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return b"".join(iter(lambda: stream.readNBytes(_IO_CHUNK_BYTES), b""))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))
