"""Split CSV bytes into records, from the start of a file or from an arbitrary byte range.

A newline ends a record only after an even number of quotes, so a task cannot find record boundaries on its own.
A first pass therefore counts, per byte range, the quotes and the newlines that would end a record under either
parity. A prefix sum over these counts gives each range its actual parity and the index of its first record (Ge et
al., 2019), after which all ranges are read in parallel.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from listingflow.runtime import core_count, materialize
from listingflow.sources.task_files import open_filesystem

RANGE_SETTING = "spark.listingflow.csvRangeBytes"
DEFAULT_RANGE_BYTES = 64 << 20
# An unbalanced quote turns the rest of a file into one record, so records above this size are truncated.
MAX_RECORD_BYTES = 64 << 20

_READ_BYTES = 1 << 20
_MIN_RANGE_BYTES = 1 << 17


class Record(NamedTuple):
    """A CSV record: its text without the line ending, its byte size in the file, and whether the text is complete."""

    text: str
    size: int
    is_whole: bool


def open_file(store: str, path: str) -> IO[bytes]:
    """Open a file for buffered binary reading inside a task."""
    return io.BufferedReader(open_filesystem(store).open_input_file(path), _READ_BYTES)


def records(stream: IO[bytes]) -> Iterator[Record]:
    """Yield records from the stream's current position, which must be a record boundary."""
    chunks, size, quote_count = [], 0, 0
    while (line := stream.readline(_READ_BYTES)) or size:
        size = size + len(line)
        quote_count = quote_count + line.count(b'"')
        if size <= MAX_RECORD_BYTES:
            chunks.append(line)
        if not line or quote_count % 2 == 0 and line.endswith(b"\n"):
            text = b"".join(chunks).decode(errors="replace")
            is_whole = size <= MAX_RECORD_BYTES
            yield Record(
                text[:-1].removesuffix("\r") if line and is_whole else text,
                size,
                is_whole,
            )
            chunks, size = [], 0


def records_in_range(file: IO[bytes], first_byte: int, end: int) -> Iterator[Record]:
    """Yield the record at ``first_byte`` and all subsequent records that start at or before ``end``."""
    position = file.seek(first_byte)
    for record in records(file):
        yield record
        if (position := position + record.size) > end:
            return


def _scan_range_boundaries(store: str, path: str, start: int, end: int) -> dict:
    """Return a range's quote count and, per starting parity, its terminator count and the offset after the first."""
    quote_count = 0
    terminator_counts = [0, 0]
    first_bytes = [None, None]
    with open_file(store, path) as file:
        for offset in range(file.seek(start), end, _READ_BYTES):
            chunk = np.frombuffer(file.read(min(_READ_BYTES, end - offset)), np.uint8)
            quotes, newlines = np.flatnonzero(chunk == ord('"')), np.flatnonzero(
                chunk == ord("\n")
            )
            parities, quote_count = (
                quote_count + quotes.searchsorted(newlines)
            ) % 2, quote_count + len(quotes)
            for parity in (0, 1):
                terminators = newlines[parities == parity]
                if len(terminators) and not terminator_counts[parity]:
                    first_bytes[parity] = offset + int(terminators[0]) + 1
                terminator_counts[parity] += len(terminators)
    return {
        "quotes": quote_count,
        "ends": terminator_counts,
        "first_bytes": first_bytes,
    }


def _scan_range_batch(*columns: pa.Array) -> pa.Array:
    range_stats = [
        None if end is None else _scan_range_boundaries(*location, end)
        for *location, end in zip(*map(pa.Array.to_pylist, columns))
    ]
    pair_type = pa.list_(pa.int64())
    return pa.array(
        range_stats,
        pa.struct({"quotes": pa.int64(), "ends": pair_type, "first_bytes": pair_type}),
    )


def split_into_ranges(files_df: DataFrame, is_splittable: Column) -> DataFrame:
    """Split files (store, path, size_bytes) into per-task byte ranges with ``first_byte``, ``end`` and ``first_no``.

    A record belongs to the range containing its preceding newline, and record 0 to the first range. Ranges with no
    records are dropped. A small or unsplittable file becomes a single range with a null ``end``.
    """
    spark = files_df.sparkSession
    size = col("size_bytes")
    max_range_bytes = lit(int(spark.conf.get(RANGE_SETTING, str(DEFAULT_RANGE_BYTES))))
    step = least(
        max_range_bytes, greatest(ceil(size / core_count(spark)), lit(_MIN_RANGE_BYTES))
    )
    should_split = is_splittable & (size > step)
    start_offsets = sequence(
        lit(0).cast("long"), when(should_split, size - 1).otherwise(0), step
    )
    ranges_df = files_df.withColumn("start", explode(start_offsets))
    ranges_df = materialize(
        ranges_df.withColumn(
            "end", when(should_split, least(col("start") + step, size))
        )
    )
    num_partitions = max(
        core_count(spark),
        ranges_df.agg(ceil(F.sum(least(size, step) / max_range_bytes))).first()[0] or 0,
    )
    scan_udf = arrow_udf(
        _scan_range_batch, "quotes long, ends array<long>, first_bytes array<long>"
    )
    scanned_df = materialize(
        ranges_df.repartition(num_partitions).withColumn(
            "tally", scan_udf("store", "path", "start", "end")
        )
    )

    # Each window partition holds only one small row per range of a single file.
    preceding_window = (
        Window.partitionBy("store", "path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parity = coalesce(F.sum("tally.quotes").over(preceding_window) % 2, lit(0)).cast(
        "int"
    )
    is_first = col("start") == 0
    offset_columns = {
        "first_byte": when(is_first, 0).otherwise(get("tally.first_bytes", "parity")),
        "first_no": when(is_first, 0).otherwise(
            F.sum(get("tally.ends", "parity")).over(preceding_window) + 1
        ),
    }
    aligned_df = (
        scanned_df.withColumn("parity", parity)
        .withColumns(offset_columns)
        .filter(isnotnull("first_byte"))
    )
    return aligned_df.select(
        *files_df.columns, "first_byte", "end", "first_no"
    ).repartition(num_partitions)
