"""Read delivered CSV files, zipped or plain, against a declared schema and report every invalid record.

Spark cannot open a zip archive, so Python decompresses each file and splits it into records. Field parsing,
casting and validation use Spark expressions, and work in both batch and streaming queries.
"""

from __future__ import annotations

import io
import math
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from listingflow.runtime import core_count
from listingflow.sources.csv import NULL_MARKERS, replace_null_markers
from listingflow.sources.records import (
    Record,
    split_into_ranges,
    open_file,
    records,
    records_in_range,
)
from listingflow.sources.task_files import list_files

FILE_SCHEMA = "file_name string, content binary"

# In order of precedence: a record gets the first fault that applies.
RECORD_FAULTS = WRONG_WIDTH, MISSING_ID, BAD_VALUE = (
    "wrong_width",
    "missing_id",
    "bad_value",
)
UNREADABLE = "unreadable_archive"
# A record over the size limit, whose fields are not counted. Load reports count it as WRONG_WIDTH.
OVERSIZED_RECORD = "overlong_record"

_CHUNK_BYTES = 1 << 19
# Target amount of compressed input per parsing task.
_ZIPPED_BYTES_PER_TASK = 16 << 20
_CHUNK_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("first_no", LongType())
    .add("header", StringType())
    .add("records", ArrayType(StringType()))
)
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ValueError)
# A field ends at the next unquoted comma.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'
# Spark's casts also accept '12d', 'Infinity' or '2024-5', so a value must match its type's pattern first.
_VALUE_PATTERNS = {
    DoubleType(): r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*",
    IntegerType(): r"\s*[+-]?\d+\s*",
    LongType(): r"\s*[+-]?\d+\s*",
    DateType(): r"\d{4}-\d{2}-\d{2}",
}


def list_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the .csv and .csv.zip files under a folder. Tasks stream them from storage, so they can be any size."""
    files = list_files(spark, [str(folder)]).where(
        col("path").rlike(r"\.csv(\.zip)?\z")
    )
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        "store",
        "path",
        "size_bytes",
    )


def _open_csv(
    file_name: str, stream: IO[bytes], archive_errors: tuple[type[Exception], ...]
) -> IO[bytes] | None:
    """Open a plain or zipped CSV. Archives are fully verified first; a corrupt one returns None, not partial data."""
    if not file_name.endswith(".zip"):
        return stream
    try:
        archive = zipfile.ZipFile(stream)
        (member,) = archive.infolist()
        is_valid = member.header_offset >= 0 and archive.testzip() is None
        return (
            io.BufferedReader(archive.open(member), _CHUNK_BYTES) if is_valid else None
        )
    except archive_errors:
        return None


def _read_record_chunks(
    file_name: str,
    content: bytes | None = None,
    store: str | None = None,
    path: str = "",
    first_byte: int = 0,
    end: int | None = None,
    first_no: int = 0,
) -> Iterator[dict]:
    """Yield chunks of records from a file or from one of its byte ranges.

    Record 0 is a null placeholder for the file. The header is null for unreadable files and oversized records.
    """
    # A storage error does not mean the archive is corrupt, and must fail the task so that it is retried.
    archive_errors = _ZIP_ERRORS if store else (*_ZIP_ERRORS, OSError)
    with open_file(store, path) if store else io.BytesIO(content) as file:
        stream = _open_csv(file_name, file, archive_errors)
        reader = (
            records(stream or io.BytesIO())
            if end is None
            else records_in_range(stream, 0, end)
        )
        first = next(reader, Record("", 0, bool(stream)))
        header = (
            first.text.removeprefix("\N{BYTE ORDER MARK}") if first.is_whole else None
        )
        reader = (
            records_in_range(stream, first_byte, end)
            if first_byte
            else chain([first._replace(text=None)], reader)
        )
        for is_whole, group in groupby(reader, lambda record: record.is_whole):
            for chunk in _chunk_by_size(
                (record.text for record in group), lambda text: len(text or "")
            ):
                chunk_header = header if is_whole else None
                yield {
                    "file_name": file_name,
                    "first_no": first_no,
                    "header": chunk_header,
                    "records": chunk,
                }
                first_no += len(chunk)


def _chunk_by_size[I](
    items: Iterable[I], size_of: Callable[[I], int]
) -> Iterator[list[I]]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item) + 1
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(_CHUNK_SCHEMA)
    chunks = (
        chunk
        for batch in batches
        for file in batch.to_pylist()
        for chunk in _read_record_chunks(**file)
    )
    for rows in _chunk_by_size(
        chunks, lambda chunk: sum(len(record or "") + 1 for record in chunk["records"])
    ):
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)


def _fields(record_column: str) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(record_column, lit(",")), lit(_FIELD_PATTERN), 1),
        unquote,
    )


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if the value is invalid."""
    value = text.try_cast(data_type)
    if data_type == DoubleType():
        value = when(F.abs(value) < float("inf"), value)
    pattern = _VALUE_PATTERNS.get(data_type)
    return when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value


def validate_records(
    files: DataFrame,
    schema: StructType,
    id_column: str,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Parse files into file_name, record_no, the raw ``record``, its ``fault`` and the typed columns.

    ``files`` has file_name and either ``content`` or the location columns from :func:`list_delivery_files`.
    Columns are matched by header name in any order; missing ones are null. Records are numbered from 1, including
    invalid ones. Each file also has a row with record_no 0, whose fault is set if the file is unreadable.
    Large uncompressed files are read in place by parallel tasks, which does not affect record numbers or faults.
    """
    if "content" in files.columns:
        chunks = files.select("file_name", "content").mapInArrow(
            _read_record_batches, _CHUNK_SCHEMA
        )
    else:
        is_plain = ~col("file_name").endswith(".zip")
        ranges = split_into_ranges(
            files.select("file_name", "store", "path", "size_bytes"), is_plain
        ).drop("size_bytes")
        plain, zipped = (
            ranges.where(cond).mapInArrow(_read_record_batches, _CHUNK_SCHEMA)
            for cond in (is_plain, ~is_plain)
        )
        # Only decompression needs a single task per file. Repartition the chunks to parse them in parallel.
        zipped_bytes = files.where(~is_plain).agg(F.sum("size_bytes")).first()[0] or 0
        num_partitions = max(
            core_count(files.sparkSession),
            math.ceil(zipped_bytes / _ZIPPED_BYTES_PER_TASK),
        )
        chunks = plain.union(
            zipped.repartition(
                num_partitions if zipped_bytes else 1, "file_name", "first_no"
            )
        )
    column_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in schema.names)
    )
    with_header = chunks.withColumn("header", _fields("header"))
    with_header = with_header.withColumns(
        {"places": column_indices, "width": array_size("header")}
    )
    exploded = with_header.select(
        "file_name",
        "first_no",
        "places",
        "width",
        posexplode("records").alias("at", "record"),
    )
    with_fields = exploded.withColumns(
        {"record_no": col("first_no") + col("at"), "fields": _fields("record")}
    )

    def get_field_text(name: str) -> Column:
        return replace_null_markers(
            get("fields", col("places")[schema.names.index(name)]), null_markers
        ).alias(name)

    with_texts = with_fields.withColumn(
        "texts", struct(*map(get_field_text, schema.names))
    )
    typed = with_texts.withColumns(
        {f.name: _try_cast_field(col("texts")[f.name], f.dataType) for f in schema}
    )
    cast_failures = [
        col("texts")[name].isNotNull() & isnull(name) for name in schema.names
    ]
    fault = (
        when(col("record_no") == 0, when(isnull("width"), UNREADABLE))
        .when(isnull("width"), OVERSIZED_RECORD)
        .when(F.size("fields") != col("width"), WRONG_WIDTH)
        .when(isnull(id_column), MISSING_ID)
        .when(array_contains(array(*cast_failures), True), BAD_VALUE)
    )
    # The generator blocks predicate pushdown. A pushed-down filter would re-split the record for every field reference.
    parsed = inline(array(struct(fault.alias("fault"), *schema.names)))
    return typed.select("file_name", "record_no", "record", parsed)


def _is_valid_record() -> Column:
    return (col("record_no") > 0) & isnull("fault")


def get_valid_records(checked: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return checked.where(_is_valid_record()).drop("record", "fault")


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, id_column: str
) -> DataFrame:
    """Read a trusted CSV file of any size, or a folder of them, in parallel. Fail on any invalid record."""
    checked = validate_records(list_delivery_files(spark, path), schema, id_column)
    error_message = format_string(
        "record %d of %s: %s", "record_no", "file_name", "fault"
    )
    is_data = when(isnull("fault"), col("record_no") > 0).otherwise(
        raise_error(error_message)
    )
    return checked.where(is_data).drop("record", "fault")


def quarantined(checked: DataFrame) -> DataFrame:
    """Return the raw invalid records and the unreadable files, each with its rejection ``reason``."""
    invalid = checked.where(isnotnull("fault"))
    return invalid.select(
        "file_name", "record_no", col("fault").alias("reason"), "record"
    )


def build_load_report(checked: DataFrame) -> DataFrame:
    """Return one row per file with a ``readable`` flag and record counts by validation outcome."""
    return (
        checked.replace(OVERSIZED_RECORD, WRONG_WIDTH, "fault")
        .groupBy("file_name")
        .agg(
            (count_if(col("fault") == UNREADABLE) == 0).alias("readable"),
            count("record").alias("records"),
            count_if(_is_valid_record()).alias("good"),
            *(count_if(col("fault") == fault).alias(fault) for fault in RECORD_FAULTS),
        )
    )
