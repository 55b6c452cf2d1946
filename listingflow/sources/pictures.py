"""Read images as rows of file_path, content, size_bytes, needs_codec and source_file (the file a row was read from).

Without Pillow, Spark's image data source decodes the images that need a codec. It only reads standalone files, which
are decoded in place. Images stored in a table are first staged in the shared folder, one batch at a time.
"""

from __future__ import annotations

import importlib.util
import math
import posixpath
import textwrap
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    startswith,
    substr,
    substring,
    unhex,
    url_decode,
    when,
    xxhash64,
)

from listingflow.operators.joins import Lookup
from listingflow.runtime import (
    core_count,
    materialize,
    new_shared_path,
    new_scratch_path,
    repartition_if_small,
)
from listingflow.sources import decoding
from listingflow.sources.files import CreatedPathTracker, split_store_path
from listingflow.sources.tables import read_table
from listingflow.sources.task_files import list_files, open_filesystem

FILE_SCHEMA = "file_path string, content binary"

_IMAGES_PER_CORE_PER_BATCH = 5_000
# Batch by whole source files when each batch can get at least this many, which evens out batch sizes.
_SOURCE_FILES_PER_BATCH = 4


def is_image_path(path: str = "file_path") -> Column:
    """Return whether a path ends in .png, .jpg or .jpeg, ignoring case."""
    return col(path).rlike(r"(?i)\.(png|jpg|jpeg)\z")


def _requires_codec() -> Column:
    """Flag JPEGs, and PNGs that are paletted, interlaced or not 8-bit. Always false if Pillow is installed."""
    if importlib.util.find_spec("PIL"):
        return lit(False)
    is_plain = F.hex(substring("content", 25, 5)).rlike("^080[0246]000000")
    is_jpeg, is_png = (
        startswith("content", lit(sig))
        for sig in (decoding.JPEG_SIGNATURE, decoding.PNG_SIGNATURE)
    )
    return coalesce(is_jpeg | is_png & ~is_plain, lit(False))


def to_image_df(files: DataFrame, source_file: Column) -> DataFrame:
    """Add size_bytes, needs_codec and source_file to rows of file_path and content."""
    metadata_cols = octet_length("content").cast("long").alias(
        "size_bytes"
    ), _requires_codec().alias("needs_codec")
    return files.select(
        "file_path", "content", *metadata_cols, source_file.alias("source_file")
    )


def _decoded_by_spark(
    spark: SparkSession, sources: Sequence[str], file_path: Column
) -> DataFrame:
    images = (
        spark.read.format("image")
        .option("recursiveFileLookup", True)
        .load(list(sources))
    )
    shape = [
        unhex(lpad(F.hex(f"image.{dim}"), 16, "0"))
        for dim in ("height", "width", "nChannels")
    ]
    return images.select(
        file_path.alias("file_path"),
        concat(lit(decoding.RAW_SIGNATURE), *shape, "image.data").alias("content"),
        col("_metadata.file_size").alias("size_bytes"),
        lit(False).alias("needs_codec"),
        col("_metadata.file_path").alias("source_file"),
    )


@contextmanager
def decodable(pictures: DataFrame) -> Iterator[DataFrame]:
    """Yield all images, pre-decoding those that need a codec via temporary files that are deleted on exit.

    Each temporary file's path encodes the original file_path, which avoids a join that would shuffle the pixel data.
    """
    spark = pictures.sparkSession
    encoded = pictures.filter("needs_codec").select("file_path", "content")
    if encoded.isEmpty():
        yield pictures
        return
    tracker = CreatedPathTracker(spark)
    staging_dir = tracker.claim(new_shared_path(spark, "pictures"))
    store, root = split_store_path(spark, staging_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_filesystem(store)
        for batch in batches:
            for name, content in zip(
                batch["file_path"].cast(pa.binary()).to_pylist(),
                batch["content"].to_pylist(),
            ):
                path = f"{root}/{zlib.crc32(name) % 4096}.part/{'/'.join(textwrap.wrap(name.hex(), 128))}.picture"
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(path) as stream:
                    # Zero out truncated images, or Java would fill the missing part with grey and treat them as valid.
                    stream.write(
                        content
                        if decoding.is_complete(content)
                        else bytes(len(content))
                    )
            yield batch.select(["file_path"])

    try:
        encoded.mapInArrow(write_files, "file_path string").write.format("noop").mode(
            "append"
        ).save()
        hex_path = replace(
            regexp_extract("image.origin", r"\.part/([0-9a-f/]*)\.picture\z", 1),
            lit("/"),
        )
        decoded = _decoded_by_spark(
            spark, [staging_dir], unhex(hex_path).cast("string")
        )
        yield pictures.filter("NOT needs_codec").unionByName(decoded)
    finally:
        tracker.discard(staging_dir)


def iter_image_batches(
    pictures: DataFrame, size: int | None = None, min_batches: int = 0
) -> Iterator[DataFrame]:
    """Yield batches of about ``size`` images, split by source file (for file pruning) and then by path if needed."""
    size = size or _IMAGES_PER_CORE_PER_BATCH * core_count(pictures.sparkSession)
    num_images, num_source_files = pictures.agg(
        count("*"), approx_count_distinct("source_file")
    ).first()
    num_batches = max(min_batches, math.ceil(num_images / size))
    num_groups = max(1, min(num_batches, num_source_files // _SOURCE_FILES_PER_BATCH))
    batches_per_group = math.ceil(num_batches / num_groups)
    for group_index, batch_index in product(
        range(num_groups), range(batches_per_group)
    ):
        group_images = pictures.filter(
            pmod(F.hash("source_file"), num_groups) == group_index
        )
        yield group_images.filter(
            pmod(xxhash64("file_path"), batches_per_group) == batch_index
        )


def transform_in_batches(
    pictures: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that processes each image independently, staging at most one batch of files at a time."""
    spark = pictures.sparkSession
    plain = transform(
        repartition_if_small(pictures.filter("NOT needs_codec"), "file_path")
    )
    results_path = new_scratch_path(spark, "measures")
    batches = list(iter_image_batches(pictures.filter("needs_codec")))
    for batch in batches:
        with decodable(batch) as decoded:
            transform(decoded).write.parquet(results_path, mode="append")
    return (
        plain.union(spark.read.schema(plain.schema).parquet(results_path))
        if batches
        else plain
    )


def read_image_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the images stored in the image_files table, a layout that avoids the small files problem."""
    return to_image_df(
        read_table(spark, data_dir, "image_files"), col("_metadata.file_path")
    ).filter(is_image_path())


def _decode_with_image_source(
    files: DataFrame, sources: Sequence[str], file_path: Column
) -> DataFrame:
    """Decode standalone files that need a codec in Spark, using a semi or anti join against the smaller path list."""

    @arrow_udf("boolean")
    def is_complete(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                content.is_valid and decoding.is_complete(content.as_py())
                for content in contents
            ]
        )

    should_decode = is_complete(when(col("needs_codec"), col("content"))).alias(
        "is_sound"
    )
    metadata = materialize(files.select(*files.drop("content").columns, should_decode))
    to_decode, to_skip = Lookup.of_parts(
        metadata.select("is_sound", "file_path"), "is_sound", (True, False)
    )
    lookup, how = (
        (to_decode, "left_semi")
        if to_decode.size_bytes < to_skip.size_bytes
        else (to_skip, "left_anti")
    )
    decoded = lookup.attach(
        _decoded_by_spark(files.sparkSession, sources, file_path),
        ["file_path"],
        how,
        metadata,
    )
    truncated = (
        metadata.filter("needs_codec AND NOT is_sound")
        .drop("is_sound")
        .withColumn("content", lit(b""))
    )
    return files.filter("NOT needs_codec").unionByName(decoded).unionByName(truncated)


def read_image_files(
    spark: SparkSession, folder: str | None = None, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the images under ``folder``, with paths relative to it, or else those in ``paths``. No files are copied."""
    if folder is None and not paths:
        raise ValueError("pass a folder or a list of picture paths")
    sources = list(map(str, [folder] if folder is not None else paths))
    file_uri = col("_metadata.file_path")
    file_path = url_decode(
        replace(regexp_replace(file_uri, r"\A\w+:(//[^/]*)?", ""), lit("+"), lit("%2B"))
    )
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sources)
    )
    files = to_image_df(scan.withColumn("file_path", file_path), file_uri)
    if not files.filter("needs_codec").isEmpty():
        files = _decode_with_image_source(files, sources, file_path)
    # Spark returns no row for an empty file, but it must still be reported as a corrupt image.
    empty_files = list_files(spark, sources).filter("size_bytes = 0")
    files = files.union(
        empty_files.select(
            "path", lit(b""), "size_bytes", lit(False), concat("store", "path")
        )
    )
    if folder is not None:
        prefix = split_store_path(spark, folder)[1].rstrip("/") + "/"
        files = files.withColumn(
            "file_path", substr("file_path", lit(len(prefix) + 1))
        ).filter(is_image_path())
    return files.withColumn("needs_codec", lit(False))
