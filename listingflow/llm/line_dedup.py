"""Cross-document deduplication of lines such as menus, notices and licences. Uses only DataFrame functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from listingflow.llm.documents import DOCUMENT_KEY_COLUMN, document_key, select_texts
from listingflow.operators.joins import Lookup
from listingflow.runtime import materialize_columns


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is many times faster than ``translate`` and equivalent on pure ASCII."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length`` characters. Uses 128 bits, since 64-bit hashes collide at 10^10 lines."""
    lines = texts.select(
        DOCUMENT_KEY_COLUMN, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    line_hash = unhex(md5(_lower_ascii(stripped))).alias("line_hash")
    return lines.filter(length(stripped) >= min_length).select(
        DOCUMENT_KEY_COLUMN, "position", line_hash
    )


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines across documents, returning ``doc_id``, ``text``, ``n_lines`` and ``n_dropped`` for every row.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that occurs under at least ``min_documents`` distinct ids is kept only under the
    smallest of those ids. A null or empty text is one empty line. Rows with the same id count once and are all
    returned. Rows with a null id are not counted and keep all their lines.

    Only hashes and positions are aggregated and joined, with hot keys salted. The texts are not shuffled
    if the dropped positions are small enough to broadcast, and are shuffled once otherwise.
    """
    texts = select_texts(documents).withColumn(DOCUMENT_KEY_COLUMN, document_key())
    lines = materialize_columns(_hash_lines(texts, min_length))
    doc_id = col(DOCUMENT_KEY_COLUMN)["doc_id"]
    shared_lines = (
        lines.groupBy("line_hash")
        .agg(
            count_distinct(doc_id).alias("holders"), F.min(doc_id).alias("first_holder")
        )
        .filter(col("holders") >= min_documents)
        .drop("holders")
    )
    dropped_positions = (
        Lookup.of(shared_lines)
        .attach(lines, ["line_hash"], "inner")
        .filter(doc_id != col("first_holder"))
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(collect_set("position").alias("dropped"))
    )
    joined = (
        Lookup.of(dropped_positions)
        .attach(texts, [DOCUMENT_KEY_COLUMN], hot_keys_from=lines)
        .select(
            "doc_id",
            split("text", "\n").alias("lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
        )
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return joined.select(
        "doc_id",
        array_join(
            transform(kept_positions, lambda position: col("lines")[position]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )
