"""Document keys and helpers for joining per-document decisions back to the full-text rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from listingflow.operators.joins import Lookup
from listingflow.runtime import materialize, repartition_if_small

DOCUMENT_KEY_COLUMN = "document"


def whole_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, the form all operators use."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Build a join key from the document ID and a hash of its text. As a struct, it also matches on null IDs."""
    # Match the type read back from Parquet exactly. A mismatch adds a cast to joins, which forces another shuffle.
    return struct("doc_id", xxhash64(whole_text())).cast(
        "struct<doc_id:long,digest:long>"
    )


def select_texts(documents_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, with enough partitions for expensive per-row work."""
    texts_df = documents_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        whole_text().alias("text"),
        *extra_cols,
    )
    return repartition_if_small(texts_df, "doc_id")


def uniform(*keys: Column) -> Column:
    """Return a pseudorandom number in (0, 1) that depends only on ``keys``, so task retries are deterministic."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _filter_by_document_key(
    documents_df: DataFrame, filter_df: DataFrame, how: str
) -> DataFrame:
    join_key = unique_column_name(documents_df, DOCUMENT_KEY_COLUMN)
    lookup = Lookup.of(filter_df.select(col(DOCUMENT_KEY_COLUMN).alias(join_key)))
    keys_df = lookup.rows.hint("broadcast" if lookup.is_small else "merge")
    return (
        documents_df.withColumn(join_key, document_key())
        .join(keys_df, join_key, how)
        .drop(join_key)
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop all rows of the documents in ``excluded_df``. No text is shuffled if its keys can be broadcast."""
    return _filter_by_document_key(documents_df, excluded_df, "left_anti")


def filter_and_deduplicate(
    documents_df: DataFrame, decisions_df: DataFrame, keep_col: str
) -> DataFrame:
    """Keep one row per document whose ``keep_col`` is true in ``decisions_df``, which has one row per input row.

    Only rejected and duplicated documents are joined back. As long as their keys can be broadcast, the remaining
    texts are not shuffled.
    """
    counts_df = decisions_df.groupBy(DOCUMENT_KEY_COLUMN, keep_col).count()
    flagged_df = materialize(counts_df.filter(~col(keep_col) | (col("count") > 1)))
    unique_df = exclude_documents(documents_df, flagged_df)
    duplicates_df = flagged_df.filter(keep_col).withColumn("copies", lit(1))
    if duplicates_df.isEmpty():
        return unique_df
    return unique_df.union(
        resample_documents(
            _filter_by_document_key(documents_df, duplicates_df, "left_semi"),
            duplicates_df,
        )
    )


def resample_documents(documents_df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Deduplicate the documents, then replicate each as specified in ``copies_df`` (``document``, ``copies``).

    If a document's rows differ in other columns, the first row when sorted by those columns is used.
    """
    join_key, copies_col, rank_col = (
        unique_column_name(documents_df, name)
        for name in (DOCUMENT_KEY_COLUMN, "copies", "rank")
    )
    tie_breakers = [
        documents_df[position].asc_nulls_last()
        for position, field in enumerate(documents_df.schema)
        if isinstance(field.dataType, (StringType, NumericType))
        and field.name.isidentifier()
    ]
    deduplicated_df = (
        documents_df.withColumn(join_key, document_key())
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(join_key).orderBy(*tie_breakers)),
        )
        .filter(col(rank_col) == 1)
    )
    joined_df = deduplicated_df.join(
        copies_df.select(DOCUMENT_KEY_COLUMN, "copies")
        .toDF(join_key, copies_col)
        .hint("merge"),
        join_key,
    )
    replicated_df = joined_df.withColumn(
        rank_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
    )
    return replicated_df.drop(join_key, copies_col, rank_col)
