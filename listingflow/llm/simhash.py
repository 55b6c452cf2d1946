"""Near-duplicate detection with SimHash (Charikar, 2002), using anchor points to find similar fingerprints."""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from listingflow.llm.anchors import find_spanning_edges
from listingflow.llm.blocks import (
    as_bytes,
    map_blocks,
    offsets_to_row_ids,
    concat_ranges,
    split_words,
)
from listingflow.llm.components import component_roots
from listingflow.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    filter_and_deduplicate,
    select_texts,
)
from listingflow.operators.joins import Lookup
from listingflow.runtime import core_count, materialize, materialize_columns

HASH_SEED = 42

_LOWERCASE_TABLE = bytes(range(256)).lower()
_SHINGLE_BATCH_SIZE = 1 << 15
# Set explicitly because Spark would size these tasks by their input, which they replicate dozens of times.
_FINGERPRINTS_PER_TASK = 250_000


def _block_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(texts, _LOWERCASE_TABLE)
    word_bytes, byte_offsets = as_bytes(words)
    joined_words = np.insert(word_bytes, byte_offsets[1:], ord(" ")).tobytes()
    word_starts = byte_offsets + np.arange(len(byte_offsets))

    n_words = np.diff(word_offsets)
    shingle_widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_widths + 1, 0)
    first_word_indices = concat_ranges(word_offsets[:-1], n_shingles)
    row_ids = offsets_to_row_ids(word_offsets)[first_word_indices]
    starts = word_starts[first_word_indices]
    ends = word_starts[first_word_indices + shingle_widths[row_ids]] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(first_word_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            joined_words[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .astype(np.uint16)
        )
        batch_row_ids, row_starts = np.unique(row_ids[batch], return_index=True)
        # Sum four 16-bit counters at a time as one uint64; a batch is too small for any of them to overflow.
        bit_counts[batch_row_ids] += np.add.reduceat(
            bits.view(np.uint64), row_starts
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ``shingle_words`` consecutive words, split on ASCII whitespace, with A-Z lowercased, and joined by
    spaces. Every occurrence is counted. A shorter text is a single shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_blocks(
        text, "long", lambda: lambda texts: _block_fingerprints(texts, shingle_words)
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4_096,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For every row, returns ``document``, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the
    group) and ``is_first``, which is true for the rows of exactly one document per group. Null and empty texts have
    fingerprint 0 and therefore form one group. A document with a null id is linked like any other and sorts last in
    its group; ties on id are broken by a digest of the text.

    Fingerprints are deduplicated before the search, so exact duplicates add no comparisons.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize_columns(
        select_texts(documents).select(
            document_key().alias(DOCUMENT_KEY_COLUMN), simhash
        )
    )
    n_partitions = max(
        core_count(documents.sparkSession),
        math.ceil(fingerprints_df.count() / _FINGERPRINTS_PER_TASK),
    )
    distinct_df = materialize(
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(n_partitions, "fingerprint")
    )
    edges_df = find_spanning_edges(distinct_df, max_distance, tile_rows)
    with_roots_df = (
        component_roots(edges_df)
        .renamed("fingerprint", "root")
        .attach(fingerprints_df, ["fingerprint"])
    )
    members_df = with_roots_df.withColumn("root", coalesce("root", "fingerprint"))

    sort_key = struct(col(DOCUMENT_KEY_COLUMN)["doc_id"].isNull(), DOCUMENT_KEY_COLUMN)
    groups_df = members_df.groupBy("root").agg(
        F.min(sort_key)[DOCUMENT_KEY_COLUMN].alias("first"), count("*").alias("size")
    )
    with_canonical_df = Lookup.of(
        groups_df.filter(col("size") > 1).drop("size")
    ).attach(members_df, ["root"])
    canonical_key = coalesce("first", DOCUMENT_KEY_COLUMN)
    return with_canonical_df.select(
        DOCUMENT_KEY_COLUMN,
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col(DOCUMENT_KEY_COLUMN)).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row for the first document in each group found by :func:`near_duplicate_groups`."""
    return filter_and_deduplicate(
        documents,
        near_duplicate_groups(documents, shingle_words, max_distance),
        "is_first",
    )
