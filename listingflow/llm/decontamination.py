"""Detect benchmark contamination in training text using suffix arrays built over the documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every benchmark
suffix. Matches that reach the window length are then extended to their full length. Words are compared exactly, never
by hash, and no text is shuffled. A hash prefilter skips suffixes whose prefix is definitely absent from the shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from listingflow.llm import blocks
from listingflow.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    select_texts,
    whole_text,
    exclude_documents,
)
from listingflow.llm.suffix_array import (
    longest_matches,
    matching_ranges,
    build_suffix_array,
)
from listingflow.runtime import new_scratch_path
from listingflow.sources.files import glob_basenames, split_store_path
from listingflow.sources.task_files import open_filesystem

_WORD_BYTE_TABLE = blocks.make_normalization_table(bytes.isalnum)
_MATCH_RESULT_SCHEMA = "n_words long, items array<string>, matches array<struct<start:long,end:long,item:string,item_start:long>>"
_BYTES_PER_ITEM = 64
_MATCH_BATCH_SIZE = 1 << 19
_OPENING_WORDS, _OPENING_BITS = 4, 25
# Larger benchmarks are distributed through shared storage instead of a broadcast.
_BROADCAST_BYTES = 1 << 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and batch sizes for the search.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. A document is
    contaminated when matching windows cover at least ``1 / one_word_in`` of its words.
    """

    window: int = 13
    one_word_in: int = 20
    shard_bytes: int = 4 << 20
    benchmark_block_bytes: int = 32 << 20


class _BenchmarkBlock:
    """A block of benchmark items encoded as word IDs, reusable across document shards."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        self.item_ids = items["item_id"].combine_chunks()
        words, offsets = blocks.split_words(
            items["text"].combine_chunks(), _WORD_BYTE_TABLE
        )
        word_ids, self.vocabulary = blocks.factorize(words)
        self.words, self.bounds = _append_row_terminators(word_ids + 1, offsets)
        self.item_at = blocks.offsets_to_row_ids(self.bounds)
        self.window, self.window_at = (
            window,
            np.minimum(np.diff(offsets), window)[self.item_at],
        )
        self.opening, remaining_words = (
            min(window, _OPENING_WORDS),
            self.bounds[self.item_at + 1] - 1,
        )
        remaining_words -= np.arange(len(self.words))
        starts = np.flatnonzero((remaining_words >= self.window_at) & (self.words > 0))
        is_short = self.window_at[starts] < self.opening
        self.short_starts = starts[is_short]
        self.starts = starts[~is_short]
        self.openings = _prefix_hashes(self.words, self.opening)[self.starts]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched item IDs and longest matches for each text in a shard."""
        words, word_offsets = blocks.split_words(texts, _WORD_BYTE_TABLE)
        # Out-of-vocabulary words map to the row terminator, so they end any match.
        shard, offsets = _append_row_terminators(
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1,
            word_offsets,
        )
        suffix_array = build_suffix_array(shard)
        row_ids = blocks.offsets_to_row_ids(offsets)

        match_lengths = np.zeros(len(shard), np.int32)
        benchmark_starts = np.zeros(len(shard), np.int32)
        pair_keys = [np.empty(0, np.int64)]
        prefix_filter = np.zeros(1 << _OPENING_BITS, bool)
        prefix_filter[_prefix_hashes(shard, self.opening)] = True
        candidates = np.sort(
            np.append(self.short_starts, self.starts[prefix_filter[self.openings]])
        )
        for length, starts, low, high in matching_ranges(
            shard, suffix_array, self.words, candidates, self.window
        ):
            covers_window = self.window_at[starts] <= length
            starts = starts[covers_window]
            low = low[covers_window]
            high = high[covers_window]
            range_starts, first_indices, ngram_ids = np.unique(
                low, return_index=True, return_inverse=True
            )
            range_sizes = high[first_indices] - range_starts
            positions = suffix_array[blocks.concat_ranges(range_starts, range_sizes)]
            match_lengths[positions], benchmark_starts[positions] = length, np.repeat(
                starts[first_indices], range_sizes
            )

            if (is_window := self.window_at[starts] == length).any():
                hit_ngram_ids = np.repeat(np.arange(len(range_starts)), range_sizes)
                postings = blocks.distinct_per_row(
                    hit_ngram_ids, row_ids[positions], len(range_starts)
                )
                pair_keys += self._items_in_texts(
                    *postings, ngram_ids[is_window], self.item_at[starts[is_window]]
                )

        matched_items, item_offsets = blocks.distinct_per_row(
            *divmod(np.concatenate(pair_keys), len(self.item_ids)), len(texts)
        )
        self._follow_to_their_ends(
            shard, matched_items, match_lengths, benchmark_starts
        )
        return blocks.to_struct_array(
            n_words=np.diff(word_offsets),
            items=blocks.to_list_array(self.item_ids.take(matched_items), item_offsets),
            matches=self._outermost_matches(
                match_lengths, benchmark_starts, offsets, row_ids
            ),
        )

    def _items_in_texts(
        self,
        postings: np.ndarray,
        offsets: np.ndarray,
        ngram_ids: np.ndarray,
        items: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of matching (text, item) pairs, encoded as ``text * item count + item``.

        ``postings`` and ``offsets`` list the texts containing each n-gram. An item's windows are deduplicated by
        posting list, so a prompt shared by many items and texts uses no more memory than the output, however long it is.
        """
        posting_list_ids, _ = blocks.factorize(
            blocks.from_bytes(postings, postings.itemsize * offsets, pa.binary())
        )
        _, first_indices = np.unique(
            items * len(posting_list_ids) + posting_list_ids[ngram_ids],
            return_index=True,
        )
        starts = offsets[ngram_ids[first_indices]]
        counts = np.diff(offsets)[ngram_ids[first_indices]]
        items = items[first_indices]
        for batch in blocks.chunk_slices(
            blocks.lengths_to_offsets(counts), _MATCH_BATCH_SIZE
        ):
            row_ids = postings[blocks.concat_ranges(starts[batch], counts[batch])]
            pair_keys = np.sort(
                row_ids * len(self.item_ids) + np.repeat(items[batch], counts[batch])
            )
            yield pair_keys[blocks.run_start_mask(pair_keys)]

    def _follow_to_their_ends(
        self,
        shard: np.ndarray,
        items: np.ndarray,
        match_lengths: np.ndarray,
        benchmark_starts: np.ndarray,
    ) -> None:
        """Extend full-window matches in place, searching only the matched words and the matched ``items``."""
        indices = np.arange(len(shard), dtype=np.int32)
        is_hit = np.maximum.accumulate(indices + match_lengths) > indices
        positions, lengths, starts = longest_matches(
            shard * is_hit, self.words * np.isin(self.item_at, items)
        )
        is_full = lengths >= self.window
        match_lengths[positions[is_full]], benchmark_starts[positions[is_full]] = (
            lengths[is_full],
            starts[is_full],
        )

    def _outermost_matches(
        self,
        match_lengths: np.ndarray,
        benchmark_starts: np.ndarray,
        offsets: np.ndarray,
        row_ids: np.ndarray,
    ) -> pa.Array:
        """Return the longest match at each position, excluding those contained in an earlier match."""
        positions = np.flatnonzero(match_lengths)
        positions = positions[
            blocks.run_start_mask(
                np.maximum.accumulate(positions + match_lengths[positions])
            )
        ]
        starts = positions - offsets[row_ids[positions]]
        items = self.item_at[benchmark_starts[positions]]
        matches = blocks.to_struct_array(
            start=starts,
            end=starts + match_lengths[positions],
            item=self.item_ids.take(items),
            item_start=benchmark_starts[positions] - self.bounds[items],
        )
        return blocks.to_list_array(matches, np.searchsorted(positions, offsets))


def _prefix_hashes(word_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a short hash of the ``length`` words starting at each position."""
    hashes = np.zeros(len(word_ids), np.uint32)
    for offset in range(min(length, len(word_ids))):
        hashes[: len(word_ids) - offset] += word_ids[offset:].astype(np.uint32)
        hashes = (hashes ^ hashes >> 15) * 0x9E3779B1
    return hashes >> 32 - _OPENING_BITS


def _append_row_terminators(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(word_ids, offsets[1:], 0), offsets + np.arange(len(offsets))


def _partition_benchmark(
    benchmark_df: DataFrame, block_bytes: int
) -> list[Callable[[], pa.Table]]:
    """Split the items into one or more blocks of about ``block_bytes`` and return a task-side loader for each."""
    spark = benchmark_df.sparkSession
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark_df.select(item_id.alias("item_id"), whole_text().alias("text"))
    total_bytes = F.sum(
        _BYTES_PER_ITEM + octet_length("item_id") + octet_length("text")
    )
    item_count, total_bytes = items.agg(
        count("*"), coalesce(total_bytes, lit(0))
    ).first()
    if total_bytes <= min(block_bytes, _BROADCAST_BYTES):
        broadcast_items = spark.sparkContext.broadcast(items.toArrow())
        return [lambda: broadcast_items.value]
    scratch_dir = new_scratch_path(spark, "benchmark")
    items.repartition(
        min(item_count, math.ceil(total_bytes / block_bytes))
    ).write.parquet(scratch_dir)
    store, root = split_store_path(spark, scratch_dir)

    def read_block(filename: str) -> pa.Table:
        return pq.read_table(
            f"{root}/{filename}", filesystem=open_filesystem(store), partitioning=None
        )

    return [
        partial(read_block, filename)
        for filename in glob_basenames(spark, f"{scratch_dir}/*.parquet")
    ]


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], match["start"]), max_end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_span)["covered"]


def _deduplicate_sorted(column: str) -> Column:
    """Deduplicate a sorted array. Avoids ``array_distinct``, which is quadratic for structs."""
    return F.filter(
        column, lambda element, index: ~element.eqNullSafe(get(column, index - 1))
    ).alias(column)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The result has
    ``document``, ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``contaminated``, ``items``
    (sorted IDs, as strings) and ``matches``: the longest verbatim passages as word offsets in the document, each with
    an item that contains the passage and its offset in that item.

    Null or empty text has no words in either input. A null item ID becomes ''. Duplicate rows in either input count
    once. Tasks read a large benchmark from shared storage, and each benchmark block costs one scan of the documents.
    """
    texts_df = select_texts(documents_df)

    def search_block(load_items: Callable[[], pa.Table]) -> DataFrame:
        def init_task() -> blocks.BlockFunction:
            return _BenchmarkBlock(load_items(), config.window).search

        result = blocks.map_blocks(
            "text", _MATCH_RESULT_SCHEMA, init_task, config.shard_bytes
        )
        return texts_df.select(
            document_key().alias(DOCUMENT_KEY_COLUMN), result.alias("findings")
        ).select(DOCUMENT_KEY_COLUMN, "findings.*")

    def merge_arrays(column: str) -> Column:
        return sort_array(flatten(collect_set(column))).alias(column)

    results_df = reduce(
        DataFrame.union,
        map(
            search_block,
            _partition_benchmark(benchmark_df, config.benchmark_block_bytes),
        ),
    )
    merged_df = results_df.groupBy(DOCUMENT_KEY_COLUMN, "n_words").agg(
        merge_arrays("items"), merge_arrays("matches")
    )
    coverage_df = merged_df.withColumn("n_hit", _count_covered_words(col("matches")))
    is_contaminated = (col("n_hit") > 0) & (
        config.one_word_in * col("n_hit") >= col("n_words")
    )
    deduplicated_cols = map(_deduplicate_sorted, ("items", "matches"))
    return coverage_df.select(
        DOCUMENT_KEY_COLUMN,
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "n_words",
        "n_hit",
        is_contaminated.alias("contaminated"),
        *deduplicated_cols,
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop all rows of the documents that :func:`find_contamination` flags as contaminated."""
    return exclude_documents(
        documents_df,
        find_contamination(documents_df, benchmark_df, config).filter("contaminated"),
    )
