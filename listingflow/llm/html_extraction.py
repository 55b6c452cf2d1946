"""Extract the main text of web pages by removing each host's template.

The token streams of a host's pages are concatenated into a suffix array. Adjacent suffixes that share a full *window*
of tokens form a repeat. Repeats that occur on many distinct pages are treated as template: the words they cover are
removed, and the unique runs are kept.

Hosts can be arbitrarily large. Their pages are hash-partitioned into pieces of about 64 pages, and pieces are packed
into shards of a few megabytes, each with one suffix array. A window that is frequent across a host is at least as
frequent in one of its pieces (Savasere, Omiecinski and Navathe, 1995), so the shards generate a complete candidate
set, which is then counted over all pages. The result is therefore independent of the sharding. The token streams are
shuffled once, and every step reuses that shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from listingflow.llm.blocks import (
    as_bytes,
    lengths_to_offsets,
    count_true,
    distinct_per_row,
    to_list_array,
    factorize,
    offsets_to_row_ids,
    split_words,
    run_start_mask,
    to_struct_array,
)
from listingflow.llm.page_tokens import TAG_MARKER, PageTokenizer
from listingflow.llm.suffix_array import group_equal_windows
from listingflow.operators.joins import Lookup
from listingflow.runtime import repartition_if_small

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_SHARDS_PER_TASK = 8
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# A page is treated as a duplicate if less than this fraction of its words lies outside all repeats.
_MIN_OWN_SHARE = 0.1


class SupportThreshold(NamedTuple):
    """Minimum support: at least ``pages`` distinct pages and more than ``share`` of the total."""

    pages: int
    share: float

    def among(self, total: Column) -> Column:
        """Return the minimum number of pages, out of ``total``, that meets the threshold."""
        return greatest(lit(self.pages), floor(self.share * total) + 1)


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying a window of ``window`` tokens (words and tags) as part of a host's template.

    A window must meet ``support`` among the host's pages. Inside a declared article it must meet the higher
    ``article_support``, which preserves passages that only some articles share. Among the pages containing it, the
    non-duplicates must meet ``originals``. ``piece_pages`` and ``shard_bytes`` only affect partitioning.
    """

    window: int = 8
    support: SupportThreshold = SupportThreshold(2, 0.4)
    article_support: SupportThreshold = SupportThreshold(3, 2 / 3)
    originals: SupportThreshold = SupportThreshold(2, 0.25)
    piece_pages: int = 64
    shard_bytes: int = 2 << 20


class _Shard:
    """The concatenated token streams of a group of pages. Token ``hashes`` are salted by host."""

    def __init__(self, pages: pa.Table, window: int):
        self.window = window
        self.hosts = pages["host"].to_numpy()
        self.tokens, self.bounds = split_words(pages["stream"].combine_chunks())
        self.rows = offsets_to_row_ids(self.bounds)
        self.pages = factorize(pages["page"].to_numpy())[0]
        token_bytes, byte_offsets = as_bytes(self.tokens)
        self.is_word = token_bytes[byte_offsets[:-1]] != ord(TAG_MARKER)

    def hashes(self) -> np.ndarray:
        token_ids, vocabulary = factorize(self.tokens)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary.cast(pa.binary()).to_pandas()),
            np.uint64,
        )
        return hashes[token_ids] ^ self.hosts.view(np.uint64)[self.rows]

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Hash the window starting at each token. Windows that cross a page boundary or contain no words get 0."""
        window_hashes = np.zeros(len(hashes), np.uint64)
        for offset in range(min(self.window, len(hashes))):
            window_hashes = (window_hashes ^ window_hashes >> 29) * _ODD_MULTIPLIER
            window_hashes[: len(hashes) - offset] += hashes[offset:]
        ends = np.arange(len(hashes)) + self.window
        words_before = lengths_to_offsets(self.is_word)
        is_valid = (ends <= self.bounds[self.rows + 1]) & (
            words_before.take(ends, mode="clip") > words_before[:-1]
        )
        return (window_hashes | 1).view(np.int64) * is_valid

    def occurrences(self, repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ``repeats`` row index of every occurrence of a repeat."""
        if not len(repeats):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        repeat_indices = pc.index_in(
            self.fingerprints(self.hashes()), repeats["fingerprint"].combine_chunks()
        )
        return np.flatnonzero(
            repeat_indices.is_valid()
        ), repeat_indices.drop_null().to_numpy().astype(np.int64)

    def covered_words(self, starts: np.ndarray) -> np.ndarray:
        """Return a token mask of the words covered by the windows beginning at ``starts``."""
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(self.rows) + 1)
            for positions in (starts, starts + self.window)
        )
        return (np.cumsum(start_counts - end_counts)[:-1] > 0) & self.is_word

    def page_counts(
        self, group_ids: np.ndarray, row_ids: np.ndarray, group_count: int
    ) -> np.ndarray:
        """Count the distinct pages in each group, given (group, row) pairs."""
        return np.diff(distinct_per_row(group_ids, self.pages[row_ids], group_count)[1])


def _find_template_candidates(window: int, pages: pa.Table) -> pa.Table:
    """Return the windows that meet their host's support threshold, scaled to the size of their piece."""
    shard, (piece_ids, hosts) = _Shard(pages, window), factorize(
        pages["host"].to_numpy()
    )
    piece_sizes = shard.page_counts(piece_ids, np.arange(len(pages)), len(hosts))[
        piece_ids
    ]
    min_support = -(
        -pages["host_support"].to_numpy()
        * piece_sizes
        // pages["host_pages"].to_numpy()
    )

    hashes = shard.hashes()
    fingerprints = shard.fingerprints(hashes)
    terminated_ids = np.insert(factorize(hashes)[0] + 1, shard.bounds[1:], 0)
    positions, group_ids = group_equal_windows(terminated_ids, window)
    starts = (np.cumsum(terminated_ids > 0) - 1)[positions]
    is_eligible = (
        np.bincount(group_ids)[group_ids] >= min_support[shard.rows[starts]]
    ) & (fingerprints[starts] != 0)
    starts = starts[is_eligible]
    is_first = run_start_mask(group_ids[is_eligible])
    page_counts = shard.page_counts(
        np.cumsum(is_first) - 1, shard.rows[starts], np.count_nonzero(is_first)
    )
    candidate_starts = starts[is_first][
        page_counts >= min_support[shard.rows[starts[is_first]]]
    ]
    candidate_hosts = pages.select(["host", "pieces", "host_support"]).take(
        shard.rows[candidate_starts]
    )
    return candidate_hosts.append_column(
        "fingerprint", pa.array(fingerprints[candidate_starts])
    )


def _count(window: int, pages: pa.Table, repeats: pa.Table) -> pa.Table:
    """For each repeat found in the shard, count the distinct pages containing it and how many are non-duplicates."""
    shard = _Shard(pages if len(repeats) else pages[:0], window)
    starts, repeat_indices = shard.occurrences(repeats)
    word_counts, covered_counts = (
        count_true(mask, shard.bounds)
        for mask in (shard.is_word, shard.covered_words(starts))
    )
    row_ids = shard.rows[starts]
    is_original = (word_counts - covered_counts >= _MIN_OWN_SHARE * word_counts)[
        row_ids
    ]
    counts = repeats.select(["host", "pieces", "host_support", "fingerprint"])
    for name, selector in (("pages", slice(None)), ("originals", is_original)):
        counts = counts.append_column(
            name,
            pa.array(
                shard.page_counts(
                    repeat_indices[selector], row_ids[selector], len(repeats)
                )
            ),
        )
    return counts.filter(pc.field("pages") > 0)


def _content_word_mask(
    block_ids: np.ndarray, is_covered: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the words to keep, given each word's block ID and template coverage.

    A block that is at least half template and has no long unique run is dropped entirely, including any names or dates
    filled into it. Other blocks lose only their long covered runs, so common words at sentence edges are preserved.
    """
    run_starts = np.flatnonzero(run_start_mask(2 * block_ids + is_covered))
    run_lengths = np.diff(run_starts, append=len(block_ids))
    block_ids = block_ids[run_starts]
    is_covered = is_covered[run_starts]
    is_long = run_lengths >= window
    has_content = (
        np.bincount(block_ids, np.where(is_covered, -run_lengths, run_lengths)) > 0
    ) | (np.bincount(block_ids, is_long & ~is_covered) > 0)
    return np.repeat(has_content[block_ids] & ~(is_long & is_covered), run_lengths)


def _strip_template(window: int, pages: pa.Table, template: pa.Table) -> pa.Table:
    shard = _Shard(pages, window)
    starts, template_indices = shard.occurrences(template)
    meets_support = (
        template["pages"].to_numpy()[template_indices]
        >= pages["page_support"].to_numpy()[shard.rows[starts]]
    )
    block_ids = np.cumsum(~shard.is_word) + shard.rows
    is_kept = shard.is_word.copy()
    is_covered = shard.covered_words(starts[meets_support])
    is_kept[shard.is_word] = _content_word_mask(
        block_ids[shard.is_word], is_covered[shard.is_word], window
    )
    kept_counts = count_true(is_kept, shard.bounds)
    texts = pc.binary_join(
        to_list_array(
            shard.tokens.filter(is_kept).cast(pa.string()),
            lengths_to_offsets(kept_counts),
        ),
        " ",
    )
    removed_counts = pa.array(count_true(shard.is_word, shard.bounds) - kept_counts)
    return (
        pages.select(["page_id", "url"])
        .append_column("text", texts)
        .append_column("n_template_words", removed_counts)
    )


def _read_pages(htmls: pa.Array) -> pa.Array:
    tokenizer = PageTokenizer()
    streams, is_declared = zip(*(tokenizer.tokens(html.as_py()) for html in htmls))
    return to_struct_array(
        stream=pa.array(streams, pa.string()), is_declared=pa.array(is_declared)
    )


def _shard_token_streams(
    pages: DataFrame, config: TemplateConfig
) -> tuple[DataFrame, int]:
    """Tokenize the pages and add host statistics and a ``shard`` ID. Return the result and the shard count."""
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    hostname = lower(regexp_extract(url, _HOST_PATTERN, 1))
    page_key = xxhash64(page_id, url)
    keyed_df = repartition_if_small(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        page_id.alias("page_id"),
        url.alias("url"),
        make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).alias("html"),
        when(hostname != "", xxhash64(hostname)).otherwise(page_key).alias("host"),
        page_key.alias("page"),
    )
    size_aggs = count_distinct("page").alias("host_pages"), F.sum(
        octet_length("html") + 100
    ).alias("bytes")
    host_stats = Lookup.of(keyed_df.groupBy("host").agg(*size_aggs))
    total_bytes = host_stats.rows.agg(F.sum("bytes")).first()[0] or 0
    min_shards = 2 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_count = max(min_shards, math.ceil(total_bytes / config.shard_bytes))

    tokenized_df = keyed_df.withColumn(
        "read", arrow_udf(_read_pages, "stream string, is_declared boolean")("html")
    )
    streams_df = host_stats.attach(
        tokenized_df.select("page_id", "url", "host", "page", "read.*"),
        ["host"],
        hot_keys_from=keyed_df,
    )
    host_pages = col("host_pages")
    piece_count = least(ceil(col("host_pages") / config.piece_pages), lit(shard_count))
    derived_cols = {
        "pieces": piece_count.cast("int"),
        "host_support": config.support.among(host_pages),
        "page_support": when(
            col("is_declared"), config.article_support.among(host_pages)
        ).otherwise(0),
        "shard": _shard_id(pmod("page", piece_count), shard_count),
    }
    return (
        streams_df.withColumns(derived_cols).drop("bytes", "is_declared"),
        shard_count,
    )


def _shard_id(piece_index: Column, shard_count: int) -> Column:
    return (pmod("host", lit(shard_count)) + piece_index) % shard_count


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Extract the main ``text`` of each (``page_id``, ``url``, ``html``) row, with the ``n_template_words`` removed.

    Character references are decoded, and words and blocks are separated by single spaces. Pages are never truncated;
    null, empty or boilerplate-only pages yield empty text. Rows with the same ID and URL count as one page, but all
    are returned. Duplicates of an article keep its text. A page with no host, or the only page on its host, has no
    template and loses only what its markup identifies as boilerplate. Empty input returns no rows, and other columns
    are ignored.
    """
    streams_df, shard_count = _shard_token_streams(pages, config)
    num_partitions = max(
        int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        shard_count // _SHARDS_PER_TASK,
    )
    shards_df = streams_df.repartition(num_partitions, "shard")
    group_keys = ["host", "pieces", "host_support", "fingerprint"]
    host_schema = "host long, pieces int, host_support long"

    def apply_per_shard(func: partial, repeats: DataFrame, schema: str) -> DataFrame:
        replicated_df = repeats.withColumn(
            "piece", explode(sequence(lit(0), col("pieces") - 1))
        )
        partitioned_df = replicated_df.withColumn(
            "shard", _shard_id(col("piece"), shard_count)
        ).repartition(num_partitions, "shard")
        cogrouped = (
            shards_df.toDF(*shards_df.columns)
            .groupBy("shard")
            .cogroup(partitioned_df.groupBy("shard"))
        )
        return cogrouped.applyInArrow(
            lambda shard_pages, shard_repeats: func(shard_pages, shard_repeats), schema
        )

    def count_support(repeats: DataFrame) -> DataFrame:
        schema = f"{host_schema}, fingerprint long, pages long, originals long"
        by_window = apply_per_shard(
            partial(_count, config.window), repeats, schema
        ).groupBy(*group_keys)
        return by_window.agg(
            F.sum("pages").alias("pages"), F.sum("originals").alias("originals")
        )

    find_candidates = partial(_find_template_candidates, config.window)
    candidates_df = shards_df.groupBy("shard").applyInArrow(
        lambda shard_pages: find_candidates(shard_pages),
        f"{host_schema}, fingerprint long",
    )
    frequent_df = count_support(candidates_df.distinct()).where("pages >= host_support")
    # Duplicate detection depends on the set of repeats, so recount the originals once that set is final.
    template = count_support(frequent_df).where(
        col("originals") >= config.originals.among(col("pages"))
    )
    schema = "page_id long, url string, text string, n_template_words long"
    return apply_per_shard(partial(_strip_template, config.window), template, schema)
