"""A distributed word co-occurrence matrix, and its product with a table of word vectors.

Words are identified by ``id``, a 64-bit hash, so that the corpus never has to be joined to a vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    expr,
    lit,
    log,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from listingflow.arrays import run_start_indices, to_lists, to_matrix
from listingflow.functions.vectors import array_sum
from listingflow.operators.joins import Lookup
from listingflow.runtime import core_count, materialize_columns

# Per-tile limits: matrix entries (links), and elements of the vectors that the tile is multiplied by.
_LINKS_PER_TILE = 4_000_000
_VECTOR_ELEMENTS_PER_TILE = 16_000_000
_MIN_LINKS_PER_TASK = 200_000
_TILE_KEYS = ("row_band", "column_band")
# Chunk sizes within a task: approximate words per pair-counting pass, and record batches per tiling pass.
_WORDS_AT_ONCE, _BATCHES_AT_ONCE = 500_000, 50
# Links are shuffled and cached as packed binary, which the JVM passes through without converting each value.
_LINK_DTYPE = np.dtype([("id", "<i8"), ("neighbour", "<i8"), ("weight", "<f4")])
_PAIR_DTYPE = np.dtype([("low", "<i8"), ("high", "<i8"), ("count", "<i8")])
# Pair counts are aggregated in hash groups, each covering at most roughly this many co-occurrences.
_PAIRS_PER_GROUP, _GROUPS_PER_TASK = 2_000_000, 8


def word_id(word: Column | str) -> Column:
    """Hash a word to its 64-bit id."""
    return xxhash64(word)


def _rebatch_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Rebatch sentences into chunks of about ``_WORDS_AT_ONCE`` words, without splitting any sentence."""
    buffer, capacity = [], _WORDS_AT_ONCE
    for batch in batches:
        remaining = batch["ids"]
        while len(remaining):
            end_offsets = (
                remaining.offsets.to_numpy()[1:] - remaining.offsets[0].as_py()
            )
            split = min(int(end_offsets.searchsorted(capacity)) + 1, len(remaining))
            buffer = [*buffer, remaining[:split]]
            remaining = remaining[split:]
            capacity = capacity - int(end_offsets[split - 1])
            if capacity <= 0:
                yield pa.concat_arrays(buffer)
                buffer, capacity = [], _WORDS_AT_ONCE
    if buffer:
        yield pa.concat_arrays(buffer)


def _count_pairs(
    sentences: pa.Array, window: int, vocabulary_ids: np.ndarray | None
) -> pa.RecordBatch:
    """Count word pairs. Words are ranked by id, so a pair packs into one integer and sorting groups duplicates."""
    encoded = pc.list_flatten(sentences).dictionary_encode()
    ids, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    words = ranks.take(encoded.indices)
    sentence_ids = pc.list_parent_indices(sentences).to_numpy()
    in_vocabulary = (
        np.ones(len(words), bool)
        if vocabulary_ids is None
        else np.isin(ids, vocabulary_ids).take(words)
    )
    pair_keys = []
    for gap in range(1, window + 1):
        left, right = words[:-gap], words[gap:]
        is_valid = (
            (sentence_ids[:-gap] == sentence_ids[gap:])
            & (left != right)
            & in_vocabulary[:-gap]
            & in_vocabulary[gap:]
        )
        pair_keys.append(
            (np.minimum(left, right) << 32 | np.maximum(left, right))[is_valid]
        )
    pair_keys = np.concatenate(pair_keys)
    pair_keys.sort()
    starts = run_start_indices(pair_keys)
    low_ids = ids.take(pair_keys.take(starts) >> 32)
    high_ids = ids.take(pair_keys.take(starts) & (1 << 32) - 1)
    return pa.record_batch(
        {
            "low": low_ids,
            "high": high_ids,
            "count": np.diff(starts, append=len(pair_keys)),
        }
    )


def _partition_pairs(groups: int, counted: pa.RecordBatch) -> pa.RecordBatch:
    """Hash-partition pair counts on both words, so the pairs of a very frequent word spread across all groups."""
    pairs = np.rec.fromarrays(
        [column.to_numpy() for column in counted.columns], _PAIR_DTYPE
    )
    group_ids = (pairs["low"] ^ pairs["high"]) % groups
    order = group_ids.astype(np.min_scalar_type(groups)).argsort(kind="stable")
    starts = run_start_indices(group_ids.take(order))
    return pa.record_batch(
        {
            "group": group_ids[order[starts]],
            "pairs": _runs_to_binary_array(pairs.take(order), starts),
        }
    )


def _merge_pair_counts(pieces: pa.Table) -> pa.Table:
    pairs = np.frombuffer(b"".join(pieces["pairs"].to_pylist()), _PAIR_DTYPE)
    low_codes, high_codes = (
        pa.array(pairs[side]).dictionary_encode().indices.to_numpy()
        for side in ("low", "high")
    )
    pair_keys = low_codes.astype(np.int64) << 32 | high_codes
    order = pair_keys.argsort()
    starts = run_start_indices(pair_keys.take(order))
    distinct = pairs.take(order.take(starts))
    counts = np.add.reduceat(pairs["count"].take(order), starts)
    return pa.table({"low": distinct["low"], "high": distinct["high"], "count": counts})


def count_cooccurrences(
    sentences_df: DataFrame, window: int, vocabulary: Lookup | None = None
) -> DataFrame:
    """Count pairs of distinct ``words`` at most ``window`` apart; return their ids ``low`` and ``high``, and count.

    If ``vocabulary``, a table of ids, is given, both words must be in it. When it is small enough to broadcast,
    other pairs are filtered out before the shuffle. ``sentences_df`` should be cheap to scan.
    """
    max_pairs = window * (sentences_df.agg(F.sum(array_size("words"))).first()[0] or 1)
    groups = max(1, math.ceil(max_pairs / _PAIRS_PER_GROUP))
    vocabulary_ids = (
        vocabulary.rows.toArrow()[0].drop_null().to_numpy()
        if vocabulary and vocabulary.is_small
        else None
    )
    broadcast_ids = sentences_df.sparkSession.sparkContext.broadcast([vocabulary_ids])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_sentences(batches):
            yield _count_pairs(chunk, window, *broadcast_ids.value)

    hashed_df = sentences_df.select(transform("words", word_id).alias("ids"))
    schema = "low long, high long, count long"
    if groups > core_count(sentences_df.sparkSession):
        partition_batch = partial(_partition_pairs, groups)
        packed_df = hashed_df.mapInArrow(
            lambda batches: map(partition_batch, count_batches(batches)),
            "group long, pairs binary",
        )
        num_partitions = max(
            core_count(sentences_df.sparkSession), groups // _GROUPS_PER_TASK
        )
        pairs_df = (
            packed_df.repartition(num_partitions, "group")
            .groupBy("group")
            .applyInArrow(_merge_pair_counts, schema)
        )
    else:
        pairs_df = (
            hashed_df.mapInArrow(count_batches, schema)
            .groupBy("low", "high")
            .agg(F.sum("count").alias("count"))
        )
    if vocabulary and not vocabulary.is_small:
        pairs_df = materialize_columns(pairs_df)
        for side in ("low", "high"):
            pairs_df = vocabulary.renamed(side).attach(pairs_df, [side], "left_semi")
    return pairs_df.select("low", "high", "count")


def compute_ppmi(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Compute positive pointwise mutual information among ``words`` as symmetric (id, neighbour, weight) rows.

    ``pairs`` is the output of :func:`count_cooccurrences`, and ``words`` has id and word_count columns.
    """
    frequencies = Lookup.of_stored(words.select("id", "word_count"))
    pair_total = pairs.agg(F.sum("count")).first()[0] or 1
    word_total = words.agg(F.sum("word_count")).first()[0] or 1
    for side in ("low", "high"):
        pairs = frequencies.renamed(side, f"{side}_count").attach(
            pairs, [side], "inner"
        )
    expected_count = (
        2
        * pair_total
        * (col("low_count") / word_total)
        * (col("high_count") / word_total)
    )
    ppmi_df = pairs.withColumn(
        "weight", log(col("count") / expected_count).cast("float")
    ).filter("weight > 0")
    return ppmi_df.select(
        expr("stack(2, low, high, high, low)").alias("id", "neighbour"), "weight"
    )


class TiledMatrix:
    """A sparse matrix of (id, neighbour, weight) entries, hash-partitioned on both words into square tiles.

    Each task multiplies one tile by one band (hash bucket) of the vectors. Even a word that co-occurs with every
    other word is thus spread over as many tasks as there are bands, and the band count grows with the matrix.
    Within a ``with`` block the tiles stay cached in place, so a multiplication shuffles the vectors, not the tiles.
    ``links_df`` is scanned twice, and should be cheap to read.
    """

    def __init__(self, links_df: DataFrame, num_vector_elements: int):
        links_df = links_df.select(*_LINK_DTYPE.names)
        num_links = links_df.count()
        self._is_large = num_links > _LINKS_PER_TILE
        target_parallelism = min(
            num_links / _MIN_LINKS_PER_TASK, 2 * core_count(links_df.sparkSession)
        )
        num_tiles = max(num_links / _LINKS_PER_TILE, target_parallelism, 1)
        self._bands = math.ceil(
            max(math.sqrt(num_tiles), num_vector_elements / _VECTOR_ELEMENTS_PER_TILE)
        )

        key_schema = "row_band int, column_band int"
        packed_df = links_df.mapInArrow(
            partial(_partition_into_tiles, self._bands), f"{key_schema}, links binary"
        )
        by_tile = packed_df.repartition(self._bands**2, *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )
        tile_rows_df = by_tile.applyInArrow(
            _build_tile_rows,
            f"{key_schema}, id long, neighbours binary, weights binary",
        )
        self._tiles = tile_rows_df.repartition(
            self._bands**2, *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS)

    def __enter__(self) -> Self:
        self._tiles.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._tiles.unpersist()

    def times(self, vectors: DataFrame) -> DataFrame:
        """Multiply the matrix by ``vectors``, which must have a ``vector`` for every neighbour.

        Return one row per id with neighbours, where ``total`` is the weighted sum of their vectors.
        """
        row_bands = explode(sequence(lit(0), lit(self._bands - 1))).alias("row_band")
        replicated_df = vectors.select(
            row_bands, self._band("id", "column_band"), "id", "vector"
        )
        by_tile = self._tiles.groupBy(*_TILE_KEYS).cogroup(
            replicated_df.repartition(self._bands**2, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        )
        if not self._is_large:
            partial_products_df = by_tile.applyInArrow(
                _multiply_tile, "id long, part array<float>"
            )
            return partial_products_df.groupBy("id").agg(
                array_sum("part").alias("total")
            )
        groups = self._bands**2

        def multiply_and_partition(rows: pa.Table, band_vectors: pa.Table) -> pa.Table:
            return _partition_partial_products(
                groups, _multiply_tile(rows, band_vectors)
            )

        packed_df = by_tile.applyInArrow(
            multiply_and_partition, "group long, ids binary, parts binary"
        )
        num_partitions = max(core_count(vectors.sparkSession), self._bands)
        by_group = packed_df.repartition(num_partitions, "group").groupBy("group")
        return by_group.applyInArrow(
            _sum_partial_products, "id long, total array<float>"
        )

    def _band(self, ids: str, output_col: str) -> Column:
        return pmod(ids, self._bands).cast("int").alias(output_col)


def _runs_to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, values.tobytes()))],
    )


def _partition_into_tiles(
    bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        links = np.rec.fromarrays(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns],
            _LINK_DTYPE,
        )
        tile_ids = links["id"] % bands * bands + links["neighbour"] % bands
        order = tile_ids.argsort()
        starts = run_start_indices(tile_ids.take(order))
        tile_coords = np.divmod(tile_ids[order[starts]].astype(np.int32), bands)
        yield pa.record_batch(
            [*tile_coords, _runs_to_binary_array(links.take(order), starts)],
            [*_TILE_KEYS, "links"],
        )


def _build_tile_rows(pieces: pa.Table) -> pa.Table:
    """Build one row per word, with its neighbour ids in ascending order and their weights."""
    links = np.frombuffer(b"".join(pieces["links"].to_pylist()), _LINK_DTYPE)
    links = links.take(np.lexsort((links["neighbour"], links["id"])))
    starts = run_start_indices(links["id"])
    key_cols = {name: pa.repeat(pieces[name][0], len(starts)) for name in _TILE_KEYS}
    packed_cols = {
        f"{name}s": _runs_to_binary_array(links[name], starts)
        for name in ("neighbour", "weight")
    }
    return pa.table({**key_cols, "id": links["id"][starts], **packed_cols})


def _multiply_tile(rows: pa.Table, vectors: pa.Table) -> pa.Table:
    dim = len(vectors["vector"][0])
    matrix = to_matrix(vectors["vector"], dim)
    weights = rows["weights"].to_pylist()
    neighbours = np.frombuffer(
        b"".join(rows["neighbours"].to_pylist()), _LINK_DTYPE["neighbour"]
    )
    indices = pc.index_in(neighbours, value_set=vectors["id"]).to_numpy()
    products = np.empty((len(rows), dim), np.float32)
    for product, row_weights in zip(
        products, map(partial(np.frombuffer, dtype=_LINK_DTYPE["weight"]), weights)
    ):
        product[:], indices = (
            row_weights @ matrix.take(indices[: len(row_weights)], axis=0),
            indices[len(row_weights) :],
        )
    return pa.table({"id": rows["id"], "part": to_lists(products)})


def _partition_partial_products(groups: int, parts: pa.Table) -> pa.Table:
    """Hash-partition partial products by word id.

    A word has one partial product per band. With as many groups as tiles, each group receives about as many
    partial products as one tile emits.
    """
    ids = parts["id"].to_numpy()
    matrix = to_matrix(parts["part"], len(parts["part"][0]))
    order = (ids % groups).argsort()
    ids = ids.take(order)
    matrix = matrix.take(order, axis=0)
    starts = run_start_indices(ids % groups)
    packed_cols = _runs_to_binary_array(ids, starts), _runs_to_binary_array(
        matrix.ravel(), starts * matrix.shape[1]
    )
    return pa.table([ids[starts] % groups, *packed_cols], ["group", "ids", "parts"])


def _sum_partial_products(pieces: pa.Table) -> pa.Table:
    id_chunks = [
        np.frombuffer(ids, _LINK_DTYPE["id"]) for ids in pieces["ids"].to_pylist()
    ]
    product_chunks = [
        np.frombuffer(packed.as_buffer(), np.float32) for packed in pieces["parts"]
    ]
    unique_ids = np.unique(np.concatenate(id_chunks))
    totals = np.zeros((len(unique_ids), len(product_chunks[0]) // len(id_chunks[0])))
    for ids, products in zip(id_chunks, product_chunks):
        totals[unique_ids.searchsorted(ids)] += products.reshape(len(ids), -1)
    return pa.table({"id": unique_ids, "total": to_lists(totals.astype(np.float32))})
