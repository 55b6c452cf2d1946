"""Hamming-distance self-join of 64-bit fingerprints using the anchor points algorithm (Afrati et al., 2012).

The anchors are the codewords of a covering code, so every value has a *home* anchor within the covering radius. Any
value within the distance threshold of it lies within radius plus threshold of that home anchor. Replicating each value
to all anchors in that range, and comparing it with each anchor's home values, therefore finds every matching pair.

On all 64 bits, a code of radius 1 and a threshold of 3 would need over 10,000 replicas of each fingerprint. However,
two fingerprints within 3 bits are within 1 bit on one of their halves. Each half is therefore covered separately, by
the perfect Hamming code on 31 bits with the 32nd free. That takes 33 replicas, gives 2^28 anchors, and misses no pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    concat,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from listingflow.llm.blocks import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    chunk_slices,
    run_start_mask,
)
from listingflow.llm.components import spanning_forest
from listingflow.operators.joins import Lookup

_HALF_BITS = 32
_COVERING_RADIUS = 1
_COMPARISON_BATCH_SIZE = 1 << 19


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the masks of at most ``radius`` bits that turn a half with that syndrome into an anchor.

    The syndrome is the XOR of the positions of all set bits; anchors are the halves with syndrome 0.
    """
    masks: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for num_bits in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), num_bits):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return masks


def _syndrome(half: Column) -> Column:
    parity_masks = [
        sum(1 << position for position in range(_HALF_BITS) if position >> bit & 1)
        for bit in range(5)
    ]
    return sum(
        bit_count(half.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )


def _search_radius(max_distance: int) -> int:
    return _COVERING_RADIUS + max_distance // 2


def _explode_halves(fingerprints: DataFrame) -> DataFrame:
    halves = array(
        pmod("fingerprint", lit(1 << _HALF_BITS)),
        shiftrightunsigned("fingerprint", _HALF_BITS),
    )
    return fingerprints.select("fingerprint", posexplode(halves).alias("side", "half"))


def _explode_anchors(
    halves: DataFrame, payload_column: str, max_distance: int
) -> DataFrame:
    flip_masks = from_json(
        lit(str(_flip_masks_by_syndrome(_search_radius(max_distance)))),
        "array<array<long>>",
    )
    exploded = halves.select(
        "*", posexplode(flip_masks[_syndrome(col("half"))]).alias("nearness", "move")
    )
    anchor = 2 * col("half").bitwiseXOR(col("move")) + col("side")
    return exploded.select(
        anchor.alias("anchor"), payload_column, (col("nearness") == 0).alias("at_home")
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range of either half, flagging its two home anchors."""
    return _explode_anchors(_explode_halves(fingerprints), "fingerprint", max_distance)


def find_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return the grid dimensions (``rows``, ``columns``) for every ``anchor`` that needs more than one tile.

    Only frequent halves are replicated for this count. An anchor has a fixed number of halves within its search
    radius, so the infrequent ones add at most ``tile_rows`` further replicas to it in total.
    """
    halves_per_anchor = sum(
        math.comb(_HALF_BITS, num_bits)
        for num_bits in range(_search_radius(max_distance) + 1)
    )
    frequent_halves = (
        _explode_halves(fingerprints)
        .groupBy("side", "half")
        .count()
        .filter(col("count") > tile_rows // halves_per_anchor)
    )
    home_count = greatest(F.sum(when(col("at_home"), col("count"))), lit(1))
    grid_shape = ceil(home_count / tile_rows).alias("rows"), ceil(
        F.sum("count") / tile_rows
    ).alias("columns")
    return (
        _explode_anchors(frequent_halves, "count", max_distance)
        .groupBy("anchor")
        .agg(*grid_shape)
        .filter(col("columns") > 1)
    )


def _assign_tiles(replicas: DataFrame, grid_shapes: DataFrame) -> DataFrame:
    """Distribute the comparisons of each skewed anchor across a grid of tiles of bounded size.

    Each grid row holds a hash bucket of the anchor's home fingerprints (the build side), and each grid column holds
    a hash bucket of all its replicas (the probe side).
    """
    joined = Lookup.of(grid_shapes).attach(replicas, ["anchor"])
    num_rows = col("rows")
    num_columns = col("columns")
    row_bucket, column_bucket = (
        pmod(xxhash64("fingerprint"), num_buckets)
        for num_buckets in (num_rows, num_columns)
    )

    def make_assignment(
        tile: Column, is_build: Column | bool, is_probe: bool
    ) -> Column:
        return struct(
            tile.cast("long").alias("tile"),
            lit(is_build).alias("at_home"),
            lit(is_probe).alias("visits"),
        )

    probe_assignments = transform(
        sequence(lit(0), num_rows - 1),
        lambda row: make_assignment(row * num_columns + column_bucket, False, True),
    )
    build_assignments = transform(
        sequence(lit(0), num_columns - 1),
        lambda column: make_assignment(row_bucket * num_columns + column, True, False),
    )
    assignments = (
        when(num_columns.isNull(), array(make_assignment(lit(0), col("at_home"), True)))
        .when(col("at_home"), concat(probe_assignments, build_assignments))
        .otherwise(probe_assignments)
    )
    return joined.select("anchor", "fingerprint", inline(assignments))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted batches so that no tile spans two batches, and yield each batch with its tile offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        offsets = np.flatnonzero(
            run_start_mask(combined["anchor"].to_numpy())
            | run_start_mask(combined["tile"].to_numpy())
        )
        yield combined[: offsets[-1]], offsets
        pending = [combined[offsets[-1] :]]
    for combined in pending:
        yield combined, np.array([0, len(combined)])


def _find_edges_in_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    fingerprints = batch["fingerprint"].to_numpy()
    is_build, is_probe = (
        batch[flag].to_numpy(zero_copy_only=False) for flag in ("at_home", "visits")
    )
    build_values = fingerprints[is_build]
    build_tiles = offsets_to_row_ids(offsets)[is_build]
    probe_values = fingerprints[is_probe]
    probe_offsets = lengths_to_offsets(is_probe)[offsets]
    starts = probe_offsets[build_tiles]
    counts = np.diff(probe_offsets)[build_tiles]
    for chunk in chunk_slices(lengths_to_offsets(counts), _COMPARISON_BATCH_SIZE):
        left = np.repeat(build_values[chunk], counts[chunk])
        right = probe_values[concat_ranges(starts[chunk], counts[chunk])]
        # A matching pair is compared at the home anchors of both fingerprints, so one direction is enough.
        is_match = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        yield np.column_stack((left[is_match], right[is_match]))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 4_096
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. Each task incrementally reduces its pairs to a spanning forest, so a cluster of
    near-duplicates yields about as many edges as it has members.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError(
            "max_distance must be from 0 to 5; beyond that a fingerprint needs thousands of copies"
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            edges
            for tile_batch in _rebatch_by_tile(batches)
            for edges in _find_edges_in_tiles(*tile_batch, max_distance)
        )
        return spanning_forest(edge_batches)

    tiles = _assign_tiles(
        replicate_to_anchors(fingerprints, max_distance),
        find_skewed_anchors(fingerprints, max_distance, tile_rows),
    )
    partitioned = tiles.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile"
    )
    return partitioned.mapInArrow(find_partition_edges, "node long, other long")
