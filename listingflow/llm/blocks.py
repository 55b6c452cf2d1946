"""Vectorized NumPy and Arrow helpers for processing blocks of text inside Spark tasks.

A ragged array is a flat array plus ``offsets``: row ``k`` spans the entries from ``offsets[k]`` to ``offsets[k + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20

type BlockFunction = Callable[[pa.Array], pa.Array]


def map_blocks(
    column: Column | str,
    result_type: str,
    block_fn_factory: Callable[[], BlockFunction],
    block_bytes: int = BLOCK_BYTES,
    has_copies: bool = False,
) -> Column:
    """Apply a vectorized function block by block to a non-null string or binary column, giving one result per value.

    ``block_fn_factory`` is called once per non-empty task and returns the function to apply to each block. To bound
    memory use, a block holds at most ``block_bytes`` or a single oversized value. With ``has_copies``, duplicate
    values within a batch are computed only once.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for batch in batches:
            block_fn = block_fn or block_fn_factory()
            codes, values = factorize(batch) if has_copies else (None, batch)
            results = pa.concat_arrays(
                [
                    block_fn(values[chunk])
                    for chunk in chunk_slices(as_bytes(values)[1], block_bytes)
                ]
            )
            yield results if len(values) == len(batch) else results.take(codes)

    # The UDF is deterministic. The flag stops Spark from duplicating it in pushed-down filters and running it twice.
    return arrow_udf(evaluate, result_type).asNondeterministic()(column)


def chunk_slices(offsets: np.ndarray, max_entries: int) -> Iterator[slice]:
    """Yield row slices of a ragged array with at most ``max_entries`` entries each; a longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_entries, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings as a ragged array of bytes."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """View a ragged array of bytes as an Arrow string or binary array."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def map_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte through a 256-entry translation table."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return map_bytes(data, bytes(value in byte_set for value in range(256))).view(bool)


def count_bytes(texts: pa.Array, byte_set: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``byte_set``."""
    data, offsets = as_bytes(texts)
    return count_true(byte_mask(data, byte_set), offsets)


def split_words(
    texts: pa.Array, table: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into a ragged array of words, first translating bytes through ``table`` if given."""
    if table is not None:
        data, offsets = as_bytes(texts)
        texts = from_bytes(map_bytes(data, table), offsets)
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.values, words.offsets.to_numpy().astype(np.int64)


def make_normalization_table(keep_ascii: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII bytes rejected by ``keep_ascii`` to spaces.

    All other bytes are unchanged.
    """
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(
        byte.lower() if keep_ascii(byte) or not byte.isascii() else b" "
        for byte in all_bytes
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning zero-based integer codes and the distinct values they index."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each entry in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct_per_row(
    row_ids: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group (row id, value) pairs into a ragged array of each row's distinct values, in ascending order."""
    base = int(values.max(initial=0)) + 1
    packed_keys = np.sort(row_ids * base + values)
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return packed_keys % base, np.searchsorted(
        packed_keys, np.arange(row_count + 1) * base
    )
