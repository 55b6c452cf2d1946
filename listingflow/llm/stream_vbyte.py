"""Stream VByte codec (Lemire, Kurz and Rupp, 2018) for ragged arrays of unsigned 32-bit integers.

Each integer takes one to four little-endian bytes in the *data* stream. Its length minus one takes two bits in the
separate *control* stream, packed four to a byte, lowest bits first. Every row starts a new control byte and is
zero-padded to a multiple of four integers, so any range of rows can be decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from listingflow.llm.blocks import (
    as_bytes,
    lengths_to_offsets,
    from_bytes,
    concat_ranges,
)

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# Lookup tables by control byte: total data length of its four integers, and each integer's start offset and bit mask.
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)


def _data_offsets(control: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data stream offset of each integer and the offsets delimiting each control byte's group."""
    group_offsets = lengths_to_offsets(_GROUP_BYTES.take(control))
    starts = _STARTS.take(control, axis=0)
    starts += group_offsets[:-1, None]
    return starts.ravel(), group_offsets


def encode(values: np.ndarray, row_offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return the control bytes and the data bytes of each row."""
    counts = np.diff(row_offsets)
    padded = np.insert(
        values.astype(np.uint32, copy=False), np.repeat(row_offsets[1:], -counts % 4), 0
    )
    extra_byte_masks = [padded >= 1 << shift for shift in (8, 16, 24)]
    length_codes = sum(mask.view(np.uint8) for mask in extra_byte_masks).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )

    starts, group_offsets = _data_offsets(control)
    data = np.empty(group_offsets[-1], np.uint8)
    data[starts] = padded.astype(np.uint8)
    for byte_index, mask in enumerate(extra_byte_masks, 1):
        indices = np.flatnonzero(mask)
        data[starts[indices] + byte_index] = (padded[indices] >> 8 * byte_index).astype(
            np.uint8
        )

    control_offsets = lengths_to_offsets((counts + 3) // 4)
    return from_bytes(control, control_offsets, pa.binary()), from_bytes(
        data, group_offsets[control_offsets], pa.binary()
    )


def decode(
    control_rows: pa.Array, data_rows: pa.Array, counts: np.ndarray
) -> np.ndarray:
    """Decode all rows into one flat array, given the number of integers in each row.

    Raises ``ValueError`` if the streams and ``counts`` are inconsistent.
    """
    control, control_offsets = as_bytes(control_rows)
    data, data_offsets = as_bytes(data_rows)
    starts, group_offsets = _data_offsets(control)
    if (np.diff(control_offsets) != (counts + 3) // 4).any() or (
        group_offsets[control_offsets] != data_offsets
    ).any():
        raise ValueError("the control bytes do not describe the data bytes")
    unaligned_words = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    padded = unaligned_words.take(starts) & _MASKS.take(control, axis=0).ravel()
    return np.delete(
        padded, concat_ranges(4 * control_offsets[:-1] + counts, -counts % 4)
    )
