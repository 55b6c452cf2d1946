"""Decode image file bytes into pixel arrays.

Plain 8-bit PNG needs only zlib. Other formats use Pillow or, if it is not installed, are pre-decoded by Spark.
"""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np

JPEG_SIGNATURE = b"\xff\xd8\xff"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Followed by height, width and channels (eight bytes each), then the pixel data from Spark's image data source.
RAW_SIGNATURE = b"\x89listingflow pixels\n"

_START_OF_SCAN = b"\xff\xda"
_END_OF_IMAGE = b"\xff\xd9"
# Channel count by PNG colour type: greyscale, RGB, greyscale with alpha, RGBA.
_PNG_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
_NUM_PNG_FILTERS = 5
_DECODE_ERRORS = (KeyError, OverflowError, ValueError, struct.error, zlib.error)


def decode_picture(content: bytes | None) -> np.ndarray | None:
    """Return a (height, width, channels) uint8 array, or None if the content is empty, truncated or not an image."""
    pixels, filters = _read(content)
    return (
        pixels
        if filters is None or not filters.any()
        else _unfilter_scanlines(pixels, filters)
    )


def decoded_shape(content: bytes | None) -> tuple[int, int, int] | None:
    """Return the shape of the :func:`decode_picture` result without unfiltering PNG scanlines."""
    pixels, _ = _read(content)
    return None if pixels is None else pixels.shape


def is_complete(content: bytes) -> bool:
    """Return whether a JPEG or PNG has its end marker, ignoring that of any thumbnail in the JPEG header."""
    try:
        if content.startswith(PNG_SIGNATURE):
            return bool(_read_png_chunks(content))
        pos = 2
        while not content.startswith(_START_OF_SCAN, pos):
            pos += (
                1
                if content.startswith(b"\xff\xff", pos)
                else 2 + struct.unpack_from(">H", content, pos + 2)[0]
            )
        return content.find(_END_OF_IMAGE, pos) > 0
    except _DECODE_ERRORS:
        return False


def _read(content: bytes | None) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Return the pixel data and, if it still needs unfiltering, the filter type of each scanline."""
    if not content:
        return None, None
    try:
        if content.startswith(RAW_SIGNATURE):
            shape = struct.unpack_from(">3Q", content, len(RAW_SIGNATURE))
            pixels = np.frombuffer(
                content, np.uint8, offset=len(RAW_SIGNATURE) + 24
            ).reshape(shape)
            return (
                pixels if shape[2] == 1 else pixels[:, :, [2, 1, 0, 3][: shape[2]]]
            ), None
        if content.startswith(PNG_SIGNATURE):
            chunks = _read_png_chunks(content)
            width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
                ">IIBBBBB", chunks[b"IHDR"]
            )
            if bit_depth == 8 and not interlaced and colour_type in _PNG_CHANNELS:
                return _inflate_scanlines(
                    chunks[b"IDAT"], height, width, _PNG_CHANNELS[colour_type]
                )
        elif not content.startswith(JPEG_SIGNATURE):
            return None, None
    except _DECODE_ERRORS:
        return None, None
    return _decode_with_pillow(content), None


def _read_png_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Read all chunks through IEND, verify their checksums and concatenate their data by chunk type."""
    chunks: dict[bytes, bytearray] = {}
    pos = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        (length,) = struct.unpack_from(">I", content, pos)
        chunk_type, body, checksum = struct.unpack_from(
            f">4s{length}sI", content, pos + 4
        )
        if zlib.crc32(body, zlib.crc32(chunk_type)) != checksum:
            raise ValueError("wrong chunk checksum")
        chunks.setdefault(chunk_type, bytearray()).extend(body)
        pos += length + 12
    return chunks


def _inflate_scanlines(
    data: bytes, height: int, width: int, channels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the scanlines and split them into pixel data and filter types (the first byte of each scanline)."""
    if not height or not width:
        raise ValueError("no pixels")
    inflated = zlib.decompressobj().decompress(data, height * (width * channels + 1))
    scanlines = np.frombuffer(inflated, np.uint8).reshape(height, width * channels + 1)
    if scanlines[:, 0].max() >= _NUM_PNG_FILTERS:
        raise ValueError("unknown filter")
    return scanlines[:, 1:].reshape(height, width, channels), scanlines[:, 0]


def _unfilter_scanlines(residuals: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse the PNG filters, vectorized by anti-diagonal since pixels depend only on those above and to the left."""
    height, width, channels = residuals.shape
    padded = np.pad(residuals.astype(np.int16), [(1, 0), (1, 0), (0, 0)])
    flat = padded.reshape(-1, channels)
    filter_types = filters.astype(np.intp)[:, None]
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = diagonal + top * width, diagonal + bottom * width
        up_left, up, left, current = (
            flat[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current[:] = (
            current
            + filter_types[top:bottom].choose([0, left, up, left + up >> 1, paeth])
            & 0xFF
        )
    return padded[1:, 1:].astype(np.uint8)


def _decode_with_pillow(content: bytes) -> np.ndarray | None:
    from PIL import Image

    try:
        with Image.open(io.BytesIO(content)) as image:
            return np.atleast_3d(
                np.asarray(
                    image if image.mode in ("L", "RGBA") else image.convert("RGB")
                )
            )
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError):
        return None
