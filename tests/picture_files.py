"""Naive reference implementations for validating the optimized image code, and encoders for synthetic test files."""

import struct
import zlib

import numpy as np

FAST_CIRCLE_OFFSETS = [
    (0, 3),
    (1, 3),
    (2, 2),
    (3, 1),
    (3, 0),
    (3, -1),
    (2, -2),
    (1, -3),
]
FAST_CIRCLE_OFFSETS += [(-y, -x) for y, x in FAST_CIRCLE_OFFSETS]


def encode_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(pixels, filters=(0,)):
    """Encode a (height, width, channels) byte array as a PNG, cycling through the given scanline filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), [(1, 0), (1, 0), (0, 0)])
    left, up, upper_left = neighbours = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines += (
            bytes([filter_type])
            + ((pixels[y] - predictors[filter_type][y]) % 256)
            .astype(np.uint8)
            .tobytes()
        )
    data = zlib.compress(scanlines)
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"a\0b"),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_png_chunk(*chunk) for chunk in chunks)


def encode_jpeg(spark, pixels):
    """Encode pixels as a JPEG using Java's ImageIO."""
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    encoded = java_io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(encode_png(pixels))), "jpg", encoded
    )
    return bytes(encoded.toByteArray())


def as_rgb(pixels):
    return (
        pixels[:, :, :1].repeat(3, axis=2) if pixels.shape[2] < 3 else pixels[:, :, :3]
    ).tolist()


def reference_corner_count(pixels):
    height, width, _ = pixels.shape
    grey = [
        [(299 * r + 587 * g + 114 * b + 500) // 1000 for r, g, b in row]
        for row in as_rgb(pixels)
    ]
    corners = {}
    for y in range(3, height - 3):
        for x in range(3, width - 3):
            diffs = [
                grey[y + dy][x + dx] - grey[y][x] for dy, dx in FAST_CIRCLE_OFFSETS
            ] * 2
            score = max(
                min(sign * diff for diff in diffs[k : k + 9])
                for k in range(16)
                for sign in (1, -1)
            )
            if score > 10:
                corners[y, x] = score
    neighbour_offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]
    return sum(
        all(s > corners.get((y + dy, x + dx), 0) for dy, dx in neighbour_offsets)
        for (y, x), s in corners.items()
    )


def reference_resize(pixels):
    height, width, _ = pixels.shape
    rgb = as_rgb(pixels)
    rows = [
        [
            rgb[int((y + 0.5) * height / 224)][int((x + 0.5) * width / 224)]
            for x in range(224)
        ]
        for y in range(224)
    ]
    return np.array(rows, np.uint8)


def make_channel_mean_model():
    """Return a serialized ONNX model that outputs the mean of each input channel."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    axes = encode_field(1, b"axes") + b"\x40\x01\x40\x02\xa0\x01\x07"
    keep_dims = encode_field(1, b"keepdims") + b"\x18\x00\xa0\x01\x02"
    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"ReduceMean")
        + encode_field(5, axes)
        + encode_field(5, keep_dims)
    )
    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    graph = (
        encode_field(1, node)
        + encode_field(2, b"g")
        + encode_field(11, encode_field(1, b"x") + float_type)
        + encode_field(12, encode_field(1, b"y") + float_type)
    )
    return b"\x08\x08" + encode_field(7, graph) + encode_field(8, b"\x10\x0d")
