"""Decoder for non-interlaced PNG files with 8 bits per sample.

Spark's image data source accepts files that are truncated or fail their checksums, and these must be rejected.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels per pixel by colour type: greyscale, RGB, palette, greyscale with alpha and RGBA.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3

_ROW_BATCH_SIZE = 512


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data of each chunk type up to IEND, verifying every chunk's CRC."""
    chunks, offset = {}, len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("a chunk is damaged")
        chunks.setdefault(chunk_type, []).append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(payloads) for chunk_type, payloads in chunks.items()}


def _unfilter_scanlines(
    filter_types: np.ndarray, scanlines: np.ndarray, previous_scanline: np.ndarray
) -> np.ndarray:
    """Reverse the scanline filters.

    A pixel depends only on its left, upper and upper-left neighbours, so each anti-diagonal is one vectorized step.
    """
    height, width, channels = scanlines.shape
    rows, columns = np.ogrid[1 : height + 1, 1 : width + 1]
    diagonals = np.zeros((height + width + 1, height + 1, channels), np.int16)
    diagonals[rows + columns, rows], diagonals[1 : width + 1, 0] = (
        scanlines,
        previous_scanline,
    )
    for index in range(2, height + width + 1):
        start = max(1, index - width)
        end = min(height + 1, index)
        left = diagonals[index - 1, start:end]
        above = diagonals[index - 1, start - 1 : end - 1]
        upper_left = diagonals[index - 2, start - 1 : end - 1]
        dist_left = abs(above - upper_left)
        dist_above = abs(left - upper_left)
        dist_upper_left = abs(left + above - 2 * upper_left)
        paeth = np.where(
            dist_upper_left < np.minimum(dist_left, dist_above),
            upper_left,
            np.where(dist_above < dist_left, above, left),
        )
        predictor = filter_types[start - 1 : end - 1, None].choose(
            [0, left, above, (left + above) // 2, paeth]
        )
        diagonals[index, start:end] = (diagonals[index, start:end] + predictor) % 256
    return diagonals[rows + columns, rows].astype(np.uint8)


def _decode(content: bytes) -> np.ndarray:
    chunks = _parse_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">II5B", chunks[b"IHDR"]
    )
    expected_size = height * (1 + width * _CHANNELS_BY_COLOUR_TYPE[colour_type])
    decompressor = zlib.decompressobj()
    raw = decompressor.decompress(chunks[b"IDAT"], expected_size + 1)
    if (
        next(iter(chunks)) != b"IHDR"
        or bit_depth != 8
        or any(methods)
        or not (width and height and decompressor.eof)
    ):
        raise ValueError("not a complete picture of a supported kind")
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, expected_size // height)
    pixels = np.zeros(
        (height + 1, width, _CHANNELS_BY_COLOUR_TYPE[colour_type]), np.uint8
    )
    for start in range(0, height, _ROW_BATCH_SIZE):
        batch = scanlines[start : start + _ROW_BATCH_SIZE]
        filtered = batch[:, 1:].reshape(len(batch), width, -1)
        pixels[start + 1 : start + 1 + len(batch)] = _unfilter_scanlines(
            batch[:, 0], filtered, pixels[start]
        )
    if colour_type == _PALETTE_COLOUR_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[1:, :, 0]]
    return pixels[1:, :, [0, 1, 2] if pixels.shape[2] > 2 else [0, 0, 0]]


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to an RGB byte array, dropping alpha. Return None for missing, corrupt or unsupported input."""
    try:
        return _decode(content) if content and content.startswith(_SIGNATURE) else None
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None
