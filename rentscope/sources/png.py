"""Decoder for 8-bit, non-interlaced PNG files, so that executors need no imaging library to read them."""

import struct
import zlib
from collections import defaultdict

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_MAX_PIXELS = 50_000_000

# Channel count for each colour type: greyscale, RGB, palette, greyscale with alpha and RGB with alpha.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3


def read_png(content: bytes) -> np.ndarray | None:
    """Decode a PNG to a (height, width, 3) RGB array, ignoring alpha. Return None if it is interlaced or not 8-bit.

    Raises ``ValueError`` if the file is corrupt.
    """
    try:
        chunks, offset = defaultdict(bytearray), len(SIGNATURE)
        while b"IEND" not in chunks:
            chunk_size, chunk_type = struct.unpack_from(">I4s", content, offset)
            chunks[chunk_type] += content[offset + 8 : offset + 8 + chunk_size]
            offset += chunk_size + 12
        width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
            ">IIBBBBB", chunks[b"IHDR"]
        )
        if bit_depth != 8 or interlaced:
            return None
        if not 0 < width * height <= _MAX_PIXELS:
            raise ValueError(f"implausible size {width} x {height}")
        channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
        filtered = zlib.decompressobj().decompress(
            chunks[b"IDAT"], height * (1 + width * channels)
        )
        rows = _unfilter_scanlines(
            np.frombuffer(filtered, np.uint8).reshape(height, 1 + width * channels),
            channels,
        )
        pixels = rows.reshape(height, width, channels)
        if colour_type == _PALETTE_COLOUR_TYPE:
            return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                pixels[..., 0]
            ]
        return pixels[..., :3] if channels >= 3 else pixels[..., [0, 0, 0]]
    except (struct.error, zlib.error, LookupError) as error:
        raise ValueError("damaged PNG file") from error


def _unfilter_scanlines(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse the filter specified by each scanline's first byte: None, Sub, Up, Average or Paeth."""
    rows = np.zeros((len(scanlines) + 1, scanlines.shape[1] - 1 + channels), np.uint8)
    rows[1:, channels:] = scanlines[:, 1:]
    for filter_type, prev_row, row in zip(
        scanlines[:, 0], rows[:-1], rows[1:], strict=True
    ):
        if filter_type == 1:
            row[:] = row.reshape(-1, channels).cumsum(axis=0, dtype=np.uint8).ravel()
        elif filter_type == 2:
            row += prev_row
        elif filter_type:
            predict = {3: _mean, 4: _paeth_predictor}[filter_type]
            values = row.tolist()
            prev_values = prev_row.tolist()
            for i in range(channels, len(values)):
                values[i] = (
                    values[i]
                    + predict(
                        values[i - channels], prev_values[i], prev_values[i - channels]
                    )
                ) & 255
            row[:] = values
    return rows[1:, channels:]


def _mean(left: int, above: int, corner: int) -> int:
    return (left + above) // 2


def _paeth_predictor(left: int, above: int, corner: int) -> int:
    dist_left = abs(above - corner)
    dist_above = abs(left - corner)
    dist_corner = abs(left + above - 2 * corner)
    if dist_left <= dist_above and dist_left <= dist_corner:
        return left
    return above if dist_above <= dist_corner else corner
