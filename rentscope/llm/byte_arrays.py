"""Array operations on the UTF-8 bytes of many texts at once, for use inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_UNCLASSIFIED = 255


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, back to back, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``. Nothing is copied."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = 2**19) -> Iterator[pa.Array]:
    """Cut an array between texts into parts of about ``chunk_bytes``, which keeps temporary arrays small."""
    bounds = flat_bytes(texts)[1]
    cuts = np.flatnonzero(np.diff(bounds[:-1] // chunk_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts[start:end]


def iter_texts(texts: pa.Array) -> Iterator:
    """The texts as Python objects, of which only a few exist at a time."""
    for chunk in iter_chunks(texts):
        yield from chunk.to_pylist()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for every pair, back to back."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The 64-bit word that starts at each byte, and at eight places past the end. Bytes past the end are zero."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def mix64(words: np.ndarray) -> np.ndarray:
    """Scramble 64-bit words one to one."""
    words = (words ^ (words >> 30)) * _MIX_MULTIPLIERS[0]
    words = (words ^ (words >> 27)) * _MIX_MULTIPLIERS[1]
    return words ^ (words >> 31)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``. No slice may be empty."""
    counts = (lengths + 7) // 8
    ends = np.cumsum(counts)
    offsets = 8 * concat_ranges(np.zeros_like(counts), counts)
    words = sliding_uint64(data)[np.repeat(starts, counts) + offsets]
    words[ends - 1] &= LOW_BYTE_MASKS[lengths - 8 * (counts - 1)]
    placed = mix64(words + (offsets + 1).view(np.uint64) * GOLDEN_GAMMA)
    return mix64(np.add.reduceat(placed, ends - counts) + lengths.astype(np.uint64))


class CharacterClassifier:
    """Applies a function from a character to a small number to whole arrays, calling it once per distinct character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._table = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        self.of_code_points(np.arange(0x80))

    def of_code_points(self, points: np.ndarray) -> np.ndarray:
        """The class of each code point."""
        classes = self._table.take(points)
        if classes.max(initial=0) < _UNCLASSIFIED:
            return classes
        unseen = np.unique(points[classes == _UNCLASSIFIED])
        self._table[unseen] = [self._classify(chr(point)) for point in unseen]
        return self._table.take(points)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """For each byte of valid UTF-8, the class of the character that it belongs to."""
        classes = self._table.take(data)
        places = np.flatnonzero(data >= 0x80)
        wide = data[places]
        classes[places] = self.of_code_points(to_code_points(wide.tobytes().decode()))[
            np.cumsum(wide >= 0xC0) - 1
        ]
        return classes


def to_code_points(text: str) -> np.ndarray:
    """A text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
