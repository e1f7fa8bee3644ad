"""Prefilter that narrows a search for duplicate byte windows to the candidates that need ranking.

A window's anchor is its minimizer: the fixed-length substring that sorts first in a pseudo-random order. Identical
windows therefore have identical anchors. Consecutive windows usually share an anchor, and each such run is a tile.
Sorting the tiles by anchor resolves most windows in bulk:

- If all tiles with a given anchor are identical, no window of the first tile occurs earlier.
- A duplicate tile needs no ranking, since each of its windows also appears in the tile's first occurrence.

This leaves the first occurrences of distinct tiles that share an anchor. These tiles also contain the first occurrence
of each of their windows, so the rest of the search can be restricted to them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, last, when, xxhash64

from rentscope.llm.byte_arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64,
    flat_bytes,
    hash_slices,
)
from rentscope.llm.tables import checkpoint_iteration

_OPEN, _REPEATED, _CONTESTED = range(3)
_TILE_DTYPE = np.dtype(
    [
        ("row", "i4"),
        ("offset", "i4"),
        ("windows", "i4"),
        ("anchor", "i8"),
        ("content", "i8"),
    ]
)

_WINDOWS_PER_STEP = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)
_TILES_PER_COMBINE = 2**19


def find_candidate_runs(
    segments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Find the runs of windows that are not known to be first occurrences.

    ``segments`` has ``doc_id`` and the ``bytes`` starting at offset ``origin`` of that document. Each output run has
    ``doc_id``, ``origin``, ``start`` (the offset of its first window) and ``windows`` (its window count). If
    ``repeated`` is true, all of its windows occur earlier; otherwise they are unresolved. Tiles are treated as
    identical if both their anchor and content hashes (64 bits each) match.
    """

    def extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_batch in _iter_tiles(
                *flat_bytes(batch["bytes"]), window_bytes, anchor_bytes
            ):
                yield _combine_tiles(
                    tile_batch, batch["doc_id"].to_numpy(), batch["origin"].to_numpy()
                )

    # The map-side combine depends on row order. Sort so that a retried task produces the same output.
    tiles = segments.sortWithinPartitions("doc_id", "origin").mapInArrow(
        extract_tiles,
        "doc_id bigint, origin int, start int, windows int, anchor bigint, content bigint, verdict tinyint",
    )
    is_open = col("verdict") == _OPEN
    salted = tiles.withColumn(
        "anchor", when(is_open, col("anchor")).otherwise(xxhash64("doc_id", "start"))
    )
    anchor_window = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    prev_content = lag("content").over(anchor_window)
    last_content = last("content").over(
        anchor_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    status = (
        when(~is_open, col("verdict"))
        .when(prev_content == col("content"), _REPEATED)
        .when(prev_content.isNotNull() | (last_content != col("content")), _CONTESTED)
    )
    classified = salted.select(
        "doc_id", "origin", "start", "windows", (status == _REPEATED).alias("repeated")
    )
    return checkpoint_iteration(classified.filter(col("repeated").isNotNull()))


def _iter_tiles(
    data: np.ndarray, bounds: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the tiles of the given texts in order, in batches whose size is bounded regardless of text length."""
    breakpoints = np.union1d(bounds, bounds[1:] - window_bytes + 1)
    buffer: list[np.ndarray] = []
    for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window_bytes - 1]
        anchors = _find_anchor_positions(chunk, window_bytes, anchor_bytes)
        is_tile_start = np.append(True, anchors[1:] != anchors[:-1])
        is_tile_start[
            breakpoints[
                slice(
                    *breakpoints.searchsorted([chunk_start, chunk_start + len(anchors)])
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_tile_start)
        window_counts = np.diff(starts, append=len(anchors))
        rows = bounds.searchsorted(chunk_start + starts, "right") - 1
        within_text = chunk_start + starts + window_bytes <= bounds[rows + 1]
        starts = starts[within_text]
        window_counts = window_counts[within_text]
        rows = rows[within_text]

        tiles = np.empty(len(starts), _TILE_DTYPE)
        tiles["row"], tiles["offset"], tiles["windows"] = (
            rows,
            chunk_start + starts - bounds[rows],
            window_counts,
        )
        tiles["anchor"] = hash_slices(
            chunk, anchors[starts], np.full_like(starts, anchor_bytes)
        )
        tiles["content"] = hash_slices(chunk, starts, window_counts + window_bytes - 1)
        buffer.append(tiles)
        if sum(map(len, buffer)) >= _TILES_PER_COMBINE:
            yield np.concatenate(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _find_anchor_positions(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the start offset of each window's anchor. Substrings are ordered by prefix hash, then by position."""
    prefixes = (
        sliding_uint64(data)[: len(data) - anchor_bytes + 1]
        & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
    )
    min_keys = prefixes * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
        len(prefixes), dtype=np.uint64
    )
    covered = 1
    num_candidates = window_bytes - anchor_bytes + 1
    while step := min(covered, num_candidates - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return (min_keys & _POSITION_MASK).view(np.int64)


def _combine_tiles(
    tiles: np.ndarray, doc_ids: np.ndarray, origins: np.ndarray
) -> pa.RecordBatch:
    """Classify tiles map-side, so that each batch sends at most two open tiles per anchor to the shuffle."""
    doc_ids = doc_ids[tiles["row"]]
    origins = origins[tiles["row"]]
    starts = origins + tiles["offset"]
    anchors = tiles["anchor"]
    contents = tiles["content"]
    _, anchor_ids, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    frequent = np.flatnonzero(anchor_counts[anchor_ids] > 2)
    frequent = frequent[
        np.lexsort(
            (starts[frequent], doc_ids[frequent], contents[frequent], anchors[frequent])
        )
    ]

    statuses = np.full(len(tiles), _OPEN, np.int8)
    current, previous = frequent[1:], frequent[:-1]
    statuses[
        current[
            (anchors[current] == anchors[previous])
            & (contents[current] == contents[previous])
        ]
    ] = _REPEATED
    distinct = frequent[statuses[frequent] == _OPEN]
    statuses[distinct[2:][anchors[distinct[2:]] == anchors[distinct[:-2]]]] = _CONTESTED

    # Text with a short period produces a tile at almost every byte, so merge adjacent duplicate tiles into one row.
    is_repeated = statuses == _REPEATED
    run_indices = np.flatnonzero(
        np.append(
            True, ~(is_repeated[1:] & is_repeated[:-1]) | (np.diff(tiles["row"]) != 0)
        )
    )
    window_counts = np.add.reduceat(tiles["windows"], run_indices, dtype=np.int32)
    return pa.record_batch(
        [
            doc_ids[run_indices],
            origins[run_indices],
            starts[run_indices],
            window_counts,
            anchors[run_indices],
            contents[run_indices],
            statuses[run_indices],
        ],
        ["doc_id", "origin", "start", "windows", "anchor", "content", "verdict"],
    )
