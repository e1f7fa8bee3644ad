"""Final stage of the nearest-neighbour join: search a bounded batch of points against their candidate places.

Distances are chord lengths on the unit sphere. The square of half a chord is the haversine of its arc, so the
reported distances in metres match the haversine formula.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rentscope.functions.geometry import EARTH_RADIUS_M

XYZ = ("x", "y", "z")

# Pad search bounds by a few micrometres so that floating-point rounding never drops a neighbour.
DISTANCE_TOLERANCE = 1e-12

# Number of pairwise distances computed per block; small enough to fit in the CPU cache.
_BLOCK_SIZE = 16_384

# Places prepared for search: the table, its coordinates (one row per axis), and the row indices of each layer.
PlaceArrays = tuple[pa.Table, np.ndarray, list[np.ndarray]]


@dataclass(frozen=True)
class TileSearch:
    """Nearest-neighbour search within a tile.

    ``layers`` and ``quotas`` hold the number of neighbours to return for each ``layer`` and ``quota_no`` value.
    """

    place_columns: Sequence[str]
    ties: Sequence[str]
    layers: Sequence[int]
    quotas: Mapping[str, int]
    reach: float

    def in_tie_order(self, places: pa.Table) -> PlaceArrays:
        """Prepare places for ``run``, sorted so that the earlier row wins a distance tie."""
        sort_keys = [
            (name, "ascending")
            for name in (*self.ties, *self.place_columns, "quota_no")
        ]
        places = places.sort_by(sort_keys, null_placement="at_start").combine_chunks()
        layer_ids = places["layer"].to_numpy()
        layer_rows = [
            np.flatnonzero(layer_ids == layer_id)
            for layer_id in range(len(self.layers))
        ]
        return places.drop_columns(list(XYZ)), _to_coordinate_array(places), layer_rows

    def run(self, points: pa.Table, places: PlaceArrays) -> pa.Table:
        """Append a ``neighbours`` column to the points. Duplicate coordinates are searched only once."""
        origins = _to_coordinate_array(points)
        _, unique_idx, inverse = np.unique(
            origins.T.copy().view("V24").ravel(), return_index=True, return_inverse=True
        )
        return points.append_column(
            "neighbours",
            self._neighbours(origins.take(unique_idx, 1), *places).take(inverse),
        )

    def _neighbours(
        self,
        origins: np.ndarray,
        places: pa.Table,
        targets: np.ndarray,
        layer_rows: list[np.ndarray],
    ) -> pa.Array:
        by_layer = [
            self._nearest(origins, targets, *layer)
            for layer in zip(layer_rows, self.layers, strict=True)
        ]
        indices, chords = map(np.hstack, zip(*by_layer, strict=True))
        point_idx, rank = np.nonzero(np.isfinite(chords) & (chords <= self.reach))
        place_idx = indices[point_idx, rank]
        match_chords = chords[point_idx, rank]

        if self.quotas:
            quota_ids = places["quota_no"].to_numpy()[place_idx]
            distance_lists = []
            for quota_id, quota in enumerate(self.quotas.values()):
                selected = _first_k_per_point(
                    point_idx, np.flatnonzero(quota_ids == quota_id), quota
                )
                distance_lists.append(
                    _group_by_point(
                        point_idx[selected],
                        _chords_to_metres(match_chords[selected]),
                        len(indices),
                    )
                )
            return pa.StructArray.from_arrays(distance_lists, list(self.quotas))
        place_fields = (
            places[name].take(place_idx).combine_chunks() for name in self.place_columns
        )
        entries = pa.StructArray.from_arrays(
            [_chords_to_metres(match_chords), *place_fields],
            ["distance_m", *self.place_columns],
        )
        return _group_by_point(point_idx, entries, len(indices))

    def _nearest(
        self, origins: np.ndarray, targets: np.ndarray, place_idx: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``k`` nearest place indices, nearest first, and their chords padded with infinity."""
        shape = (origins.shape[1], min(k, len(place_idx)))
        indices = np.zeros(shape, np.int32)
        chords = np.full(shape, np.inf)
        valid_idx = np.flatnonzero(~np.isnan(origins[0]))
        for point_idx, candidates in self._blocks(
            origins, valid_idx, targets, place_idx, k
        ):
            columns, nearest_chords = _k_smallest(
                _chord_distances(
                    origins.take(point_idx, 1), targets.take(candidates, 1)
                ),
                k,
            )
            width = columns.shape[1]
            indices[point_idx, :width], chords[point_idx, :width] = (
                candidates[columns],
                nearest_chords,
            )
        return indices, chords

    def _blocks(
        self,
        origins: np.ndarray,
        point_idx: np.ndarray,
        targets: np.ndarray,
        place_idx: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bisect the points on their widest axis until each block has few pairs, pruning candidates at each split."""
        stack = [(point_idx, place_idx)]
        while stack:
            point_idx, place_idx = stack.pop()
            if len(point_idx) < 2 or len(point_idx) * len(place_idx) <= _BLOCK_SIZE:
                yield point_idx, place_idx
                continue
            axis = np.ptp(origins.take(point_idx, 1), axis=1).argmax()
            point_coords = origins[axis].take(point_idx)
            place_coords = targets[axis].take(place_idx)
            upper_mask = point_coords > (point_coords.min() + point_coords.max()) / 2
            if not upper_mask.any():
                upper_mask[::2] = True
            for mask in (upper_mask, ~upper_mask):
                low = point_coords[mask].min() - self.reach - DISTANCE_TOLERANCE
                high = point_coords[mask].max() + self.reach + DISTANCE_TOLERANCE
                candidates = place_idx[(place_coords >= low) & (place_coords <= high)]
                stack.append(
                    (
                        point_idx[mask],
                        self._around(
                            origins.take(point_idx[mask], 1), targets, candidates, k
                        ),
                    )
                )

    def _around(
        self, origins: np.ndarray, targets: np.ndarray, place_idx: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune places too far from the points' bounding-box centre to be among any point's ``k`` nearest."""
        centre = (
            origins.min(axis=1, keepdims=True) + origins.max(axis=1, keepdims=True)
        ) / 2
        radius = _chord_distances(centre, origins).max()
        if len(place_idx) <= k or radius > self.reach:
            return place_idx
        chords = _chord_distances(centre, targets.take(place_idx, 1))[0]
        return place_idx[
            chords
            <= min(np.partition(chords, k - 1)[k - 1] + radius, self.reach)
            + radius
            + DISTANCE_TOLERANCE
        ]


def _to_coordinate_array(table: pa.Table) -> np.ndarray:
    return np.array([table[axis].to_numpy() for axis in XYZ])


def _chord_distances(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    deltas = origins[:, :, None] - targets[:, None, :]
    return np.sqrt(np.square(deltas, out=deltas).sum(axis=0))


def _k_smallest(chords: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` smallest chords, breaking ties by lowest index.

    Two unstable sorts are several times faster than one stable sort.
    """
    columns = chords.argsort()
    sorted_chords = np.take_along_axis(chords, columns, axis=1)
    columns[:, 1:] += (sorted_chords[:, 1:] > sorted_chords[:, :-1]).cumsum(
        axis=1
    ) << 32
    columns.sort()
    return columns[:, :k] & 0xFFFFFFFF, sorted_chords[:, :k]


def _first_k_per_point(
    point_idx: np.ndarray, matches: np.ndarray, k: int
) -> np.ndarray:
    """Return the first ``k`` matches for each point. The matches must be sorted by point."""
    match_points = point_idx[matches]
    keep_mask = np.ones(len(matches), bool)
    keep_mask[k:] = match_points[k:] != match_points[:-k]
    return matches[keep_mask]


def _chords_to_metres(chords: np.ndarray) -> pa.Array:
    return pa.array(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / 2, 1)))


def _group_by_point(
    point_idx: np.ndarray, entries: pa.Array, num_points: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(point_idx, np.arange(num_points + 1)), pa.int32()),
        entries,
    )
