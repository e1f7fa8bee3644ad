"""A bit-sliced index over one block of integer vectors.

A bit-sliced number is a list of bitmaps, least significant first, that holds one value for every row of the block.
Adding two such numbers takes a few bitwise operations per 64 rows. See Rinfret, O'Neil and O'Neil, "Bit-sliced index
arithmetic", SIGMOD 2001.
"""

from itertools import zip_longest

import numpy as np

BitSlices = list[np.ndarray]

_EMPTY_BITMAP = np.uint64(0)

# Number of attributes per index group. All subset sums within a group are precomputed.
_GROUP_SIZE = 4


def add(left: BitSlices, right: BitSlices) -> BitSlices:
    """Add two bit-sliced numbers row-wise using ripple-carry addition."""
    total, carry = [], _EMPTY_BITMAP
    for left_bits, right_bits in zip_longest(left, right, fillvalue=_EMPTY_BITMAP):
        partial_sum = left_bits ^ right_bits
        total.append(partial_sum ^ carry)
        carry = (left_bits & right_bits) | (partial_sum & carry)
    return [*total, carry]


class BitSlicedIndex:
    """Index for top-k maximum inner product search over the rows of a matrix."""

    def __init__(self, rows: np.ndarray) -> None:
        self._row_count, num_attributes = rows.shape
        self._groups = 1 << (max(num_attributes - 1, 0) // _GROUP_SIZE).bit_length()
        # Shift each attribute to be non-negative. This offsets every row's score equally, preserving the ranking.
        values = self._grouped(rows - rows.min(axis=0))
        slices = [
            _pack_bitmaps(values >> bit & 1) for bit in range(_max_bit_length(values))
        ]

        sums = [np.zeros_like(slices[0][:, :1])] * (
            len(slices) + (_GROUP_SIZE - 1).bit_length()
        )
        for member in range(_GROUP_SIZE):
            sums_with_member = add(
                sums, [bitmap[:, member : member + 1] for bitmap in slices]
            )
            sums = [
                np.concatenate(pair, axis=1)
                for pair in zip(sums, sums_with_member[:-1], strict=True)
            ]
        self._subset_sums = sums

    def top_rows(
        self, queries: np.ndarray, eligible_mask: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of each query's top ``k`` rows within ``eligible_mask``. Ties go to the lower row index."""
        tied = _pack_bitmaps(eligible_mask)
        selected = np.zeros_like(tied)
        for bitmap in reversed(self._scores(queries)):
            higher = tied & bitmap
            within_limit = (
                np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
            )
            selected = np.where(within_limit, selected | higher, selected)
            tied = np.where(within_limit, tied ^ higher, higher)

        selected = self._marks(selected)
        tied = self._marks(tied)
        remaining_slots = k - selected.sum(axis=1, keepdims=True)
        return selected | (
            tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )

    def _scores(self, queries: np.ndarray) -> BitSlices:
        """Compute each query's inner products by shift-and-add, up to a constant offset per query."""
        weights = self._grouped(queries)
        sign_bit = _max_bit_length(np.abs(weights))
        groups = np.arange(self._groups)[:, None]
        members = np.arange(_GROUP_SIZE)[:, None]
        scores: BitSlices = []
        for bit in range(sign_bit + 1):
            subsets = ((weights >> bit & 1) << members).sum(axis=1)
            terms = [bitmap[groups, subsets] for bitmap in self._subset_sums]
            while half := len(terms[0]) // 2:
                terms = add(
                    [bitmap[:half] for bitmap in terms],
                    [bitmap[half:] for bitmap in terms],
                )
            # The two's complement sign bit has negative weight, and bitwise NOT negates a number up to a constant.
            scores[bit:] = add(
                scores[bit:],
                [~bitmap[0] if bit == sign_bit else bitmap[0] for bitmap in terms],
            )
        return scores

    def _grouped(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad the vectors and reshape them to (group, group member, vector)."""
        padded = np.pad(
            vectors, ((0, 0), (0, self._groups * _GROUP_SIZE - vectors.shape[1]))
        )
        return np.ascontiguousarray(padded.T).reshape(
            self._groups, _GROUP_SIZE, len(vectors)
        )

    def _marks(self, bitmaps: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            bitmaps.view(np.uint8), axis=-1, count=self._row_count
        ).view(bool)


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(mask.astype(bool), axis=-1)
    return np.pad(
        packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    ).view(np.uint64)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=1)).bit_length()
