"""Plans how to pack chunks into sequences, using only the histogram of chunk lengths.

The method follows Krell et al., "Efficient sequence packing without cross-contamination", 2021. Its cost depends on
the sequence length, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_WORKING_SET_ROUNDS = 24
_GRADIENT_STEPS = 120


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``contents`` holds (chunk length, chunk count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that provide exactly one slot for every chunk.

    ``histogram[n]`` is the number of chunks with n tokens, up to the sequence capacity. Each combination of up to three
    chunks that fills a sequence exactly gets a repeat count by non-negative least squares. The counts are rounded and
    capped by the chunks still available. Remaining chunks are packed with best-fit decreasing.
    """
    remaining_counts = histogram.tolist()
    candidates = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(candidates, histogram)
    selected = np.flatnonzero(repeats >= 0.5)
    patterns = []
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        contents = Counter(length for length in candidates[:, index].tolist() if length)
        if allocated := min(
            round(repeats[index]),
            *(
                remaining_counts[length] // copies
                for length, copies in contents.items()
            ),
        ):
            patterns.append(PackingPattern(tuple(contents.items()), allocated))
            for length, copies in contents.items():
                remaining_counts[length] -= allocated * copies
    return patterns + _best_fit_decreasing(remaining_counts)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all triples of observed lengths that sum to the capacity.

    Each column is one triple, longest first. A length of 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    triples = []
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[is_present[middle] & is_present[capacity - shortest - middle]]
        triples.append(
            np.array(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)],
                np.int16,
            )
        )
    return np.concatenate(triples, axis=1)


def fit_repeat_counts(candidates: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram, minimising the length-weighted squared error.

    For every length, each round adds the steepest-descent pattern containing that length to the working set. It then
    solves over the working set and drops patterns with a zero count. The solution is sparse, so rounding loses little.
    """
    weights = np.arange(len(histogram)) / (histogram + 1.0)
    repeats = np.zeros(candidates.shape[1])
    residual = histogram.astype(float)
    for _ in range(_WORKING_SET_ROUNDS):
        gains = sum((weights * residual).take(lengths) for lengths in candidates)
        working_set = np.union1d(
            np.flatnonzero(repeats),
            _best_candidate_per_length(candidates, gains, len(histogram)),
        )
        patterns = candidates[:, working_set].astype(np.intp)
        repeats[working_set] = _projected_gradient(
            patterns, repeats[working_set], histogram, weights
        )
        residual = histogram - _count_chunks_used(
            patterns, repeats[working_set], len(histogram)
        )
    return repeats


def _best_candidate_per_length(
    candidates: np.ndarray, gains: np.ndarray, num_bins: int
) -> np.ndarray:
    best_gains = np.full(num_bins, 1e-9)
    best_indices = np.full(num_bins, -1)
    for lengths in candidates:
        np.maximum.at(best_gains, lengths, gains)
    for lengths in candidates:
        max_indices = np.flatnonzero(gains == best_gains.take(lengths))
        best_indices[lengths[max_indices]] = max_indices
    return best_indices[best_indices >= 0]


def _projected_gradient(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, clipping repeat counts at zero.

    A pattern's step size shrinks as more patterns share its lengths.
    """
    weighted_usage = weights * _count_chunks_used(
        patterns, np.ones_like(repeats), len(histogram)
    )
    step_sizes = 1 / weighted_usage[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        weighted_residual = weights * (
            histogram - _count_chunks_used(patterns, lookahead, len(histogram))
        )
        updated = np.maximum(
            lookahead + step_sizes * weighted_residual[patterns].sum(axis=0), 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _count_chunks_used(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, num_bins) for lengths in patterns)


def _best_fit_decreasing(chunk_counts: list[int]) -> list[PackingPattern]:
    """Pack chunks longest first into the sequences they fit most tightly. Identical sequences are filled in bulk."""
    capacity = len(chunk_counts) - 1
    by_free_space: list[tuple[int, PackingPattern]] = []
    for length in range(capacity, 0, -1):
        remaining = chunk_counts[length]
        while remaining:
            best_index = bisect_left(by_free_space, (length,))
            free_space, (contents, repeats) = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, ((), remaining))
            )
            copies = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // copies)
            insort(
                by_free_space,
                (
                    free_space - copies * length,
                    PackingPattern((*contents, (length, copies)), num_filled),
                ),
            )
            if contents and num_filled < repeats:
                insort(
                    by_free_space,
                    (free_space, PackingPattern(contents, repeats - num_filled)),
                )
            remaining -= copies * num_filled
    return [pattern for _, pattern in by_free_space]
