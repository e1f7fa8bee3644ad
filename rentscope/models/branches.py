"""Breadth-first training of the small bottom subtrees of regression trees, batched within a single task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rentscope.models.pruned_forest import Cut


class TreeLevel(NamedTuple):
    """The nodes at one depth. The next level lists all left children of the split nodes, then all right children."""

    weight: np.ndarray
    mean: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    is_split: np.ndarray


def split_gain[Values](
    left_weight: Values, left_total: Values, weight: Values, total: Values
) -> Values:
    """Compute a split's reduction in squared error, multiplied by the node's weight. Accepts arrays or columns."""
    diff = left_total * weight - total * left_weight
    return diff * diff / (left_weight * (weight - left_weight))


def grow_subtrees(
    subtrees: Sequence[np.ndarray], depth: int, min_leaf: int, cut: Cut
) -> Iterator[TreeLevel]:
    """Grow subtrees rooted at ``depth`` and yield their levels. Each input is an array of binned, weighted samples."""
    in_bag = [samples.compress(samples["weight"] > 0) for samples in subtrees]
    sizes = np.array([len(samples) for samples in in_bag])
    weights, totals = (
        np.concatenate([samples[field] for samples in in_bag], dtype=float)
        for field in ("weight", "total")
    )
    bins = np.hstack([samples["bins"].T for samples in in_bag]).copy()
    starts = sizes.cumsum() - sizes
    sort_orders = np.hstack(
        [
            start + samples["bins"].T.argsort(kind="stable")
            for start, samples in zip(starts, in_bag)
        ]
    )
    while len(sizes):
        level = _find_best_splits(bins, weights, totals, sort_orders, sizes, min_leaf)
        is_split = (
            level.is_split & (depth < cut.max_depth) & (level.weight >= cut.min_split)
        )
        yield level._replace(is_split=is_split)

        parent = np.arange(len(sizes)).repeat(sizes)
        is_right = bins.take(
            (level.feature * len(weights)).take(parent) + sort_orders[0]
        ) > level.last_bin.take(parent)
        side, sample_sides = np.where(
            is_split.take(parent), is_right, np.int8(2)
        ), np.empty(len(weights), np.int8)
        sample_sides[sort_orders[0]] = side
        sample_sides = sample_sides.take(sort_orders.ravel())
        sort_orders = np.hstack(
            [
                sort_orders.compress(sample_sides == child).reshape(len(bins), -1)
                for child in (0, 1)
            ]
        )
        sizes = (
            np.bincount(3 * parent + side, minlength=3 * len(sizes))
            .reshape(-1, 3)[is_split, :2]
            .T.ravel()
        )
        depth += 1


def predict_held_out(
    subtrees: Sequence[np.ndarray], depth: int, min_leaf: int, cuts: Sequence[Cut]
) -> np.ndarray:
    """Grow subtrees and return predictions with one row per held-out (``is_held``) sample and one column per cut."""
    max_depth, min_split = np.array(cuts).T
    held_out = [samples.compress(samples["is_held"])["bins"] for samples in subtrees]
    bins, node = np.concatenate(held_out), np.arange(len(held_out)).repeat(
        [len(subtree_bins) for subtree_bins in held_out]
    )
    active, leaf = np.arange(len(node)), np.empty(len(node), int)
    predictions = np.full((len(subtrees), len(cuts)), np.nan)
    level_predictions = []
    for relative_depth, level in enumerate(
        grow_subtrees(subtrees, depth, min_leaf, Cut(max_depth.max(), min_split.min()))
    ):
        is_internal = (
            level.is_split[:, None]
            & (depth + relative_depth < max_depth)
            & (level.weight[:, None] >= min_split)
        )
        np.copyto(
            predictions, level.mean[:, None], where=np.isnan(predictions) & ~is_internal
        )
        leaf[active] = node + sum(map(len, level_predictions))
        level_predictions.append(predictions)
        active, node = (
            values.compress(level.is_split.take(node)) for values in (active, node)
        )
        is_right = bins.take(
            active * bins.shape[1] + level.feature.take(node)
        ) > level.last_bin.take(node)
        node = (level.is_split.cumsum() - 1).take(
            node
        ) + level.is_split.sum() * is_right
        predictions = np.tile(predictions.compress(level.is_split, axis=0), (2, 1))
    return np.concatenate(level_predictions).take(leaf, axis=0)


def _find_best_splits(
    bins: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    sort_orders: np.ndarray,
    sizes: np.ndarray,
    min_leaf: int,
) -> TreeLevel:
    """Find each node's best split, taking the first on ties.

    ``sort_orders`` has one row per feature, which sorts the samples by node and then by that feature's bin.
    """
    starts = sizes.cumsum() - sizes
    node = np.arange(len(sizes)).repeat(sizes)
    weight, total = (
        np.add.reduceat(values.take(sort_orders[0]), starts)
        for values in (weights, totals)
    )
    gains = np.zeros((len(bins), len(sizes)))
    last_bins = np.full((len(bins), len(sizes)), bins.max())
    for feature, order, best_gain, last_bin in zip(bins, sort_orders, gains, last_bins):
        sorted_bins, left_weight, left_total = (
            values.take(order) for values in (feature, weights, totals)
        )
        for values, node_sums in ((left_weight, weight), (left_total, total)):
            values[starts[1:]] -= node_sums[:-1]
            values.cumsum(out=values)
        candidates = np.flatnonzero(sorted_bins[:-1] < sorted_bins[1:])
        left = left_weight.take(candidates)
        candidates = candidates.compress(
            np.minimum(left, weight.take(node.take(candidates)) - left) >= min_leaf
        )
        split_node = node.take(candidates)
        gain = split_gain(
            left_weight.take(candidates),
            left_total.take(candidates),
            weight.take(split_node),
            total.take(split_node),
        )
        np.maximum.at(best_gain, split_node, gain)
        best_indices = np.flatnonzero(gain == best_gain.take(split_node))
        np.minimum.at(
            last_bin,
            split_node.take(best_indices),
            sorted_bins.take(candidates.take(best_indices)),
        )
    feature = gains.argmax(axis=0)
    return TreeLevel(
        weight,
        total / weight,
        feature,
        last_bins[feature, np.arange(len(sizes))],
        gains.any(axis=0),
    )
