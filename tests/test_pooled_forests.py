"""Compare forests trained on pooled rows with MLlib and row-level reference trees, using synthetic listings."""

from itertools import product

import numpy as np
import pytest
from rentscope.models.pools import BIN_COLUMNS, bootstrap_counts
from rentscope.scratch import materialise

SEED, MAX_BINS = 7, 8


def make_listings_df(
    spark,
    num_rows,
    price_expr="300 * bedrooms + 500 * abs(longitude) + 200 * latitude + hash(record_id, 2) % 900",
):
    """Build synthetic listings, a third of which share the same coordinates and room counts."""
    df = spark.range(num_rows).selectExpr(
        "id AS record_id", "if(id % 3 = 0, 0, id) AS home"
    )
    room_exprs = ("home % 5 AS bedrooms", "home % 2 AS bathrooms")
    coordinate_exprs = (
        "hash(home) / 1e9 AS longitude",
        "hash(home, 1) / 1e9 AS latitude",
    )
    df = df.selectExpr(
        "record_id",
        "pmod(hash(record_id, 3), 3) AS fold",
        *room_exprs,
        *coordinate_exprs,
    )
    return materialise(df.selectExpr("*", f"double(round({price_expr})) AS price"))


def get_bootstrap_sample(tree_index, pdf):
    return pdf.loc[
        pdf.index.repeat(bootstrap_counts(pdf["lot"].to_numpy(), tree_index))
    ]


def reference_tree_predictions(
    train_bins, labels, test_bins, depth, min_split, min_leaf
):
    best_gain, split = 0, None
    for feature, threshold in (
        product(range(len(BIN_COLUMNS)), range(MAX_BINS))
        if depth and len(labels) >= min_split
        else ()
    ):
        left = labels[train_bins[:, feature] <= threshold]
        right = labels[train_bins[:, feature] > threshold]
        if min(len(left), len(right)) >= min_leaf:
            gain = int(left.sum() * len(right) - right.sum() * len(left)) ** 2 / (
                len(left) * len(right)
            )
            best_gain, split = (
                (gain, (feature, threshold)) if gain > best_gain else (best_gain, split)
            )
    predictions = np.full(len(test_bins), labels.mean() if len(labels) else 0.0)
    for is_right in (False, True) if split else ():
        train_mask, test_mask = (
            (values[:, split[0]] > split[1]) == is_right
            for values in (train_bins, test_bins)
        )
        if test_mask.any():
            predictions[test_mask] = reference_tree_predictions(
                train_bins[train_mask],
                labels[train_mask],
                test_bins[test_mask],
                depth - 1,
                min_split,
                min_leaf,
            )
    return predictions


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    first, second = (
        bootstrap_counts(np.arange(200_000), tree_index) for tree_index in (0, 1)
    )
    assert np.bincount(first)[:4] / len(first) == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.005
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
