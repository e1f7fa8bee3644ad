"""Distributed training for random forests with too many nodes to collect on the driver, as MLlib would.

Large nodes are split with aggregations and window functions over the pooled samples. The pools of each small node are
then shuffled to one task, which grows its subtree locally. Training follows MLlib: Poisson bootstrap sampling, all
features considered at every split, squared-error loss, and rows weighted by their bootstrap count.

A node's ``path`` is its binary heap index: 1 for a root, ``2 * path`` for a left child, ``2 * path + 1`` for a right.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from rentscope.functions.basics import stack_rows
from rentscope.models.branches import grow_subtrees, predict_held_out, split_gain
from rentscope.models.node_table import NodeTableForest
from rentscope.models.pools import (
    BIN_COLUMNS,
    MAX_BIN_INDEX,
    POOL_DTYPE,
    bootstrap_pools,
    map_nodes,
)
from rentscope.models.pruned_forest import Cut
from rentscope.scratch import materialise
from rentscope.session import get_shuffle_partitions

# Nodes with more pools than this are split across the cluster, not in one task. The value does not affect the trees.
_MAX_POOLS_PER_SUBTREE = 4_096

# The number of trees whose subtrees a task holds, and the number of subtrees grown per batch (sized for the CPU cache).
_TREES_AT_ONCE, _BRANCHES_AT_ONCE = 100, 10


def sum_held_out_predictions(
    df: DataFrame,
    num_folds: int,
    sizes: Sequence[int],
    min_leaf_sizes: Sequence[int],
    cuts: Sequence[Cut],
    seed: int,
) -> DataFrame:
    """Return partial sums of out-of-fold tree predictions per ``fold``, ``min_leaf`` and ``BIN_COLUMNS``.

    ``sum_<n>`` is the sum under the n-th cut over a subset of trees. Those trees belong to every forest in ``sizes``
    with at least ``least_size`` trees.
    """
    keys = ["fold", "least_size", "min_leaf", *BIN_COLUMNS]
    sum_columns = [f"sum_{i}" for i in range(len(cuts))]

    def predict_group(pdf: pd.DataFrame) -> pd.DataFrame:
        bin_keys = np.unique(
            _held_out_bin_keys(np.frombuffer(b"".join(pdf["pools"]), POOL_DTYPE))
        )
        sums = {}
        for min_leaf, nodes, depth, subtrees in _iter_subtree_batches(pdf):
            indices = [
                bin_keys.searchsorted(_held_out_bin_keys(pools)) for pools in subtrees
            ]
            pruned, counts, key_index = (
                np.stack(nodes["ends"]),
                list(map(len, indices)),
                np.concatenate(indices),
            )
            predictions, needs_subtree = pruned.repeat(counts, axis=0), np.isnan(
                pruned
            ).any(axis=1)
            if needs_subtree.any():
                values = predict_held_out(
                    [subtrees[n] for n in np.flatnonzero(needs_subtree)],
                    depth,
                    min_leaf,
                    cuts,
                )
                predictions[np.isnan(predictions)] = values[
                    np.isnan(pruned).repeat(needs_subtree * counts, axis=0)
                ]
            batch_sums = np.array(
                [
                    np.bincount(key_index, column, len(bin_keys))
                    for column in predictions.T
                ],
                float,
            )
            sums[min_leaf] = sums.get(min_leaf, 0) + batch_sums
        bins = pd.DataFrame(
            bin_keys.view("<u2").reshape(-1, len(BIN_COLUMNS)),
            columns=BIN_COLUMNS,
            dtype="int32",
        )
        bins = bins.assign(**pdf[["fold", "least_size"]].iloc[0])
        return pd.concat(
            bins.assign(min_leaf=size, **dict(zip(sum_columns, sums[size])))
            for size in sums
        )

    _, groups = _split_large_nodes(df, num_folds, sizes, min_leaf_sizes, cuts, seed)
    return groups.applyInPandas(
        predict_group,
        ", ".join(
            [*(f"{key} int" for key in keys), *(f"{n} double" for n in sum_columns)]
        ),
    )


def fit_forest(
    df: DataFrame,
    bin_edges: list[list[float]],
    num_trees: int,
    min_leaf: int,
    cut: Cut,
    seed: int,
) -> PipelineModel:
    """Fit a forest on all rows, whose ``BIN_COLUMNS`` follow ``bin_edges``. The model accepts raw feature columns."""
    columns = ["root", "path", "weight", "mean", "feature", "bin"]

    def grow_group(pdf: pd.DataFrame) -> pd.DataFrame:
        levels = []
        for _, nodes, depth, subtrees in _iter_subtree_batches(
            pdf[np.isnan(np.concatenate(pdf["ends"].to_list()))]
        ):
            tree, path = nodes["root"].to_numpy(), nodes["path"].to_numpy()
            for weight, mean, feature, last_bin, is_split in grow_subtrees(
                subtrees, depth, min_leaf, cut
            ):
                levels.append(
                    (
                        tree,
                        path,
                        weight,
                        mean,
                        np.where(is_split, feature, -1),
                        last_bin.astype(int),
                    )
                )
                tree, path = np.tile(tree[is_split], 2), np.concatenate(
                    [2 * path[is_split] + side for side in (0, 1)]
                )
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*levels)))))

    splits, groups = _split_large_nodes(
        df.withColumn("fold", lit(1)), 1, [num_trees], [min_leaf], [cut], seed
    )
    subtree_nodes = groups.applyInPandas(
        grow_group,
        "root long, path long, weight double, mean double, feature int, bin int",
    )
    threshold = get(get(array(*map(lit, bin_edges)), "feature"), col("bin") + 1)
    split_columns = (
        when(col("feature") >= 0, value) for value in (col("feature"), threshold)
    )
    nodes = (
        splits.select(*columns)
        .union(subtree_nodes)
        .select("root", "path", col("weight").cast("long"), "mean", *split_columns)
    )
    return PipelineModel(
        [
            NodeTableForest(
                nodes.toDF("tree", "path", "row_count", "prediction", "feature", "edge")
            )
        ]
    )


def _split_large_nodes(
    df: DataFrame,
    num_folds: int,
    sizes: Sequence[int],
    min_leaf_sizes: Sequence[int],
    cuts: Sequence[Cut],
    seed: int,
) -> tuple[DataFrame, GroupedData]:
    """Split the roots and then every large node. Return the splits and the grouped pool blocks of the remaining nodes.

    For each cut, a node's ``ends`` holds the prediction if that cut prunes the tree above the node, and otherwise NaN.
    """
    spark, splits, subtrees = df.sparkSession, [], []
    blocks = materialise(bootstrap_pools(df, max(sizes), num_folds, seed))
    nodes = spark.range(num_folds * max(sizes), numPartitions=1).select(
        col("id").alias("root"),
        col("id").alias("node"),
        lit(1).cast("long").alias("path"),
        lit(sorted(set(min_leaf_sizes))).alias("min_leaves"),
        lit([math.nan] * len(cuts)).alias("ends"),
        lit([0] * len(BIN_COLUMNS)).alias("low"),
        lit([MAX_BIN_INDEX] * len(BIN_COLUMNS)).alias("high"),
    )
    is_large = (col("size") > _MAX_POOLS_PER_SUBTREE) & col("feature").isNotNull()
    while not nodes.isEmpty():
        splits.append(materialise(_find_best_splits(blocks, nodes, len(splits), cuts)))
        children = _build_child_nodes(splits[-1])
        nodes = children.where(is_large).drop("feature", "size")
        subtrees.append(children.where(~is_large))

    subtrees = materialise(
        reduce(DataFrame.union, subtrees).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    node_blocks = map_nodes(
        blocks,
        subtrees,
        lambda pools: {"pools": np.array([pools.tobytes()], object)},
        "pools binary",
    )
    tree = floor(col("root") / num_folds)
    # Subtrees with the same path cover similar listings, so their predictions aggregate to few rows.
    # A node that is still large is a leaf, so its blocks need not be co-located and its key is salted.
    group_keys = {
        "fold": (col("root") % num_folds).cast("int"),
        "least_size": coalesce(*(when(tree < size, size) for size in sorted(sizes))),
        "batch": floor(tree / _TREES_AT_ONCE),
        "part": when(
            col("size") > _MAX_POOLS_PER_SUBTREE, F.hash("node", "pools")
        ).otherwise(0),
    }
    node_blocks = node_blocks.join(
        broadcast(subtrees.drop("low", "high")), "node"
    ).withColumns(group_keys)
    groups = node_blocks.repartition(
        4 * get_shuffle_partitions(spark), *group_keys, "path"
    ).groupBy(*group_keys, "path")
    return reduce(DataFrame.unionByName, splits), groups


def _find_best_splits(
    blocks: DataFrame, nodes: DataFrame, depth: int, cuts: Sequence[Cut]
) -> DataFrame:
    """Return the nodes with the ``feature`` and last left ``bin`` of their best split. Both are null for a leaf.

    Trees that differ only in minimum leaf size share a node for as long as they choose the same splits.
    """
    stat_columns = ("weight", "total", "size")
    window = Window.partitionBy("node", "feature")
    histograms = (
        map_nodes(
            blocks,
            nodes,
            _build_histograms,
            "feature int, bin int, weight double, total double, size long",
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), "node")
        .groupBy("node", "feature", "bin")
        .agg(*(F.sum(name).alias(name) for name in stat_columns))
        .withColumns(
            {
                f"left_{name}": F.sum(name).over(window.orderBy("bin"))
                for name in stat_columns
            }
        )
        .withColumns({name: F.sum(name).over(window) for name in stat_columns})
    )
    left_weight = col("left_weight")
    weight = col("weight")
    min_weights = [cut.min_split if depth < cut.max_depth else math.inf for cut in cuts]
    is_allowed = (least(left_weight, weight - left_weight) >= col("min_leaf")) & (
        weight >= min(min_weights)
    )
    gain = when(
        is_allowed, split_gain(left_weight, col("left_total"), weight, col("total"))
    )
    best_split = F.min(
        when(gain > 0, struct((-gain).alias("loss"), "feature", "bin", "left_size"))
    )
    mean = coalesce(try_divide("total", "weight"), lit(0.0))
    leaf_values = (
        when(isnull("split") | (weight < limit), mean).otherwise(math.nan)
        for limit in min_weights
    )
    return (
        histograms.join(
            broadcast(nodes.select("node", explode("min_leaves").alias("min_leaf"))),
            "node",
        )
        .groupBy("node", *stat_columns, "min_leaf")
        .agg(best_split.alias("split"))
        .groupBy("node", *stat_columns, "split")
        .agg(collect_list("min_leaf").alias("min_leaves"))
        .join(broadcast(nodes.drop("min_leaves")), "node")
        .withColumns(
            {
                "ends": zip_with("ends", array(*leaf_values), nanvl),
                "node": monotonically_increasing_id(),
            }
        )
        .select(*nodes.columns, "weight", "size", mean.alias("mean"), "split.*")
    )


def _build_child_nodes(splits: DataFrame) -> DataFrame:
    """Return both children of each split, with their pool count as ``size``. A leaf gets one child with all pools."""

    def set_bound(bounds: str, value: Column) -> Column:
        return transform(
            bounds,
            lambda bound, feature: when(feature == col("feature"), value).otherwise(
                bound
            ),
        )

    left = {
        "low": col("low"),
        "high": set_bound("high", col("bin")),
        "size": coalesce("left_size", "size"),
    }
    right = {
        "low": set_bound("low", col("bin") + 1),
        "high": col("high"),
        "size": col("size") - col("left_size"),
    }
    children = (
        child | {key: 2 * col(key) + n for key in ("node", "path")}
        for n, child in enumerate((left, right))
    )
    return splits.select(
        "root", "min_leaves", "ends", "feature", stack_rows(children)
    ).where("size > 0")


def _build_histograms(pools: np.ndarray) -> dict[str, np.ndarray]:
    """Return the weight, total rent and pool count for each non-empty bin of each feature."""
    indices = (
        pools["bins"].T.astype(int, order="C") * len(BIN_COLUMNS)
        + np.arange(len(BIN_COLUMNS))[:, None]
    ).ravel()
    nonzero = np.flatnonzero(counts := np.bincount(indices)).astype("int32")
    stats = {
        name: np.tile(pools[name].astype(float), len(BIN_COLUMNS))
        for name in ("weight", "total")
    }
    sums = {
        name: np.bincount(indices, values)[nonzero] for name, values in stats.items()
    }
    return {
        "feature": nonzero % len(BIN_COLUMNS),
        "bin": nonzero // len(BIN_COLUMNS),
        **sums,
        "size": counts[nonzero],
    }


def _iter_subtree_batches(
    pdf: pd.DataFrame,
) -> Iterator[tuple[int, pd.DataFrame, int, list[np.ndarray]]]:
    """Yield one group's subtrees in batches of (minimum leaf size, root nodes, depth, pools of each subtree)."""
    pools = {
        node: np.frombuffer(b"".join(blocks), POOL_DTYPE)
        for node, blocks in pdf.groupby("node")["pools"]
    }
    nodes = pdf.drop_duplicates("node").sort_values("root").explode("min_leaves")
    for min_leaf, group in nodes.groupby("min_leaves"):
        for start in range(0, len(group), _BRANCHES_AT_ONCE):
            batch = group.iloc[start : start + _BRANCHES_AT_ONCE]
            yield min_leaf, batch, int(batch["path"].iloc[0]).bit_length() - 1, [
                pools[node] for node in batch["node"]
            ]


def _held_out_bin_keys(pools: np.ndarray) -> np.ndarray:
    """Pack the four bin indices of each pool that needs a prediction into one 64-bit key."""
    return pools.compress(pools["is_held"])["bins"].copy().view("<u8").ravel()
