"""Bootstrap samples for many trees, aggregated into pools: rows that share every feature bin, which no tree can split.

Pools are serialised as binary blocks, one per tree and fold for each range partition of similar listings.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    rint,
    struct,
    xxhash64,
)

from rentscope.models.features import NUMERIC_FEATURES, TARGET
from rentscope.models.fitting import get_num_partitions

BIN_COLUMNS = tuple(f"{name}_bin" for name in NUMERIC_FEATURES)
MAX_BIN_INDEX = 2**16 - 1

# A pool's bin indices, whether it has held-out rows to predict, and the count and total rent of its sampled rows.
POOL_DTYPE = np.dtype(
    [
        ("bins", "<u2", len(BIN_COLUMNS)),
        ("is_held", "?"),
        ("weight", "<u4"),
        ("total", "<f8"),
    ]
)

# Rents are rounded to multiples of 1 / _RENT_SCALE. With a power of two, sums are exact and independent of order.
_RENT_SCALE = 1_024

# The probability that a tree samples a row at most 0, 1, 2... times. Later terms equal 1 in double precision.
_POISSON_CDF = np.array(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))
)


def with_bins(df: DataFrame, bin_edges: list[list[float]]) -> DataFrame:
    """Add ``BIN_COLUMNS`` by bucketing the room counts and coordinates."""
    if max(map(len, bin_edges)) - 2 > MAX_BIN_INDEX:
        raise ValueError(f"a feature can have at most {MAX_BIN_INDEX + 1} bins")
    binned = Bucketizer(
        splitsArray=bin_edges,
        inputCols=list(NUMERIC_FEATURES),
        outputCols=list(BIN_COLUMNS),
    ).transform(df)
    return binned.withColumns({name: col(name).cast("int") for name in BIN_COLUMNS})


def bootstrap_counts(row_hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's Poisson(1) sample count for a tree, using SplitMix64 seeded with the hash of the row's key."""
    state = row_hashes.view(np.uint64) + np.uint64(
        (tree + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ (state >> shift)) * np.uint64(factor)
    return _POISSON_CDF.searchsorted((state >> 11) / 2**53, side="right")


def bootstrap_pools(
    df: DataFrame, num_trees: int, num_folds: int, seed: int
) -> DataFrame:
    """Return blocks of ``pools`` for each ``root`` (``tree * num_folds + fold``), sampled from the other folds."""

    def sample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        pdf = pd.concat(frames)
        bins, pool_ids = np.unique(
            pdf[list(BIN_COLUMNS)].to_numpy(), axis=0, return_inverse=True
        )
        row_hashes, rents, fold_ids, is_marker = (
            pdf[name].to_numpy() for name in ("lot", "rent", "fold", "is_mark")
        )
        blocks = np.zeros((num_folds, len(bins)), POOL_DTYPE)
        blocks["bins"] = bins
        blocks["is_held"][fold_ids[is_marker], pool_ids[is_marker]] = True
        for tree in range(num_trees):
            counts = bootstrap_counts(row_hashes, tree) * ~is_marker
            for fold, block in enumerate(blocks):
                weights = counts * (fold_ids != fold)
                block["weight"], block["total"] = np.bincount(
                    pool_ids, weights
                ), np.bincount(pool_ids, weights * rents)
            yield pd.DataFrame(
                {
                    "root": tree * num_folds + np.arange(num_folds),
                    "pools": [row.tobytes() for row in blocks],
                }
            )

    rent = rint(col(TARGET) * _RENT_SCALE) / _RENT_SCALE
    row_hash = xxhash64(lit(seed), "record_id")
    samples = df.select(
        *BIN_COLUMNS,
        "fold",
        row_hash.alias("lot"),
        rent.alias("rent"),
        lit(False).alias("is_mark"),
    )
    # A skewed pool can span partitions. One marker row per pool and fold ensures that it is predicted only once.
    markers = (
        df.where(col("fold") < num_folds)
        .select(*BIN_COLUMNS, "fold")
        .distinct()
        .selectExpr("*", "0L", "0D", "true")
    )
    partitioned = samples.union(markers).repartitionByRange(
        get_num_partitions(df.count()), *BIN_COLUMNS, "lot"
    )
    return partitioned.mapInPandas(sample_partition, "root long, pools binary")


def map_nodes(
    blocks: DataFrame, nodes: DataFrame, func: Callable[[np.ndarray], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each block's pools within each node's ``low`` and ``high`` bins, and return its columns."""

    def map_block(block: bytes, node_bounds: list[dict]) -> Iterator[dict]:
        pools = np.frombuffer(block, POOL_DTYPE)
        bins = pools["bins"].T.copy()
        for bounds in node_bounds:
            low, high = np.array([bounds["low"], bounds["high"]], bins.dtype)[..., None]
            if (in_bounds := ((low <= bins) & (bins <= high)).all(axis=0)).any():
                columns = func(pools.compress(in_bounds))
                yield {
                    "node": np.full(max(map(len, columns.values())), bounds["node"])
                } | columns

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                part
                for block, bounds in zip(*batch.columns)
                for part in map_block(block.as_py(), bounds.as_py())
            ]
            if parts:
                yield pa.record_batch(
                    {
                        name: np.concatenate([part[name] for part in parts])
                        for name in parts[0]
                    }
                )

    bounds_by_root = nodes.groupBy("root").agg(
        collect_list(struct("node", "low", "high")).alias("boxes")
    )
    blocks_with_bounds = blocks.join(broadcast(bounds_by_root), "root").select(
        "pools", "boxes"
    )
    return blocks_with_bounds.mapInArrow(map_batches, f"node long, {schema}")
