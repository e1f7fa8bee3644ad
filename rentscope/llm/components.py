"""Distributed connected components for graphs too large for a single machine.

Uses the large-star/small-star algorithm from Kiveris et al., "Connected components in MapReduce and beyond", 2014.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from rentscope.llm.tables import skew_join, checkpoint_iteration

_BATCHES_PER_CONTRACTION = 50


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Edges are undirected and may be duplicated. The number of iterations is logarithmic in the component size.
    """
    edges_df = _contract_locally(pairs_df.toDF("node", "parent"))
    while not _is_star_forest(edges_df):
        edges_df = _contract_locally(_small_star(_large_star(edges_df)).distinct())
    return edges_df.select("node", col("parent").alias("root")).distinct()


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = skew_join(edges_df, min_parents_df, "parent", "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined_df = skew_join(edges_df, _min_parents(edges_df), "node")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has exactly one root, treating each parent as its own root."""
    roots_df = edges_df.union(edges_df.select("parent", "parent"))
    return (
        roots_df.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_locally(edges_df: DataFrame) -> DataFrame:
    """Contract the edges within each partition into stars to reduce the number of iterations.

    The result depends on row order, so it is checkpointed before any shuffle. This prevents the output of a
    retried task from being mixed with that of its first attempt.
    """
    return checkpoint_iteration(
        edges_df.mapInArrow(_contract_batches, "node bigint, parent bigint")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(group).columns],
            np.int64,
        )
        nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
        roots = np.arange(len(nodes))
        while not np.array_equal(*(endpoint_roots := roots[endpoints].reshape(2, -1))):
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
        children = np.flatnonzero(nodes[roots] != nodes)
        yield pa.record_batch(
            [nodes[children], nodes[roots[children]]], ["node", "parent"]
        )
