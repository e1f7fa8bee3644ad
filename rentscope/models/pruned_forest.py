"""Random forests that can be pruned after fitting.

A lower maximum depth, or a higher minimum number of rows per split, yields the top part of the same tree. One deep
MLlib forest therefore covers all such settings, although MLlib itself only exposes the maximum depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, posexplode

LEAVES_COLUMN = "leaves"


class Cut(NamedTuple):
    """Pruning criteria: a tree stops splitting at ``max_depth``, or at a node with fewer than ``min_split`` rows."""

    max_depth: int
    min_split: int


@dataclass(frozen=True)
class PrunedForest:
    """A pipeline whose forest outputs leaf indices in ``LEAVES_COLUMN``, together with that forest's node table."""

    model: PipelineModel
    nodes: DataFrame

    @classmethod
    def saved_at(
        cls, spark: SparkSession, path: str, model: PipelineModel | None = None
    ) -> "PrunedForest":
        """Read a saved pipeline, reusing ``model`` if given. MLlib only exposes the node table in a saved model."""
        model = model or PipelineModel.load(path)
        node_data = spark.read.parquet(f"{path}/stages/*_{model.stages[-1].uid}/data")
        fields = (
            f"nodeData.{name}"
            for name in ("id", "prediction", "rawCount", "leftChild", "rightChild")
        )
        return cls(model, node_data.select("treeID", *fields))

    def predict(
        self, df: DataFrame, keys: Sequence[str], cuts: Sequence[Cut]
    ) -> DataFrame:
        """Return each row's ``keys`` with a ``predictions`` array holding the forest's prediction under each cut."""

        def prune_tree(nodes: pd.DataFrame) -> pd.DataFrame:
            return _pruned_leaf_values(nodes.sort_values("id"), cuts)

        leaf_values = self.nodes.groupBy("treeID").applyInPandas(
            prune_tree, "tree int, leaf int, values array<double>"
        )
        leaves = posexplode(
            vector_to_array(col(LEAVES_COLUMN)).cast("array<int>")
        ).alias("tree", "leaf")
        tree_predictions = (
            self.model.transform(df)
            .select(*keys, leaves)
            .join(leaf_values, ["tree", "leaf"])
        )
        means = (avg(col("values")[i]) for i in range(len(cuts)))
        return tree_predictions.groupBy(*keys).agg(array(*means).alias("predictions"))


def _pruned_leaf_values(nodes: pd.DataFrame, cuts: Sequence[Cut]) -> pd.DataFrame:
    """For each leaf of one tree and each cut, return the prediction of the last unpruned node on the leaf's path."""
    max_depth, min_split = np.array(cuts).T
    children = nodes[["leftChild", "rightChild"]].to_numpy()
    row_counts = nodes["rawCount"].to_numpy()
    terminal_ids = np.zeros((len(nodes), len(cuts)), int)
    level, depth = np.array([0]), 0
    while len(level := level[children[level, 0] >= 0]):
        is_split = (depth < max_depth) & (row_counts[level, None] >= min_split)
        for child_ids in children[level].T:
            terminal_ids[child_ids] = np.where(
                is_split, child_ids[:, None], terminal_ids[level]
            )
        level, depth = children[level].ravel(), depth + 1
    values = nodes["prediction"].to_numpy()[terminal_ids[children[:, 0] < 0]]
    return pd.DataFrame(
        {
            "tree": nodes["treeID"].iloc[0],
            "leaf": range(len(values)),
            "values": list(values),
        }
    )
