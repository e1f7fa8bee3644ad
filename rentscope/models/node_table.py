"""A forest model stored as a DataFrame of nodes, so its size is not limited by the memory of a single process."""

import math

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from rentscope.models.features import NUMERIC_FEATURES
from rentscope.scratch import materialise
from rentscope.session import get_shuffle_partitions

_ROWS_PER_GROUP = 200_000


class NodeTableForest(Transformer, MLReadable, MLWritable):
    """A pipeline stage that adds a ``prediction`` from room counts and coordinates, or null if any of them is missing.

    Each row of ``nodes`` has a ``tree``, ``path``, ``row_count`` and ``prediction``. Internal nodes also have a split
    ``feature`` and a threshold, ``edge``. The root has path 1. A row moves to ``2 * path`` if its feature value is
    below the threshold, and to ``2 * path + 1`` otherwise.
    """

    def __init__(self, nodes: DataFrame):
        super().__init__()
        self.nodes = nodes

    @classmethod
    def load(cls, path: str) -> "NodeTableForest":
        """Load the stage saved at ``path``. Called by ``PipelineModel.load``."""
        return cls(SparkSession.active().read.parquet(f"{path}/nodes"))

    def write(self) -> MLWriter:
        """Return a writer that saves the nodes as Parquet."""
        return _NodeTableWriter(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = materialise(dataset.withColumn("_row", monotonically_increasing_id()))
        num_groups = max(math.ceil(rows.count() / _ROWS_PER_GROUP), 1)
        tree_ids = sequence(
            lit(0).cast("long"), lit(self.nodes.agg(F.max("tree")).first()[0])
        )
        inputs = rows.select(
            "_row", *(col(name).cast("double") for name in NUMERIC_FEATURES)
        ).dropna()
        inputs = inputs.withColumns(
            {"part": pmod(F.hash("_row"), lit(num_groups)), "tree": explode(tree_ids)}
        )
        nodes = self.nodes.withColumn(
            "part", explode(sequence(lit(0), lit(num_groups - 1)))
        )
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        inputs, nodes = (
            side.repartition(num_partitions, "tree", "part").groupBy("tree", "part")
            for side in (inputs, nodes)
        )
        tree_predictions = inputs.cogroup(nodes).applyInPandas(
            _predict_tree, "_row long, prediction double"
        )
        mean_predictions = tree_predictions.groupBy("_row").agg(
            avg("prediction").alias("prediction")
        )
        return rows.join(mean_predictions, "_row", "left").drop("_row")


class _NodeTableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.nodes.write.parquet(f"{path}/nodes")


def _predict_tree(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Return a single tree's prediction for each row."""
    nodes = nodes.sort_values("path")
    values = rows[list(NUMERIC_FEATURES)].to_numpy()
    paths = nodes["path"].to_numpy()
    thresholds = nodes["edge"].to_numpy()
    features = nodes["feature"].fillna(-1).to_numpy(int)
    current_nodes = np.zeros(len(rows), int)
    while len(active := np.flatnonzero(features[current_nodes] >= 0)):
        node = current_nodes[active]
        current_nodes[active] = paths.searchsorted(
            2 * paths[node] + (values[active, features[node]] >= thresholds[node])
        )
    return pd.DataFrame(
        {
            "_row": rows["_row"],
            "prediction": nodes["prediction"].to_numpy()[current_nodes],
        }
    )
