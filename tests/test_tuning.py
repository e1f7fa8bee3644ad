"""Tests for hyperparameter tuning: pruned forests compared with MLlib forests, search results and saved models."""

import random

import numpy as np
import pytest

from rentscope.models import fitting
from rentscope.models.pruned_forest import LEAVES_COLUMN, Cut, PrunedForest
from rentscope.plans.datasets.tables import build_training_splits
from tests.support import create_df, rmse


def test_pruned_forest_matches_forest_trained_at_same_depth(spark, output_dir):
    df = spark.range(0, 600, numPartitions=3).selectExpr(
        "id", "rand(1) AS x", "rand(2) AS y", "rand(3) AS price"
    )
    deep_model, shallow_model = (
        fitting.fit(
            df,
            ["x", "y"],
            fitting.forest(1, 4, fitting.TreeParams(depth, 32, 2)).setLeafCol(
                LEAVES_COLUMN
            ),
        )
        for depth in (12, 3)
    )
    deep_model.save(output_dir)
    actual = dict(
        PrunedForest.saved_at(spark, output_dir)
        .predict(df, ["id"], [Cut(30, 2), Cut(3, 2)])
        .collect()
    )
    for index, model in enumerate((deep_model, shallow_model)):
        expected = dict(model.transform(df).select("id", "prediction").collect())
        assert {
            row_id: predictions[index] for row_id, predictions in actual.items()
        } == pytest.approx(expected)


def test_node_with_too_few_rows_is_not_split(spark, output_dir):
    df = create_df(
        spark,
        "x double, price double",
        [(0.0, 0.0), (1.0, 2.0), (2.0, 100.0), (3.0, 100.0), (4.0, 130.0)],
    )
    regressor = (
        fitting.forest(1, 1, fitting.TreeParams(30, 32, 1))
        .setBootstrap(False)
        .setLeafCol(LEAVES_COLUMN)
    )
    fitting.fit(df, ["x"], regressor).save(output_dir)
    predictions_df = PrunedForest.saved_at(spark, output_dir).predict(
        df, ["x"], [Cut(30, min_split_size) for min_split_size in (2, 3, 5, 6)]
    )
    assert sorted(predictions_df.filter("x IN (0, 4)").collect()) == [
        (0, [0, 1, 1, 66.4]),
        (4, [130, 130, 110, 66.4]),
    ]
