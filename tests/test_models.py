"""Tests for the MLlib models: held-out accuracy, exact solutions where available, and the model registry."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.models import fitting
from rentscope.models.features import FEATURES
from rentscope.models.registry import ModelRegistry
from rentscope.plans.datasets.tables import build_training_splits, listing_tfidf
from rentscope.plans.training.daily import train_and_register_model
from rentscope.plans.training.log import model_dataset_lineage
from rentscope.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    create_df,
    read_logged_runs,
    query_duckdb,
    rmse,
    settings,
    stopped_before_publishing,
    write_tables,
)


def relative_validation_error(pdf, prediction_col="prediction"):
    """Return the validation RMSE relative to a baseline that always predicts the training mean."""
    val_pdf = pdf[pdf.split == "val"]
    return rmse(val_pdf[prediction_col], val_pdf.price) / rmse(
        pdf[pdf.split == "train"].price.mean(), val_pdf.price
    )


def test_daily_forest_is_accurate_and_registered(spark, sample_tables, trained_dir):
    result_pdf = train_and_register_model(spark, sample_tables, trained_dir).toPandas()
    train_pdf, val_pdf = (
        result_pdf[result_pdf.split == name] for name in ("train", "val")
    )
    assert (
        len(result_pdf)
        == build_training_splits(spark, sample_tables, trained_dir).dropna().count()
    )
    assert relative_validation_error(result_pdf) <= 0.6
    assert result_pdf.prediction.between(
        train_pdf.price.min(), train_pdf.price.max()
    ).all()
    assert result_pdf.val_rmse.tolist() == pytest.approx(
        [rmse(val_pdf.prediction, val_pdf.price)] * len(result_pdf)
    )

    sql = (
        "SELECT max(model_version) + 1 FROM model_runs WHERE model_name = 'rent-forest'"
    )
    version = query_duckdb(sample_tables, sql)[0][0].as_py()
    assert set(zip(result_pdf.model_version, result_pdf.stage)) == {
        (version, "Staging")
    }
    (run,) = read_logged_runs(spark, trained_dir)
    assert (
        dict(run.params)["numTrees"] == "100"
        and 0 < float(dict(run.params)["val_r2"]) < 1
    )
    data_dir = f"{trained_dir}/data/2024-07-01-00-00-00"
    uris = [json.loads(entry.dataset_source)["uri"] for entry in run.inputs]
    assert uris == [f"{data_dir}/{name}.csv" for name in ("train", "val", "test")]
    (served,) = (
        model_dataset_lineage(spark, trained_dir)
        .where("is_served AND model_name = 'rent-forest'")
        .collect()
    )
    assert (served.model_version, served.test_uri) == (version, f"{data_dir}/test.csv")


def test_registers_one_version_per_run_time_despite_retries(
    spark, tiny_tables, output_dir
):
    with stopped_before_publishing("model_runs.parquet", "batch=00000001"):
        train_and_register_model(spark, tiny_tables, output_dir)
    with pytest.raises(LookupError, match="no saved version"):
        ModelRegistry(spark, tiny_tables, output_dir).load_model()
    for days in (0, 0, 1):
        train_and_register_model(
            spark, tiny_tables, output_dir, DEFAULT_RUN_TIME + timedelta(days=days)
        )
    first, second = sorted(
        run.model_version
        for run in read_logged_runs(spark, output_dir)
        if run.stage == "Staging"
    )
    assert (
        ModelRegistry(spark, tiny_tables, output_dir).served().model_version
        == second
        == first + 1
    )


def test_serving_only_output_dir_uses_input_registry(spark, tmp_path, output_dir):
    for version in (1, 2):
        run = {
            "run_id": "a",
            "model_name": "rent-forest",
            "model_version": version,
            "stage": "Staging",
        }
        tables = write_tables(tmp_path / str(version), model_runs=[run])
        assert (
            ModelRegistry(spark, tables, output_dir).served().model_version == version
        )


def test_training_is_independent_of_input_partitioning(spark, tiny_tables, tmp_path):
    for name in ("listings", "walk_scores"):
        read_table(spark, tiny_tables, name).repartition(3).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    baseline_df, repartitioned_df = (
        train_and_register_model(spark, input_dir)
        for input_dir in (tiny_tables, str(tmp_path))
    )
    assert repartitioned_df.first().model_version == 1
    assert_rows_equal(
        repartitioned_df.drop("model_version"), baseline_df.drop("model_version")
    )


def test_multi_partition_forest_is_independent_of_shuffle_partitions(spark):
    def fit_and_predict(num_partitions):
        features = {name: F.hash("record_id", lit(name)) / 2**31 for name in FEATURES}
        df = (
            spark.range(0, 60_000, numPartitions=num_partitions)
            .toDF("record_id")
            .withColumns(features)
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            data = fitting.TrainingData.of(
                df.selectExpr("*", "bedrooms * latitude AS price", "'train' AS split")
            )
            assert data.train.rdd.getNumPartitions() == 6
            model = fitting.fit(
                data.train, FEATURES, fitting.forest(1, 5, fitting.TreeParams(5, 16, 5))
            )
        predictions = fitting.predict(model, df.where("record_id < 500")).collect()
        return sorted(predictions), model.stages[-1].featureImportances

    assert fit_and_predict(4) == fit_and_predict(8)


def test_constant_feature_is_centred_but_not_scaled(spark):
    standardiser = fitting.build_standardiser(
        create_df(spark, "x double", [(-2.0,), (-2.0,)]), ["x"]
    )
    assert (
        standardiser.transform(create_df(spark, "x double", [(5.0,)])).first().z_x == 7
    )


def test_tfidf_is_unchanged_when_vocabulary_exceeds_broadcast_threshold(
    spark, tiny_tables
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert_rows_equal(
            listing_tfidf(spark, tiny_tables),
            run_reference_query(tiny_tables, "listing_tfidf"),
        )
