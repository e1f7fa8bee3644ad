"""Query the experiment log for the best runs and the dataset lineage of model versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, get, lit, min_by, struct, when

from rentscope.functions.addresses import extract_dataset_uri, to_test_split_uri
from rentscope.operators.ranking import top_n_per_group

SERVED_STAGE = "Staging"


def setting(name: str) -> Column:
    """Return the value of a run's first parameter with this name, or null if there is none."""
    return get(F.filter("params", lambda param: param["name"] == name), 0).setting


def with_dataset_uris(runs: DataFrame) -> DataFrame:
    """Add ``uri``, the location of the run's first dataset, and ``test_uri``, that of the corresponding test split."""
    dataset = get(F.filter("inputs", lambda entry: entry.source_type == "DATASET"), 0)
    runs_with_uri = runs.withColumn(
        "uri", when(dataset.isNotNull(), extract_dataset_uri(dataset.dataset_source))
    )
    return runs_with_uri.withColumn("test_uri", to_test_split_uri(col("uri")))


def get_latest_versions(runs: DataFrame, stage: str = SERVED_STAGE) -> DataFrame:
    """For each model name, return the run that produced its highest version in the given stage."""
    runs_in_stage = _filter_registered(runs).filter(col("stage") == stage)
    return top_n_per_group(
        runs_in_stage, ["model_name"], [desc("model_version"), "run_id"], 1
    ).drop("nth")


def get_version_lineage(runs: DataFrame) -> DataFrame:
    """Return registered versions with their dataset URIs, flagging the latest overall and the served one per model."""
    versions = _filter_registered(runs)
    served_versions = get_latest_versions(runs).select(
        "run_id", lit(True).alias("is_served")
    )
    return (
        with_dataset_uris(versions)
        .select("run_id", "model_name", "model_version", "uri", "test_uri")
        .withColumn("is_latest", _is_top_ranked(versions, desc("model_version")))
        .join(served_versions, "run_id", "left")
        .fillna({"is_served": False})
    )


def get_best_runs(runs: DataFrame) -> DataFrame:
    """Return the finished run with the lowest RMSE for each model type, flagging the best run overall."""
    finished_runs = runs.filter(col("status") == "FINISHED").dropna(subset=["rmse"])
    run_details = struct(
        "run_id", "rmse", "model_version", setting("features").alias("features")
    )
    best_runs = finished_runs.groupBy("model_type").agg(
        count("*").alias("run_count"),
        min_by(run_details, struct("rmse", "run_id")).alias("best"),
    )
    flat_df = best_runs.select("model_type", "run_count", "best.*")
    return flat_df.withColumn(
        "is_overall_best", _is_top_ranked(finished_runs, asc("rmse"))
    )


def _filter_registered(runs: DataFrame) -> DataFrame:
    return runs.filter(col("model_name").isNotNull() & col("model_version").isNotNull())


def _is_top_ranked(runs: DataFrame, order_by: Column) -> Column:
    """Return whether a row ranks first in ``runs`` by ``order_by``, breaking ties by the lowest ``run_id``."""
    return (
        col("run_id")
        == runs.orderBy(order_by, "run_id").limit(1).select("run_id").scalar()
    )
