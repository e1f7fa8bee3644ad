"""Reports on the experiment log and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators.experiments import get_best_runs, get_version_lineage
from rentscope.sources.tables import read_table


def best_model_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the best finished run for each model type, flagging the best overall."""
    return get_best_runs(read_table(spark, input_dir, "model_runs"))


def model_dataset_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dataset and test split for each registered model version, flagging the latest and served versions."""
    return get_version_lineage(read_table(spark, input_dir, "model_runs"))
