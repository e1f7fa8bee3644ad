"""Daily job that trains the rent model and registers it for serving."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.models import fitting
from rentscope.models.experiment import Experiment
from rentscope.models.features import FEATURES
from rentscope.models.registry import RENT_MODEL_NAME, ModelRegistry
from rentscope.operators.splits import DEFAULT_SEED
from rentscope.plans.datasets.tables import build_training_splits, splits_dir
from rentscope.scratch import resolve_output_dir

_EXPERIMENT_NAME = "daily-training"
_RUN_NAME = "forest"


def train_and_register_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    seed: int = DEFAULT_SEED,
    tree_params: fitting.TreeParams = fitting.FOREST_PARAMS,
) -> DataFrame:
    """Write the splits, fit the random forest rent model, and register it as the next version in Staging.

    A retry does not register a duplicate version. Returns the saved model's prediction for every complete row.
    """
    experiment = start_experiment(
        spark, _EXPERIMENT_NAME, input_dir, output_dir, run_time, seed
    )
    registry = ModelRegistry(spark, input_dir, experiment.output_dir)
    version = register_forest(experiment, registry, tree_params)
    saved_model = PipelineModel.load(experiment.model_path(_RUN_NAME))
    return saved_model.transform(experiment.data.rows).select(
        "record_id",
        "split",
        "price",
        "prediction",
        lit(version.rmse).cast("double").alias("val_rmse"),
        lit(version.model_version).cast("bigint").alias("model_version"),
        lit(version.stage).alias("stage"),
    )


def ensure_serving_registry(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> ModelRegistry:
    """Return the registry to serve from, running daily training first if no saved model is in Staging."""
    registry = ModelRegistry(spark, input_dir, output_dir)
    version = registry.served()
    if version is None or version.model_path is None:
        register_forest(
            start_experiment(
                spark, _EXPERIMENT_NAME, input_dir, output_dir, run_time, DEFAULT_SEED
            ),
            registry,
        )
    return registry


def start_experiment(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime,
    seed: int,
) -> Experiment:
    """Create an experiment, writing its splits if missing. Experiments with the same ``run_time`` share splits."""
    output_dir = resolve_output_dir(spark, output_dir)
    splits = build_training_splits(spark, input_dir, output_dir, run_time, seed)
    return Experiment(
        name, run_time, seed, output_dir, splits_dir(output_dir, run_time), splits
    )


def register_forest(
    experiment: Experiment,
    registry: ModelRegistry,
    tree_params: fitting.TreeParams = fitting.FOREST_PARAMS,
) -> Row:
    """Fit the random forest and register it for serving unless the experiment is already logged. Return its log entry."""
    if not registry.is_logged(experiment):
        regressor = fitting.forest(experiment.seed, shape=tree_params)
        model = fitting.fit(experiment.data.train, FEATURES, regressor)
        registry.register(
            experiment,
            experiment.save_run(_RUN_NAME, FEATURES, regressor, model),
            RENT_MODEL_NAME,
        )
    return registry.registered(experiment)
