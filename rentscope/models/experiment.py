"""Experiments, which group the training runs of one job on one set of dataset splits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from rentscope.clock import format_run_timestamp
from rentscope.models.fitting import TrainingData, evaluate
from rentscope.session import run_concurrently
from rentscope.sources import files

# Model type names as recorded in the experiment log.
LINEAR_TYPE = "Linear Regression"
FOREST_TYPE = "Random Forest"
BOOSTED_TYPE = "Boosted Trees"

_MODEL_TYPE_BY_ESTIMATOR = {
    LinearRegression: LINEAR_TYPE,
    RandomForestRegressor: FOREST_TYPE,
    GBTRegressor: BOOSTED_TYPE,
}


@dataclass(frozen=True)
class Run:
    """The log record for one training run. ``name`` is unique within its experiment."""

    name: str
    model_type: str
    features: Sequence[str]
    rmse: float | None
    params: Mapping[str, object]
    model_path: str | None = None


@dataclass(frozen=True)
class Experiment:
    """An experiment's settings and data. ``splits`` holds the CSV rows in ``dataset_dir``, with unique key ``key``."""

    name: str
    run_time: datetime
    seed: int
    output_dir: str
    dataset_dir: str
    splits: DataFrame
    key: str = "record_id"

    @property
    def label(self) -> str:
        """An identifier that is unique to the job and stable across its retries."""
        return f"{self.name}-{format_run_timestamp(self.run_time)}"

    @cached_property
    def data(self) -> TrainingData:
        """The splits with incomplete rows dropped, prepared for training."""
        return TrainingData.of(self.splits, self.key)

    def model_path(self, run_name: str) -> str:
        """Return the output path for a run's model."""
        return f"{self.output_dir}/models/{self.label}/{run_name}"

    def save_run(
        self,
        name: str,
        features: Sequence[str],
        regressor: Estimator,
        model: PipelineModel,
    ) -> Run:
        """Save a fitted model atomically and return a ``Run`` with its hyperparameters and validation metrics."""
        spark = self.splits.sparkSession
        path = self.model_path(name)
        val_df = self.data.val
        metrics, _ = run_concurrently(
            spark,
            lambda: evaluate(model, val_df),
            lambda: files.publish_atomically(spark, path, model.save),
        )
        params = {
            param.name: regressor.getOrDefault(param)
            for param in regressor.params
            if regressor.isSet(param)
        }
        return Run(
            name,
            _MODEL_TYPE_BY_ESTIMATOR[type(regressor)],
            features,
            metrics.rmse,
            params | {"val_r2": metrics.r2},
            path,
        )
