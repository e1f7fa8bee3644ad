"""Experiment tracking and model registry, backed by the ``model_runs`` table and saved model artifacts."""

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rentscope.clock import to_utc
from rentscope.models.experiment import Experiment, Run
from rentscope.operators.experiments import (
    SERVED_STAGE,
    get_latest_versions,
    setting,
    with_dataset_uris,
)
from rentscope.sources import files
from rentscope.sources.csv_files import part_path
from rentscope.sources.store import Store
from rentscope.sources.tables import create_literal_df

RENT_MODEL_NAME = "rent-forest"
LATEST_VERSION = "latest"

_RUNS_TABLE = "model_runs"
_MODEL_URI_KEY = "model_uri"
_SPLIT_CONTEXTS = {"train": "training", "val": "validation", "test": "test"}


class ModelRegistry:
    """A registry over the input directory's ``model_runs``, if any, copied to the output directory on first write."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self._spark = spark
        self._folders = input_dir, output_dir
        self._store = Store(spark, output_dir, _RUNS_TABLE)

    def is_logged(self, experiment: Experiment) -> bool:
        """Return whether a previous attempt already logged this experiment."""
        return self._store.has_batch(experiment.label)

    def log(self, experiment: Experiment, runs: Sequence[Run]) -> None:
        """Append an experiment's runs as a single idempotent batch."""
        self._append(experiment, [_build_run_record(experiment, run) for run in runs])

    def register(
        self,
        experiment: Experiment,
        run: Run,
        model_name: str,
        stage: str = SERVED_STAGE,
    ) -> None:
        """Idempotently log a run as the next version of a model. Older versions keep their stage."""
        max_version = self._versions(model_name).agg(F.max("model_version")).first()[0]
        version_fields = {
            "model_name": model_name,
            "model_version": (max_version or 0) + 1,
            "stage": stage,
        }
        self._append(experiment, [_build_run_record(experiment, run) | version_fields])

    def registered(self, experiment: Experiment) -> Row:
        """Return the run record of an experiment that registered a model version."""
        return self._store.read(experiment.label).first()

    def served(
        self, model_name: str = RENT_MODEL_NAME, stage: str = SERVED_STAGE
    ) -> Row | None:
        """Return the ``model_version``, ``model_path`` and ``test_uri`` of the latest version in a stage, if any."""
        return _get_artifact_locations(
            get_latest_versions(self._versions(model_name), stage)
        )

    def saved_version(
        self, model_name: str = RENT_MODEL_NAME, version: int | str = LATEST_VERSION
    ) -> Row:
        """Like ``served``, but for a given version number or the latest one, in any stage. Its artifacts must exist."""
        versions = self._versions(model_name).dropna(subset=["model_version"])
        matching = (
            versions
            if version == LATEST_VERSION
            else versions.filter(col("model_version") == int(version))
        )
        record = _get_artifact_locations(
            matching.orderBy(desc("model_version"), "run_id")
        )
        if record is None:
            raise LookupError(f"{model_name} has no version {version}")
        for artifact, path in (
            ("model", record.model_path),
            ("test split", record.test_uri),
        ):
            if not (path and files.exists(self._spark, path)):
                raise LookupError(
                    f"the {artifact} of {model_name} version {record.model_version} is missing: {path}"
                )
        return record

    def load_model(
        self, model_name: str = RENT_MODEL_NAME, stage: str = SERVED_STAGE
    ) -> PipelineModel:
        """Load the latest version of a model in a stage."""
        version = self.served(model_name, stage)
        if version is None or version.model_path is None:
            raise LookupError(f"no saved version of {model_name} is in stage {stage}")
        return PipelineModel.load(version.model_path)

    def _versions(self, model_name: str) -> DataFrame:
        return Store.read_copy_of(self._spark, *self._folders, _RUNS_TABLE).filter(
            col("model_name") == model_name
        )

    def _append(self, experiment: Experiment, records: list[dict]) -> None:
        df = create_literal_df(self._spark, records, self._store.schema)
        Store.copy_of(self._spark, *self._folders, _RUNS_TABLE).append_once(
            df.coalesce(1), experiment.label
        )


def _get_artifact_locations(versions: DataFrame) -> Row | None:
    with_uris = with_dataset_uris(versions)
    return with_uris.select(
        "model_version", setting(_MODEL_URI_KEY).alias("model_path"), "test_uri"
    ).first()


def _build_run_record(experiment: Experiment, run: Run) -> dict:
    params = {
        "features": ",".join(run.features),
        **run.params,
        _MODEL_URI_KEY: run.model_path,
    }
    return {
        "run_id": sha256(f"{experiment.label}/{run.name}".encode()).hexdigest()[:32],
        "started_at": to_utc(experiment.run_time),
        "status": "FINISHED",
        "model_type": run.model_type,
        "params": [
            {"name": name, "setting": str(value)}
            for name, value in params.items()
            if value is not None
        ],
        "rmse": run.rmse,
        "inputs": [
            {
                "source_type": "DATASET",
                "context": context,
                "dataset_source": json.dumps(
                    {"uri": part_path(experiment.dataset_dir, split)}
                ),
            }
            for split, context in _SPLIT_CONTEXTS.items()
        ],
    }
