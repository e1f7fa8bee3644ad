"""Daily monitoring job: compare the served model's performance on today's listings and on its test split."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rentscope.clock import DEFAULT_RUN_TIME, to_utc, format_run_timestamp
from rentscope.models.features import FEATURES, TARGET
from rentscope.models.fitting import predict
from rentscope.models.registry import ModelRegistry
from rentscope.operators.datasets import TRAINING_SPLIT_SCHEMA
from rentscope.operators.drift import DATASET_ROLES
from rentscope.operators.history import get_retrain_alerts
from rentscope.operators.quality import build_metric_rows
from rentscope.operators.splits import DEFAULT_SEED
from rentscope.plans.datasets.tables import latest_batch
from rentscope.plans.training.daily import (
    register_forest,
    ensure_serving_registry,
    start_experiment,
)
from rentscope.scratch import resolve_output_dir
from rentscope.sources import files
from rentscope.sources.csv_files import read_csv, read_parts, write_parts
from rentscope.sources.runs import run_output_dir
from rentscope.sources.store import Store
from rentscope.sources.tables import create_literal_df

SCORED_SIDE_SCHEMA = """
    record_id bigint, bedrooms double, bathrooms double, longitude double, latitude double, walk_score double,
    target double, prediction double
"""

_VERSION_FILE = "model_version.txt"


def score_monitoring_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Save and return the served model's predictions for the latest listings (current) and its test split (reference)."""
    output_dir = resolve_output_dir(spark, output_dir)

    def write_predictions(staging_dir: str) -> None:
        registry = ensure_serving_registry(spark, input_dir, output_dir, run_time)
        version = registry.served()
        current = latest_batch(spark, input_dir, run_time).withColumn(
            "side", lit("current")
        )
        reference = read_csv(spark, version.test_uri, TRAINING_SPLIT_SCHEMA).withColumn(
            "side", lit("reference")
        )
        combined = current.unionByName(reference.drop("price_bin")).select(
            "side",
            "record_id",
            *(col(name).cast("double") for name in FEATURES),
            col(TARGET).alias("target"),
        )
        write_parts(
            predict(registry.load_model(), combined), staging_dir, "side", DATASET_ROLES
        )
        files.write_text(
            spark, f"{staging_dir}/{_VERSION_FILE}", str(version.model_version)
        )

    predictions_dir = files.publish_atomically(
        spark, run_output_dir(output_dir, "predictions", run_time), write_predictions
    )
    scored = read_parts(
        spark, predictions_dir, SCORED_SIDE_SCHEMA, "side", DATASET_ROLES
    )
    return scored.select("side", *scored.drop("side").columns)


def daily_monitoring_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score the current and reference data, append the metrics to the history, and flag whether to retrain.

    An earlier ``run_time`` backdates the metrics. A retry reuses the saved predictions and appends no duplicates.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    scored = score_monitoring_batches(spark, input_dir, output_dir, run_time)
    metrics = build_metric_rows(scored.withColumn("run_at", lit(to_utc(run_time))))
    stored = Store.copy_of(spark, input_dir, output_dir, "model_metrics").append_once(
        metrics, format_run_timestamp(run_time)
    )
    retrain = lit(not get_retrain_alerts(stored).isEmpty()).alias("retrain")
    return stored.select(
        "metric_name",
        "metric_category",
        "metric_value",
        "metric_status",
        "created_at",
        retrain,
    )


def monitor_and_retrain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run daily monitoring, then retrain and deploy the model if an alert fires.

    Returns one row with the alert ``reasons``, the monitored version, the version now served, and whether this run
    ``retrained``. Retraining happens at most once per ``run_time``, and a retry returns the same row.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    metrics = daily_monitoring_run(spark, input_dir, output_dir, run_time)
    reasons = sorted(alert.reason for alert in get_retrain_alerts(metrics).collect())
    registry = ModelRegistry(spark, input_dir, output_dir)
    if reasons:
        register_forest(
            start_experiment(
                spark, "retraining", input_dir, output_dir, run_time, DEFAULT_SEED
            ),
            registry,
        )
    monitored_version = (
        spark.read.text(
            f"{run_output_dir(output_dir, 'predictions', run_time)}/{_VERSION_FILE}"
        )
        .first()
        .value
    )
    summary = {
        "run_at": to_utc(run_time),
        "reasons": ",".join(reasons),
        "monitored_version": int(monitored_version),
        "served_version": registry.served().model_version,
        "retrained": bool(reasons),
    }
    schema = "run_at timestamp, reasons string, monitored_version bigint, served_version bigint, retrained boolean"
    return create_literal_df(spark, [summary], schema)
