"""Reports on the scored batches that monitoring runs saved in ``rent_predictions``."""

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import drift, quality
from rentscope.scratch import materialise, resolve_output_dir
from rentscope.session import run_concurrently
from rentscope.sources.store import Store
from rentscope.sources.tables import read_table


def regression_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return R2, RMSE, mean error and mean absolute error for each run's current and reference data."""
    return quality.compute_performance_by_side(
        read_table(spark, input_dir, "rent_predictions")
    )


def prediction_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the residual of each row in the model's test data, for the residual plot."""
    residuals = quality.compute_residuals(
        read_table(spark, input_dir, "rent_predictions")
    )
    return residuals.select(
        "run_at", "row_no", "target", "prediction", "residual", "run_rmse"
    )


def data_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report means and missing values for every monitored column, including those omitted from the metric history."""
    return quality.compute_quality_by_column(
        read_table(spark, input_dir, "rent_predictions")
    )


def column_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each feature, the prediction and the target for drift between each run's reference and current data."""
    return drift.compute_column_drift(read_table(spark, input_dir, "rent_predictions"))


def dataset_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise drift per run: the number of drifted columns and whether the target drifted."""
    return drift.summarise_drift_by_run(column_drift(spark, input_dir))


def approx_column_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the KS statistics between reference and current data in a single pass, as a cheap drift check."""
    return drift.approx_ks_statistics(read_table(spark, input_dir, "rent_predictions"))


def monitor_metric_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved run's metrics, timestamped with its run time, and backfill any missing from the history."""
    output_dir = resolve_output_dir(spark, output_dir)
    metrics, history_store = run_concurrently(
        spark,
        lambda: materialise(
            quality.build_metric_rows(read_table(spark, input_dir, "rent_predictions"))
        ),
        lambda: Store.copy_of(spark, input_dir, output_dir, "model_metrics"),
    )
    history_store.append_new(metrics, ["created_at", "metric_name"], "backfilled")
    return metrics
