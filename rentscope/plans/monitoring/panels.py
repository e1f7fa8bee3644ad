"""Panel and alert queries for the operations dashboards."""

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import history
from rentscope.operators.quality import QUALITY_COLUMNS
from rentscope.sources.tables import read_table


def retrain_alerts(
    spark: SparkSession,
    input_dir: str,
    r2_threshold: float = history.RETRAIN_R2_THRESHOLD,
) -> DataFrame:
    """Return every retraining alert triggered by low performance or drift, with its reason."""
    return history.get_retrain_alerts(
        read_table(spark, input_dir, "model_metrics"), r2_threshold
    )


def panel_drift_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest shares of drifted columns and the full target drift history, newest first."""
    metrics = read_table(spark, input_dir, "model_metrics")
    drift_shares = history.get_metric_series(
        metrics, "share_of_drifted_columns", history.PANEL_POINTS
    )
    return drift_shares.unionByName(
        history.get_metric_series(metrics, "target_drift_score")
    )


def panel_feature_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest current and reference means of bedrooms, bathrooms and walk score."""
    return history.get_feature_means(
        read_table(spark, input_dir, "model_metrics"), QUALITY_COLUMNS
    )


def panel_latest_r2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest available R2 for the current and reference data."""
    return history.get_latest_values(
        read_table(spark, input_dir, "model_metrics"), ["current_r2", "reference_r2"]
    )


def panel_crawl_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of listings collected to date and the crawler's overall success rate."""
    return history.compute_crawl_totals(read_table(spark, input_dir, "crawl_runs"))


def panel_crawl_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return item, error and request counts and peak memory for the latest crawl runs."""
    return history.get_latest_crawls(read_table(spark, input_dir, "crawl_runs")).select(
        "crawl_id",
        "recorded_at",
        "item_scraped_count",
        "log_count_error",
        "downloader_request_count",
        "mem_usage_max",
    )
