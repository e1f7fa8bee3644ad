"""Query the metric and crawl histories for retraining alerts and the operations dashboard's time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from rentscope.functions.basics import nan_to_null
from rentscope.operators.drift import DATASET_ROLES
from rentscope.operators.keyed import last_per_key
from rentscope.operators.ranking import with_row_numbers, top_n_per_group

# The model should be retrained when its R-squared on the current data falls below this threshold.
RETRAIN_R2_THRESHOLD = 0.805
PANEL_POINTS = 50


def get_retrain_alerts(
    metrics: DataFrame, r2_threshold: float = RETRAIN_R2_THRESHOLD
) -> DataFrame:
    """Return one alert per timestamp and retraining reason. Older runs stored their flags as the numbers 1 and 0."""
    name = col("metric_name")
    value = col("metric_value")
    is_flagged = coalesce("metric_status", value == 1)
    reason = (
        when((name == "current_r2") & (value < r2_threshold), "low_r2")
        .when((name == "dataset_drift_binary") & is_flagged, "dataset_drift")
        .when((name == "target_drift_detected") & is_flagged, "target_drift")
    )
    return (
        _filter_metrics(
            metrics, ["current_r2", "dataset_drift_binary", "target_drift_detected"]
        )
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
        .groupBy("created_at", "reason")
        .agg(F.min(when(name == "current_r2", value)).alias("r2"))
    )


def get_metric_series(
    metrics: DataFrame, name: str, limit: int | None = None
) -> DataFrame:
    """Return a metric's latest ``limit`` values, or all of them, with ``nth`` as the row number from newest."""
    metric_df = _filter_metrics(metrics, [name]).select(
        "metric_name", "created_at", "metric_value"
    )
    order_by = [desc("created_at"), desc_nulls_last("metric_value")]
    if limit is None:
        # A unique tie-breaker lets a heavily duplicated row be spread over several tasks.
        indexed_df = metric_df.withColumn("copy_no", monotonically_increasing_id())
        ranked_df = with_row_numbers(
            indexed_df, ["metric_name"], [*order_by, "copy_no"]
        )
    else:
        ranked_df = top_n_per_group(metric_df, ["metric_name"], order_by, limit)
    return ranked_df.select(
        "metric_name", col("nth").cast("bigint"), "created_at", "metric_value"
    )


def get_feature_means(
    metrics: DataFrame, features: Sequence[str], limit: int = PANEL_POINTS
) -> DataFrame:
    """Pivot each feature's current and reference means into columns, for its latest ``limit`` timestamps."""
    name = col("metric_name")
    value = col("metric_value")
    mean_metrics = _filter_metrics(
        metrics,
        [f"{feature}_{role}_mean" for feature in features for role in DATASET_ROLES],
    )
    pivoted_df = mean_metrics.groupBy(
        regexp_replace(name, "_[a-z]+_mean$", "").alias("feature"), "created_at"
    ).agg(
        *(
            F.max(when(name.endswith(suffix), value)).alias(suffix)
            for suffix in ("current_mean", "reference_mean")
        )
    )
    return top_n_per_group(pivoted_df, ["feature"], [desc("created_at")], limit).drop(
        "nth"
    )


def get_latest_values(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the latest non-null value of each named metric, breaking timestamp ties by the larger value."""
    non_null_df = (
        _filter_metrics(metrics, names)
        .select("metric_name", "created_at", "metric_value")
        .dropna()
    )
    return last_per_key(
        non_null_df, ["metric_name"], struct("created_at", "metric_value")
    )


def compute_crawl_totals(sessions: DataFrame) -> DataFrame:
    """Return one row with the item and error totals of all crawl sessions, and items as a percentage of their sum."""
    total_items = F.sum("item_scraped_count")
    total_errors = F.sum("log_count_error")
    return sessions.agg(
        total_items.alias("properties_to_date"),
        total_errors.alias("total_errors"),
        try_divide(100.0 * total_items, total_items + total_errors).alias(
            "success_percentage"
        ),
    )


def get_latest_crawls(sessions: DataFrame, limit: int = PANEL_POINTS) -> DataFrame:
    """Return the latest sessions by ``recorded_at``, which is ``created_at`` with ``finish_time`` as a fallback."""
    timestamped_df = sessions.withColumn(
        "recorded_at", coalesce("created_at", "finish_time")
    ).dropna(subset=["recorded_at"])
    return timestamped_df.orderBy(desc("recorded_at"), desc("crawl_id")).limit(limit)


def _filter_metrics(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    filtered_df = metrics.filter(col("metric_name").isin(*names))
    return filtered_df.withColumn("metric_value", nan_to_null(col("metric_value")))
