"""Model performance and data quality metrics per monitoring run, and the metric history rows built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from rentscope.functions.basics import (
    alias_columns,
    all_of,
    is_finite,
    nan_to_null,
    stack_rows,
)
from rentscope.operators.drift import (
    MONITORED_COLUMNS,
    DATASET_ROLES,
    compute_column_drift,
    summarise_drift_by_run,
)
from rentscope.operators.keyed import lookup
from rentscope.scratch import materialise

PERFORMANCE_METRICS = ("r2", "rmse", "mean_error", "mean_abs_error")
QUALITY_COLUMNS = ("walk_score", "bedrooms", "bathrooms")
QUALITY_METRICS = ("reference_mean", "current_mean", "current_count", "current_nulls")


def performance(prediction: Column, target: Column) -> dict[str, Column]:
    """Return aggregates for ``row_count`` and ``PERFORMANCE_METRICS`` over rows where both inputs are finite.

    The aggregates need a single pass and constant state, so they work in both batch and streaming queries.
    """
    is_valid = is_finite(prediction) & is_finite(target)
    error = when(is_valid, prediction - target)
    actual = when(is_valid, target)
    mse = avg(error * error)
    return {
        "row_count": count(error),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
        "rmse": sqrt(mse),
        "mean_error": avg(error),
        "mean_abs_error": avg(F.abs(error)),
    }


def compute_performance_by_side(scored: DataFrame) -> DataFrame:
    """Compute performance metrics per run and ``side`` (reference or current dataset)."""
    metrics = performance(col("prediction"), col("target"))
    return scored.groupBy("run_at", "side").agg(*alias_columns(metrics))


def compute_residuals(scored: DataFrame) -> DataFrame:
    """Return the complete reference rows with their ``residual`` (positive for underprediction) and run RMSE."""
    complete_rows = scored.filter(
        (col("side") == "reference")
        & all_of(is_finite(col(name)) for name in MONITORED_COLUMNS)
    )
    rmse_by_run = compute_performance_by_side(complete_rows).select(
        "run_at", col("rmse").alias("run_rmse")
    )
    residuals = complete_rows.withColumn("residual", col("target") - col("prediction"))
    return lookup(residuals, materialise(rmse_by_run), ["run_at"], salt_by="row_no")


def compute_quality_by_column(scored: DataFrame) -> DataFrame:
    """Compute reference and current means, and current non-null and null counts, per run and monitored column."""
    values = scored.select(
        "run_at",
        "side",
        stack_rows(
            {"column_name": name, "value": col(name)} for name in MONITORED_COLUMNS
        ),
    )
    metrics = _data_quality_aggregates(col("value"))
    return values.groupBy("run_at", "column_name").agg(*alias_columns(metrics))


def build_metric_rows(scored: DataFrame) -> DataFrame:
    """Build the 26 metric history rows for each run that has both reference and current data."""
    performance_aggs = {
        f"{side}_{name}": expr
        for side in DATASET_ROLES
        for name, expr in performance(
            _when_side(side, col("prediction")), col("target")
        ).items()
        if name in PERFORMANCE_METRICS
    }
    quality_aggs = {
        f"{column}_{name}": expr
        for column in QUALITY_COLUMNS
        for name, expr in _data_quality_aggregates(col(column)).items()
    }
    aggregated = scored.groupBy("run_at").agg(
        *alias_columns(performance_aggs | quality_aggs)
    )
    run_metrics = aggregated.join(
        summarise_drift_by_run(compute_column_drift(scored)), "run_at"
    )

    # The metric history has always recorded target drift as "prediction drift" too, and dashboards read both names.
    metric_rows = [
        *(_metric_fields("performance", name, value=name) for name in performance_aggs),
        _metric_fields(
            "prediction_drift", "prediction_drift_score", value="target_drift_score"
        ),
        _metric_fields(
            "prediction_drift",
            "prediction_drift_detected",
            status="target_drift_detected",
        ),
        *(
            _metric_fields("drift", name, value=name)
            for name in ("target_drift_score", "share_of_drifted_columns")
        ),
        *(
            _metric_fields("drift", name, status=name)
            for name in ("target_drift_detected", "dataset_drift_binary")
        ),
        *(_metric_fields("quality", name, value=name) for name in quality_aggs),
    ]
    return run_metrics.select(
        col("run_at").alias("created_at"), stack_rows(metric_rows)
    )


def _when_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)


def _data_quality_aggregates(column: Column) -> dict[str, Column]:
    reference, current = (
        _when_side(side, nan_to_null(column)) for side in DATASET_ROLES
    )
    null_count = count_if(col("side") == "current") - count(current)
    return dict(
        zip(QUALITY_METRICS, (avg(reference), avg(current), count(current), null_count))
    )


def _metric_fields(
    category: str, name: str, value: str | None = None, status: str | None = None
) -> dict[str, object]:
    return {
        "metric_name": name,
        "metric_category": category,
        "metric_value": (col(value) if value else lit(None)).cast("double"),
        "metric_status": (col(status) if status else lit(None)).cast("boolean"),
    }
