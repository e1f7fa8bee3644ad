"""Detect drift between the reference and current datasets of each monitoring run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    exp,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from rentscope.functions.basics import array_sum, finite_or_null, is_true, stack_rows
from rentscope.models.features import FEATURES
from rentscope.operators.quantiles import pivots
from rentscope.operators.ranking import with_running_totals

MONITORED_COLUMNS = (*FEATURES, "prediction", "target")
DATASET_ROLES = ("reference", "current")

# Significance tests flag negligible differences in large samples, so large references use a distance metric instead.
SMALL_REFERENCE_ROWS = 1_000
P_VALUE_THRESHOLD = 0.05
WASSERSTEIN_THRESHOLD = 0.1
_MIN_STDDEV = 0.001

_GROUP_KEYS = ["run_at", "column_name"]


def compute_column_drift(
    scored_df: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute an exact drift test per column for each run that has both reference and current data.

    The score is the Kolmogorov-Smirnov p-value for a small reference. Otherwise it is the Wasserstein distance
    normalised by the reference standard deviation. Both are derived from the two empirical CDFs.
    """
    value = col("value")
    # Keep nulls with zero weight, so that a dataset with only missing values still counts as present.
    value_counts = (
        _unpivot_finite_values(scored_df, columns)
        .groupBy(*_GROUP_KEYS, "value")
        .agg(
            *(
                count_if(col("side") == role).alias(f"{role}_rows")
                for role in DATASET_ROLES
            )
        )
    )
    weights = {
        role: when(value.isNotNull(), col(f"{role}_rows")).otherwise(0)
        for role in DATASET_ROLES
    }
    weighted_value = zeroifnull(weights["reference"] * value)
    cumulative_df = with_running_totals(
        value_counts, _GROUP_KEYS, ["value"], {**weights, "moment": weighted_value}
    )

    def cdf_distance(reference: Column, current: Column) -> Column:
        return F.abs(
            try_divide(reference, "reference_total")
            - try_divide(current, "current_total")
        )

    distance_after = cdf_distance(*map(col, DATASET_ROLES))
    distance_before = cdf_distance(
        *(col(role) - weights[role] for role in DATASET_ROLES)
    )
    deviation = value - try_divide("moment_total", "reference_total")
    summary_df = cumulative_df.groupBy(*_GROUP_KEYS).agg(
        ((F.sum("reference_rows") > 0) & (F.sum("current_rows") > 0)).alias(
            "has_both_sides"
        ),
        *(F.sum(weights[role]).alias(f"{role}_count") for role in DATASET_ROLES),
        F.max(distance_after).alias("max_gap"),
        # Compute the area between the CDFs using summation by parts, so that no row needs the next row's value.
        F.sum(deviation * (distance_before - distance_after)).alias("area"),
        F.sum(weights["reference"] * deviation * deviation).alias("squares"),
    )

    n, m = (col(f"{role}_count").cast("double") for role in DATASET_ROLES)
    use_ks = n <= SMALL_REFERENCE_ROWS
    p_value = kolmogorov_p_value(col("max_gap") * sqrt(try_divide(n * m, n + m)))
    wasserstein = F.abs("area") / greatest(
        sqrt(try_divide("squares", n)), lit(_MIN_STDDEV)
    )
    score = col("drift_score")
    return (
        summary_df.filter("has_both_sides")
        .select(
            *_GROUP_KEYS,
            "reference_count",
            "current_count",
            when(use_ks, "ks").otherwise("wasserstein").alias("method"),
            when(use_ks, p_value).otherwise(wasserstein).alias("drift_score"),
        )
        .withColumn(
            "drifted",
            is_true(
                when(use_ks, score < P_VALUE_THRESHOLD).otherwise(
                    score >= WASSERSTEIN_THRESHOLD
                )
            ),
        )
    )


def summarise_drift_by_run(column_drift: DataFrame) -> DataFrame:
    """Return each run's share of drifted columns, whether it is at least 50%, and the target's drift score and flag."""
    drift_share = avg(col("drifted").cast("int"))
    is_target = col("column_name") == "target"
    return column_drift.groupBy("run_at").agg(
        drift_share.alias("share_of_drifted_columns"),
        (drift_share >= 0.5).alias("dataset_drift_binary"),
        F.max(when(is_target, col("drift_score"))).alias("target_drift_score"),
        bool_or(is_target & col("drifted")).alias("target_drift_detected"),
    )


def approx_ks_statistics(
    scored_df: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
    resolution: int = 400,
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic in a single pass, to within about 1/``resolution``.

    Each dataset is reduced to ``resolution`` equally weighted quantiles, and only those are shuffled and compared.
    """
    sketches = (
        _unpivot_finite_values(scored_df, columns)
        .groupBy(*_GROUP_KEYS, "side")
        .agg(
            F.count("value").alias("filled"),
            pivots(col("value"), resolution, 10 * resolution).alias("pivots"),
        )
    )
    cumulative_window = Window.partitionBy(*_GROUP_KEYS).orderBy("pivot")
    reference_rank, current_rank = (
        count_if(col("side") == role).over(cumulative_window) for role in DATASET_ROLES
    )
    counts = {
        role: F.max(when(col("side") == role, col("filled"))) for role in DATASET_ROLES
    }
    return (
        sketches.select(
            *_GROUP_KEYS, "side", "filled", explode_outer("pivots").alias("pivot")
        )
        .withColumn("gap", F.abs(reference_rank - current_rank) / resolution)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(count.alias(f"{role}_count") for role, count in counts.items()),
            when(F.min("filled") > 0, F.max("gap")).alias("max_gap"),
        )
        .dropna(subset=["reference_count", "current_count"])
    )


def kolmogorov_p_value(statistic: Column) -> Column:
    """Return the Kolmogorov tail probability. Below 0.15 it is 1 to double precision; above, 50 terms suffice."""
    indices = sequence(lit(1), lit(50))
    terms = transform(
        indices, lambda k: F.pow(-1, k - 1) * exp(-2 * F.pow(k * statistic, 2))
    )
    tail_probability = 2 * array_sum(terms)
    return when(statistic < 0.15, 1.0).when(
        statistic.isNotNull(), least(tail_probability, lit(1.0))
    )


def _unpivot_finite_values(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = stack_rows(
        {"column_name": name, "value": finite_or_null(col(name).cast("double"))}
        for name in columns
    )
    return scored_df.filter(col("side").isin(*DATASET_ROLES)).select(
        "run_at", "side", values
    )
