"""Data profiling of the listing store: missing values, distributions, outliers and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rentscope.models.features import FEATURES, NUMERIC_FEATURES
from rentscope.operators import profiling
from rentscope.operators.keyed import lookup
from rentscope.operators.listings import get_first_scores, flatten, with_walk_score
from rentscope.operators.outliers import (
    PLAUSIBILITY_LIMITS,
    SIZE_COLUMNS,
    filter_below_limits,
    filter_by_zscore,
)
from rentscope.operators.walk_score import CATEGORIES
from rentscope.sources.tables import read_table

NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "price")

# The listing fields that the jobs use.
USED_FIELDS = (
    "id",
    "bedrooms",
    "bathrooms",
    "summary",
    "feature_list",
    "location.latitude",
    "location.longitude",
    "price.amount",
    "price.frequency",
    "listing_update.update_reason",
    "listing_update.update_date",
    "first_visible_date",
    "commercial",
    "development",
    "students",
    "property_images.images",
    "extraction_timestamp",
)

SCATTER_PLOTS = (
    ("bathrooms", "price"),
    ("bedrooms", "price"),
    ("bedrooms", "bathrooms"),
    ("walk_score", "price"),
)


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the nulls in each listing field that the jobs use."""
    return profiling.count_nulls(read_table(spark, input_dir, "listings"), USED_FIELDS)


def describe_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics of rooms, coordinates and yearly rent, before any cleaning."""
    return profiling.describe(_load_flat_listings(spark, input_dir), NUMERIC_COLUMNS)


def approx_listing_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the deciles and outlier thresholds (99th percentile) of rent and rooms in a single pass."""
    return profiling.approx_quantiles(
        _load_flat_listings(spark, input_dir), SIZE_COLUMNS, (*range(10, 100, 10), 99)
    )


def approx_distinct_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct listing ids in the store, per outcode and overall."""
    listings = read_table(spark, input_dir, "listings").fillna({"outcode": "unknown"})
    is_total = col("is_total")
    return profiling.approx_distinct_counts(listings, "outcode", "id").select(
        when(is_total, "all").otherwise("outcode").alias("scope"),
        when(is_total, "all").otherwise(col("outcode")).alias("outcode"),
        "row_count",
        col("distinct_count").alias("distinct_ids"),
    )


def numeric_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of the numeric columns: coarse bins for all rows, and finer bins with outliers removed."""
    raw = _load_flat_listings(spark, input_dir)
    trimmed = filter_below_limits(raw, PLAUSIBILITY_LIMITS | {"price": 200_000})
    raw_bins = profiling.compute_histograms(raw, NUMERIC_COLUMNS, bins=20).select(
        lit("raw").alias("stage"), "*"
    )
    trimmed_bins = profiling.compute_histograms(
        trimmed, NUMERIC_COLUMNS, bins=50
    ).select(lit("trimmed").alias("stage"), "*")
    return raw_bins.unionByName(trimmed_bins)


def listing_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of uncleaned yearly rent, bedrooms and bathrooms, for choosing outlier thresholds."""
    value_columns = [col(name).cast("double").alias(name) for name in SIZE_COLUMNS]
    unpivoted = _load_flat_listings(spark, input_dir).unpivot(
        [], value_columns, "column_name", "value"
    )
    return profiling.compute_box_plot_stats(unpivoted, ["column_name"], "value")


def outliers_zscore(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the listings whose rent is within three standard deviations of the mean, with their z-score."""
    return load_listings_without_outliers(spark, input_dir).select(
        "record_id", "price", "price_zscore"
    )


def listing_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count listings by update reason and by number of bedrooms, most frequent first."""
    return profiling.value_counts(
        load_listings_without_outliers(spark, input_dir), ("update_reason", "bedrooms")
    )


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Pearson correlations between rent, rooms, coordinates and walk score."""
    return profiling.compute_correlations(
        _load_plausible_with_scores(spark, input_dir), (*FEATURES, "price")
    )


def trend_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares regression line for each scatter plot and report its R-squared."""
    regressions = profiling.fit_linear_regressions(
        _load_plausible_with_scores(spark, input_dir), SCATTER_PLOTS
    )
    return regressions.withColumn("r2", F.pow("correlation", 2)).drop("correlation")


def amenity_rent_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress yearly rent on each amenity category's score, and return the fitted line and correlation."""
    scores = get_first_scores(read_table(spark, input_dir, "walk_scores"))
    scored = lookup(
        filter_below_limits(_load_flat_listings(spark, input_dir)),
        scores,
        ["id"],
        salt_by="record_id",
        how="inner",
    )
    regressions = profiling.fit_linear_regressions(
        scored, [(category, "price") for category in CATEGORIES]
    )
    return regressions.withColumnRenamed("x_name", "category").drop("y_name")


def load_listings_without_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load flattened listings, excluding those whose rent is more than three standard deviations from the mean."""
    return filter_by_zscore(_load_flat_listings(spark, input_dir))


def _load_flat_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    return flatten(read_table(spark, input_dir, "listings"))


def _load_plausible_with_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    walk_scores = read_table(spark, input_dir, "walk_scores")
    return with_walk_score(
        filter_below_limits(_load_flat_listings(spark, input_dir)),
        walk_scores,
        whole_points=False,
    )
