"""Rental market time series, bucketed by each listing's last update time. Rent outliers are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from rentscope.operators.series import aggregate_by_month, aggregate_by_week
from rentscope.plans.exploration.statistics import load_listings_without_outliers


def monthly_mean_rent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean yearly rent per calendar month; null for months with no listings."""
    return aggregate_by_month(
        load_listings_without_outliers(spark, input_dir),
        "updated_at",
        mean_price=avg("price"),
    )


def monthly_new_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count new listings per calendar month."""
    new_listings = load_listings_without_outliers(spark, input_dir).filter(
        col("update_reason") == "new"
    )
    return aggregate_by_month(
        new_listings, "updated_at", listing_count=count("*")
    ).fillna(0)


def weekly_price_reductions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count price reductions per week."""
    reduced_listings = load_listings_without_outliers(spark, input_dir).filter(
        col("update_reason") == "price_reduced"
    )
    return aggregate_by_week(
        reduced_listings, "updated_at", reduction_count=count("*")
    ).fillna(0)
