"""Queries for the price page: averages, box plots and maps of monthly rent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from rentscope.functions.rent import monthly_price
from rentscope.operators.dashboards import (
    RentRange,
    aggregate_by_hexagon,
    filter_by_rent_range,
    with_colour_value,
)
from rentscope.operators.profiling import QUARTILES, compute_box_plot_stats
from rentscope.plans.dashboard.extract import load_unscored_extract


def price_page_averages(
    spark: SparkSession, input_dir: str, rent_range: RentRange | None = None
) -> DataFrame:
    """Compute the mean monthly rent, bedrooms and bathrooms within a rent range."""
    return _load_in_rent_range(spark, input_dir, rent_range).agg(
        count("*").alias("listing_count"),
        *(
            avg(name).alias(f"avg_{name}")
            for name in ("monthly_price", "bedrooms", "bathrooms")
        ),
    )


def rent_box_stats(
    spark: SparkSession, input_dir: str, rent_range: RentRange | None = None
) -> DataFrame:
    """Box plots of monthly rent by number of bedrooms and by number of bathrooms."""
    listings = _load_in_rent_range(spark, input_dir, rent_range)
    rents = listings.unpivot(
        "monthly_price", ["bedrooms", "bathrooms"], "grouped_by", "rooms"
    )
    return compute_box_plot_stats(
        rents, ["grouped_by", "rooms"], "monthly_price"
    ).select(
        "grouped_by",
        "rooms",
        col("row_count").alias("listing_count"),
        col("min_value").alias("min_rent"),
        "whisker_low",
        *QUARTILES,
        "whisker_high",
        col("max_value").alias("max_rent"),
        "outlier_count",
    )


def hex_mean_rent(
    spark: SparkSession,
    input_dir: str,
    rent_range: RentRange | None = None,
    radius_m: float = 200.0,
) -> DataFrame:
    """Compute the mean monthly rent in each hexagon of the price map."""
    listings = _load_in_rent_range(spark, input_dir, rent_range)
    hexagons = aggregate_by_hexagon(
        listings,
        radius_m,
        listing_count=count("*"),
        mean_monthly_price=avg("monthly_price"),
    )
    return hexagons.drop("centre_lon", "centre_lat")


def price_colour_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's coordinates and price map colour value, from 0 (zero rent) to 255 (the highest rent)."""
    monthly_rent = monthly_price(col("price")).alias("monthly_price")
    listings = load_unscored_extract(spark, input_dir).select(
        "record_id", "longitude", "latitude", monthly_rent
    )
    return with_colour_value(listings, "monthly_price")


def _load_in_rent_range(
    spark: SparkSession, input_dir: str, rent_range: RentRange | None
) -> DataFrame:
    return filter_by_rent_range(load_unscored_extract(spark, input_dir), rent_range)
