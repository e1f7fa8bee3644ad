"""Queries for the landing page, which shows only listings with no nulls in any extract column."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.functions.basics import all_of
from rentscope.operators.dashboards import (
    RentRange,
    aggregate_by_hexagon,
    get_full_rent_range,
    filter_by_rent_range,
    is_new_within,
)
from rentscope.operators.profiling import compute_fixed_width_histograms
from rentscope.plans.dashboard.extract import load_extract
from rentscope.scratch import materialise

# Each lookback window includes an extra day, since a listing is ingested up to a day after it appears.
LAST_WEEK_LOOKBACK = timedelta(days=8)
SINCE_YESTERDAY_LOOKBACK = timedelta(days=2)


def landing_page_counts(
    spark: SparkSession,
    input_dir: str,
    rent_range: RentRange | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Count the listings in a rent range: in total, added in the last week, and added since yesterday."""
    listings = _load_complete_listings(
        spark, input_dir, "update_reason", "first_visible"
    )
    rent_range = rent_range or get_full_rent_range(listings)
    return filter_by_rent_range(listings, rent_range).agg(
        lit(rent_range.low).cast("bigint").alias("min_monthly"),
        lit(rent_range.high).cast("bigint").alias("max_monthly"),
        count("*").alias("total_properties"),
        count_if(is_new_within(LAST_WEEK_LOOKBACK, run_time)).alias("added_last_week"),
        count_if(is_new_within(SINCE_YESTERDAY_LOOKBACK, run_time)).alias(
            "added_since_yesterday"
        ),
    )


def landing_page_histograms(
    spark: SparkSession, input_dir: str, rent_range: RentRange | None = None
) -> DataFrame:
    """Count listings by bedrooms, by bathrooms and by monthly rent in bins of 100 pounds."""
    listings = filter_by_rent_range(
        _load_complete_listings(spark, input_dir, "bedrooms", "bathrooms"), rent_range
    )
    counts = compute_fixed_width_histograms(
        listings, {"bedrooms": 1, "bathrooms": 1, "monthly_price": 100}
    )
    return counts.withColumnRenamed("row_count", "listing_count")


def hex_listing_counts(
    spark: SparkSession,
    input_dir: str,
    rent_range: RentRange | None = None,
    radius_m: float = 1_000.0,
) -> DataFrame:
    """Count the listings in each hexagon of the density map."""
    listings = filter_by_rent_range(
        _load_complete_listings(spark, input_dir, "longitude", "latitude"), rent_range
    )
    return aggregate_by_hexagon(listings, radius_m, listing_count=count("*"))


def _load_complete_listings(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Load ``price`` and ``columns`` for listings with no nulls.

    The result is materialised because both the slider's range and the chart read it.
    """
    extract = load_extract(spark, input_dir)
    complete_listings = extract.filter(
        all_of(col(name).isNotNull() for name in extract.columns)
    )
    return materialise(complete_listings.select("price", *columns))
