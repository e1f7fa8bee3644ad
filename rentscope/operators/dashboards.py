"""Filters and aggregations for the dashboard pages. They operate on the dashboard extract, saved or recomputed."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from rentscope.clock import to_utc
from rentscope.functions.basics import alias_columns
from rentscope.functions.geometry import to_hex_coordinates, hexagon_centre
from rentscope.functions.rent import monthly_price
from rentscope.operators.listings import clean_listings, with_walk_score
from rentscope.sources import schemas


class RentRange(NamedTuple):
    """The rent slider's inclusive bounds, in whole pounds per month. Both are ``None`` if there are no rents."""

    low: int | None
    high: int | None


def build_extract(
    listings: DataFrame, walk_scores: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Build the dashboard extract: cleaned listings with their yearly rent, price category, text and walk score."""
    scored = with_walk_score(
        clean_listings(listings), walk_scores, unique_ids=unique_ids
    )
    return scored.select(*schemas.parsed(schemas.DASHBOARD_EXTRACT).names)


def get_full_rent_range(df: DataFrame) -> RentRange:
    """Return the slider's default range. Both bounds are truncated, so a maximum rent with pence falls outside it."""
    rent = monthly_price(col("price"))
    return RentRange(
        *df.agg(F.min(rent).try_cast("bigint"), F.max(rent).try_cast("bigint")).first()
    )


def filter_by_rent_range(
    df: DataFrame, rent_range: RentRange | None = None
) -> DataFrame:
    """Add ``monthly_price`` and keep the rows within ``rent_range``, or within the slider's default range if unset."""
    low, high = rent_range or get_full_rent_range(df)
    priced = df.withColumn("monthly_price", monthly_price(col("price")))
    return priced.filter(col("monthly_price").between(lit(low), lit(high)))


def is_new_within(period: timedelta, now: datetime) -> Column:
    """Return whether a listing is marked as new and first became visible in the ``period`` ending at ``now``."""
    first_visible = col("first_visible")
    now = to_utc(now)
    return (
        (col("update_reason") == "new")
        & (first_visible > lit(now - period))
        & (first_visible <= lit(now))
    )


def with_colour_value(df: DataFrame, column: str) -> DataFrame:
    """Add ``colour_value``, the column scaled so that its maximum is 255."""
    max_value = lit(df.agg(F.max(column)).first()[0]).cast("double")
    return df.withColumn(
        "colour_value", (try_divide(col(column), max_value) * 255).try_cast("int")
    )


def aggregate_by_hexagon(
    df: DataFrame, radius_m: float, /, **aggregates: Column
) -> DataFrame:
    """Aggregate per non-empty map hexagon, with its coordinates and centre. Rows without a location are skipped."""
    q, r = to_hex_coordinates(col("longitude"), col("latitude"), radius_m)
    aggregated = (
        df.dropna(subset=["longitude", "latitude"])
        .groupBy(q.alias("hex_q"), r.alias("hex_r"))
        .agg(*alias_columns(aggregates))
    )
    lon, lat = hexagon_centre(col("hex_q"), col("hex_r"), radius_m)
    return aggregated.select(
        "hex_q", "hex_r", lon.alias("centre_lon"), lat.alias("centre_lat"), *aggregates
    )
