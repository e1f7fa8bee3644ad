"""Expressions for annualising, categorising and formatting rents."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, when

PRICE_CATEGORIES = ("Cheap", "Average", "Expensive")

# Exclusive upper bounds of the price categories, in pounds per year.
CHEAP_PRICE_THRESHOLD = 8_000
AVERAGE_PRICE_THRESHOLD = 20_000


def yearly_price(amount: Column, frequency: Column) -> Column:
    """Annualise a rent. Amounts with an unknown or null frequency are assumed to be yearly already."""
    return (
        when(frequency == "monthly", amount * 12)
        .when(frequency == "weekly", amount / 7 * 365)
        .when(frequency == "daily", amount * 365)
        .when(frequency == "quarterly", amount * 4)
        .otherwise(amount)
    )


def monthly_price(yearly_rent: Column) -> Column:
    """Convert a yearly rent to a monthly rent."""
    return yearly_rent / 12


def price_category(yearly_rent: Column) -> Column:
    """Bucket a yearly rent as Cheap, Average or Expensive. A null rent falls through to Expensive."""
    cheap, average, expensive = PRICE_CATEGORIES
    return (
        when(yearly_rent < CHEAP_PRICE_THRESHOLD, cheap)
        .when(yearly_rent < AVERAGE_PRICE_THRESHOLD, average)
        .otherwise(expensive)
    )


def quote_text(yearly_rent: Column) -> Column:
    """Format a yearly rent as a monthly quote for tenants, e.g. ``£1,234.50 per month``."""
    return concat(
        lit("£"), format_number(monthly_price(yearly_rent), 2), lit(" per month")
    )
