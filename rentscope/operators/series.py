"""Gap-filled aggregates over an integer index, such as months, weeks or histogram bins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from rentscope.functions.basics import alias_columns
from rentscope.functions.times import (
    month_end,
    epoch_month,
    utc_date,
    week_end,
    epoch_week,
)
from rentscope.scratch import materialise


def fill_gaps(df: DataFrame, index_column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for each integer missing between a group's minimum and maximum ``index_column``."""
    df = materialise(df)
    bounds = df.groupBy(*keys).agg(
        F.min(index_column).alias("first"), F.max(index_column).alias("last")
    )
    full_index = bounds.select(
        *keys, explode(sequence("first", "last")).alias(index_column)
    )
    return full_index.join(df, [*keys, index_column], "left")


def aggregate_by_month(
    rows: DataFrame, time_column: str, /, **aggregates: Column
) -> DataFrame:
    """Aggregate by UTC calendar month, labelled and sorted by ``month_end``. Rows with a null timestamp are skipped."""
    monthly = _aggregate_by_period(
        rows, epoch_month(utc_date(col(time_column))), aggregates
    )
    return monthly.select(
        month_end(col("period")).alias("month_end"), *aggregates
    ).orderBy("month_end")


def aggregate_by_week(
    rows: DataFrame, time_column: str, /, **aggregates: Column
) -> DataFrame:
    """Aggregate by UTC week (Monday to Sunday), labelled and sorted by ``week_end``."""
    weekly = _aggregate_by_period(
        rows, epoch_week(utc_date(col(time_column))), aggregates
    )
    return weekly.select(
        week_end(col("period")).alias("week_end"), *aggregates
    ).orderBy("week_end")


def _aggregate_by_period(
    rows: DataFrame, period: Column, aggregates: dict[str, Column]
) -> DataFrame:
    aggregated = rows.groupBy(period.alias("period")).agg(*alias_columns(aggregates))
    return fill_gaps(aggregated, "period")
