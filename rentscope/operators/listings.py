"""Flatten nested listing and walk-score documents into the rows used by all downstream analyses."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from rentscope.clock import to_epoch_seconds
from rentscope.functions.basics import is_true
from rentscope.functions.geometry import is_valid_coordinate
from rentscope.functions.rent import monthly_price, price_category, yearly_price
from rentscope.functions.text import listing_text
from rentscope.functions.times import parse_iso_timestamp
from rentscope.operators.keyed import first_per_key, lookup
from rentscope.operators.outliers import filter_by_quantile

FLAG_COLUMNS = ("commercial", "development", "students")


def flatten(listings: DataFrame) -> DataFrame:
    """Return one flat row per document, with ``price`` as the yearly rent. No rows are filtered out.

    Callers select the columns they need, and nested schema pruning lets Spark read only the underlying fields.
    """
    return listings.select(*_flat_columns())


def clean_listings(listings: DataFrame) -> DataFrame:
    """Flatten listings and drop rows whose rent, bedrooms or bathrooms are null or above the 99th percentile."""
    return filter_by_quantile(flatten(listings))


def first_records(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by id, keeping the first stored record."""
    return first_per_key(listings, ["id"], "record_id")


def get_first_locations(listings: DataFrame) -> DataFrame:
    """Return the coordinates of each id's first stored record, dropping ids for which they are invalid."""
    locations = first_records(
        listings.select("id", "record_id", "location.longitude", "location.latitude")
    )
    return locations.filter(is_valid_coordinate(col("longitude"), col("latitude")))


def get_first_scores(walk_scores: DataFrame) -> DataFrame:
    """Return each id's first stored scores as flat columns, with its document count as ``stored_rows``."""
    flat_df = walk_scores.select("id", "score_id", "scores.*")
    agg_exprs = (
        min_by(name, "score_id").alias(name)
        for name in flat_df.drop("id", "score_id").columns
    )
    return flat_df.groupBy("id").agg(*agg_exprs, count("*").alias("stored_rows"))


def with_walk_score(
    df: DataFrame,
    walk_scores: DataFrame,
    whole_points: bool = True,
    unique_ids: bool = False,
) -> DataFrame:
    """Add each id's first stored ``walk_score``, or null if it has none. By default it is truncated to an integer.

    Setting ``unique_ids`` skips hot key detection and does not affect the result.
    """
    score = col("walk_score").try_cast("int") if whole_points else col("walk_score")
    first_scores = get_first_scores(
        walk_scores.withColumn("scores", struct("scores.walk_score"))
    )
    salt_by = None if unique_ids else "record_id"
    return lookup(
        df, first_scores.select("id", score.alias("walk_score")), ["id"], salt_by
    )


def filter_stored_since(
    documents: DataFrame, time_column: str, run_time: datetime, period: timedelta
) -> DataFrame:
    """Return the documents stored after ``run_time - period``. The filter is pushed down to the Parquet scan."""
    return documents.filter(
        col(time_column) > to_epoch_seconds(run_time) - period.total_seconds()
    )


@cache
def _flat_columns() -> tuple[Column | str, ...]:
    price = yearly_price(col("price.amount"), col("price.frequency"))
    return (
        "record_id",
        "id",
        "outcode",
        "bedrooms",
        "bathrooms",
        "location.longitude",
        "location.latitude",
        price.alias("price"),
        monthly_price(price).alias("monthly_price"),
        price_category(price).alias("price_category"),
        *(is_true(col(flag)).cast("int").alias(flag) for flag in FLAG_COLUMNS),
        "summary",
        "feature_list",
        listing_text(col("feature_list"), col("summary")).alias("listing_text"),
        "listing_update.update_reason",
        parse_iso_timestamp(col("first_visible_date")).alias("first_visible"),
        parse_iso_timestamp(col("listing_update.update_date")).alias("updated_at"),
    )
