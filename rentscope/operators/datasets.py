"""Build the training datasets for the rent models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rentscope.models.features import NUMERIC_FEATURES
from rentscope.operators.listings import (
    FLAG_COLUMNS,
    clean_listings,
    first_records,
    get_first_scores,
    flatten,
    filter_stored_since,
    with_walk_score,
)
from rentscope.operators.outliers import filter_below_limits
from rentscope.operators.splits import (
    bin_index,
    quantile_edges,
    random_split,
    stratified_split,
)

MODEL_COLUMNS = (
    "record_id",
    "bedrooms",
    "bathrooms",
    "price",
    "longitude",
    "latitude",
    "walk_score",
)
TRAINING_SPLIT_SCHEMA = """
    record_id bigint, bedrooms int, bathrooms int, price double, longitude double, latitude double,
    walk_score int, price_bin int
"""
RECENT_PERIOD = timedelta(hours=12)


def build_training_table(
    listings: DataFrame, walk_scores: DataFrame, seed: int
) -> DataFrame:
    """Split cleaned listings 72/18/10, stratified by rent decile so that all three sets cover the same rent range."""
    clean_df = clean_listings(listings).select(
        "record_id", "id", "price", *NUMERIC_FEATURES
    )
    binned_df = clean_df.withColumn(
        "price_bin", bin_index(col("price"), quantile_edges(clean_df, "price", 10))
    )
    split_df = stratified_split(
        binned_df, ["price_bin"], ["record_id"], test=0.1, val_of_rest=0.2, seed=seed
    )
    return with_walk_score(split_df, walk_scores).select(
        *MODEL_COLUMNS, "price_bin", "split"
    )


def build_baseline_table(listings: DataFrame, seed: int) -> DataFrame:
    """Return distinct, non-null room, coordinate and rent combinations within plausibility limits, split 60/20/20."""
    valid_df = (
        filter_below_limits(flatten(listings))
        .select(*NUMERIC_FEATURES, "price")
        .dropna()
        .distinct()
    )
    return random_split(valid_df, valid_df.columns, val=0.2, test=0.2, seed=seed)


def build_research_table(
    listings: DataFrame, walk_scores: DataFrame, seed: int
) -> DataFrame:
    """Return one unfiltered row per scored listing, with its text, flags and all category scores, split 72/18/10."""
    columns = (
        "id",
        "bedrooms",
        "bathrooms",
        "price",
        "longitude",
        "latitude",
        *FLAG_COLUMNS,
        "listing_text",
    )
    deduplicated_df = first_records(
        flatten(listings).select("record_id", *columns)
    ).drop("record_id")
    scored_df = deduplicated_df.join(
        get_first_scores(walk_scores).drop("stored_rows"), "id"
    )
    return random_split(scored_df, ["id"], val=0.18, test=0.1, seed=seed)


def build_recent_table(
    listings: DataFrame,
    walk_scores: DataFrame,
    run_time: datetime,
    period: timedelta = RECENT_PERIOD,
) -> DataFrame:
    """Build model rows from recently ingested listings and scores, computing outlier limits on those listings only."""
    recent_listings = clean_listings(
        filter_stored_since(listings, "extraction_timestamp", run_time, period)
    )
    recent_scores = filter_stored_since(
        walk_scores, "processing_timestamp", run_time, period
    )
    return with_walk_score(recent_listings, recent_scores).select(*MODEL_COLUMNS)
