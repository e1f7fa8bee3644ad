"""Jobs that compute walk scores for stored listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentscope.clock import DEFAULT_RUN_TIME, to_epoch_seconds, format_run_timestamp
from rentscope.operators.keyed import absent_from
from rentscope.operators.listings import get_first_locations
from rentscope.operators.neighbours import AxisOrder
from rentscope.operators.walk_score import (
    SIMPLE_WEIGHTS,
    WalkScorer,
    estimate_walk_scores,
    score_by_category,
    build_score_documents,
)
from rentscope.plans.geography.pois import load_pois
from rentscope.scratch import resolve_output_dir
from rentscope.session import run_concurrently
from rentscope.sources.store import Store
from rentscope.sources.tables import read_table


def score_new_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score every listing that has no walk score yet, append the scores to the store, and return them."""
    score_store, scorer = prepare_store_and_scorer(
        spark, input_dir, resolve_output_dir(spark, output_dir)
    )
    listings = read_table(spark, input_dir, "listings")
    return append_missing_scores(
        listings, score_store, scorer, run_time, format_run_timestamp(run_time)
    ).select("id", "scores.*")


def prepare_store_and_scorer(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[Store, WalkScorer]:
    """Concurrently open the score store's copy in ``output_dir`` and build a scorer from the POIs in ``input_dir``."""
    return run_concurrently(
        spark,
        lambda: Store.copy_of(spark, input_dir, output_dir, "walk_scores"),
        lambda: WalkScorer(load_pois(spark, input_dir)),
    )


def append_missing_scores(
    listings: DataFrame,
    score_store: Store,
    scorer: WalkScorer,
    run_time: datetime,
    label: str,
) -> DataFrame:
    """Append a score document for each unscored id with valid coordinates, and return the new documents."""
    scored = scorer.score(
        absent_from(get_first_locations(listings), score_store.read(), ["id"])
    )
    return score_store.append(
        build_score_documents(scored, to_epoch_seconds(run_time)), label
    )


def load_listing_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the id and location of each listing with valid coordinates."""
    return get_first_locations(read_table(spark, input_dir, "listings")).drop(
        "record_id"
    )


def walk_score_per_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's points per category, scored separately so common amenities do not displace rarer ones."""
    scored = score_by_category(
        load_listing_locations(spark, input_dir), load_pois(spark, input_dir)
    )
    return scored.select("id", "category", "points", "walk_score")


def walk_score_simple(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the dashboard's simplified score, which counts only the nearest amenity in each category."""
    scored = score_by_category(
        load_listing_locations(spark, input_dir),
        load_pois(spark, input_dir),
        SIMPLE_WEIGHTS,
    )
    return scored.select(
        "id", "category", "nearest_m", "points", scored.walk_score.alias("simple_score")
    )


def walk_score_true_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's true-distance score alongside its legacy score, which swaps the axes as stored scores do."""
    df = load_listing_locations(spark, input_dir)
    pois = load_pois(spark, input_dir)
    scorers = run_concurrently(
        spark,
        lambda: WalkScorer(pois, AxisOrder.EXCHANGED),
        lambda: WalkScorer(pois, AxisOrder.TRUE),
    )
    for col_name, scorer in zip(
        ("legacy_walk_score", "true_walk_score"), scorers, strict=True
    ):
        scored = scorer.score(df)
        df = scored.select(*df.columns, scored.walk_score.alias(col_name))
    return df.drop("longitude", "latitude")


def approx_walk_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a fast approximation of each listing's score, for previewing the impact of new map data."""
    estimated = estimate_walk_scores(
        load_listing_locations(spark, input_dir), load_pois(spark, input_dir)
    )
    return estimated.select("id", "walk_score")
