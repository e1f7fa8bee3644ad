"""The daily extract that the dashboards read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.operators.dashboards import build_extract
from rentscope.operators.listings import clean_listings
from rentscope.scratch import resolve_output_dir
from rentscope.sources import schemas
from rentscope.sources.runs import find_latest_run, run_output_dir
from rentscope.sources.tables import (
    publish_parquet,
    read_parquet,
    read_required_table,
    read_table,
)


def dashboard_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    unique_ids: bool = False,
) -> DataFrame:
    """Write the cleaned, priced and scored listings to ``dashboard/<run time>``, then read them back.

    Set ``unique_ids`` to skip the deduplication pass when the store has one row per id, as after edits are merged.
    """
    listings, walk_scores = (
        read_required_table(spark, input_dir, name)
        for name in ("listings", "walk_scores")
    )
    run_dir = run_output_dir(
        resolve_output_dir(spark, output_dir), "dashboard", run_time
    )
    return publish_parquet(build_extract(listings, walk_scores, unique_ids), run_dir)


def load_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the latest extract in ``input_dir``, or compute the same rows from its stores if none exists."""
    if latest_run := find_latest_run(spark, input_dir, "dashboard"):
        return read_parquet(spark, schemas.DASHBOARD_EXTRACT, latest_run)
    return build_extract(
        read_table(spark, input_dir, "listings"),
        read_table(spark, input_dir, "walk_scores"),
    )


def load_unscored_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the extract without ``walk_score``, so that pages that do not show it need no ``walk_scores`` table."""
    latest_run = find_latest_run(spark, input_dir, "dashboard")
    listings = (
        load_extract(spark, input_dir)
        if latest_run
        else clean_listings(read_table(spark, input_dir, "listings"))
    )
    return listings.select(
        *(
            name
            for name in schemas.parsed(schemas.DASHBOARD_EXTRACT).names
            if name != "walk_score"
        )
    )
