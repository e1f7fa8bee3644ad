"""End-to-end daily refresh of the listing store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rentscope.clock import DEFAULT_RUN_TIME, format_run_timestamp
from rentscope.plans.crawl.ingest import ingest_listings
from rentscope.plans.dashboard.extract import dashboard_extract
from rentscope.plans.store.maintenance import edits_batch_label, merge_edits
from rentscope.plans.walkability.scoring import (
    append_missing_scores,
    prepare_store_and_scorer,
)
from rentscope.scratch import resolve_output_dir
from rentscope.session import run_concurrently
from rentscope.sources.store import Store


def daily_store_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest new listings, merge edits, compute missing walk scores, and publish the dashboard extract.

    Every stage uses the stores in ``output_dir``, which the training and monitoring jobs can then read. Returns the
    extract with each document's ``origin``: ``stored`` before this run, or ``crawled`` or ``inserted`` by it.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    listing_store = Store(spark, output_dir, "listings")

    def ingest_and_merge_edits() -> DataFrame:
        # Re-ingesting after the edits are merged would restore any new listings they deleted.
        if not listing_store.has_batch(edits_batch_label(run_time)):
            ingest_listings(spark, input_dir, output_dir, run_time)
        return merge_edits(spark, input_dir, output_dir, run_time)

    edited, (score_store, scorer) = run_concurrently(
        spark,
        ingest_and_merge_edits,
        lambda: prepare_store_and_scorer(spark, input_dir, output_dir),
    )
    append_missing_scores(
        edited, score_store, scorer, run_time, format_run_timestamp(run_time)
    )
    extract = dashboard_extract(
        spark, output_dir, output_dir, run_time, unique_ids=True
    )

    unedited = listing_store.read_labelled(
        replaced_by=edits_batch_label(run_time)
    ).select("id", "record_id", "label")
    label = col("label")
    origin = (
        when(label.isNull(), "inserted")
        .when(label == format_run_timestamp(run_time), "crawled")
        .otherwise("stored")
    )
    output_cols = extract.drop("id", "record_id", "summary", "feature_list").columns
    return extract.join(unedited, ["id", "record_id"], "left").select(
        "id", origin.alias("origin"), *output_cols
    )
