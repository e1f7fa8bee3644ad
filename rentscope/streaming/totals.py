"""Streaming aggregations. Each micro-batch appends its increments or updated rows without reading earlier output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from rentscope.functions.basics import is_true
from rentscope.functions.times import minute_start, utc_date
from rentscope.operators.history import RETRAIN_R2_THRESHOLD
from rentscope.operators.keyed import last_per_key
from rentscope.operators.listings import flatten
from rentscope.operators.quality import compute_performance_by_side
from rentscope.scratch import resolve_output_dir
from rentscope.sources.store import Store
from rentscope.streaming.landing import (
    DEFAULT_DELIVERIES,
    TableReplay,
    each_batch,
    keep_first_arrivals,
)

NEW_LISTINGS_SCHEMA = "visible_day date, outcode string, listing_count bigint, priced_count bigint, price_total double"
MODEL_QUALITY_SCHEMA = """
    run_at timestamp, side string, row_count bigint,
    r2 double, rmse double, mean_error double, mean_abs_error double, needs_retraining boolean
"""
CRAWL_HEALTH_SCHEMA = "minute_start timestamp, kind string, request_count bigint, failed_count bigint, request_bytes bigint"


def new_listings_writer(listings: DataFrame, output_dir: str) -> DataStreamWriter:
    """Count new listings and sum their rents per day and outcode, using only the first row for each id."""
    totals_store = Store(
        listings.sparkSession, output_dir, "new_listings", NEW_LISTINGS_SCHEMA
    )
    flattened_df = flatten(listings).select(
        "id", "record_id", "update_reason", "first_visible", "outcode", "price"
    )
    new_listings_df = keep_first_arrivals(flattened_df, "id", "record_id").filter(
        "update_reason = 'new' AND first_visible IS NOT NULL"
    )

    def aggregate_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_totals_df = (
            batch_df.fillna({"outcode": "unknown"})
            .groupBy(utc_date(col("first_visible")).alias("visible_day"), "outcode")
            .agg(
                count("*").alias("listing_count"),
                count("price").alias("priced_count"),
                F.sum("price").alias("price_total"),
            )
        )
        totals_store.append_micro_batch(batch_totals_df, batch_label)

    return each_batch(new_listings_df, output_dir, "new_listings", aggregate_batch)


def read_new_listing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing counts and mean rents over all batches that ``new_listings_writer`` wrote to ``folder``."""
    batch_totals_df = Store(spark, folder, "new_listings", NEW_LISTINGS_SCHEMA).read()
    return batch_totals_df.groupBy("visible_day", "outcode").agg(
        F.sum("listing_count").alias("listing_count"),
        try_divide(F.sum("price_total"), F.sum("priced_count")).alias("mean_price"),
    )


def stream_daily_new_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``listings`` through ``new_listings_writer``, and return the counts and mean rents."""
    output_dir = resolve_output_dir(spark, output_dir)
    columns = (
        "record_id",
        "id",
        "outcode",
        "price",
        "listing_update",
        "first_visible_date",
    )
    replay = TableReplay(
        spark, input_dir, "listings", f"{output_dir}/streams/new_listings", columns
    )
    replay.run(new_listings_writer(replay.stream, output_dir), deliveries)
    return read_new_listing_totals(spark, output_dir)


def model_quality_writer(
    scored: DataFrame, output_dir: str, r2_threshold: float = RETRAIN_R2_THRESHOLD
) -> DataStreamWriter:
    """Track performance metrics per monitoring run and side, flagging those that require retraining."""
    needs_retraining = is_true((col("side") == "current") & (col("r2") < r2_threshold))
    metrics_df = compute_performance_by_side(scored).withColumn(
        "needs_retraining", needs_retraining
    )
    metrics_store = Store(
        scored.sparkSession, output_dir, "model_quality", MODEL_QUALITY_SCHEMA
    )
    return each_batch(
        metrics_df, output_dir, "model_quality", metrics_store.append_micro_batch
    )


def read_model_quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ``model_quality_writer`` metrics per run and side, i.e. those with the highest row count."""
    return last_per_key(
        Store(spark, folder, "model_quality", MODEL_QUALITY_SCHEMA).read(),
        ["run_at", "side"],
        "row_count",
    )


def stream_model_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``rent_predictions`` through ``model_quality_writer``, and return each run's performance metrics."""
    output_dir = resolve_output_dir(spark, output_dir)
    replay = TableReplay(
        spark, input_dir, "rent_predictions", f"{output_dir}/streams/model_quality"
    )
    replay.run(model_quality_writer(replay.stream, output_dir), deliveries)
    return read_model_quality_totals(spark, output_dir)


def crawl_health_writer(responses: DataFrame, output_dir: str) -> DataStreamWriter:
    """Count the crawler's requests, failures and bytes per minute and kind, deduplicating responses by id."""
    totals_store = Store(
        responses.sparkSession, output_dir, "crawl_health", CRAWL_HEALTH_SCHEMA
    )
    metadata_df = responses.select(
        "response_id", "fetched_at", "kind", "status", "request_bytes"
    )

    def aggregate_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_totals_df = batch_df.groupBy(
            minute_start(col("fetched_at")).alias("minute_start"), "kind"
        ).agg(
            count("*").alias("request_count"),
            count_if(~col("status").eqNullSafe(200)).alias("failed_count"),
            zeroifnull(F.sum("request_bytes")).alias("request_bytes"),
        )
        totals_store.append_micro_batch(batch_totals_df, batch_label)

    return each_batch(
        keep_first_arrivals(metadata_df, "response_id", "fetched_at"),
        output_dir,
        "crawl_health",
        aggregate_batch,
    )


def read_crawl_health_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals per minute and kind over all batches that ``crawl_health_writer`` wrote to ``folder``."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("request_count", "failed_count", "request_bytes")
    )
    return (
        Store(spark, folder, "crawl_health", CRAWL_HEALTH_SCHEMA)
        .read()
        .groupBy("minute_start", "kind")
        .agg(*sum_exprs)
    )


def stream_crawl_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``crawl_responses`` through ``crawl_health_writer``, and return the per-minute totals."""
    output_dir = resolve_output_dir(spark, output_dir)
    replay = TableReplay(
        spark, input_dir, "crawl_responses", f"{output_dir}/streams/crawl_health"
    )
    replay.run(crawl_health_writer(replay.stream, output_dir), deliveries)
    return read_crawl_health_totals(spark, output_dir)
