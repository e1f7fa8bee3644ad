"""Ingestion of crawl responses, standalone or as the first stage of the daily collection job."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from rentscope.clock import DEFAULT_RUN_TIME, format_run_timestamp
from rentscope.operators import crawl
from rentscope.operators.keyed import first_per_key
from rentscope.operators.walk_score import WalkScorer
from rentscope.plans.geography.pois import load_pois
from rentscope.plans.walkability.scoring import append_missing_scores
from rentscope.scratch import materialise, resolve_output_dir
from rentscope.session import run_concurrently, ensure_parallelism
from rentscope.sources.store import Store
from rentscope.sources.tables import read_table

_SEARCH_HIT_FIELDS = (
    "id",
    "outcode",
    "bedrooms",
    "bathrooms",
    "price.amount",
    "price.frequency",
    "location.latitude",
    "location.longitude",
)


def parse_search_hits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse search responses into one typed row per listing. Malformed response bodies are quarantined."""
    responses = _read_responses(
        spark, input_dir, crawl.is_successful_response("search")
    )
    hits = crawl.extract_search_hits(
        parse_and_quarantine(responses, resolve_output_dir(spark, output_dir), "parsed")
    )
    fields = (
        "response_id",
        "hit_no",
        *_SEARCH_HIT_FIELDS,
        "listing_update.update_reason",
        "first_visible_date",
    )
    return hits.select(*fields).distinct()


def extract_detail_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the feature list and full description from every fetched detail page."""
    pages = crawl.detail_pages(
        crawl.parse_responses(
            _read_responses(spark, input_dir, crawl.is_successful_response("detail"))
        )
    )
    return pages.select("response_id", "id", "feature_list", "summary").distinct()


def ingest_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a document for each new id with a search hit and a valid detail page, and return the appended rows."""
    output_dir, label = resolve_output_dir(spark, output_dir), format_run_timestamp(
        run_time
    )
    parsed, listing_store = run_concurrently(
        spark,
        lambda: parse_and_quarantine(
            _read_responses(spark, input_dir, crawl.is_crawl_response()),
            output_dir,
            label,
        ),
        lambda: Store.copy_of(spark, input_dir, output_dir, "listings"),
    )
    appended = _append_listings(parsed, listing_store, label)
    return appended.select(
        *_SEARCH_HIT_FIELDS, "feature_list", "summary", "extraction_timestamp"
    )


def crawl_run_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return one statistics row per crawl session, appending any that are not yet in ``crawl_runs``."""
    output_dir = resolve_output_dir(spark, output_dir)
    parsed = crawl.parse_responses(
        _read_responses(spark, input_dir, crawl.is_crawl_response())
    )
    statistics, session_store = run_concurrently(
        spark,
        lambda: materialise(crawl.compute_session_statistics(parsed)),
        lambda: Store.copy_of(spark, input_dir, output_dir, "crawl_runs"),
    )
    session_store.append_new(statistics, ["crawl_id"], format_run_timestamp(run_time))
    return statistics.drop("log_count_debug", "log_count_info", "created_at")


def daily_ingest_and_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the daily collection job: ingest new listings, record crawl statistics, and score unscored listings.

    Each stage appends only the rows missing from its store, so the job can be safely restarted at any point. Returns
    every stored id, whether this run ingested it, its walk score and the source of that score.
    """
    output_dir, label = resolve_output_dir(spark, output_dir), format_run_timestamp(
        run_time
    )
    store_names = ("listings", "crawl_runs", "walk_scores")
    parsed, scorer, listing_store, session_store, score_store = run_concurrently(
        spark,
        lambda: parse_and_quarantine(
            _read_responses(spark, input_dir, crawl.is_crawl_response()),
            output_dir,
            label,
        ),
        lambda: WalkScorer(load_pois(spark, input_dir)),
        *(
            partial(Store.copy_of, spark, input_dir, output_dir, name)
            for name in store_names
        ),
    )
    run_concurrently(
        spark,
        lambda: _append_listings(parsed, listing_store, label),
        lambda: session_store.append_new(
            crawl.compute_session_statistics(parsed), ["crawl_id"], label
        ),
    )
    append_missing_scores(listing_store.read(), score_store, scorer, run_time, label)

    is_current_run = col("label") == label
    listing_ids = (
        listing_store.read_labelled()
        .groupBy("id")
        .agg(bool_or(is_current_run).alias("is_new"))
    )
    scores = score_store.read_labelled().select(
        "id", "score_id", "scores.walk_score", is_current_run.alias("is_computed")
    )
    score_source = (
        when(col("is_computed"), "computed")
        .when(~col("is_computed"), "stored")
        .otherwise("none")
    )
    scored = listing_ids.join(first_per_key(scores, ["id"], "score_id"), "id", "left")
    return scored.select(
        "id", "is_new", score_source.alias("score_source"), "walk_score"
    )


def parse_and_quarantine(
    responses: DataFrame, output_dir: str, label: str
) -> DataFrame:
    """Parse the response bodies once, and quarantine invalid ones in ``rejected_responses`` for inspection."""
    parsed = materialise(crawl.parse_responses(responses))
    rejected_store = Store(
        responses.sparkSession,
        output_dir,
        "rejected_responses",
        crawl.REJECTED_RESPONSES_SCHEMA,
    )
    rejected_store.append_new(crawl.rejected_responses(parsed), ["response_id"], label)
    return parsed


def _read_responses(
    spark: SparkSession, input_dir: str, condition: Column
) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, input_dir, "crawl_responses").filter(condition)
    )


def _append_listings(parsed: DataFrame, store: Store, label: str) -> DataFrame:
    hits = crawl.get_earliest_hits(parsed)
    pages = crawl.get_earliest_valid_pages(parsed)
    return store.append(crawl.build_new_documents(hits, pages, store.read()), label)
