"""Streaming jobs that populate and maintain the listing and walk-score stores.

Per-id state is held as an aggregate in Spark's state store, so a micro-batch reads only its own rows, and partial
aggregation reduces a hot key to one row per task before the shuffle. Writes are idempotent, so a batch that is
retried after a restart produces no duplicates.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    first,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rentscope.clock import DEFAULT_RUN_TIME, to_epoch_seconds
from rentscope.functions.basics import is_true
from rentscope.operators import crawl
from rentscope.operators.edits import (
    select_editable_fields,
    insert_struct,
    last_change_aggregates,
    find_surviving_inserts,
    find_unknown_edits,
)
from rentscope.operators.listings import (
    first_records,
    get_first_locations,
    with_walk_score,
)
from rentscope.operators.walk_score import WalkScorer, build_score_documents
from rentscope.plans.walkability.scoring import prepare_store_and_scorer
from rentscope.scratch import resolve_output_dir
from rentscope.session import run_concurrently
from rentscope.sources import schemas
from rentscope.sources.store import Store
from rentscope.sources.tables import STREAMED_EDITS_DIR, read_table
from rentscope.streaming.landing import (
    DEFAULT_DELIVERIES,
    TableReplay,
    is_first_arrival,
    each_batch,
    keep_first_arrivals,
    stream_stored_ids,
    with_batch_time,
)

_LOCATION_COLUMNS = ("record_id", "id", "location")


def ingest_writer(
    responses: DataFrame,
    input_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Store and score each listing as soon as both a search hit and a valid page for it have arrived.

    Whichever arrives first is held in state with no timeout. Scores are timestamped with ``run_time``, or with the
    batch's processing time if it is not given.
    """
    spark = responses.sparkSession
    listing_store, (score_store, scorer) = run_concurrently(
        spark,
        lambda: Store.copy_of(spark, input_dir, output_dir, "listings"),
        lambda: prepare_store_and_scorer(spark, input_dir, output_dir),
    )
    rejected_store = Store(
        spark, output_dir, "rejected_responses", crawl.REJECTED_RESPONSES_SCHEMA
    )

    parts_df = crawl.extract_document_parts(
        crawl.parse_responses(responses.filter(crawl.is_crawl_response()))
    )
    stored_ids_df = stream_stored_ids(listing_store, output_dir, "ingest").withColumn(
        "is_stored", lit(True)
    )
    has_hit, has_page, is_rejected = (
        col(name).isNotNull() for name in ("hit", "page", "rejection")
    )
    aggregated_df = (
        with_batch_time(parts_df.unionByName(stored_ids_df, allowMissingColumns=True))
        .groupBy("id", col("rejection.response_id").alias("rejected_id"))
        .agg(
            min_by("hit", when(has_hit, struct("response_id", "hit_no"))).alias("hit"),
            min_by("page", when(has_page, col("response_id"))).alias("page"),
            first("rejection").alias("rejection"),
            bool_or("is_stored").alias("is_stored"),
            (
                is_first_arrival(has_hit)
                | is_first_arrival(has_page)
                | is_first_arrival(is_rejected)
            ).alias("is_news"),
        )
    )
    new_records_df = aggregated_df.filter(
        col("is_news")
        & col("is_stored").isNull()
        & ((has_hit & has_page) | is_rejected)
    )

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        appended_df, _ = run_concurrently(
            spark,
            lambda: listing_store.append_micro_batch(
                crawl.assemble_documents(batch_df.filter(~is_rejected)), batch_label
            ),
            lambda: rejected_store.append_micro_batch(
                batch_df.filter(is_rejected).select("rejection.*"), batch_label
            ),
        )
        score_store.append_micro_batch(
            _score_listings(appended_df, scorer, run_time), batch_label
        )

    return each_batch(new_records_df, output_dir, "ingest", ingest_batch)


def stream_ingest_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``crawl_responses`` through ``ingest_writer``, and return the ingested listings with their scores."""
    output_dir = resolve_output_dir(spark, output_dir)
    replay = TableReplay(
        spark, input_dir, "crawl_responses", f"{output_dir}/streams/ingest"
    )
    replay.run(
        ingest_writer(replay.stream, input_dir, output_dir, run_time), deliveries
    )
    ingested_df, scores_df = (
        _read_appended_by_stream("ingest", Store(spark, output_dir, name))
        for name in ("listings", "walk_scores")
    )
    return with_walk_score(ingested_df, scores_df, whole_points=False).select(
        "id",
        "bedrooms",
        "price.amount",
        "price.frequency",
        "summary",
        "extraction_timestamp",
        "walk_score",
    )


def scoring_writer(
    listings: DataFrame,
    input_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Score each unscored id when its first row arrives. Later rows never trigger scoring or rescoring."""
    score_store, scorer = prepare_store_and_scorer(
        listings.sparkSession, input_dir, output_dir
    )
    # Seed the state with a first row that has no location for each already scored id, so that the id is skipped.
    scored_ids_df = stream_stored_ids(score_store, output_dir, "scoring").withColumn(
        "record_id", lit(-(2**63))
    )
    locations_df = listings.select(*_LOCATION_COLUMNS).unionByName(
        scored_ids_df, allowMissingColumns=True
    )
    unscored_df = keep_first_arrivals(locations_df, "id", "record_id").filter(
        col("location").isNotNull()
    )

    def score_batch(batch_df: DataFrame, batch_label: str) -> None:
        score_store.append_micro_batch(
            _score_listings(batch_df, scorer, run_time), batch_label
        )

    return each_batch(unscored_df, output_dir, "scoring", score_batch)


def stream_walk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``listings`` through ``scoring_writer``, and return the new scores with their source record ids."""
    output_dir = resolve_output_dir(spark, output_dir)
    replay = TableReplay(
        spark, input_dir, "listings", f"{output_dir}/streams/scoring", _LOCATION_COLUMNS
    )
    replay.run(
        scoring_writer(replay.stream, input_dir, output_dir, run_time), deliveries
    )
    first_records_df = first_records(
        read_table(spark, input_dir, "listings").select("id", "record_id")
    )
    scored_df = _read_appended_by_stream(
        "scoring", Store(spark, output_dir, "walk_scores")
    ).join(first_records_df, "id")
    return scored_df.select(
        "id",
        "record_id",
        "location.longitude",
        "location.latitude",
        "scores.walk_score",
    )


def edits_writer(edits: DataFrame, input_dir: str, output_dir: str) -> DataStreamWriter:
    """Maintain the listings in the output directory as the stored listings with all received edits applied.

    Each batch upserts the net edit of every affected id into a table inside the store, which ``read_table`` merges
    with the documents on read. No batch therefore reads or rewrites a document, and a late-arriving edit is still
    applied in event-time order. Compacting the store finalizes the edits received so far.
    """
    spark = edits.sparkSession
    generation_dir = Store.copy_of(spark, input_dir, output_dir, "listings").generation
    net_edit_store = Store(spark, generation_dir, STREAMED_EDITS_DIR, schemas.NET_EDITS)
    insert_log = Store(
        spark, generation_dir, "_streamed_inserts", schemas.LISTING_EDITS
    )
    rejected_store = Store(spark, output_dir, "rejected_edits", schemas.LISTING_EDITS)

    # Inserts and unknown edits are grouped by edit_id as well as by listing id, so that each is logged exactly once.
    dedup_key = when(~col("op").isin("update", "delete"), col("edit_id"))
    aggregated_df = (
        with_batch_time(edits)
        .withColumn("own_key", explode(array_distinct(array(lit(None), dedup_key))))
        .withColumn("generation", lit(generation_dir.rpartition("=")[2]))
        .groupBy(struct("generation", "id", "own_key").alias("group"))
        .agg(
            *last_change_aggregates(),
            F.min(insert_struct()).alias("first_insert"),
            F.max(insert_struct()).alias("last_insert"),
            when(
                is_first_arrival(col("own_key").isNotNull()),
                first(struct(*edits.columns)),
            ).alias("to_log"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        log_entries_df = batch_df.filter(col("to_log").isNotNull()).select("to_log.*")
        run_concurrently(
            spark,
            lambda: insert_log.append_micro_batch(
                log_entries_df.filter(col("op") == "insert"), batch_label
            ),
            lambda: rejected_store.append_micro_batch(
                find_unknown_edits(log_entries_df), batch_label
            ),
        )
        changes_df = batch_df.filter(col("group.own_key").isNull()).withColumn(
            "id", col("group.id")
        )
        net_edit_store.append_micro_batch(
            _with_surviving_insert(changes_df, insert_log), batch_label
        )

    return each_batch(aggregated_df, output_dir, "edits", upsert_batch)


def stream_listing_edits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``listing_edits`` through ``edits_writer``, and return each remaining id's final values."""
    output_dir = resolve_output_dir(spark, output_dir)
    replay = TableReplay(
        spark, input_dir, "listing_edits", f"{output_dir}/streams/edits"
    )
    replay.run(edits_writer(replay.stream, input_dir, output_dir), deliveries)
    return select_editable_fields(
        first_records(read_table(spark, output_dir, "listings"))
    )


def _with_surviving_insert(changes_df: DataFrame, insert_log: Store) -> DataFrame:
    """Add an ``inserted`` column with each id's first insert after its last delete.

    The insert log is read only for ids with inserts both before and after that delete, and only from the earliest
    such delete onward.
    """
    last_delete = col("deleted")
    first_insert = col("first_insert")
    needs_lookup = is_true(
        (first_insert.moment < last_delete) & (last_delete < col("last_insert.moment"))
    )
    resolved_df = changes_df.filter(~needs_lookup).withColumn(
        "inserted",
        when(last_delete.isNull() | (first_insert.moment > last_delete), first_insert),
    )
    min_delete_micros = (
        changes_df.filter(needs_lookup)
        .agg(F.min(unix_micros(last_delete.edited_at)))
        .first()[0]
    )
    if min_delete_micros is None:
        return resolved_df
    recent_inserts_df = insert_log.read().filter(
        col("edited_at") >= timestamp_micros(lit(min_delete_micros))
    )
    return resolved_df.unionByName(
        changes_df.filter(needs_lookup).join(
            find_surviving_inserts(recent_inserts_df, changes_df.filter(needs_lookup)),
            "id",
        )
    )


def _score_listings(
    listings: DataFrame, scorer: WalkScorer, run_time: datetime | None
) -> DataFrame:
    return build_score_documents(
        scorer.score(get_first_locations(listings)),
        to_epoch_seconds(run_time or datetime.now(UTC)),
    )


def _read_appended_by_stream(stream_name: str, store: Store) -> DataFrame:
    return store.read_labelled().filter(col("label").startswith(f"{stream_name}-"))
