"""Jobs that maintain one document per listing id and compact stores for faster reads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    zeroifnull,
)

from rentscope.clock import DEFAULT_RUN_TIME, format_run_timestamp
from rentscope.operators.edits import (
    apply_edits,
    select_editable_fields,
    find_listings,
    find_unknown_edits,
)
from rentscope.operators.keyed import absent_from, present_in
from rentscope.operators.listings import first_records
from rentscope.scratch import materialise, resolve_output_dir
from rentscope.session import fits_broadcast, run_concurrently
from rentscope.sources import files, schemas
from rentscope.sources.json_documents import read_listing_documents
from rentscope.sources.store import Store
from rentscope.sources.tables import (
    STREAMED_EDITS_DIR,
    list_generations,
    create_literal_df,
    read_table,
    table_path,
)


def load_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of JSON listing files into a store with unique ids, and return a summary of the store.

    For each id, the document with the lowest ``record_id`` is stored and the rest are logged in ``refused_documents``.
    Files with malformed content are logged in ``unreadable_files``. Reloading a directory is idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = Store(spark, output_dir, "listings")
    refused_store = Store(
        spark,
        output_dir,
        "refused_documents",
        "record_id bigint, id bigint, file_path string",
    )
    unreadable_store = Store(spark, output_dir, "unreadable_files", "file_path string")

    numbered = read_listing_documents(spark, input_dir).withColumn(
        "document_no", monotonically_increasing_id()
    )
    parsed = materialise(numbered)
    documents = parsed.filter("is_readable")
    unreadable_store.append_new(
        parsed.filter("NOT is_readable").select("file_path").distinct(),
        ["file_path"],
        "loaded",
    )
    is_first_load = not store.batches()
    deduplicated, duplicates = _deduplicate_documents(documents)
    store.append_new(deduplicated, ["id"], "loaded")
    if not is_first_load:
        # A previously stored document takes precedence regardless of its record_id.
        duplicates = absent_from(
            documents.select(*refused_store.schema.names),
            store.read(),
            ["record_id", "id"],
        )
    refused_store.append_new(duplicates, refused_store.schema.names, "loaded")

    return (
        store.read()
        .join(refused_store.read().groupBy("id").count(), "id", "left")
        .select(
            "id",
            "record_id",
            "bedrooms",
            "price.amount",
            "price.frequency",
            "location.latitude",
            "location.longitude",
            "summary",
            "feature_list",
            zeroifnull(array_size("property_images.images")).alias("image_count"),
            zeroifnull("count").alias("refused"),
        )
    )


def apply_listing_edits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the edit log into the listing store in ``output_dir``, and return each id's final values.

    The merged documents replace the old ones atomically, so a retry never applies an edit twice.
    """
    return select_editable_fields(
        merge_edits(spark, input_dir, resolve_output_dir(spark, output_dir), run_time)
    )


def find_listings_by_id(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Merge the edit log, then look up the document for each requested id and flag ids missing from the store.

    If ``ids`` is omitted, every id in the edit log is looked up. To query a store without merging first, load it with
    ``read_table`` and pass it to ``find_listings``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    merge_edits(spark, input_dir, output_dir, run_time)
    requested_ids = (
        read_table(spark, input_dir, "listing_edits") if ids is None else ids
    )
    return find_listings(
        read_table(spark, output_dir, "listings"), requested_ids
    ).select(
        *(
            "id",
            "found",
            "bedrooms",
            "bathrooms",
            "price.amount",
            "price.frequency",
            "outcode",
            "display_address",
        ),
        *("location.latitude", "location.longitude", "summary", "feature_list"),
    )


def compact_stores(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    min_batches: int = 100,
) -> DataFrame:
    """Compact each store with at least ``min_batches`` batches into one batch of large files, and list those stores.

    Streamed edits count as batches and are merged into the documents. Stop any streaming queries first.
    """
    compacted = []
    for entry in files.list_names(spark, input_dir):
        if not (generations := list_generations(spark, f"{input_dir}/{entry}")):
            continue
        name, edit_dirs = entry.removesuffix(".parquet"), list_generations(
            spark, table_path(generations[-1], STREAMED_EDITS_DIR)
        )
        batch_count = sum(
            len(files.list_names(spark, path)) for path in (generations[-1], *edit_dirs)
        )
        if batch_count >= max(min_batches, 2):
            store = Store(
                spark,
                input_dir,
                name,
                spark.read.parquet(generations[-1]).drop("batch").schema,
            )
            df = read_table(spark, input_dir, name) if edit_dirs else store.read()
            store.replace_once(
                df.hint("rebalance"), f"compacted-{format_run_timestamp(run_time)}"
            )
            compacted.append({"store": name, "batches": batch_count})
    return create_literal_df(spark, compacted, "store string, batches int")


def edits_batch_label(run_time: datetime) -> str:
    """Return the batch label under which a run stores its edited listings."""
    return f"edited-{format_run_timestamp(run_time)}"


def merge_edits(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> DataFrame:
    """Overwrite the listings in ``output_dir`` with the edits applied, once per ``run_time``, and return them."""
    edits = read_table(spark, input_dir, "listing_edits")
    listings = Store.read_copy_of(spark, input_dir, output_dir, "listings")
    store = Store(spark, output_dir, "listings")
    merged = apply_edits(listings, edits, store.key_above(listings))
    rejected_store = Store(spark, output_dir, "rejected_edits", schemas.LISTING_EDITS)
    stored, _ = run_concurrently(
        spark,
        lambda: store.replace_once(merged, edits_batch_label(run_time)),
        lambda: rejected_store.append_new(
            find_unknown_edits(edits), ["edit_id"], format_run_timestamp(run_time)
        ),
    )
    return stored


def _deduplicate_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document for each id, and the keys of duplicates with a higher ``record_id``.

    If the duplicate ids are small enough to broadcast, only their keys are compared, so full documents are read once
    and never shuffled. ``document_no`` distinguishes identical copies of a document.
    """
    id_counts = documents.groupBy("id").agg(
        F.min("record_id").alias("record_id"), count("*").alias("count")
    )
    duplicate_ids = materialise(id_counts.filter("count > 1").drop("count"))
    candidates = present_in(
        documents.select("record_id", "id", "file_path", "document_no"),
        duplicate_ids,
        ["id"],
    )
    if fits_broadcast(duplicate_ids.select("id")):
        candidates = materialise(candidates)
        retained_keys = (
            first_records(candidates)
            .select("id", "document_no")
            .toDF("kept_id", "kept_no")
        )
        is_duplicate = (col("id") == col("kept_id")) & (
            col("document_no") != col("kept_no")
        )
        deduplicated = documents.join(
            broadcast(retained_keys), is_duplicate, "left_anti"
        )
    else:
        deduplicated = first_records(documents)
    return deduplicated, absent_from(candidates, duplicate_ids, ["record_id", "id"])
