"""Planning of the crawler's next requests. This module makes no network calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.operators import crawl
from rentscope.scratch import resolve_output_dir
from rentscope.session import ensure_parallelism
from rentscope.sources import files
from rentscope.sources.csv_files import read_outcode_csv, write_outcode_csv
from rentscope.sources.runs import run_output_dir
from rentscope.sources.store import Store
from rentscope.sources.tables import read_table


def resolve_outcodes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly resolved outcodes to the outcode table and return it. Existing codes are never overwritten."""
    store = Store.copy_of(
        spark, input_dir, resolve_output_dir(spark, output_dir), "outcodes"
    )
    existing = store.read().distinct()
    resolved = crawl.looked_up_outcodes(read_table(spark, input_dir, "crawl_responses"))
    appended = store.append_new(resolved, ["outcode"], "resolved")
    return existing.withColumn("is_new", lit(False)).unionByName(
        appended.withColumn("is_new", lit(True))
    )


def search_request_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    outcode_csv: str | None = None,
) -> DataFrame:
    """Return the search URL for every outcode and result page.

    The crawler reads its outcodes from a CSV file. If ``outcode_csv`` is not given, one is exported from the table.
    """
    if outcode_csv is None:
        outcodes = read_table(spark, input_dir, "outcodes")
        outcode_csv = run_output_dir(
            resolve_output_dir(spark, output_dir), "outcode_csv", run_time
        )
        files.publish_atomically(
            spark,
            outcode_csv,
            lambda staging_dir: write_outcode_csv(outcodes, staging_dir),
        )
    return crawl.plan_search_requests(read_outcode_csv(spark, outcode_csv))


def detail_request_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return detail page requests for ids that appear in search results but are not yet in the listing store."""
    search_responses = ensure_parallelism(
        read_table(spark, input_dir, "crawl_responses").filter(
            crawl.is_successful_response("search")
        )
    )
    hits = crawl.extract_search_hits(crawl.parse_responses(search_responses))
    return crawl.plan_detail_requests(hits, read_table(spark, input_dir, "listings"))
