"""Tests for ingesting crawl responses into listings. All responses, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from rentscope.plans.crawl.ingest import (
    crawl_run_stats,
    daily_ingest_and_score,
    extract_detail_pages,
    ingest_listings,
    parse_search_hits,
)
from rentscope.plans.crawl.planning import search_request_plan
from rentscope.sources.tables import read_table
from rentscope.streaming.listings import stream_ingest_listings
from tests.page_oracle import read_page
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    query_duckdb,
    stopped_before_publishing,
    write_tables,
)

START_TIME = datetime(2024, 7, 1, tzinfo=UTC)
HOME_COORDINATES = {"latitude": 52.0, "longitude": -1.0}
FULL_SEARCH_HIT = {
    "id": 2,
    "outcode": "AB1",
    "bedrooms": 2,
    "bathrooms": 1,
    "summary": "teaser",
    "displayAddress": "1 Made-up Lane",
    "propertySubType": "Flat",
    "location": HOME_COORDINATES,
    "price": {
        "amount": 900,
        "frequency": "monthly",
        "currencyCode": "GBP",
        "displayPrices": [{"displayPrice": "£900", "displayPriceQualifier": ""}],
    },
    "listingUpdate": {
        "listingUpdateReason": "new",
        "listingUpdateDate": "2024-06-30T10:00:00Z",
    },
    "firstVisibleDate": "2024-06-30T09:00:00Z",
    "commercial": False,
    "development": True,
    "students": None,
    "propertyImages": {
        "images": [{"srcUrl": "a/b.jpeg", "url": "b.jpeg"}],
        "mainImageSrc": "a/b.jpeg",
    },
}


def make_crawl_response(response_id, kind, url, body, status=200):
    fetched_at = START_TIME + timedelta(seconds=response_id * 1.25)
    metadata = {
        "response_id": response_id,
        "crawl_id": 1,
        "kind": kind,
        "url": url,
        "fetched_at": fetched_at,
    }
    return metadata | {"status": status, "request_bytes": 10, "body": body}


def search(response_id, *hits):
    return make_crawl_response(
        response_id,
        "search",
        "https://lettings.example/api/search",
        json.dumps({"properties": hits}),
    )


def page(response_id, listing_id, summary, status=200):
    body = f'<ul class="key-features"><li>Lift</li></ul><div class="full-description"><div>{summary}</div></div>'
    return make_crawl_response(
        response_id,
        "detail",
        f"https://lettings.example/properties/{listing_id}",
        summary and body,
        status,
    )


@pytest.fixture
def crawl(spark, tmp_path):
    responses = [
        page(1, 3, "page before its hit"),
        search(2, {"id": 1}, FULL_SEARCH_HIT, {"id": 2, "bedrooms": 9}, {"id": 4}),
        page(3, 2, None),
        page(4, 2, "gone", status=410),
        make_crawl_response(
            5,
            "search",
            "https://lettings.example/api/search",
            '{"properties": [{"id": 5}',
        ),
        page(6, 1, "stored already"),
        page(7, 2, "first usable page"),
        page(7, 2, "first usable page"),
        page(8, 2, "later page"),
        search(9, {"id": 3}, {"id": 2, "bedrooms": 8}),
        page(10, 5, "page without a hit"),
        page(11, 4, None, status=None),
    ]
    shop = {
        "feature_id": 1,
        "region_file": "r",
        "shop": "grocery",
        "geom_type": "Point",
        "coords": [(-1.0, 52.0)],
    }
    return write_tables(
        tmp_path / "in",
        crawl_responses=responses,
        listings=[
            {"record_id": 50, "id": 1, "location": HOME_COORDINATES},
            {"record_id": 51, "id": 6, "location": HOME_COORDINATES},
        ],
        walk_scores=[{"score_id": 1, "id": 1, "processing_timestamp": 0.0}],
        map_features=[shop],
    )


def test_malformed_value_does_not_affect_other_fields_or_hits(spark, tmp_path):
    hits = [
        5,
        None,
        {"id": "7"},
        {"id": 7.5},
        {"customer": {"id": 7}},
        [{"id": 7}],
        '{"id": 7}',
        {
            "bedrooms": "2",
            "id": 1,
            "price": {"amount": "NaN", "frequency": "daily"},
            "bathrooms": 1,
        },
        {
            "location": "here",
            "price": [1],
            "propertyImages": {"images": [3, [4]]},
            "bedrooms": {"a": 1},
            "id": 2,
        },
        {
            "location": {"latitude": "52", "longitude": -1},
            "listingUpdate": 3,
            "commercial": "no",
            "id": 3,
        },
    ]
    parsed_df = parse_search_hits(
        spark, write_tables(tmp_path, crawl_responses=[search(1, *hits)])
    )
    rows = [row.asDict() for row in sorted(parsed_df.collect())]
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert non_null_fields == [
        {"response_id": 1, "hit_no": 7, "id": 1, "bathrooms": 1, "frequency": "daily"},
        {"response_id": 1, "hit_no": 8, "id": 2},
        {"response_id": 1, "hit_no": 9, "id": 3, "longitude": -1.0},
    ]


def test_complete_listings_are_appended_once(spark, crawl, output_dir):
    appended_df = ingest_listings(spark, crawl, output_dir)
    assert sorted(appended_df.select("id", "summary").collect()) == [
        (2, "first usable page"),
        (3, "page before its hit"),
    ]
    assert ingest_listings(spark, crawl, output_dir).count() == 0

    stored = {
        row["id"]: row
        for row in read_table(spark, output_dir, "listings").toArrow().to_pylist()
    }
    assert (
        len({row["record_id"] for row in stored.values()}) == 4
        and stored[2].pop("record_id") > 51
    )
    assert stored[2] == {
        "id": 2,
        "outcode": "AB1",
        "bedrooms": 2,
        "bathrooms": 1,
        "summary": "first usable page",
        "feature_list": ["Lift"],
        "display_address": "1 Made-up Lane",
        "property_sub_type": "Flat",
        "location": HOME_COORDINATES,
        "price": {
            "amount": 900,
            "frequency": "monthly",
            "currency_code": "GBP",
            "display_prices": [
                {"display_price": "£900", "display_price_qualifier": ""}
            ],
        },
        "listing_update": {
            "update_reason": "new",
            "update_date": "2024-06-30T10:00:00Z",
        },
        "first_visible_date": "2024-06-30T09:00:00Z",
        "commercial": False,
        "development": True,
        "students": None,
        "property_images": {
            "images": [{"src_url": "a/b.jpeg", "url": "b.jpeg", "caption": None}],
            "main_image_src": "a/b.jpeg",
        },
        "extraction_timestamp": START_TIME.timestamp() + 8.75,
    }
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_responses.parquet").select(
        "response_id", "problem"
    )
    assert sorted(rejected_df.collect()) == [
        (3, "page without a description"),
        (5, "unreadable search results"),
    ]


def test_crawl_run_stats_are_appended_once(spark, crawl, output_dir):
    (run_stats,) = crawl_run_stats(spark, crawl, output_dir).collect()
    assert tuple(run_stats)[3:] == (12.5, 11, 10, 110, 5, 3)
    assert crawl_run_stats(spark, crawl, output_dir).collect() == [run_stats]
    (stored,) = read_table(spark, output_dir, "crawl_runs").collect()
    assert (stored.created_at, stored.log_count_info, stored.mem_usage_max) == (
        run_stats.finish_time,
        0,
        None,
    )


@pytest.mark.parametrize(
    "stage",
    [
        ("listings.parquet", "batch=00000001"),
        ("crawl_runs",),
        ("walk_scores.parquet", "batch=00000001"),
    ],
)
def test_daily_job_resumes_after_failure(spark, crawl, output_dir, stage):
    with stopped_before_publishing(*stage):
        daily_ingest_and_score(spark, crawl, output_dir)
    assert sorted(daily_ingest_and_score(spark, crawl, output_dir).collect()) == [
        (1, False, "stored", None),
        (2, True, "computed", 3 * 6.67),
        (3, True, "none", None),
        (6, False, "computed", 3 * 6.67),
    ]
    expected_counts = {"listings": 4, "crawl_runs": 1, "walk_scores": 3}
    assert {
        name: read_table(spark, output_dir, name).count() for name in expected_counts
    } == expected_counts


def test_next_daily_run_reuses_stored_listings_and_scores(spark, crawl, output_dir):
    daily_ingest_and_score(spark, crawl, output_dir, START_TIME)
    next_day_df = daily_ingest_and_score(
        spark, crawl, output_dir, START_TIME + timedelta(days=1)
    )
    assert set(next_day_df.select("is_new", "score_source").collect()) == {
        (False, "stored"),
        (False, "none"),
    }


def test_stream_joins_hits_and_pages_across_batches_and_restart(
    spark, crawl, output_dir
):
    with stopped_before_publishing("walk_scores.parquet", "ingest-00000002"):
        stream_ingest_listings(spark, crawl, output_dir, deliveries=4)
    result_df = stream_ingest_listings(spark, crawl, output_dir).select(
        "id", "bedrooms", "summary", "walk_score"
    )
    assert sorted(result_df.collect()) == [
        (2, 2, "first usable page", 3 * 6.67),
        (3, None, "page before its hit", None),
    ]


def test_missing_outcode_csv_returns_empty_plan(spark, tmp_path):
    assert (
        search_request_plan(
            spark, str(tmp_path), outcode_csv=str(tmp_path / "absent.csv")
        ).count()
        == 0
    )


def test_sample_crawl_matches_python_reference(spark, sample_tables):
    sql = "SELECT DISTINCT * FROM crawl_responses WHERE kind = 'detail' AND status = 200 ORDER BY response_id"
    pages = [
        row | read_page(row["url"], row["body"])
        for row in query_duckdb(sample_tables, sql).to_pylist()
    ]
    extracted_df = extract_detail_pages(spark, sample_tables)
    assert sorted(extracted_df.collect()) == [
        tuple(row[name] for name in extracted_df.columns) for row in pages
    ]

    latest_first = [("response_id", "descending"), ("hit_no", "descending")]
    hits = run_reference_query(sample_tables, "parse_search_hits").sort_by(latest_first)
    earliest_hits = {hit["id"]: hit for hit in hits.to_pylist()}
    earliest_pages = {
        row["id"]: row for row in reversed(pages) if row["summary"] is not None
    }
    stored_ids = query_duckdb(sample_tables, "SELECT id FROM listings")[
        "id"
    ].to_pylist()
    expected_listings = [
        earliest_pages[key]
        | earliest_hits[key]
        | {"extraction_timestamp": earliest_pages[key]["fetched_at"].timestamp()}
        for key in sorted(
            (earliest_hits.keys() & earliest_pages.keys()) - set(stored_ids)
        )
    ]
    ingested_df = ingest_listings(spark, sample_tables)
    assert expected_listings
    assert sorted(ingested_df.collect()) == [
        tuple(row[name] for name in ingested_df.columns) for row in expected_listings
    ]

    streamed_df = stream_ingest_listings(spark, sample_tables)
    scores_df = daily_ingest_and_score(spark, sample_tables).filter("is_new")
    assert_rows_equal(
        streamed_df,
        ingested_df.join(scores_df, "id", "full").select(*streamed_df.columns),
    )
