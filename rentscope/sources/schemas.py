"""Explicit schemas for all tables. The library never uses schema inference."""

from functools import cache

from pyspark.sql.types import StructType

LISTINGS = """
    record_id bigint, id bigint, outcode string, bedrooms int, bathrooms int, summary string,
    feature_list array<string>, display_address string, property_sub_type string,
    location struct<latitude: double, longitude: double>,
    price struct<amount: double, frequency: string, currency_code: string,
                 display_prices: array<struct<display_price: string, display_price_qualifier: string>>>,
    listing_update struct<update_reason: string, update_date: string>, first_visible_date string,
    commercial boolean, development boolean, students boolean,
    property_images struct<images: array<struct<src_url: string, url: string, caption: string>>,
                           main_image_src: string>,
    extraction_timestamp double
"""

WALK_SCORES = """
    score_id bigint, id bigint, location struct<latitude: double, longitude: double>,
    scores struct<grocery: double, restaurants: double, shopping: double, coffee: double, banks: double,
                  parks: double, schools: double, books: double, entertainment: double, walk_score: double>,
    processing_timestamp double
"""

LISTING_EDITS = """
    edit_id bigint, id bigint, op string, edited_at timestamp,
    bedrooms int, bathrooms int, amount double, frequency string
"""

_EDIT_ORDER_KEY_TYPE = "struct<edited_at: timestamp, edit_id: bigint>"

# The net effect of all edits to a listing id.
NET_EDITS = f"""
    id bigint, deleted {_EDIT_ORDER_KEY_TYPE},
    inserted struct<moment: {_EDIT_ORDER_KEY_TYPE}, bedrooms: int, bathrooms: int, amount: double, frequency: string>,
    last_bedrooms struct<moment: {_EDIT_ORDER_KEY_TYPE}, value: int>, last_bathrooms struct<moment: {_EDIT_ORDER_KEY_TYPE}, value: int>,
    last_amount struct<moment: {_EDIT_ORDER_KEY_TYPE}, value: double>, last_frequency struct<moment: {_EDIT_ORDER_KEY_TYPE}, value: string>
"""

CRAWL_RESPONSES = """
    response_id bigint, crawl_id bigint, kind string, outcode string, url string,
    fetched_at timestamp, status int, request_bytes bigint, body string
"""

CRAWL_RUNS = """
    crawl_id bigint, start_time timestamp, finish_time timestamp, elapsed_time_seconds double,
    item_scraped_count bigint, finish_reason string,
    log_count_debug bigint, log_count_info bigint, log_count_error bigint,
    mem_usage_startup bigint, mem_usage_max bigint, scheduler_enqueued_memory bigint,
    downloader_request_count bigint, downloader_response_count bigint, response_received_count bigint,
    downloader_request_method_count_get bigint, downloader_request_bytes bigint, created_at timestamp
"""

OUTCODES = "outcode string, site_code string"

MAP_FEATURES = """
    feature_id bigint, region_file string, name string, shop string, amenity string, leisure string,
    geom_type string, coords array<struct<lon: double, lat: double>>
"""

POIS = """
    feature_id bigint, region_file string, poi_type string, category string,
    lon double, lat double, lon_rad double, lat_rad double
"""

BOUNDARIES = """
    id bigint, region_file string, name string, admin_level int,
    rings array<array<struct<lon: double, lat: double>>>
"""

DASHBOARD_EXTRACT = """
    record_id bigint, id bigint, bedrooms int, bathrooms int, price double, longitude double, latitude double,
    price_category string, update_reason string, first_visible timestamp, summary string,
    feature_list array<string>, listing_text string, walk_score int
"""

RENT_PREDICTIONS = """
    run_at timestamp, side string, row_no bigint, bedrooms double, bathrooms double,
    longitude double, latitude double, walk_score double, prediction double, target double
"""

API_REQUESTS = "request_id bigint, received_at timestamp, endpoint string, body string"

MODEL_METRICS = """
    metric_category string, metric_name string, metric_value double, metric_status boolean, created_at timestamp
"""

MODEL_RUNS = """
    run_id string, started_at timestamp, status string, model_type string,
    params array<struct<name: string, setting: string>>, rmse double,
    model_name string, model_version bigint, stage string,
    inputs array<struct<source_type: string, context: string, dataset_source: string>>
"""

LISTING_PHOTOS = "download_id bigint, file_name string, content binary"

PHOTO_MODEL = "model_id bigint, image_encoder binary, text_encoder binary"

EMBEDDINGS = "vec_id bigint, embedding array<float>"

TABLE_SCHEMAS = {
    "listings": LISTINGS,
    "walk_scores": WALK_SCORES,
    "listing_edits": LISTING_EDITS,
    "crawl_responses": CRAWL_RESPONSES,
    "crawl_runs": CRAWL_RUNS,
    "outcodes": OUTCODES,
    "map_features": MAP_FEATURES,
    "boundaries": BOUNDARIES,
    "rent_predictions": RENT_PREDICTIONS,
    "api_requests": API_REQUESTS,
    "model_metrics": MODEL_METRICS,
    "model_runs": MODEL_RUNS,
    "listing_photos": LISTING_PHOTOS,
    "photo_model": PHOTO_MODEL,
    "embeddings": EMBEDDINGS,
}


def parsed(schema: str | StructType) -> StructType:
    """Return ``schema`` as a StructType, parsing DDL strings. The result is cached, so callers must not mutate it."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)
