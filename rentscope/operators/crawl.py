"""Transform raw crawler responses into listing documents, request plans and session statistics."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    posexplode_outer,
    rint,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from rentscope.functions.addresses import (
    build_detail_url,
    extract_listing_id,
    build_search_url,
    extract_site_code,
)
from rentscope.functions.basics import alias_columns
from rentscope.functions.html_pages import extract_page_content
from rentscope.functions.json_text import STRICT_JSON_OPTIONS, parse_strict_json
from rentscope.functions.times import timestamp_to_epoch_seconds
from rentscope.operators.keyed import absent_from, first_per_key

PAGE_OFFSETS = (0, 25, 50, 75)
REJECTED_RESPONSES_SCHEMA = "response_id bigint, crawl_id bigint, kind string, url string, problem string, body string"
_REJECTED_FIELDS = ("response_id", "crawl_id", "kind", "url", "problem", "body")

# A search hit with the site's field names. Nested arrays stay JSON strings until the hit is converted to a document.
_HIT_SCHEMA = """
    id bigint, outcode string, bedrooms double, bathrooms double, displayAddress string, propertySubType string,
    location struct<latitude: double, longitude: double>,
    price struct<amount: double, frequency: string, currencyCode: string, displayPrices: string>,
    listingUpdate struct<listingUpdateReason: string, listingUpdateDate: string>, firstVisibleDate string,
    commercial boolean, development boolean, students boolean,
    propertyImages struct<images: string, mainImageSrc: string>
"""
_DISPLAY_PRICE_FIELDS = {
    "displayPrice": "display_price",
    "displayPriceQualifier": "display_price_qualifier",
}
_IMAGE_FIELDS = {"srcUrl": "src_url", "url": "url", "caption": "caption"}


def is_crawl_response() -> Column:
    """Return whether a response belongs to a crawl session. Outcode lookups do not."""
    return col("kind").isin("search", "detail")


def is_successful_response(kind: str) -> Column:
    """Return whether a response is of the given kind and has HTTP status 200."""
    return (col("kind") == kind) & (col("status") == 200)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into ``hits``, or into ``feature_list`` and ``summary``.

    ``problem`` gives the reason a successful response was rejected, and only rejected responses keep their ``body``.
    Duplicate responses are retained to avoid shuffling the bodies; downstream operators deduplicate them.
    """
    hits = _parse_hits(when(is_successful_response("search"), col("body")))
    page = extract_page_content(when(is_successful_response("detail"), col("body")))
    problem = when(
        is_successful_response("search") & col("hits").isNull(),
        "unreadable search results",
    ).when(
        is_successful_response("detail") & col("summary").isNull(),
        "page without a description",
    )
    return (
        responses.withColumns({"hits": hits, "page": page})
        .select(*responses.columns, "hits", "page.*")
        .withColumn("problem", problem)
        .withColumn("body", when(col("problem").isNotNull(), col("body")))
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the successful responses whose body is unusable, deduplicated."""
    rejected = parsed.filter(col("problem").isNotNull())
    return rejected.select(*_REJECTED_FIELDS).distinct()


def extract_search_hits(parsed: DataFrame) -> DataFrame:
    """Return one row per received hit that has an id, with its position in the response as ``hit_no``."""
    return _explode_hits(parsed).select(
        "response_id", "hit_no", "id", *_hit_to_document_columns()
    )


def detail_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per received detail page, with the listing's ``id`` if the URL contains one."""
    return parsed.filter(is_successful_response("detail")).select(
        "response_id",
        extract_listing_id(col("url")).alias("id"),
        "feature_list",
        "summary",
        timestamp_to_epoch_seconds(col("fetched_at")).alias("extraction_timestamp"),
    )


def get_earliest_hits(parsed: DataFrame) -> DataFrame:
    """Return the earliest search hit for each id."""
    earliest_hits = first_per_key(
        _explode_hits(parsed), ["id"], struct("response_id", "hit_no")
    )
    return earliest_hits.select("id", *_hit_to_document_columns())


def get_earliest_valid_pages(parsed: DataFrame) -> DataFrame:
    """Return the earliest detail page with a description for each id."""
    valid_pages = detail_pages(parsed).dropna(subset=["id", "summary"])
    return first_per_key(valid_pages, ["id"], "response_id").drop("response_id")


def build_new_documents(
    hits: DataFrame, pages: DataFrame, stored: DataFrame
) -> DataFrame:
    """Join hits and pages into listing documents for ids that are not yet stored. ``record_id`` is assigned later."""
    return hits.join(absent_from(pages, stored, ["id"]), "id")


def extract_document_parts(parsed: DataFrame) -> DataFrame:
    """Return one row per ``hit``, valid ``page`` or ``rejection``, in a single pass to support streaming input."""
    page = struct(
        "feature_list",
        "summary",
        timestamp_to_epoch_seconds(col("fetched_at")).alias("extraction_timestamp"),
    )
    is_valid_page = is_successful_response("detail") & col("summary").isNotNull()
    parts = parsed.select("*", posexplode_outer("hits").alias("hit_no", "hit")).select(
        "response_id",
        "hit_no",
        coalesce("hit.id", when(is_valid_page, extract_listing_id(col("url")))).alias(
            "id"
        ),
        "hit",
        when(is_valid_page, page).alias("page"),
        when(col("problem").isNotNull(), struct(*_REJECTED_FIELDS)).alias("rejection"),
    )
    return parts.filter(col("id").isNotNull() | col("rejection").isNotNull())


def assemble_documents(paired: DataFrame) -> DataFrame:
    """Build listing documents from rows that pair an id's ``hit`` and ``page`` from ``extract_document_parts``."""
    return paired.select("id", *_hit_to_document_columns(), "page.*")


def compute_session_statistics(parsed: DataFrame) -> DataFrame:
    """Aggregate responses into one row per crawl session for the statistics table."""
    requests = (
        parsed.filter(is_crawl_response())
        .withColumn("is_item", col("summary").isNotNull())
        .select(
            "response_id",
            "crawl_id",
            "fetched_at",
            "status",
            "request_bytes",
            "is_item",
            "problem",
        )
        .distinct()
    )
    start = F.min("fetched_at")
    finish = F.max("fetched_at")
    return requests.groupBy("crawl_id").agg(
        start.alias("start_time"),
        finish.alias("finish_time"),
        ((unix_micros(finish) - unix_micros(start)) / 1e6).alias(
            "elapsed_time_seconds"
        ),
        count("*").alias("downloader_request_count"),
        count("status").alias("downloader_response_count"),
        F.sum("request_bytes").alias("downloader_request_bytes"),
        count_if("is_item").alias("item_scraped_count"),
        count_if(col("status").isNull() | col("problem").isNotNull()).alias(
            "log_count_error"
        ),
        lit(0).alias("log_count_debug"),
        lit(0).alias("log_count_info"),
        finish.alias("created_at"),
    )


def plan_search_requests(outcodes: DataFrame) -> DataFrame:
    """Return the URL of every search results page for every outcode."""
    pages = outcodes.distinct().withColumn(
        "page_offset", explode(lit(list(PAGE_OFFSETS)))
    )
    return pages.withColumn(
        "url", build_search_url(col("site_code"), col("page_offset"))
    )


def plan_detail_requests(hits: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the detail page URL for each id that appears in search results but is not yet stored."""
    hit_counts = (
        hits.select("id", "response_id", "hit_no")
        .distinct()
        .groupBy("id")
        .agg(
            count("*").alias("hit_count"),
            F.min("response_id").alias("first_response_id"),
        )
    )
    new_listings = absent_from(hit_counts, stored, ["id"])
    return new_listings.select(
        "id", build_detail_url(col("id")).alias("url"), "hit_count", "first_response_id"
    )


def looked_up_outcodes(responses: DataFrame) -> DataFrame:
    """Return each looked-up outcode with the first site code that a lookup returned for it."""
    lookups = responses.filter(is_successful_response("lookup"))
    codes = lookups.select(
        "response_id", "outcode", extract_site_code(col("url")).alias("site_code")
    ).dropna()
    return first_per_key(codes, ["outcode"], "response_id").drop("response_id")


def _explode_hits(parsed: DataFrame) -> DataFrame:
    hits = parsed.select("response_id", posexplode_outer("hits").alias("hit_no", "hit"))
    return hits.withColumn("id", col("hit.id")).filter(col("id").isNotNull())


def _parse_hits(body: Column) -> Column:
    """Parse the hits in a search response body. Values of the wrong type become null.

    Spark returns null for an array with a non-object element. Only those bodies fall back to per-element parsing.
    """
    fast_path = parse_strict_json(
        body, f"struct<properties: array<struct<{_HIT_SCHEMA}>>>"
    ).properties
    entries = parse_strict_json(body, "struct<properties: array<variant>>").properties
    fallback = transform(
        entries,
        lambda entry: from_json(to_json(entry), _HIT_SCHEMA, STRICT_JSON_OPTIONS),
    )
    return coalesce(fast_path, fallback)


@cache
def _hit_to_document_columns() -> list[Column]:
    """Return the listing document columns that are derived from ``hit``."""
    hit = col("hit")
    price = hit.price
    update = hit.listingUpdate
    images = hit.propertyImages
    fields = {
        "outcode": hit.outcode,
        "bedrooms": _to_int_or_null(hit.bedrooms),
        "bathrooms": _to_int_or_null(hit.bathrooms),
        "display_address": hit.displayAddress,
        "property_sub_type": hit.propertySubType,
        "location": hit.location,
        "price": _nullable_struct(
            price,
            amount=price.amount,
            frequency=price.frequency,
            currency_code=price.currencyCode,
            display_prices=_parse_string_records(
                price.displayPrices, _DISPLAY_PRICE_FIELDS
            ),
        ),
        "listing_update": _nullable_struct(
            update,
            update_reason=update.listingUpdateReason,
            update_date=update.listingUpdateDate,
        ),
        "first_visible_date": hit.firstVisibleDate,
        "commercial": hit.commercial,
        "development": hit.development,
        "students": hit.students,
        "property_images": _nullable_struct(
            images,
            images=_parse_string_records(images.images, _IMAGE_FIELDS),
            main_image_src=images.mainImageSrc,
        ),
    }
    return alias_columns(fields)


def _nullable_struct(source: Column, **fields: Column) -> Column:
    """Build a struct of ``fields`` that is null when ``source`` is null."""
    return when(source.isNotNull(), struct(*alias_columns(fields)))


def _parse_string_records(text: Column, field_map: dict[str, str]) -> Column:
    """Parse a JSON array of objects and rename their string fields. A malformed element does not affect the others."""
    entries = from_json(text, "array<string>")
    source, target = (
        ", ".join(f"{name}: string" for name in names)
        for names in (field_map, field_map.values())
    )
    return transform(entries, lambda entry: from_json(entry, f"struct<{source}>")).cast(
        f"array<struct<{target}>>"
    )


def _to_int_or_null(number: Column) -> Column:
    return when(number == rint(number), number.try_cast("int"))
