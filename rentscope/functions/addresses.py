"""Helpers for lettings site URLs and for dataset URIs in the experiment log."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
)

from rentscope.functions.json_text import parse_strict_json

# URL templates for the lettings site.
SEARCH_URL = (
    "https://lettings.example/api/search?locationIdentifier=OUTCODE%%5E%s"
    "&numberOfPropertiesPerPage=24&radius=10.0&index=%d&channel=RENT"
)
DETAIL_URL = "https://lettings.example/properties/%d"

URI_NOT_FOUND = "URI not found"


def build_search_url(site_code: Column, page_offset: Column) -> Column:
    """Build the URL for one page of a district's search results."""
    return format_string(SEARCH_URL, site_code, page_offset)


def build_detail_url(listing_id: Column) -> Column:
    """Build the URL of a listing's detail page."""
    return format_string(DETAIL_URL, listing_id)


def extract_listing_id(url: Column) -> Column:
    """Extract the listing id from a detail page URL, or null if there is none."""
    return regexp_extract(url, r"/properties/(\d+)", 1).try_cast("bigint")


def extract_site_code(url: Column) -> Column:
    """Extract the district's site code from the URL that a lookup resolved to, or null if there is none."""
    return nullif(
        regexp_extract(url, "(?s)locationIdentifier=OUTCODE%5E(.*)&insId", 1), lit("")
    )


def file_name(url: Column) -> Column:
    """Return the part of the URL after the last slash."""
    return substring_index(url, "/", -1)


def extract_dataset_uri(dataset_source: Column) -> Column:
    """Extract the string field ``uri`` from a logged dataset's JSON metadata, falling back to ``URI_NOT_FOUND``."""
    uri = parse_strict_json(dataset_source, "struct<uri: variant>").uri
    return when(schema_of_variant(uri) == "STRING", uri.cast("string")).otherwise(
        URI_NOT_FOUND
    )


def to_test_split_uri(uri: Column) -> Column:
    """Convert the URI of any split of a dataset to the URI of its test split."""
    return regexp_replace(uri, r"(train|val)\.csv(?=[^/]*\z)", "test.csv")
