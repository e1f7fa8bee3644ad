"""Validate the JSON bodies of prediction service requests and parse them into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    inline,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from rentscope.functions.basics import all_of, evaluate_once, is_true
from rentscope.functions.json_text import parse_json_number, parse_strict_json
from rentscope.functions.rent import PRICE_CATEGORIES
from rentscope.models.features import FEATURES

# The fields that each endpoint's records must have.
REQUIRED_FIELDS = {
    "predict": FEATURES,
    "batch_predict": FEATURES,
    "walk_score": ("longitude", "latitude"),
    "category": ("category",),
}
PREDICTION_ENDPOINTS = ("predict", "batch_predict")
REJECTED_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, body string, reason string"

_RAW_RECORD_SCHEMA = (
    f"struct<{', '.join(f'{name}: string' for name in (*FEATURES, 'category'))}>"
)


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, adding typed ``records`` if it is valid or a rejection ``reason`` if not.

    The transformation is stateless, so it works in both batch and streaming queries.
    """
    endpoint, body = col("endpoint"), col("body")
    is_batch = endpoint == "batch_predict"
    json_array = when(is_batch, body).otherwise(concat(lit("["), body, lit("]")))
    parsed_records = transform(
        parse_strict_json(json_array, f"array<{_RAW_RECORD_SCHEMA}>"), _cast_record
    )

    def validate(records: Column) -> Column:
        reason = (
            when(~is_true(endpoint.isin(*REQUIRED_FIELDS)), "unknown endpoint")
            .when(body.isNull(), "no body")
            .when(
                records.isNull() | (~is_batch & (size(records) != 1)),
                "not JSON of the expected shape",
            )
            .when(
                ~forall(records, lambda record: _has_required_fields(record, endpoint)),
                "missing or invalid field",
            )
        )
        return struct(
            when(reason.isNull(), records).alias("records"), reason.alias("reason")
        )

    return requests.select("*", inline(array(evaluate_once(parsed_records, validate))))


def accepted_records(validated_requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per record, with a zero-based ``record_no``."""
    keys = ("request_id", "received_at", "endpoint")
    records = validated_requests.select(
        *keys, posexplode("records").alias("record_no", "record")
    )
    return records.select(*keys, "record_no", "record.*")


def rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their body and rejection reason."""
    return validated_requests.filter(col("reason").isNotNull()).drop("records")


def request_body() -> Column:
    """Serialise a row's features as the JSON body of a prediction request."""
    return to_json(struct(*(col(name).cast("double").alias(name) for name in FEATURES)))


def _cast_record(record: Column) -> Column:
    category = when(record.category.isin(*PRICE_CATEGORIES), record.category)
    return struct(
        *(parse_json_number(record[name]).alias(name) for name in FEATURES),
        category.alias("category"),
    )


def _has_required_fields(record: Column, endpoint: Column) -> Column:
    return all_of(
        (endpoint != name) | all_of(record[field].isNotNull() for field in fields)
        for name, fields in REQUIRED_FIELDS.items()
    )
