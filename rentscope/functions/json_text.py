"""Strict parsing of JSON from external sources."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when, xxhash64

from rentscope.functions.basics import evaluate_once, finite_or_null

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the whole string is exactly one JSON value.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an envelope that ends with a
    checksum of the text. The parser only reaches the checksum if the text is complete and has no trailing content.
    """
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"items":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    return evaluate_once(
        from_json(
            envelope, f"items array<{data_type}>, seal bigint", STRICT_JSON_OPTIONS
        ),
        lambda parsed: when(
            (parsed["seal"] == checksum) & (size(parsed["items"]) == 1),
            get(parsed["items"], 0),
        ),
    )


def parse_json_number(text: Column) -> Column:
    """Parse ``text`` as a JSON number, returning null if it is invalid or not finite."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
