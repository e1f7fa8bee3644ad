"""Listing text and its two tokenizations: words for display and terms for models."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, lower, regexp_extract_all

_TOKEN_PATTERN = r"\P{IsWhite_Space}+"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

# Runs of two or more letters, numbers and underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def listing_text(feature_list: Column, summary: Column) -> Column:
    """The bullet points and the description as one text; null without a description."""
    return concat(concat_ws(", ", feature_list), lit(" , "), summary)


def pieces(text: Column) -> Column:
    """Split text into tokens on Unicode whitespace, including no-break spaces."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def is_word(token: Column) -> Column:
    """Check whether a token contains a letter or digit."""
    return token.rlike(_LETTER_OR_DIGIT)


def extract_terms(text: Column) -> Column:
    """Extract the lowercased terms of a text, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def parse_stop_words(user_input: str) -> list[str]:
    """Split a user-supplied comma-separated list into trimmed, lowercased stop words."""
    return [entry.strip().lower() for entry in user_input.split(",")]
