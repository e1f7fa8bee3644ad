"""Detect license statements with prioritized regex rules, in one scan using built-in functions and no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat_ws,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from rentscope.functions.basics import evaluate_once
from rentscope.llm.license_rules import RULES, LicenseRule
from rentscope.llm.tables import array_literal
from rentscope.session import ensure_parallelism

# Maps phrases to labels. Every occurrence is reported, regardless of rule matches and overlap resolution.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<label: string, keywords: array<string>, pattern: string, priority: int, place: int>>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched base ``phrases``, rule ``detections`` and ``score``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Both arrays are sorted by position, and
    each element has a ``label``, a ``priority``, and zero-based word offsets ``start`` and ``end`` (exclusive). A
    detection is suppressed by one of higher priority that overlaps it, or one of equal priority that contains it. If
    two have the same span and priority, the one from the earlier rule is kept. The score is the highest detection
    priority divided by the highest rule priority.

    Null or empty text gives zero words, empty arrays and score 0. Rows are processed independently, regardless of id,
    and run time is linear in the length of the text.
    """
    phrase_rules = [
        LicenseRule(label, (max(phrase.split(), key=len),), phrase, 0)
        for phrase, label in base_phrases.items()
    ]
    keywords = array_literal(
        sorted({word for rule in (*rules, *phrase_rules) for word in rule.keywords}),
        "array<string>",
    )
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    tokenized_df = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", words.alias("words")
    )
    keywords_df = tokenized_df.withColumn(
        "keywords", array_intersect("words", keywords)
    )

    # Prefix each word with its index so that word offsets can be parsed from the matched text.
    indexed_text = array_join(
        transform("words", lambda word, index: concat_ws(":", index, word)), " "
    )
    matches_df = keywords_df.withColumn(
        "numbered", when(size("keywords") > 0, indexed_text)
    ).select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        _match_rules(phrase_rules).alias("phrases"),
        evaluate_once(_match_rules(rules), _resolve_overlaps).alias("detections"),
    )
    max_priority = max([1, *(rule.priority for rule in rules)])
    return matches_df.withColumn(
        "score", coalesce(array_max("detections.priority") / max_priority, lit(0.0))
    )


def _match_rules(rules: Sequence[LicenseRule]) -> Column:
    """Return all matches sorted by position, evaluating only the rules that have a keyword in the text."""
    rule_records = [
        rule._asdict()
        | {"pattern": _to_indexed_word_pattern(rule.pattern), "place": rule_index}
        for rule_index, rule in enumerate(rules)
    ]

    def find_matches(rule: Column) -> Column:
        def parse_match(match: Column) -> Column:
            first_index, last_index = (
                substring_index(substring_index(match, " ", side), ":", 1)
                for side in (1, -1)
            )
            return struct(
                first_index.cast("int").alias("start"),
                (last_index.cast("int") + 1).alias("end"),
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
                rule["place"].alias("rule"),
            )

        return transform(
            regexp_extract_all("numbered", rule["pattern"], 0), parse_match
        )

    filtered_rules = F.filter(
        array_literal(rule_records, _RULES_SCHEMA),
        lambda rule: arrays_overlap(rule["keywords"], "keywords"),
    )
    candidate_rules = when(size("keywords") > 0, filtered_rules).otherwise(
        array_literal([], _RULES_SCHEMA)
    )
    return sort_array(flatten(transform(candidate_rules, find_matches)))


def _to_indexed_word_pattern(pattern: str) -> str:
    indexed_pattern = pattern.replace(" ", r"(?: \d++:)").replace(r"\w", "[^ :]")
    return rf"(?<![^ ])\d++:(?:{indexed_pattern})(?![^ ])"


def _resolve_overlaps(matches: Column) -> Column:
    """Return the matches that are not suppressed by another match.

    Each rule starts at most one match per word, so the array distance between overlapping matches is at most the
    longest match length times the number of matching rules. Only that window is searched around each match.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        wins_tiebreak = (_match_length(other) > _match_length(match)) | (
            other["rule"] < match["rule"]
        )
        higher_priority = other["priority"] > match["priority"]
        same_priority = other["priority"] == match["priority"]
        return (higher_priority & overlaps) | (same_priority & contains & wins_tiebreak)

    def drop_suppressed(window_radius: Column) -> Column:
        def is_unsuppressed(match: Column, index: Column) -> Column:
            nearby_matches = F.slice(
                matches,
                greatest(index + 1 - window_radius, lit(1)),
                2 * window_radius + 1,
            )
            return ~exists(nearby_matches, lambda other: suppresses(other, match))

        return F.filter(matches, is_unsuppressed)

    max_match_length = array_max(transform(matches, _match_length))
    return evaluate_once(
        max_match_length * size(array_distinct(matches["rule"])), drop_suppressed
    )


def _match_length(match: Column) -> Column:
    return match["end"] - match["start"]
