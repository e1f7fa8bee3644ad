"""Tests for license detection. The license statements are synthetic test data and grant no rights."""

import re

import pytest

from rentscope.llm.license_rules import RULES, LicenseRule
from rentscope.llm.licenses import BASE_PHRASES, scan_licenses
from rentscope.llm.queries import document_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    documents,
    with_extra_columns,
)
from tests.support import get_executed_plan

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0, logo CC BY.": ["cc-by-nc-sa", "cc-by"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "gpl-2.0-or-later",
        "bsd-3-clause",
    ],
    "the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License,"
    " or\n# (at your option) any later version.": ["gpl-3.0-or-later"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "TOUS DROITS RÉSERVÉS. GPLv3": ["reserved", "gpl-3.0"],
    "Er kam mit dem Apache, a general public outcry, acc by, all rights reservedly": [],
}


def reference_words_and_matches(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    return words, [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def build_minimal_match(pattern):
    """Build a string that matches a rule's regex by omitting optional parts and taking each first alternative."""
    pattern = re.sub(r"\[(.)[^]]*]", r"\1", pattern.replace(r"\w+", "word"))
    while "(" in pattern:
        pattern = re.sub(
            r"\(\?:([^()|]*)[^()]*\)(\?|\{0,\d+})?",
            lambda match: "" if match[2] else match[1],
            pattern,
        )
    return re.sub(r".\?", "", pattern.split("|")[0])


def test_sample_documents_match_reference(spark, sample_tables, sample_texts):
    results = collect_by_id(document_licenses(spark, sample_tables))
    assert results.keys() == sample_texts.keys()
    for doc_id, row in results.items():
        words, matches = reference_words_and_matches(sample_texts[doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            first_start,
            last_start,
            ",".join(labels),
        )
        assert (
            set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
            and bool(row.labels) == bool(row.score)
        )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in results.values()
    }


def test_assigns_most_specific_label(spark):
    results = collect_by_id(scan_licenses(documents(spark, LICENSE_STATEMENTS)))
    assert [
        [hit.label for hit in results[doc_id].detections] for doc_id in sorted(results)
    ] == list(LICENSE_STATEMENTS.values())


def test_every_rule_passes_keyword_prefilter_and_matches(spark):
    results = collect_by_id(
        scan_licenses(
            documents(
                spark, [f"x {build_minimal_match(rule.pattern)} x" for rule in RULES]
            )
        )
    )
    labels = [
        [hit.label for hit in results[doc_id].detections] for doc_id in sorted(results)
    ]
    assert len(RULES) > 200 and labels == [[rule.label] for rule in RULES]


@pytest.mark.parametrize(
    ("signatures", "kept"),
    [
        ([("b c", 1), ("a b c d", 1)], [1]),
        ([("b c", 2), ("a b c d", 1)], [0]),
        ([("a b c", 1), ("c d", 2)], [1]),
        ([("a b c", 1), ("c d", 1)], [0, 1]),
        ([("c d", 1), (r"c \w+", 1)], [0]),
        ([("a b", 1), ("c", 2)], [0, 1]),
    ],
)
def test_resolves_overlaps_by_priority_then_containment_then_rule_order(
    spark, signatures, kept
):
    rules = [
        LicenseRule("label", ("c",), pattern, priority)
        for pattern, priority in signatures
    ]
    results = collect_by_id(scan_licenses(documents(spark, ["a b c d", "a b"]), rules))
    assert [hit.rule for hit in results[0].detections] == kept and results[
        1
    ].detections == []


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "...",
        "É_cc\tBY x\xa0cc by 12:cc by",
        "ALL RİGHTS RESERVED",
        "cc by " * 20_000 + "w " * 300_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "cc by")]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "words", "keywords", "numbered", "score"
    )
    results = scan_licenses(docs_df).collect()
    assert len(results) == len(rows)
    for row in results:
        words, matches = reference_words_and_matches(dict(rows)[row.doc_id])
        assert (row.n_words, [(hit.start, hit.label) for hit in row.phrases]) == (
            len(words),
            matches,
        )
        assert len(row.detections) == len(matches)
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_plan_has_no_python_udfs_or_joins_and_tokenizes_once(spark, tiny_tables):
    plan = get_executed_plan(document_licenses(spark, tiny_tables)).split(
        "== Initial Plan =="
    )[0]
    assert not re.search("Python|Arrow|Join", plan) and plan.count("lower(") == 1
