"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from rentscope.llm.prefix_doubling import find_duplicate_windows
from rentscope.llm.queries import repeated_passages
from rentscope.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    NO_BROADCAST_OR_COALESCE_CONF,
    collect_by_id,
    make_documents_df,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support import settings


def iter_duplicate_windows(texts, window_size):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                yield doc_id, start
            seen.add(data[start : start + window_size])


def brute_force_remove_repeats(texts, window_size):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    duplicate_masks = {doc_id: bytearray(len(data)) for doc_id, data in encoded.items()}
    for doc_id, start in iter_duplicate_windows(texts, window_size):
        duplicate_masks[doc_id][start : start + window_size] = b"\1" * window_size
    return {
        doc_id: (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", duplicate_masks[doc_id])],
            b"".join(
                data[slice(*run.span())]
                for run in re.finditer(b"\0+", duplicate_masks[doc_id])
            ),
        )
        for doc_id, data in encoded.items()
    }


def test_sample_documents_match_brute_force(spark, sample_tables, sample_texts):
    expected = {
        doc_id: (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained_bytes in brute_force_remove_repeats(
            sample_texts, 100
        ).values()
    }
    assert sum(0 < row[2] < row[1] for row in expected.values()) > 10
    assert collect_by_id(repeated_passages(spark, sample_tables)) == expected


def test_handles_window_boundaries_overlaps_skew_and_edge_case_rows(spark):
    passage = random_text("passage", 60)
    long_text = random_text("long", 40_000)
    texts = [
        *(None, "", "short", "short"),
        *(
            f"<{passage[:100]}>",
            f"[{passage[:99]}]",
            f"({passage[:100]})",
            passage[:100],
        ),
        *(
            random_text(1, 9) + passage[200:260],
            passage[260:320] + random_text(2, 9),
            passage[200:320],
        ),
        *("a" * 100, "a" * 101, "ab" * 100_000, "é" * 50 + "é", "é" * 50 + "è"),
        *(long_text, long_text[:100_000] + "!" + long_text[100_000:] + long_text[:150]),
        *(
            f"{random_text(i, 12)} {passage[: 60 + i]} {random_text(-i, 12)}"
            for i in range(10, 200)
        ),
        *[random_text("copy", 80)] * 200,
    ]
    texts_by_id = {3 * i - 20: text for i, text in enumerate(texts)}
    rows = [*reversed(texts_by_id.items()), (-8, texts_by_id[-8]), (None, passage)]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "bytes", "origin", "start", "spans", "kept"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert collect_by_id(
            remove_duplicate_substrings(docs_df)
        ) == brute_force_remove_repeats(texts_by_id, 100)


@pytest.mark.parametrize("size", [2, 15])
def test_random_two_letter_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(100)]
    assert collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), size)
    ) == brute_force_remove_repeats(dict(enumerate(texts)), size)


def test_prefix_doubling_from_single_byte_seeds_matches_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)] + [
        "a" * 70
    ]
    segments_df = documents(spark, texts).selectExpr(
        "doc_id", "0 AS origin", "CAST(text AS binary) AS bytes"
    )
    actual = find_duplicate_windows(segments_df, 11, seed_bytes=1).collect()
    assert sorted(actual) == list(iter_duplicate_windows(dict(enumerate(texts)), 11))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
