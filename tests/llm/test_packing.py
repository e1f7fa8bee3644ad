"""Tests for sequence packing. Plans are checked against efficiency bounds, and packed chunks by a round trip."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentscope.llm.bpe import load_tokenizer
from rentscope.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    pack_chunks,
    build_packing_manifest,
)
from rentscope.llm.packing_plan import (
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_patterns,
)
from rentscope.llm.queries import packed_documents
from tests.llm.corpora import make_documents_df, random_text, with_extra_columns
from tests.support import create_df
from tests.support import settings as session_settings


def count_contiguous_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_allocates_exactly_one_slot_per_chunk(counts):
    slots_by_length = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(
            length * copies for length, copies in pattern
        ) <= len(counts)
        for length, copies in pattern:
            slots_by_length[length] += copies * repeats
    assert slots_by_length == Counter(dict(enumerate(counts, 1)))


def test_least_squares_recovers_known_repeat_counts():
    histogram = np.bincount(
        [10, 6, 4] * 700 + [8, 7, 5] * 300 + [20] * 50 + [11, 9] * 20
    )
    candidates = enumerate_exact_patterns(histogram)
    assert (candidates.sum(axis=0) == 20).all()
    repeats = fit_repeat_counts(candidates, histogram)
    fitted_histogram = sum(np.bincount(lengths, repeats, 21) for lengths in candidates)
    assert repeats.min() >= 0 and fitted_histogram[1:] == pytest.approx(
        histogram[1:], abs=0.01
    )


def test_pattern_packing_outperforms_best_fit_on_adversarial_input():
    # Best-fit packing alone pairs up the length-4 chunks and needs 1,167 sequences.
    histogram = np.bincount([4, 3, 3] * 1000, minlength=11)
    assert sum(repeats for _, repeats in plan_patterns(histogram)) == 1000


@pytest.mark.parametrize("documents", [1_000, 3_000_000])
def test_typical_lengths_need_minimal_padding(documents):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.1, documents).astype(int) % 2048 + 1
    )
    num_sequences = sum(
        repeats for _, repeats in plan_patterns(np.bincount(lengths, minlength=2049))
    )
    assert num_sequences <= 1.005 * lengths.sum() / 2048 + 1


def test_packs_sample_documents(spark, sample_tables, sample_texts):
    tokenizer, expected = load_tokenizer(), []
    for doc_id, text in sample_texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_df = packed_documents(spark, sample_tables)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    chunks = packed_df.collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert count_contiguous_sequences(chunks, 2048) <= math.ceil(
        1.005 * sum(chunk.length for chunk in chunks) / 2048
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "中文<|endoftext|>",
        random_text(0, 20_000),
        *["copy"] * 300,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    chunks_df = tokenize_into_chunks(
        with_extra_columns(make_documents_df(spark, rows), "piece", "length"),
        capacity=16,
    )
    packed_df = pack_chunks(
        with_extra_columns(
            chunks_df, "offset", "nth", "salt", "row", "place", "stretch"
        ),
        capacity=16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_chunks = packed_df.collect()
    assert (
        count_contiguous_sequences(packed_chunks, 16) == len(sequences)
        and packed_chunks[0].nth == "extra"
    )

    tokenizer = load_tokenizer()
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.piece):
        assert chunk.piece == 0 or chunk.length == 16
        actual[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert actual == expected


def test_packing_is_independent_of_partition_count(spark):
    def pack_with_partitions(num_partitions):
        chunks_df = spark.range(0, 3_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "0 AS piece"
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return sorted(
                pack_chunks(
                    chunks_df.withColumn("length", chunks_df.doc_id % 7 + 1), capacity=8
                ).collect()
            )

    assert pack_with_partitions(3) == pack_with_partitions(20)


def test_empty_input_returns_empty_manifest(spark):
    assert build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(1, 0, 17), (2, 0, None), (3, 0, 16)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, capacity=16)
