"""Tests for token IDs and token counts against the tokenizers library."""

import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentscope.llm import bpe
from rentscope.llm.queries import document_token_counts
from rentscope.llm.token_counts import count_tokens
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000'stredvmlS1²٣.é中😀\u0301",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.Encoder(tokenizer, {})


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    packed_ids = encoder.token_ids(pa.array(texts, pa.string())).to_pylist()
    return [
        [token_id for (token_id,) in struct.iter_unpack("<I", ids)]
        for ids in packed_ids
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_token_ids_match_reference_for_any_batch(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_worker_cache_size_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_ENTRIES", 10)
    cache, text = {}, random_text(0, 200)
    assert encode_texts(bpe.Encoder(tokenizer, cache), [text]) == [
        reference_token_ids(tokenizer, text)
    ]
    assert 0 < len(cache) <= 10


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_document_token_counts_match_reference(
    spark, sample_tables, sample_texts, tokenizer
):
    token_counts = {
        doc_id: len(reference_token_ids(tokenizer, text))
        for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: (doc_id, len(sample_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in token_counts.items()
    }
    assert collect_by_id(document_token_counts(spark, sample_tables)) == expected


@pytest.mark.parametrize("table_entries", [0, 3, 10_000])
def test_edge_case_token_counts_are_independent_of_lookup_table_size(
    spark, tokenizer, table_entries
):
    key_size_boundary_text = " ".join(
        char * length for length in range(6, 19) for char in "a\x00"
    )
    texts = [
        None,
        "",
        " ",
        "it's<|endoftext|> 中文 😀",
        key_size_boundary_text,
        "x" * 50_000,
        random_text(1, 500) * 200,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = with_extra_columns(make_documents_df(spark, rows), "n_tokens", "count")
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]
    actual = map(tuple, count_tokens(docs_df, table_entries=table_entries).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []
    assert count_tokens(make_documents_df(spark, [(1, None)])).collect() == [(1, 0, 0)]
