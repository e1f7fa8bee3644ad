"""Tests for bit-sliced top-k search against reference SQL and brute force."""

import numpy as np
import pytest

from rentscope.llm.bit_slices import BitSlicedIndex
from rentscope.llm.queries import nearest_embeddings
from rentscope.llm.top_k import top_inner_products
from rentscope.sources.schemas import EMBEDDINGS
from tests.llm.corpora import with_extra_columns
from tests.support import assert_rows_equal, run_reference_query, create_df


def test_sample_vectors_match_reference_sql(spark, sample_tables):
    assert_rows_equal(
        nearest_embeddings(spark, sample_tables),
        run_reference_query(sample_tables, "nearest_embeddings"),
    )


@pytest.mark.parametrize("rows", [1, 4, 64, 333])
@pytest.mark.parametrize(
    ("width", "reach"), [(0, 1), (1, 1), (3, 2**29), (13, 3), (64, 256)]
)
def test_index_matches_brute_force(rows, width, reach):
    rng = np.random.default_rng(rows + width)
    vectors, queries = (
        rng.integers(-reach, reach + 1, (count, width)) for count in (rows, 20)
    )
    eligible_masks = rng.random((20, rows)) < 0.9
    top_k_masks = BitSlicedIndex(vectors).top_rows(queries, eligible_masks, 5)
    for scores, eligible_mask, top_k_mask in zip(
        queries @ vectors.T, eligible_masks, top_k_masks, strict=True
    ):
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable") if eligible_mask[row]
        ][:5]
        assert sorted(expected_rows) == np.flatnonzero(top_k_mask).tolist()


def test_multiple_blocks_with_duplicate_vectors_match_brute_force(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 6)).astype(np.float32)
    matrix[::3] = 2 * matrix[0]
    vectors_df = create_df(spark, EMBEDDINGS, list(enumerate(matrix.tolist())))
    quantized = np.floor(256 * matrix.astype(float)).astype(int)
    expected = []
    for query_id in range(0, 300, 4):
        scores = quantized @ quantized[query_id]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    assert (
        sorted(
            top_inner_products(
                vectors_df, vectors_df.filter("vec_id % 4 = 0"), block_rows=40
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [0.5]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_extra_columns(
        create_df(spark, EMBEDDINGS, rows + list(enumerate(invalid_vectors, 10))),
        "score",
        "levels",
        "nth",
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 256 * 256 - 256),
        (0, 2, 2, 256 * 128),
        (0, 3, 3, 0),
    ]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert top_inner_products(vectors_df.limit(0), vectors_df).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df.limit(0)).collect() == []


def test_large_component_scores_are_exact_or_clamped_to_int64(spark):
    vectors_df = create_df(
        spark,
        EMBEDDINGS,
        [(0, [1.0, 1 / 256]), (1, [2.0**45, 1 / 256]), (2, [-(2.0**45), 0.0])],
    )
    result_df = top_inner_products(vectors_df, vectors_df.filter("vec_id < 2"))
    expected = [
        (0, 1, 1, 2**61 + 1),
        (0, 2, 2, -(2**61)),
        (1, 1, 0, 2**61 + 1),
        (1, 2, 2, -(2**63)),
    ]
    assert sorted(result_df.collect()) == expected
