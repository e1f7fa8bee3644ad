"""Exact top-k inner product search using bit-sliced indexes."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from rentscope.llm.bit_slices import BitSlicedIndex
from rentscope.llm.tables import deduplicate_by_id
from rentscope.operators.ranking import top_n_per_group

# Small enough for the bitmaps of one query batch to fit in the CPU cache.
_QUERIES_PER_STEP = 32


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantised to ``floor(scale * x)``, and the score
    is the exact integer inner product. Ties are broken by the smaller id. A query never matches the vector with its
    own id, and returns all other vectors if there are fewer than ``k``. Shorter vectors are zero-padded.

    A row is dropped if its id or vector is null, or if any component is null, non-finite, or has a scaled magnitude of
    2^62 or more. Scores are clamped to the 64-bit range. Both inputs are deduplicated by id.

    Both sides are hash-partitioned by id into blocks of about ``block_rows`` rows. A task indexes one vector block for
    one query block and emits up to ``k`` rows per query, so neither side is broadcast and duplicate vectors cause no
    skew.
    """
    if k < 1:
        raise ValueError("count must be at least 1")
    num_vector_blocks, num_query_blocks = (
        max(math.ceil(side.count() / block_rows), 1) for side in (vectors, queries)
    )
    vector_blocks = _replicate_to_blocks(
        _quantise(vectors, scale),
        "vector_block",
        num_vector_blocks,
        "query_block",
        num_query_blocks,
    )
    query_blocks = _replicate_to_blocks(
        _quantise(queries, scale),
        "query_block",
        num_query_blocks,
        "vector_block",
        num_vector_blocks,
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(
            block.filter(pc.invert(block["is_query"])),
            block.filter(block["is_query"]),
            k,
        )

    candidates = (
        vector_blocks.withColumn("is_query", lit(False))
        .unionByName(query_blocks.withColumn("is_query", lit(True)))
        .groupBy("vector_block", "query_block")
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_matches = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_matches.select("query_id", col("nth").alias("rank"), "vec_id", "score")


def _quantise(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # This also rejects NaN, which Spark orders above all numbers, and null components, which make the predicate null.
    is_valid = forall(scaled, lambda component: F.abs(component) < 2.0**62)
    quantised = transform(scaled, lambda component: floor(component))
    deduplicated = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id")
    return deduplicated.filter(is_valid).select(
        col("vec_id").cast("bigint"), quantised.alias("levels")
    )


def _replicate_to_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by id hash, and replicate it once per block of the other side."""
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return df.select(
        "*",
        block_id.alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )


def _search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(vectors) and len(queries):
        vectors = vectors.sort_by("vec_id")
        dim = max(
            pc.max(pc.list_value_length(side["levels"])).as_py()
            for side in (vectors, queries)
        )
        (vector_ids, vector_matrix), (query_ids, query_matrix) = (
            _to_ids_and_matrix(side, dim) for side in (vectors, queries)
        )
        index = BitSlicedIndex(vector_matrix)
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(start, start + _QUERIES_PER_STEP)
            query_idx, vector_idx = np.nonzero(
                index.top_rows(
                    query_matrix[batch], query_ids[batch, None] != vector_ids, k
                )
            )
            scores = (
                (
                    query_matrix[batch][query_idx].astype(object)
                    * vector_matrix[vector_idx]
                )
                .sum(axis=1)
                .clip(-(2**63), 2**63 - 1)
            )
            results.append(
                np.array(
                    [query_ids[batch][query_idx], vector_ids[vector_idx], scores],
                    np.int64,
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_ids_and_matrix(vectors: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((len(vectors), dim), np.int64)
    lengths = pc.list_value_length(vectors["levels"]).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        vectors["levels"]
    ).to_numpy()
    return vectors["vec_id"].to_numpy(), matrix
