"""Exact substring deduplication: removes byte sequences that occur earlier in the corpus.

See Lee et al., "Deduplicating training data makes language models better", 2022.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    length,
    lit,
    sort_array,
    struct,
)

from rentscope.llm.byte_arrays import iter_texts
from rentscope.llm.prefix_doubling import find_duplicate_windows
from rentscope.llm.tables import (
    prepare_for_udf,
    checkpoint_iteration,
    deduplicate_by_id,
)
from rentscope.llm.tiles import find_candidate_runs

MAX_WINDOW_BYTES = 4096


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one, overlaps included. Substrings
    are compared as UTF-8 bytes of the original input and never span documents. Returns ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans as an array of ``start`` and exclusive ``end``, and the ``kept`` bytes. A span boundary
    may split a character, so ``kept`` is binary. Null text is treated as empty, and text shorter than ``min_bytes`` is
    unchanged. Rows with a null id are dropped, and the rest are deduplicated by id.

    Ranking every suffix would shuffle dozens of times the corpus size per round. Two filter passes therefore first
    discard unique suffixes and let duplicate tiles share the ranks of their first occurrence. Prefix doubling ranks
    the rest.
    """
    if not 2 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {MAX_WINDOW_BYTES}")
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id").select(
        col("doc_id").cast("bigint"),
        lit(0).alias("origin"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    coarse_runs = find_candidate_runs(
        prepare_for_udf(texts), min_bytes, max(min_bytes // 3, 1)
    )
    candidate_segments = _extract_run_segments(
        texts,
        _merge_runs(coarse_runs.filter("NOT repeated"), ["doc_id", "origin"], 0),
        min_bytes,
    )
    fine_runs = find_candidate_runs(candidate_segments, min_bytes, min_bytes * 5 // 6)
    duplicate_windows = find_duplicate_windows(
        _extract_run_segments(
            candidate_segments, fine_runs.filter("NOT repeated"), min_bytes
        ),
        min_bytes,
    )

    duplicate_runs = (
        coarse_runs.union(fine_runs)
        .filter("repeated")
        .select("doc_id", "start", "windows")
    )
    merged_runs = _merge_runs(
        duplicate_runs.union(duplicate_windows.withColumn("windows", lit(1))),
        ["doc_id"],
        min_bytes - 1,
    )
    removed_spans = checkpoint_iteration(
        _runs_to_byte_spans(merged_runs, ["doc_id"], min_bytes)
    )
    spans = coalesce("spans", array().cast(removed_spans.schema["spans"].dataType))
    return texts.join(removed_spans, "doc_id", "left").select(
        "doc_id",
        length("bytes").cast("bigint").alias("n_bytes"),
        spans.alias("removed"),
        arrow_udf(_remove_spans, "binary")("bytes", spans).alias("kept"),
    )


def _merge_runs(runs: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Merge disjoint runs of windows that share ``keys`` and are separated by at most ``max_gap`` windows."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    end = col("start") + col("windows")
    starts_new_run = col("start") - lag(end).over(window_spec) > max_gap
    return (
        runs.withColumn("apart", starts_new_run)
        .withColumn("run", count_if("apart").over(window_spec))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max(end) - F.min("start")).alias("windows"),
        )
    )


def _runs_to_byte_spans(
    runs: DataFrame, keys: list[str], window_bytes: int
) -> DataFrame:
    """Group runs of windows by ``keys`` and collect the sorted byte ``spans`` they cover."""
    span = struct(
        "start", (col("start") + col("windows") + window_bytes - 1).alias("end")
    )
    return runs.groupBy(*keys).agg(sort_array(collect_list(span)).alias("spans"))


def _extract_run_segments(
    segments: DataFrame, runs: DataFrame, window_bytes: int
) -> DataFrame:
    """Extract the bytes covered by each run of windows as a separate segment."""
    join_keys = ["doc_id", "origin"]
    joined = segments.join(
        _runs_to_byte_spans(runs, join_keys, window_bytes), join_keys
    )
    return checkpoint_iteration(
        joined.mapInArrow(_slice_batches, "doc_id bigint, origin int, bytes binary")
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(
            iter_texts(batch["bytes"]),
            batch["origin"].to_pylist(),
            _iter_span_bounds(batch["spans"]),
            strict=True,
        )
        slices = [
            text[start - origin : end - origin]
            for text, origin, bounds in rows
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        doc_ids = batch["doc_id"].take(batch["spans"].value_parent_indices())
        origins = batch["spans"].flatten().field("start")
        yield pa.record_batch(
            [doc_ids, origins, pa.array(slices, pa.binary())],
            ["doc_id", "origin", "bytes"],
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduplicated = (
        b"".join(
            text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None], strict=True)
        )
        for text, bounds in zip(
            iter_texts(texts), _iter_span_bounds(spans), strict=True
        )
    )
    return pa.array(deduplicated, pa.binary())


def _iter_span_bounds(spans: pa.Array) -> Iterator[list[int]]:
    """Yield each row's spans as a flat list: ``[start, end, start, end, ...]``."""
    bounds = np.column_stack(
        [field.to_numpy() for field in spans.flatten().flatten()]
    ).ravel()
    offset = 0
    for count in spans.value_lengths().to_pylist():
        yield bounds[offset : offset + 2 * count].tolist()
        offset += 2 * count
