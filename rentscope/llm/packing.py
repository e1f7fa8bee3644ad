"""Packs tokenised documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rentscope.llm.bpe import ID_BYTES, encoder_factory, load_tokenizer
from rentscope.llm.byte_arrays import (
    to_binary_array,
    iter_chunks,
    flat_bytes,
    concat_ranges,
)
from rentscope.llm.packing_plan import PackingPattern, plan_patterns
from rentscope.llm.tables import array_literal, prepare_for_udf, sanitize_text
from rentscope.operators.ranking import with_row_numbers
from rentscope.scratch import materialise

DEFAULT_CAPACITY = 2048

# The planner enumerates up to about capacity^2 / 12 candidate patterns: 5.6 million at this limit.
MAX_CAPACITY = 8192


def tokenize_into_chunks(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of ``capacity`` tokens. The first may be shorter.

    Returns ``doc_id``, ``piece`` (the 0-based chunk index), ``start`` and ``length`` in tokens, and ``token_ids`` as
    little-endian 32-bit integers. A null or empty text yields one chunk containing only ``end_id``. Every row is
    treated as a document, even if its id is null or duplicated.
    """
    create_encoder = encoder_factory(docs.sparkSession, load_tokenizer(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder()
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"], 2**21):
                yield _build_chunk_batch(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    encoder.token_ids(texts),
                    capacity,
                    end_id,
                )
                row_offset += len(texts)

    texts = prepare_for_udf(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, using as few sequences as the planner can.

    Sequences are numbered from 0 and filled contiguously from offset 0. Only the ``length`` histogram is collected to
    the driver. Chunks of equal length are assigned to slots in a deterministic order derived from ``doc_id`` and
    ``piece``, and frequent lengths are salted to avoid skew. Duplicate rows each get their own slot. Existing
    ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Raises ``ValueError`` if a length
    is null or not between 1 and ``capacity``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    chunks = materialise(chunks.drop("sequence_id", "offset"))
    histogram = _length_histogram(chunks, capacity)

    # Number the chunks of each length in salt buckets. Bucket count and bucket size both grow as sqrt(count).
    bucket_counts = array_literal(
        [math.isqrt(count) // 4 + 1 for count in histogram.tolist()], "array<int>"
    )
    salt = pmod(
        xxhash64("doc_id", "piece"), get(bucket_counts, col("length").cast("int"))
    )
    salted = chunks.select("length", salt.alias("salt"), struct("*").alias("row"))
    numbered = with_row_numbers(
        salted, ["length"], ["salt", "row.doc_id", "row.piece"], col("salt")
    )
    slot = _assign_slot(plan_patterns(histogram), histogram, col("length"), col("nth"))
    return numbered.select("row", slot.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, capacity: int = DEFAULT_CAPACITY, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each chunk's slot, with the checksum ``ids_crc32`` replacing ``token_ids`` to avoid shuffling tokens."""
    chunks = tokenize_into_chunks(docs, capacity, tokenizer_path)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    data, offsets = flat_bytes(token_ids)
    ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
    extra_chunks, remainder = np.divmod(np.diff(offsets) // ID_BYTES, capacity)
    doc_index = np.repeat(np.arange(len(doc_ids)), extra_chunks + 1)
    chunk_index = concat_ranges(np.zeros_like(extra_chunks), extra_chunks + 1)
    end = remainder[doc_index] + 1 + chunk_index * capacity
    length = np.minimum(end, capacity)
    chunk_tokens = to_binary_array(
        ids.view(np.uint8), np.append(0, length.cumsum()) * ID_BYTES
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_index),
            chunk_index.astype(np.int32),
            end - length,
            length,
            chunk_tokens.cast(pa.binary()),
        ],
        ["doc_id", "piece", "start", "length", "token_ids"],
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have from 1 to {capacity} tokens"
        )
    return histogram


def _assign_slot(
    patterns: list[PackingPattern],
    histogram: np.ndarray,
    length: Column,
    row_number: Column,
) -> Column:
    """Look up a chunk's planned slot from its length and its 1-based row number among chunks of that length.

    The lookup table stores runs of slots, so its size is only a few times the capacity.
    """
    runs, next_sequence = [], 0
    for contents, repeats in patterns:
        next_offset = 0
        for chunk_length, num_chunks in contents:
            runs.append(
                (
                    chunk_length,
                    next_sequence,
                    next_offset,
                    num_chunks,
                    num_chunks * repeats,
                )
            )
            next_offset += chunk_length * num_chunks
        next_sequence += repeats
    _, first_sequence, first_offset, copies, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = slot_counts.cumsum() - slot_counts
    shorter_chunk_counts = histogram.cumsum() - histogram

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def lookup_slot(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        lengths = lengths.to_numpy()
        global_index = shorter_chunk_counts[lengths] + row_numbers.to_numpy() - 1
        run_index = np.searchsorted(run_starts, global_index, "right") - 1
        repeat_index, copy_index = np.divmod(
            global_index - run_starts[run_index], copies[run_index]
        )
        fields = [
            first_sequence[run_index] + repeat_index,
            first_offset[run_index] + copy_index * lengths,
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_slot(length, row_number)
