"""Exact token counting with a two-tier lookup of pre-token lengths. Pre-tokens are never shuffled."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from rentscope.llm.bpe import ID_BYTES, Encoder, encoder_factory, load_tokenizer
from rentscope.llm.byte_arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    iter_chunks,
    sliding_uint64,
    flat_bytes,
    mix64,
)
from rentscope.llm.tables import prepare_for_udf, sanitize_text

# A key packs the pre-token's bytes and size into two 64-bit words, so distinct pre-tokens never share a key.
_KEY_BYTES = 15
_SAMPLE_TASKS = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_entries: int = 2**17,
    sample_size: int = 8_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``, excluding BOS and EOS tokens.

    The first tier is a broadcast hash table of up to ``table_entries`` pre-tokens, the most frequent in a sample of
    about ``sample_size`` documents. The second is a per-worker cache that falls back to the tokenizer. Both parameters
    affect performance only: counts are exact and texts are never truncated.

    A null or empty text has 0 bytes and 0 tokens. Rows are counted independently, even with null or duplicate ids.
    """
    spark = docs.sparkSession
    create_encoder = encoder_factory(spark, load_tokenizer(tokenizer_path))
    sample = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    broadcast_table = spark.sparkContext.broadcast(
        _build_hash_table(
            _collect_frequent_pre_tokens(sample, create_encoder, table_entries)
        )
    )

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = create_encoder()
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        _count(chunk, broadcast_table.value, encoder)
                        for chunk in iter_chunks(texts)
                    ]
                )
            )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    prepared_docs = prepare_for_udf(docs.select("doc_id", "text"))
    return prepared_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        count_tokens_udf(sanitize_text()).alias("n_tokens"),
    )


def _count(texts: pa.Array, table: np.ndarray, encoder: Encoder) -> np.ndarray:
    data, bounds = flat_bytes(texts)
    split_offsets = encoder.split(data, bounds)
    lengths = _lookup_lengths(table, *_pack_keys(data, split_offsets))
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = _token_lengths(
        to_binary_array(data, split_offsets).take(misses), encoder
    )
    return np.diff(
        np.append(0, lengths.cumsum())[np.searchsorted(split_offsets, bounds)]
    )


def _token_lengths(pre_tokens: pa.Array, encoder: Encoder) -> np.ndarray:
    return (
        pc.binary_length(encoder.encode_pre_tokens(pre_tokens)).to_numpy() // ID_BYTES
    )


def _collect_frequent_pre_tokens(
    sample: DataFrame, create_encoder: Callable[[], Encoder], max_entries: int
) -> pa.Table:
    """Collect the sample's most frequent pre-tokens and their lengths in tokens.

    A fixed number of tasks each send at most ``max_entries`` rows to the driver.
    """

    def aggregate_top_counts(counts: pa.Table) -> pa.Table:
        keys = counts.column_names[:-1]
        totals = (
            counts.group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
            .rename_columns([*keys, "count"])
        )
        return totals.take(
            pc.array_sort_indices(totals["count"], order="descending")[:max_entries]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder()
        top_counts = pa.schema(
            {"pre_token": pa.binary(), "count": pa.int64()}
        ).empty_table()
        for batch in batches:
            for data, bounds in map(flat_bytes, iter_chunks(batch["text"], 2**21)):
                pre_tokens = to_binary_array(data, encoder.split(data, bounds)).cast(
                    pa.binary()
                )
                chunk_counts = pre_tokens.filter(
                    pc.less_equal(pc.binary_length(pre_tokens), _KEY_BYTES)
                ).value_counts()
                top_counts = aggregate_top_counts(
                    pa.concat_tables(
                        [
                            top_counts,
                            pa.table(chunk_counts.flatten(), schema=top_counts.schema),
                        ]
                    )
                )
        for batch in top_counts.to_batches():
            yield batch.add_column(
                1, "length", pa.array(_token_lengths(batch["pre_token"], encoder))
            )

    texts = sample.select(sanitize_text().alias("text")).repartition(_SAMPLE_TASKS)
    return aggregate_top_counts(
        texts.mapInArrow(
            count_partition, "pre_token binary, length bigint, count bigint"
        ).toArrow()
    )


def _pack_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into a two-word key. Oversized pre-tokens get a sentinel size that matches no stored key."""
    words = sliding_uint64(data)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    head = words[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")
    tail = words[starts + 8] & LOW_BYTE_MASKS[:8].take(sizes - 8, mode="clip")
    return head, tail | sizes.view(np.uint64) << 56


def _initial_slots(table: np.ndarray, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return mix64(head + tail * GOLDEN_GAMMA).view(np.int64) & (len(table) - 1)


def _build_hash_table(frequent_pre_tokens: pa.Table) -> np.ndarray:
    """Build a linear-probing hash table with a load factor of at most 0.5. A length of 0 marks an empty slot."""
    entries = np.zeros(
        len(frequent_pre_tokens), [("head", "u8"), ("tail", "u8"), ("length", "u1")]
    )
    entries["head"], entries["tail"] = _pack_keys(
        *flat_bytes(frequent_pre_tokens["pre_token"].combine_chunks())
    )
    entries["length"] = frequent_pre_tokens["length"].to_numpy()
    table = np.zeros(2 << len(entries).bit_length(), entries.dtype)
    slots = _initial_slots(table, entries["head"], entries["tail"])
    while len(entries):
        unique_slots, first_indices = np.unique(slots, return_index=True)
        inserted = first_indices[table["length"][unique_slots] == 0]
        table[slots[inserted]] = entries[inserted]
        entries = np.delete(entries, inserted)
        slots = (np.delete(slots, inserted) + 1) % len(table)
    return table


def _lookup_lengths(
    table: np.ndarray, head: np.ndarray, tail: np.ndarray
) -> np.ndarray:
    """Return the stored length for each key, or 0 if the key is not in the table."""
    lengths = np.zeros(len(head), np.int64)
    pending = np.arange(len(head))
    slots = _initial_slots(table, head, tail)
    while len(pending):
        entries = table.take(slots, mode="wrap")
        matches = (entries["head"] == head) & (entries["tail"] == tail)
        lengths[pending] = entries["length"] * matches
        collisions = np.flatnonzero(~matches & (entries["length"] > 0))
        pending = pending[collisions]
        slots = slots[collisions] + 1
        head = head[collisions]
        tail = tail[collisions]
    return lengths
