"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from rentscope.llm.byte_arrays import iter_texts
from rentscope.llm.components import connected_components
from rentscope.llm.tables import (
    array_literal,
    prepare_for_udf,
    skew_join,
    deduplicate_by_id,
)
from rentscope.scratch import materialise

# Beyond this distance, the Hamming balls of 32-bit segments grow too large to enumerate.
MAX_DISTANCE = 4

_SEED = 42
_SEGMENT_BITS = 32

# Split long texts into chunks at whitespace boundaries to avoid holding all of their words in memory at once.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Text is split on whitespace, with ASCII letters lowercased. A fingerprint bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, so a tie gives 0. A text shorter than one shingle is treated as a single
    shingle. A null or blank text has fingerprint 0 and is matched like any other.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and groups are the connected
    components of these matches. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _groups(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"),
        shingle_words,
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by ``find_near_duplicate_groups``."""
    docs = deduplicate_by_id(docs, "doc_id")
    groups = _groups(docs.select("doc_id", "text"), shingle_words, max_distance)
    duplicates = materialise(groups.filter("doc_id != component_id").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as an unsigned integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.uint64).item()


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, hot_bucket_threshold: int | None = None
) -> DataFrame:
    """Find all (``node``, ``other``) pairs whose distinct ``fingerprint`` values are within ``max_distance`` bits.

    A matching pair must be close in at least one half of the fingerprint, so each half is indexed as a hash table.
    Each fingerprint probes a small Hamming ball around its own half, then checks the full distance to each candidate.

    Near-duplicates create hot buckets, where pairwise comparison would be quadratic. A probe that hits a bucket larger
    than ``hot_bucket_threshold`` therefore also enumerates the other half and joins on the full fingerprint. The
    default threshold is the break-even point of the two strategies. Neither misses a pair, but some are returned twice.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    high = shiftrightunsigned("fingerprint", _SEGMENT_BITS)
    low = col("fingerprint").bitwiseAND(2**_SEGMENT_BITS - 1)
    halves = array(
        *(
            struct(key.alias("key"), rest.alias("rest"))
            for key, rest in ((high, low), (low, high))
        )
    )
    entries = fingerprints.select(
        "node", posexplode(halves).alias("segment", "half")
    ).select("node", "segment", "half.*")
    hash_tables = entries.withColumnsRenamed({"node": "other", "rest": "other_rest"})
    bucket_cols = ["segment", "key"]

    # A pair outside both Hamming balls must differ in more than max_distance bits.
    probe_masks = array_literal(
        [
            _hamming_ball_masks(max_distance // 2),
            _hamming_ball_masks((max_distance - 1) // 2),
        ],
        "array<array<bigint>>",
    )
    probes = (
        entries.withColumn("flip", explode(get(probe_masks, "segment")))
        .filter(_flip_bits("key", "flip") <= col("key"))
        .withColumns(
            {
                "key": _flip_bits("key", "flip"),
                "spare": max_distance - bit_count("flip"),
            }
        )
    )

    bucket_sizes = entries.groupBy(*bucket_cols).count()
    hot_buckets = materialise(
        bucket_sizes.filter(
            col("count")
            > (hot_bucket_threshold or len(_hamming_ball_masks(max_distance)))
        ).select(*bucket_cols)
    )
    pairs = (
        probes.join(
            hash_tables.join(hot_buckets, bucket_cols, "left_anti"), bucket_cols
        )
        .filter(bit_count(_flip_bits("rest", "other_rest")) <= col("spare"))
        .filter((col("flip") != 0) | (col("other_rest") < col("rest")))
        .select("node", "other")
    )
    if hot_buckets.isEmpty():
        return pairs
    rest_masks = array_literal(
        [_hamming_ball_masks(radius) for radius in range(max_distance + 1)],
        "array<array<bigint>>",
    )
    return pairs.union(
        probes.join(hot_buckets, bucket_cols, "left_semi")
        .withColumn("rest_flip", explode(get(rest_masks, "spare")))
        .withColumn("other_rest", _flip_bits("rest", "rest_flip"))
        .filter((col("flip") != 0) | (col("other_rest") < col("rest")))
        .join(hash_tables, [*bucket_cols, "other_rest"])
        .select("node", "other")
    )


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [simhash(text, shingle_words) for text in iter_texts(texts)], np.uint64
            ).view(np.int64)
        )

    fingerprint = simhash_udf(coalesce("text", lit("")).cast("binary"))
    doc_fingerprints = materialise(
        prepare_for_udf(docs).select("doc_id", fingerprint.alias("fingerprint"))
    )
    # Deduplicate before the search, so that each fingerprint is one node however many documents share it.
    nodes = materialise(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    nodes_with_roots = nodes.join(
        connected_components(find_hamming_pairs(nodes, max_distance)), "node", "left"
    )
    components = nodes_with_roots.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return skew_join(doc_fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, has_shingle = [], False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join,
                zip(*(words[shift:] for shift in range(shingle_words)), strict=False),
            )
            words, has_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_shingle:
        yield iter([b" ".join(words)])


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all segment-width bitmasks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(_SEGMENT_BITS)]
    return [
        sum(set_bits)
        for num_bits in range(radius + 1)
        for set_bits in combinations(bits, num_bits)
    ]


def _flip_bits(value_col: str, mask_col: str) -> Column:
    return col(value_col).bitwiseXOR(col(mask_col))
