"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash collisions estimate Jaccard similarity, which is tiny for a short item in a long document even if the document
contains the whole item. Items and documents are therefore partitioned by size, and each pair of partitions uses
signatures long enough for its lowest similarity. See Zhu et al., "LSH Ensemble: Internet-scale domain search", 2016.

Signatures use one permutation hashing: the leading bits of a shingle's hash select its bin, and each bin's minimum is
one LSH band, so a signature of any length takes one pass. See Li, Owen and Zhang, "One permutation hashing", 2012.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from rentscope.llm.byte_arrays import (
    GOLDEN_GAMMA,
    CharacterClassifier,
    iter_chunks,
    flat_bytes,
    mix64,
    concat_ranges,
    hash_slices,
)
from rentscope.llm.tables import (
    prepare_for_udf,
    skew_join,
    limit_arrow_batch_size,
    sanitize_text,
)
from rentscope.operators.ranking import with_running_totals
from rentscope.scratch import materialise


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document is contaminated if it contains at least a ``threshold`` fraction of an item's distinct shingles.
    ``miss_rate`` is the target false negative rate: the probability that a pair exactly at the threshold shares no
    band. The rate is far lower above the threshold. At most ``index_bytes`` of item text, plus one item, is indexed and
    broadcast at a time. A larger benchmark gives the same result but takes several passes over the documents, each of
    which writes only its matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    index_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"invalid settings: {self}")

    def bin_width(self, document_partition: int, item_partition: int) -> int:
        """Return the hash values per bin for a pair of partitions. Partition p holds set sizes of bit length p."""
        min_overlap = math.ceil(self.threshold * 2 ** (item_partition - 1))
        max_union = 2**document_partition + 2**item_partition
        # A shared shingle fails to be its bin's minimum with probability at most max_union / (max_union + num_bins).
        num_bins = max_union * (self.miss_rate ** (-1 / min_overlap) - 1)
        return 2 ** (64 - min(max(math.ceil(math.log2(num_bins)), 1), 64))


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, an array of ``item_id`` and exact ``containment`` sorted by item.

    Words are runs of letters and digits in any script, compared in lowercase. An item's shingles may appear anywhere in
    the document. A document or item that is null or shorter than one shingle matches nothing, and the threshold is
    inclusive. Documents are processed independently, regardless of id or length. Duplicate items are reported once.
    """
    annotated_df = _with_contamination(
        prepare_for_udf(docs.select("doc_id", "text")), items, config
    )
    return annotated_df.select(
        "row.doc_id", sort_array(array_distinct("leaks")).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, unchanged.

    Documents are shuffled only if the benchmark needs several passes and their matches are too large to broadcast.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return (
        _with_contamination(docs, items, config)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _with_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    first_shard, *extra_shards = _split_into_shards(
        items.select(col("item_id").cast("bigint"), sanitize_text().alias("text")),
        config.index_bytes,
    )
    annotated_df = docs.select(
        struct("*").alias("row"),
        _match_items(sanitize_text(), first_shard, config).alias("leaks"),
    )
    if not extra_shards:
        return annotated_df
    extra_matches_df = reduce(
        DataFrame.union,
        (_find_shard_matches(docs, shard, config) for shard in extra_shards),
    )
    matches_by_digest_df = materialise(
        extra_matches_df.groupBy("digest").agg(collect_list("leak").alias("later"))
    )
    joined_df = skew_join(
        annotated_df.withColumn("digest", _text_digest("row.text")),
        matches_by_digest_df,
        "digest",
        "left",
    )
    return joined_df.select(
        "row", coalesce(concat("leaks", "later"), "leaks").alias("leaks")
    )


def _find_shard_matches(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Scan the documents against one shard and return each ``leak`` with the ``digest`` of the document text.

    The digest is used as the join key because ids can be null or duplicated.
    """
    matches_df = docs.select(
        "text", explode(_match_items(sanitize_text(), items, config)).alias("leak")
    )
    return materialise(
        matches_df.select(_text_digest("text").alias("digest"), "leak").distinct()
    )


def _text_digest(column: str) -> Column:
    return unhex(sha2(sanitize_text(column), 256))


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = items.filter(col("text") != "")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    cumulative_df = with_running_totals(
        items.distinct(), [], ["item_id", "text"], {"bytes": octet_length("text")}
    )
    sharded_df = materialise(
        cumulative_df.selectExpr(
            "item_id", "text", f"(bytes - 1) div {shard_bytes} AS shard"
        )
    )
    shard_ids = [row.shard for row in sharded_df.select("shard").distinct().collect()]
    return [sharded_df.filter(col("shard") == shard_id) for shard_id in shard_ids]


def _match_items(text: Column, items: DataFrame, config: ContainmentConfig) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), config.shingle_words)
    )
    match_type = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])

    @arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def match_items_udf(texts: pa.Array) -> pa.Array:
        partitions = [_ItemPartition(**fields) for fields in broadcast_index.value]
        matches = [
            [
                match
                for partition in partitions
                for match in partition.contained_in(shingles, config)
            ]
            for shingles in _iter_shingle_sets(texts, config.shingle_words)
        ]
        return pa.array(matches, pa.list_(match_type))

    return match_items_udf(text)


@dataclass(frozen=True)
class _ItemPartition:
    """Index of similarly sized items. ``shingles`` concatenates their shingle sets; ``keys`` is a sorted copy."""

    number: int
    item_ids: list[int | None]
    starts: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    keys: np.ndarray
    key_items: np.ndarray
    key_leads: np.ndarray

    def contained_in(
        self, doc_shingles: np.ndarray, config: ContainmentConfig
    ) -> list[tuple[int | None, float]]:
        """Return the id and containment of each item that shares a band with a document and passes the exact check."""
        candidates = self._candidates(
            doc_shingles, config.bin_width(len(doc_shingles).bit_length(), self.number)
        )
        if not len(candidates):
            return []
        sizes = self.sizes[candidates]
        candidate_shingles = self.shingles[
            concat_ranges(self.starts[candidates], sizes)
        ]
        in_document = (
            doc_shingles.take(
                doc_shingles.searchsorted(candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        containments = np.add.reduceat(in_document, sizes.cumsum() - sizes) / sizes
        scored = zip(candidates, containments, strict=True)
        return [
            (self.item_ids[idx], containment)
            for idx, containment in scored
            if containment >= config.threshold
        ]

    def _candidates(self, doc_shingles: np.ndarray, bin_width: int) -> np.ndarray:
        signature = doc_shingles[_adjacent_hash_xor(doc_shingles) >= bin_width]
        left = self.keys.searchsorted(signature)
        is_hit = self.keys.take(left, mode="clip") == signature
        if not is_hit.any():
            return left[:0]
        key_indices = concat_ranges(
            left[is_hit],
            self.keys.searchsorted(signature[is_hit], "right") - left[is_hit],
        )
        return np.unique(
            self.key_items[key_indices[self.key_leads[key_indices] >= bin_width]]
        )


def _build_index(items: pa.Table, shingle_words: int) -> list[dict]:
    """Build the fields of each ``_ItemPartition`` as a plain dict that workers can deserialize without this package."""
    items_by_partition: dict[int, list] = {}
    shingle_sets = _iter_shingle_sets(items["text"].combine_chunks(), shingle_words)
    for item_id, shingles in zip(
        items["item_id"].to_pylist(), shingle_sets, strict=True
    ):
        if len(shingles):
            items_by_partition.setdefault(len(shingles).bit_length(), []).append(
                (item_id, shingles)
            )

    index = []
    for partition_id, partition_items in items_by_partition.items():
        item_ids, shingle_sets = zip(*partition_items, strict=True)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        sort_order = np.argsort(shingles)
        partition = _ItemPartition(
            number=partition_id,
            item_ids=list(item_ids),
            starts=sizes.cumsum() - sizes,
            sizes=sizes,
            shingles=shingles,
            keys=shingles[sort_order],
            key_items=np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[
                sort_order
            ],
            key_leads=np.concatenate(
                [_adjacent_hash_xor(hashes) for hashes in shingle_sets]
            )[sort_order],
        )
        index.append(vars(partition))
    return index


def _adjacent_hash_xor(shingles: np.ndarray) -> np.ndarray:
    """XOR each hash in a sorted array with its predecessor. The first hash gets the maximum 64-bit value.

    A hash is the minimum of its bin if its XOR is at least the bin width.
    """
    xors = np.full_like(shingles, 2**64 - 1)
    xors[1:] = shingles[1:] ^ shingles[:-1]
    return xors


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as a sorted array of 64-bit hashes."""
    word_char_classifier = CharacterClassifier(
        lambda character: unicodedata.category(character)[0] in "LMN"
    )
    for chunk in iter_chunks(texts):
        data, offsets = flat_bytes(pc.utf8_lower(chunk))
        in_word = word_char_classifier.of_bytes(data).view(bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        shingles = word_hashes = hash_slices(data, starts, ends - starts)
        for shift in range(1, shingle_words):
            shingles = shingles[:-1] * GOLDEN_GAMMA + word_hashes[shift:]
        shingles = mix64(shingles)
        word_offsets = np.searchsorted(starts, offsets).tolist()
        for start, end in zip(word_offsets[:-1], word_offsets[1:], strict=True):
            text_shingles = np.sort(
                shingles[start : max(end - shingle_words + 1, start)]
            )
            yield text_shingles[_adjacent_hash_xor(text_shingles) > 0]
