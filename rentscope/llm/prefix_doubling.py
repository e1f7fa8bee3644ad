"""Distributed prefix doubling: ranks suffixes by increasingly long prefixes, with one Spark sort per round.

Suffixes share a rank at depth d if their first d bytes are equal. The ranks at a position and at an offset from it
form a pair, and sorting the pairs gives the ranks at up to twice the depth. Suffixes with a unique rank are
discarded. See Manber and Myers, "Suffix arrays", 1993, and Dementiev et al., "Better external memory suffix array
construction", 2008. Only equality matters here, so a group's rank is the position of its first member.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    when,
    xxhash64,
)

from rentscope.llm.tables import checkpoint_iteration
from rentscope.session import get_shuffle_partitions

_PAIR_COLUMNS = ["head", "tail"]

# A pair is a hot key if it has at least this many rows in a sample of four times as many per shuffle partition.
# This limits hot keys to about four per partition, regardless of data size.
_HOT_KEY_SAMPLE_ROWS = 16


def find_duplicate_windows(
    segments: DataFrame, window_bytes: int, seed_bytes: int = 32
) -> DataFrame:
    """Return the ``doc_id`` and ``start`` of each byte window in ``segments`` that duplicates an earlier one.

    ``segments`` has ``doc_id``, and ``bytes`` starting at offset ``origin`` of that document. No two segments may
    contain the same window of a document. Initial ranks are 64-bit hashes of prefixes of at most ``seed_bytes``.
    """
    depths = [window_bytes, (window_bytes + 1) // 2]
    while depths[-1] > seed_bytes:
        depths.append((depths[-1] + 1) // 2)
    first_offset, *later_offsets = (
        next_depth - depth for depth, next_depth in pairwise(reversed(depths))
    )

    # Global positions come from laying out the segments in corpus order, each in a fixed-size slot.
    sorted_segments = segments.filter(length("bytes") >= window_bytes).orderBy(
        "doc_id", "origin"
    )
    slots = checkpoint_iteration(
        sorted_segments.withColumn("slot", monotonically_increasing_id())
    )
    slot_bytes = slots.agg(F.max(length("bytes"))).first()[0] or window_bytes
    slot = expr(f"position div {slot_bytes}")

    pairs = _build_seed_pairs(
        slots, slot_bytes, window_bytes, depths[-1], first_offset, later_offsets
    )
    for offset in later_offsets:
        tail_rank = first("rank").over(
            Window.partitionBy(slot).orderBy("position").rangeBetween(offset, offset)
        )
        next_pairs = _rank_duplicate_suffixes(pairs).select(
            "position", col("rank").alias("head"), tail_rank.alias("tail")
        )
        pairs = checkpoint_iteration(next_pairs.filter(col("tail").isNotNull()))

    duplicates = (
        _rank_duplicate_suffixes(pairs)
        .filter(col("position") > col("rank"))
        .select("position", slot.alias("slot"))
    )
    start = (col("origin") + col("position") % slot_bytes).cast("int")
    return duplicates.join(slots, "slot").select("doc_id", start.alias("start"))


def _build_seed_pairs(
    slots: DataFrame,
    slot_bytes: int,
    window_bytes: int,
    depth: int,
    offset: int,
    later_offsets: list[int],
) -> DataFrame:
    """Build the first round's hash pairs, only at the positions that later rounds need."""
    shifts = {0}
    for later_offset in later_offsets:
        shifts |= {shift + later_offset for shift in shifts}
    last_window_start = length("bytes") - window_bytes
    positions = array_distinct(
        concat(
            *(
                sequence(lit(shift), last_window_start + shift)
                for shift in sorted(shifts)
            )
        )
    )
    return slots.select("slot", "bytes", explode(positions).alias("at")).select(
        (col("slot") * slot_bytes + col("at")).alias("position"),
        xxhash64(substring("bytes", col("at") + 1, depth)).alias("head"),
        xxhash64(substring("bytes", col("at") + 1 + offset, depth)).alias("tail"),
    )


def _rank_duplicate_suffixes(pairs: DataFrame) -> DataFrame:
    """Sort by pair and return the ``position`` and new ``rank`` of every non-unique suffix.

    To avoid skew, rows with a hot key get their rank from a broadcast aggregate and are spread across all tasks.
    """
    with_hot_ranks = pairs.join(
        broadcast(_rank_hot_pairs(pairs)), _PAIR_COLUMNS, "left"
    )
    is_hot = col("hot_rank").isNotNull()
    pair_window = Window.partitionBy(*_PAIR_COLUMNS, when(is_hot, col("position")))
    ranked = with_hot_ranks.select(
        "position",
        coalesce("hot_rank", F.min("position").over(pair_window)).alias("rank"),
        (is_hot | (count("*").over(pair_window) > 1)).alias("shared"),
    )
    return ranked.filter("shared").drop("shared")


def _rank_hot_pairs(pairs: DataFrame) -> DataFrame:
    sample_rows = 4 * _HOT_KEY_SAMPLE_ROWS * get_shuffle_partitions(pairs.sparkSession)
    sample = pairs.sample(min(sample_rows / max(pairs.count(), 1), 1.0), seed=0)
    hot_keys = checkpoint_iteration(
        sample.groupBy(*_PAIR_COLUMNS)
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_ROWS)
    )
    return (
        pairs.join(broadcast(hot_keys), _PAIR_COLUMNS, "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min("position").alias("hot_rank"))
    )
