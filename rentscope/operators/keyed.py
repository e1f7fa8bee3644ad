"""Deduplication and joins by key that stay parallel under heavy key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from rentscope.session import fits_broadcast, get_shuffle_partitions

_MAX_HOT_KEYS = 1_000

# A hot key's salt buckets are this many times smaller than a partition, so that hashing distributes them evenly.
_SALT_BUCKETS_PER_PARTITION = 16


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(rows, keys, order_by, max_by)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str | None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with one row per key.

    Unless the lookup table is small enough to broadcast, hot keys are salted: their rows are hashed into buckets by
    ``salt_by``, a column that distinguishes them, and the matching lookup row is replicated to each bucket.
    If the keys in ``rows`` are unique, pass ``salt_by=None`` to skip the pass that detects hot keys.
    """
    hot_key_buckets = (
        {}
        if salt_by is None or fits_broadcast(lookup_df)
        else _estimate_salt_buckets(rows, keys)
    )
    if not hot_key_buckets:
        return rows.join(lookup_df, list(keys), how)
    buckets_by_hash = create_map(
        *(
            lit(value).cast("bigint")
            for entry in hot_key_buckets.items()
            for value in entry
        )
    )
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    num_buckets = coalesce(try_element_at(buckets_by_hash, key_hash), lit(1))
    salted_df = rows.withColumn("salt", pmod(xxhash64(salt_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def absent_from(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``known`` (left anti join).

    For a small batch, a large ``known`` is first filtered to the batch's keys, so it is scanned but never shuffled.
    """
    known = known.select(*keys)
    batch_keys = rows.select(*keys)
    if not fits_broadcast(known) and fits_broadcast(batch_keys):
        known = known.join(batch_keys, list(keys), "left_semi")
    return _filter_by_key(rows, known, keys, "left_anti")


def present_in(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``known`` (left semi join)."""
    return _filter_by_key(rows, known.select(*keys), keys, "left_semi")


def get_next_key(
    rows: DataFrame, column: str, write: Callable[[DataFrame], None] | None = None
) -> int:
    """Return the maximum of a key column plus one, or 1 if it has no values.

    If ``write`` is given, the rows are written and the maximum is observed during the write, avoiding an extra pass.
    """
    max_key = F.max(column).alias("highest")
    if write is None:
        result = rows.agg(max_key).first()
    else:
        observation = Observation()
        write(rows.observe(observation, max_key))
        result = observation.get
    return (result["highest"] or 0) + 1


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def _estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets, by key hash, for each key that fills at least half a partition.

    The counts come from an approximate top-k sketch, which takes one pass over the keys and no shuffle.
    """
    top_keys = call_function("approx_top_k", xxhash64(*keys), lit(_MAX_HOT_KEYS))
    total_rows, key_counts = rows.agg(F.count("*"), top_keys).first()
    rows_per_partition = max(
        total_rows / get_shuffle_partitions(rows.sparkSession),
        _SALT_BUCKETS_PER_PARTITION,
    )
    return {
        key_hash: math.ceil(count / rows_per_partition * _SALT_BUCKETS_PER_PARTITION)
        for key_hash, count in key_counts or []
        if count >= rows_per_partition / 2
    }


def _filter_by_key(
    rows: DataFrame, known: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a semi or anti join, structured so that adaptive query execution (AQE) can split a hot key in ``rows``.

    AQE only handles skew if both sides come directly from a shuffle, and a side just grouped by the key does not.
    Adding the key's hash to the join keys forces a separate shuffle for that side.
    """
    if fits_broadcast(known):
        return rows.join(known, list(keys), how).select(*rows.columns)
    left, right = (
        df.withColumn("key_hash", xxhash64(*keys)) for df in (rows, known.distinct())
    )
    return left.join(right, [*keys, "key_hash"], how).select(*rows.columns)
