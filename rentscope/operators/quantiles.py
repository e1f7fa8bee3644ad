"""Exact quantiles with linear interpolation.

Unlike Spark's built-in ``percentile``, these operators never collect all of a group's distinct values in one task.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    split,
    when,
)

from rentscope.operators.ranking import with_running_totals

_NUM_BUCKETS = 2_048

# Exceeds the natural log of any finite double, so each value range gets a non-overlapping block of bucket ids.
_LOG_UPPER_BOUND = 710
_BUCKET_IDS_PER_RANGE = 4 * _LOG_UPPER_BOUND * _NUM_BUCKETS


class _ValueRange(NamedTuple):
    """A contiguous range of a sorted column, defined by its min and max values and their zero-based ranks."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    first: int = 0
    last: int | None = None

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this range, or ``None`` if the bounds alone do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def pivots(value: Column, num_bins: int, accuracy: int) -> Column:
    """Return an aggregate that estimates the median of each of ``num_bins`` equal-frequency bins."""
    probabilities = ",".join(str((i + 0.5) / num_bins) for i in range(num_bins))
    return percentile_approx(
        value, split(lit(probabilities), ",").cast("array<double>"), accuracy
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column, ignoring nulls and NaN. A column with no values yields ``None``.

    The first pass counts values in buckets 0.05% wide and shuffles only the counts, which is enough to resolve room
    counts and most rents. Each further pass splits any unresolved target bucket into 2,048 sub-buckets.
    """
    buckets = {
        value_range.column: subranges
        for value_range, subranges in _cut(df, map(_ValueRange, columns)).items()
        if subranges
    }
    positions = {
        name: [Fraction(str(p)) * subranges[-1].last for p in probabilities]
        for name, subranges in buckets.items()
    }
    rank_buckets = {
        (name, rank): _find_bucket_by_rank(buckets[name], rank)
        for name, column_positions in positions.items()
        for position in column_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        bucket
        for (_, rank), bucket in rank_buckets.items()
        if bucket.value_at(rank) is None
    }:
        refined = _cut(df, unresolved)
        rank_buckets = {
            (name, rank): _find_bucket_by_rank(refined.get(bucket, [bucket]), rank)
            for (name, rank), bucket in rank_buckets.items()
        }

    def interpolate(name: str, position: Fraction) -> float:
        lower, upper = (
            rank_buckets[name, rank].value_at(rank)
            for rank in (math.floor(position), math.ceil(position))
        )
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    quantiles = {
        name: [interpolate(name, position) for position in column_positions]
        for name, column_positions in positions.items()
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def grouped_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Compute one row of named quantiles per group from a frequency table of (keys, ``value``, ``row_count``)."""
    ranked = with_running_totals(counts, keys, ["value"], {"rank": col("row_count")})

    def quantile(probability: float) -> Column:
        position = (col("rank_total") - 1) * probability
        lower = F.min(when(col("rank") > floor(position), col("value")))
        upper = F.min(when(col("rank") > ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position % 1)

    return ranked.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def _cut(
    df: DataFrame, value_ranges: Iterable[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each value range into its non-empty buckets, in ascending order, using a single pass over the data."""
    value_ranges = sorted(set(value_ranges))
    columns = [
        col(name).cast("double").alias(name)
        for name in sorted({r.column for r in value_ranges})
    ]
    bucket_expr = coalesce(*(_bucket_id(r, i) for i, r in enumerate(value_ranges)))
    counts = (
        df.unpivot([], columns, "column", "value")
        .groupBy(bucket_expr.alias("bucket"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    buckets = {r: [] for r in value_ranges}
    for bucket_id, low, high, count in sorted(
        row for row in counts.collect() if row.bucket is not None
    ):
        value_range = value_ranges[round(bucket_id / _BUCKET_IDS_PER_RANGE)]
        first_rank = (
            buckets[value_range][-1].last + 1
            if buckets[value_range]
            else value_range.first
        )
        buckets[value_range].append(
            _ValueRange(
                value_range.column, low, high, first_rank, first_rank + count - 1
            )
        )
    return buckets


def _bucket_id(value_range: _ValueRange, range_index: int) -> Column:
    """Return a bucket id that is non-decreasing in the value, or null for values outside the range.

    An unbounded range (a whole column) uses a log scale, which caps the number of buckets regardless of the values.
    """
    value = col("value")
    width = value_range.high - value_range.low
    if math.isinf(width):
        scaled_value = signum(value) * least(log1p(F.abs(value)), lit(_LOG_UPPER_BOUND))
    else:
        scaled_value = (value - value_range.low) / width
    is_in_range = (col("column") == value_range.column) & value.between(
        value_range.low, value_range.high
    )
    return when(
        is_in_range,
        floor(scaled_value * _NUM_BUCKETS) + range_index * _BUCKET_IDS_PER_RANGE,
    )


def _find_bucket_by_rank(buckets: Sequence[_ValueRange], rank: int) -> _ValueRange:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.first) - 1]
