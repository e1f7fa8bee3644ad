"""Ranks and running totals that scale to arbitrarily large groups."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from rentscope.scratch import materialise

# monotonically_increasing_id stores the row offset in its lower bits and the partition id in its upper bits.
_ROW_OFFSET_BITS = 33


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    stretch: Column | None = None,
) -> DataFrame:
    """Add each weight's running total as ``<name>`` and its group total as ``<name>_total``.

    A plain window would sort each group in a single task. Instead, each group is split into contiguous buckets along
    the sort order. Each bucket is summed independently, then offset by the total of the preceding buckets.

    ``stretch`` is an optional bucket number that must be non-decreasing along ``order_by``. If it is omitted, the
    rows are range-partitioned and the partition id is used.
    """
    if stretch is None:
        df = materialise(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "stretch", spark_partition_id()
            )
        )
        stretch = col("stretch")
    # Wrap the keys in a struct to make the join null-safe.
    df = df.withColumn("stretch", struct(*keys, stretch.alias("stretch_no")))

    bucket_sums = df.groupBy("stretch").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    group_window = Window.partitionBy(*(f"stretch.{key}" for key in keys))
    bucket_offsets = bucket_sums.select(
        "stretch",
        *(
            (
                F.sum(name).over(group_window.orderBy("stretch.stretch_no")) - col(name)
            ).alias(name)
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    return (
        df.join(bucket_offsets, "stretch").withColumns(running_totals).drop("stretch")
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    stretch: Column | None = None,
) -> DataFrame:
    """Add the one-based row number within each group as ``nth`` and the group size as ``nth_total``."""
    return with_running_totals(df, keys, order_by, {"nth": lit(1)}, stretch)


def with_consecutive_keys(
    df: DataFrame, key_column: str, first_key: int
) -> tuple[DataFrame, int]:
    """Assign consecutive surrogate keys in arbitrary order without shuffling the rows. Also return the next key."""
    df = materialise(df.withColumn(key_column, monotonically_increasing_id()))
    partition_id = shiftright(key_column, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(key_column).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    row_counts = dict(df.groupBy(partition_id).count().collect())
    start_keys = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=first_key,
        )
    )
    start_key = get(
        from_json(lit(json.dumps(start_keys)), "array<bigint>"), partition_id
    )
    return df.withColumn(key_column, start_key + row_offset), start_keys[-1]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered by ``nth``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("nth", row_number).filter(col("nth") <= n)
