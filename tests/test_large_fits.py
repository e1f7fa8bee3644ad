"""Tests for partitioning and estimator settings when fitting models on large tables."""

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from rentscope.models import fitting
from tests.support import settings


def make_listings_df(spark, num_rows, num_partitions):
    """Build synthetic listings, a third of which share the same coordinates."""
    df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id AS record_id", "if(id % 3 = 0, 0, id) AS home"
    )
    coordinate_exprs = (
        "hash(home) / 1e9 AS longitude",
        "hash(home, 1) / 1e9 AS latitude",
    )
    return df.selectExpr(
        "record_id",
        "home % 5 AS bedrooms",
        *coordinate_exprs,
        "double(home % 35) AS price",
    )


def test_large_table_partitions_are_balanced_clustered_and_deterministic(spark):
    def get_partition_stats(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            df = fitting.repartition_deterministically(
                make_listings_df(spark, 120_000, num_partitions), ["record_id"], 120_000
            )
            df = df.withColumns(
                {"task": spark_partition_id(), "place": monotonically_increasing_id()}
            )
            order_checksum = bit_xor(xxhash64("place", "record_id"))
            bedroom_range = F.max("bedrooms") - F.min("bedrooms")
            return sorted(
                df.groupBy("task")
                .agg(count("*"), bedroom_range, order_checksum)
                .collect()
            )

    _, sizes, bedroom_ranges, _ = zip(*(stats := get_partition_stats(3)))
    assert sizes == (15_000,) * 8 and max(bedroom_ranges) <= 1
    assert stats == get_partition_stats(7)


def test_partition_count_grows_only_when_partitions_are_full():
    assert [
        fitting.get_num_partitions(num_rows)
        for num_rows in (0, 60_000, 1_600_000, 9_600_000)
    ] == [1, 6, 12, 24]


def test_shallow_forest_disables_node_id_cache_without_changing_predictions(spark):
    df = make_listings_df(spark, 600, 2)
    regressor = fitting.forest(1, 3, fitting.TreeParams(4, 16, 2))
    assert not fitting.forest(1).getCacheNodeIds() and not regressor.getCacheNodeIds()
    uncached_predictions, cached_predictions = (
        fitting.fit(df, ["bedrooms", "latitude"], estimator).transform(df).collect()
        for estimator in (regressor, regressor.copy().setCacheNodeIds(True))
    )
    assert uncached_predictions == cached_predictions
