"""Tests for the query plan properties that determine scalability and fault tolerance on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, when

from rentscope.operators.keyed import absent_from, first_per_key, lookup, present_in
from rentscope.operators.ranking import top_n_per_group
from rentscope.operators.walk_score import estimate_walk_scores
from rentscope.plans.dashboard.extract import dashboard_extract
from rentscope.plans.datasets.tables import latest_batch, listing_tfidf
from rentscope.plans.geography.boroughs import listing_boroughs
from rentscope.plans.geography.pois import load_pois
from rentscope.plans.monitoring.panels import panel_drift_series
from rentscope.plans.monitoring.reports import column_drift, prediction_residuals
from rentscope.plans.store.maintenance import apply_listing_edits
from rentscope.plans.walkability.reports import nearest_pois
from rentscope.plans.walkability.scoring import load_listing_locations
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    run_reference_query,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 90_000, numPartitions=8).select(
        "id", key.alias("key"), rand(1).alias("payload")
    )


def max_partition_fraction(df):
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


def test_lookup_salts_hot_key(spark, skewed):
    with settings(
        spark,
        NO_BROADCAST_CONF
        | SMALL_PARTITIONS_CONF
        | {"spark.sql.adaptive.enabled": "false"},
    ):
        counts_df = (
            skewed.where("key % 2 = 0")
            .groupBy(col("key").cast("int").alias("key"))
            .count()
        )
        unsalted_df = skewed.join(counts_df, "key", "left")
        salted_df = lookup(skewed, counts_df, ["key"], salt_by="id")
        assert (
            max_partition_fraction(unsalted_df) > 1 / 3
            and max_partition_fraction(salted_df) < 2 / 64
        )
        assert_rows_equal(salted_df, unsalted_df)


@pytest.mark.parametrize("keep", [absent_from, present_in])
def test_semi_and_anti_joins_split_skewed_partitions(spark, skewed, keep):
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(
            keep(skewed, skewed.where("id < 10"), ["key"])
        )


@pytest.mark.parametrize(
    "job",
    [dashboard_extract, apply_listing_edits, prediction_residuals, listing_boroughs],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, odd_tables, job):
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            job(spark, odd_tables), run_reference_query(odd_tables, job.__name__)
        )


def test_estimated_scores_are_unchanged_when_skewed_grid_cell_is_salted(
    spark, tiny_tables
):
    is_colocated = col("id") % 3 == 0
    pois_df, listings_df = load_pois(spark, tiny_tables), load_listing_locations(
        spark, tiny_tables
    )
    hotspot = listings_df.first()
    listings_df = listings_df.withColumns(
        {
            c: when(is_colocated, hotspot[c]).otherwise(listings_df[c])
            for c in ("longitude", "latitude")
        }
    )
    baseline = (
        estimate_walk_scores(listings_df, pois_df).select("id", "walk_score").toArrow()
    )
    with settings(spark, NO_BROADCAST_CONF):
        salted_df = estimate_walk_scores(listings_df, pois_df).select(
            "id", "walk_score"
        )
        assert "salt" in get_executed_plan(salted_df)
        assert_rows_equal(salted_df, baseline)


def test_small_batch_anti_join_does_not_shuffle_large_table(spark):
    batch_df = spark.range(2_999_998, 3_000_002)
    new_df = absent_from(batch_df, spark.range(3_000_000), ["id"])
    assert re.search("BroadcastHashJoin .*LeftSemi", get_executed_plan(new_df))
    assert sorted(row.id for row in new_df.collect()) == [3_000_000, 3_000_001]


def test_hot_key_is_reduced_before_shuffle(skewed):
    assert "partial_min_by" in get_executed_plan(first_per_key(skewed, ["key"], "id"))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(top_n_per_group(skewed, ["key"], ["id"], 200)),
    )


@pytest.mark.parametrize(
    "job",
    [
        nearest_pois,
        listing_boroughs,
        listing_tfidf,
        column_drift,
        prediction_residuals,
        panel_drift_series,
    ],
)
def test_plans_need_no_broadcast_cartesian_product_or_single_partition(
    spark, tiny_tables, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(job(spark, tiny_tables))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "job", [nearest_pois, listing_tfidf, column_drift, panel_drift_series]
)
def test_result_can_be_recomputed_after_executor_loss(spark, tiny_tables, job):
    result_df = job(spark, tiny_tables)
    expected = result_df.toArrow()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(result_df, expected)


def test_time_filters_are_pushed_down_and_nested_fields_are_pruned(spark, tiny_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(latest_batch(spark, tiny_tables))
    assert (
        "GreaterThan(extraction_timestamp" in plan
        and "GreaterThan(processing_timestamp" in plan
    )
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert (
        "price:struct<amount:double,frequency:string>" in read_schemas
        and "scores:struct<walk_score:double>" in read_schemas
    )
    assert "summary" not in read_schemas
