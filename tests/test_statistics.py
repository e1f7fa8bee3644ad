"""Tests for quantiles, ranking, profiling and sketches, checked against NumPy and hand-written cases."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, exp, lit, rand, randn, when

from rentscope.operators import profiling
from rentscope.operators.dashboards import (
    RentRange,
    get_full_rent_range,
    filter_by_rent_range,
    with_colour_value,
)
from rentscope.operators.drift import compute_column_drift, approx_ks_statistics
from rentscope.operators.outliers import filter_by_zscore, filter_by_quantile
from rentscope.operators.quality import compute_performance_by_side
from rentscope.operators.quantiles import exact_quantiles
from rentscope.operators.ranking import with_running_totals
from rentscope.operators.series import aggregate_by_month
from rentscope.plans.dashboard.word_cloud import approx_top_words
from rentscope.plans.exploration.statistics import (
    approx_distinct_listings,
    approx_listing_quantiles,
)
from rentscope.plans.monitoring.reports import approx_column_drift
from tests.support import run_reference_query, create_df, query_duckdb, settings

RUN_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
QUANTILES = [0, 0.0001, 0.1, 0.25, 1 / 3, 0.5, 0.99, 1]


@pytest.mark.parametrize("size", [1, 2, 7, 500, 501, 1_500, 400_000])
def test_exact_quantiles_match_numpy(spark, size):
    df = spark.range(size).select(
        exp(randn(1) * 5).alias("spread"),
        when(rand(2) < 1 / 3, 0.5).otherwise(rand(3)).alias("hot"),
        (col("id") % 3).alias("few"),
        col("id").alias("sorted"),
    )
    arrow_table = df.toArrow()
    for column, actual in exact_quantiles(df, df.columns, QUANTILES).items():
        assert actual == pytest.approx(
            np.quantile(arrow_table[column].to_numpy(), QUANTILES), rel=1e-10
        )


def test_quantiles_of_extreme_and_nearly_equal_values(spark):
    values = [
        -math.inf,
        -1e308,
        -5e-324,
        0.0,
        5e-324,
        1e-300,
        1e-9,
        *(1 + i * 2**-52 for i in range(8)),
        1e308,
    ]
    df = create_df(spark, "x double", [(value,) for value in (*values, math.inf)])
    assert exact_quantiles(df, ["x"], [i / 16 for i in range(17)]) == {
        "x": [*values, math.inf]
    }


def test_quantiles_skip_missing_values(spark):
    df = create_df(
        spark,
        "a double, b double",
        [(1.0, None), (math.nan, None), (None, None), (3.0, None)],
    )
    assert exact_quantiles(df, ["a", "b"], [0.5]) == {"a": [2.0], "b": [None]}
    assert filter_by_quantile(df, ["a", "b"]).count() == 0


def test_running_totals_handle_multiple_partitions_and_null_keys(spark):
    df = spark.range(3_000).select("id", when(col("id") % 3 > 0, "hot").alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_pdf = with_running_totals(
            df, ["key"], [desc("id")], {"sum": col("id")}
        ).toPandas()
    actual_pdf = actual_pdf.sort_values("id", ascending=False)
    groups = actual_pdf.groupby("key", dropna=False).id
    assert len(actual_pdf) == 3_000
    assert (actual_pdf["sum"] == groups.cumsum()).all() and (
        actual_pdf.sum_total == groups.transform("sum")
    ).all()


def test_constant_column_has_undefined_zscore_slope_and_correlation(spark):
    df = spark.range(0, 999, numPartitions=7).select(lit(0.1).alias("price"), "id")
    assert filter_by_zscore(df).count() == 0
    regressions = {
        row.x_name: row
        for row in profiling.fit_linear_regressions(
            df, [("price", "id"), ("id", "price")]
        ).collect()
    }
    assert (
        regressions["price"].slope,
        regressions["price"].correlation,
        regressions["id"].correlation,
    ) == (None, None, None)
    assert (regressions["id"].slope, regressions["id"].intercept) == pytest.approx(
        (0, 0.1)
    )


def test_profiling_handles_empty_dataframe(spark):
    df = create_df(spark, "price double, at timestamp", [])
    assert tuple(profiling.describe(df, ["price"]).first()) == ("price", 0, *[None] * 7)
    assert tuple(profiling.compute_correlations(df, ["price"]).first()) == (
        "price",
        "price",
        0,
        None,
    )
    assert profiling.compute_histograms(df, ["price"], 5).count() == 0
    assert aggregate_by_month(df, "at", rows=count("*")).count() == 0
    assert (
        get_full_rent_range(df) == (None, None)
        and filter_by_rent_range(df).count() == 0
    )


def test_histogram_widens_range_for_constant_column(spark):
    bins_df = profiling.compute_histograms(
        create_df(spark, "x int", [(3,), (3,), (None,)]), ["x"], 2
    ).orderBy("bin_no")
    assert [tuple(row)[2:] for row in bins_df.collect()] == [
        (2.5, 3.0, 0),
        (3.0, 3.5, 2),
    ]


def test_box_plot_stats(spark):
    df = create_df(
        spark,
        "key int, x double",
        [*((1, float(x)) for x in (1, 2, 3, 4, 100)), (2, 5.0), (2, None)],
    )
    multi_value, single_value = (
        profiling.compute_box_plot_stats(df, ["key"], "x").orderBy("key").collect()
    )
    assert (
        multi_value.q25,
        multi_value.q50,
        multi_value.q75,
        multi_value.whisker_low,
        multi_value.whisker_high,
        multi_value.outlier_count,
    ) == (2, 3, 4, 1, 4, 1)
    assert {
        single_value.min_value,
        single_value.whisker_low,
        single_value.q25,
        single_value.q75,
        single_value.max_value,
    } == {5} and single_value.row_count == 1


def test_rent_range_bounds_are_inclusive_and_truncated(spark):
    df = create_df(spark, "price double", [(1206.0,), (2400.0,), (2406.0,)])
    assert get_full_rent_range(df) == (100, 200)
    assert sorted(row.monthly_price for row in filter_by_rent_range(df).collect()) == [
        100.5,
        200,
    ]
    assert filter_by_rent_range(df, RentRange(200, 201)).count() == 2


def test_colour_value_is_null_when_all_rents_are_zero(spark):
    assert (
        with_colour_value(create_df(spark, "rent double", [(0.0,)]), "rent")
        .first()
        .colour_value
        is None
    )


def test_performance_metrics_skip_non_finite_values(spark):
    rows = [
        ("a", 2.0, 1.0),
        ("a", 2.0, 3.0),
        ("a", math.inf, 1.0),
        ("b", 2.0, 1.0),
        ("c", math.nan, 1.0),
    ]
    df = create_df(
        spark, "side string, prediction double, target double", rows
    ).withColumn("run_at", lit(RUN_TIMESTAMP))
    actual = {
        row.side: tuple(row)[2:] for row in compute_performance_by_side(df).collect()
    }
    assert actual == {
        "a": (2, 0, 1, 0, 1),
        "b": (1, None, 1, 1, 1),
        "c": (0, None, None, None, None),
    }


def test_drift_for_shifted_identical_and_missing_columns(spark):
    rows = [
        (RUN_TIMESTAMP, side, i + shift, float(i % 5), math.nan if shift else 1.0)
        for side, shift in (("reference", 0.0), ("current", 300.0))
        for i in range(2_000)
    ]
    scored_df = create_df(
        spark,
        "run_at timestamp, side string, shifted double, same double, missing double",
        rows,
    )
    drift_rows = compute_column_drift(scored_df, scored_df.columns[2:]).collect()
    assert {row.column_name: (row.drift_score, row.drifted) for row in drift_rows} == {
        "shifted": (pytest.approx(300 / np.arange(2_000).std()), True),
        "same": (0, False),
        "missing": (None, False),
    }
    ks_statistics = {
        row.column_name: row.max_gap
        for row in approx_ks_statistics(scored_df, scored_df.columns[2:]).collect()
    }
    assert ks_statistics == pytest.approx(
        {"shifted": 0.15, "same": 0, "missing": None}, abs=0.01
    )


def test_approx_ks_statistics_are_within_tolerance(spark, sample_tables):
    exact_rows = run_reference_query(sample_tables, "distribution_gaps").to_pylist()
    exact_by_key = {(row["run_at"], row["column_name"]): row for row in exact_rows}
    approx_rows = approx_column_drift(spark, sample_tables).toArrow().to_pylist()
    assert len(approx_rows) == len(exact_by_key)
    for row in approx_rows:
        expected = exact_by_key[row["run_at"], row["column_name"]]
        for name in ("reference_count", "current_count", "max_gap"):
            assert row[name] == pytest.approx(expected[name], abs=0.01)


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_tables):
    listings = run_reference_query(sample_tables, "flat_listings")
    estimates = approx_listing_quantiles(spark, sample_tables).collect()
    assert len(estimates) == 30
    for row in estimates:
        values = np.sort(listings[row.column_name].drop_null().to_numpy())
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.value_count == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, sample_tables):
    sql = """
        SELECT 'outcode', coalesce(outcode, 'unknown'), count(*), count(DISTINCT id) FROM listings GROUP BY ALL
        UNION ALL SELECT 'all', 'all', count(*), count(DISTINCT id) FROM listings
    """
    exact_rows = sorted(
        tuple(row.values()) for row in query_duckdb(sample_tables, sql).to_pylist()
    )
    for actual, expected in zip(
        sorted(approx_distinct_listings(spark, sample_tables).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=2
        )


def test_approx_top_words_returns_frequent_words(spark, sample_tables):
    keys = ["price_category", "word"]
    counts = (
        run_reference_query(sample_tables, "word_counts")
        .to_pandas()
        .set_index(keys)
        .word_count
    )
    totals = counts.groupby("price_category").transform("sum")
    actual_pdf = approx_top_words(spark, sample_tables).toPandas().set_index(keys)
    required, allowed = (
        set(counts.index[counts >= min_frequency * totals])
        for min_frequency in (0.002, 0.001)
    )
    assert required <= set(actual_pdf.index) <= allowed
    assert (actual_pdf.total_words == totals[actual_pdf.index]).all()
    assert (
        (actual_pdf.estimated_count - counts[actual_pdf.index]).abs()
        <= 0.001 * actual_pdf.total_words
    ).all()
