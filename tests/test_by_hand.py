"""Tests for reports on small synthetic inputs with hand-computed results: ties, window boundaries, NaN and reruns."""

import json
import math
from datetime import timedelta

import pytest

from rentscope.clock import DEFAULT_RUN_TIME as NOW
from rentscope.operators.dashboards import RentRange
from rentscope.plans.crawl.planning import detail_request_plan, resolve_outcodes
from rentscope.plans.dashboard.landing_page import (
    hex_listing_counts,
    landing_page_counts,
    landing_page_histograms,
)
from rentscope.plans.dashboard.price_page import hex_mean_rent
from rentscope.plans.exploration.statistics import listing_value_counts, null_profile
from rentscope.plans.monitoring import panels
from rentscope.plans.monitoring.reports import data_quality, prediction_residuals
from rentscope.plans.training.log import best_model_runs
from rentscope.plans.walkability.reports import distance_decay_curve
from rentscope.plans.walkability.scoring import walk_score_simple
from tests.support import write_tables

LAT_DEGREES_PER_METRE = math.degrees(1 / 6_371_000)
LON_DEGREES_PER_METRE = LAT_DEGREES_PER_METRE / math.cos(math.radians(52.2323))
HOUR = timedelta(hours=1)


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=str)


def at(east_m, north_m):
    return {
        "location": {
            "longitude": east_m * LON_DEGREES_PER_METRE,
            "latitude": north_m * LAT_DEGREES_PER_METRE,
        }
    }


def monthly(rent):
    return {"price": {"amount": rent, "frequency": "monthly"}}


def write_scored_listings(directory, *overrides, **tables):
    """Write one complete listing and its walk score for each dict of field overrides."""
    defaults = {
        "bedrooms": 1,
        "bathrooms": 1,
        "summary": "",
        "feature_list": [],
        **at(0, 0),
        **monthly(500.0),
    }
    defaults |= {
        "first_visible_date": "2020-01-01T00:00:00Z",
        "listing_update": {"update_reason": "new"},
    }
    listings = [
        defaults | {"record_id": listing_id, "id": listing_id} | override
        for listing_id, override in enumerate(overrides)
    ]
    scores = [
        {"score_id": listing_id, "id": listing_id, "scores": {"walk_score": 1.0}}
        for listing_id in range(len(overrides))
    ]
    return write_tables(directory, listings=listings, walk_scores=scores, **tables)


def place(feature_id, east_m, **tags):
    return {
        "feature_id": feature_id,
        "region_file": "r",
        "geom_type": "Point",
        "coords": [(east_m * LAT_DEGREES_PER_METRE, 0.0)],
        **tags,
    }


def write_model_metrics(directory, *rows):
    column_names = ("metric_name", "created_at", "metric_value")
    return write_tables(
        directory,
        model_metrics=[dict(zip(column_names, row, strict=True)) for row in rows],
    )


def test_resolve_outcodes_uses_first_valid_lookup_and_inserts_once(
    spark, tmp_path, output_dir
):
    lookup_results = [
        ("A1", 200, "9"),
        ("B2", 500, "1"),
        ("B2", 200, ""),
        ("B2", 200, "2&insId=0"),
        ("B2", 200, "3"),
    ]
    lookup_results += [("a1", 200, "4"), (None, 200, "5")]
    responses = [
        {
            "response_id": response_id,
            "kind": "lookup",
            "outcode": outcode,
            "status": status,
        }
        | {
            "url": f"https://lettings.example/?locationIdentifier=OUTCODE%5E{site_code}&insId=1"
        }
        for response_id, (outcode, status, site_code) in enumerate(lookup_results)
    ]
    existing_outcodes = [{"outcode": "A1", "site_code": "7"}]
    input_dir = write_tables(
        tmp_path / "in", crawl_responses=responses * 2, outcodes=existing_outcodes * 2
    )
    for is_new in (True, False):
        expected = [
            ("A1", "7", False),
            ("B2", "2&insId=0", is_new),
            ("a1", "4", is_new),
        ]
        assert (
            collect_sorted_rows(resolve_outcodes(spark, input_dir, output_dir))
            == expected
        )


def test_detail_requests_are_planned_only_for_new_listing_ids(spark, tmp_path):
    def make_search_response(response_id, *listing_ids, status=200, tail=""):
        body = (
            json.dumps(
                {"properties": [{"id": listing_id} for listing_id in listing_ids]}
            )
            + tail
        )
        return {
            "response_id": response_id,
            "kind": "search",
            "status": status,
            "body": body,
        }

    responses = [
        make_search_response(1, 5, 6, status=503),
        make_search_response(2, 5, 7, tail="}"),
        *[make_search_response(3, 0, 5, 5, None)] * 2,
        make_search_response(4, 5),
    ]
    plan_df = detail_request_plan(
        spark, write_scored_listings(tmp_path, {}, crawl_responses=responses)
    )
    assert collect_sorted_rows(plan_df) == [
        (5, "https://lettings.example/properties/5", 3, 3)
    ]


def test_points_are_assigned_to_nearest_hexagon_centre(spark, tmp_path):
    # The hexagon at the origin extends 866 m east and 1,000 m north.
    input_dir = write_scored_listings(
        tmp_path, at(860, 0), at(0, 990), at(872, 0), at(10, 1_010), at(-10, 1_010)
    )
    actual = collect_sorted_rows(hex_listing_counts(spark, input_dir))
    assert [(q, r, count) for q, r, _, _, count in actual] == [
        (-1, 1, 1),
        (0, 0, 2),
        (0, 1, 1),
        (1, 0, 1),
    ]
    assert actual[0][2:4] == pytest.approx(
        (-500 * math.sqrt(3) * LON_DEGREES_PER_METRE, 1_500 * LAT_DEGREES_PER_METRE)
    )


def test_mean_rent_per_hexagon(spark, tmp_path):
    listings = [
        at(170, 0) | monthly(400.0),
        {},
        at(176, 0),
        {"location": None},
        monthly(500.5),
        monthly(500.5),
    ]
    assert collect_sorted_rows(
        hex_mean_rent(spark, write_scored_listings(tmp_path, *listings))
    ) == [(0, 0, 2, 450), (1, 0, 1, 500)]


def test_lookback_window_excludes_start_and_includes_run_time(spark, tmp_path):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    ages = [-second, 0 * day, 2 * day - second, 2 * day, 8 * day - second, 8 * day]
    listings = [{"first_visible_date": (NOW - age).isoformat()} for age in ages]
    listings += [
        listings[1] | {"listing_update": {"update_reason": "New"}},
        listings[1] | {"summary": None},
    ]
    input_dir = write_scored_listings(tmp_path, *listings, listings[1] | monthly(99.9))
    assert collect_sorted_rows(landing_page_counts(spark, input_dir)) == [
        (99, 500, 8, 5, 3)
    ]
    assert collect_sorted_rows(
        landing_page_counts(spark, input_dir, RentRange(500, 500))
    ) == [(500, 500, 7, 4, 2)]


def test_histograms_use_inclusive_lower_bounds_and_keep_empty_bins(spark, tmp_path):
    input_dir = write_scored_listings(
        tmp_path, monthly(299.5), monthly(300.0), {"bedrooms": 3}, {"bedrooms": 3}
    )
    assert collect_sorted_rows(landing_page_histograms(spark, input_dir)) == [
        ("bathrooms", 1, 4),
        *(
            ("bedrooms", bin_start, count)
            for bin_start, count in ((1, 2), (2, 0), (3, 2))
        ),
        *(
            ("monthly_price", bin_start, count)
            for bin_start, count in ((200, 1), (300, 1), (400, 0), (500, 2))
        ),
    ]


def test_decay_curve_counts_listings_cumulatively_by_nearest_poi_distance(
    spark, tmp_path
):
    pois = [place(1, 1_000, amenity="cafe"), place(2, 1_500, amenity="bank")]
    input_dir = write_scored_listings(
        tmp_path, {}, {"id": 0}, {"location": None}, at(-9_000, 0), map_features=pois
    )
    curve = sorted(distance_decay_curve(spark, input_dir).collect())
    assert [point.listings_within for point in curve] == [0] * 250 + [1] * 250
    assert curve[0][:3] == (0, 0, 1) and curve[-1][:3] == pytest.approx(
        (499, 2_000, math.exp(-(2.5**5))), abs=0
    )


def test_simple_walk_score_uses_nearest_poi_within_radius(spark, tmp_path):
    pois = [
        place(1, 800, amenity="cafe"),
        place(2, -900, amenity="cafe"),
        place(3, 2_001, amenity="bank"),
    ]
    input_dir = write_scored_listings(
        tmp_path, {}, map_features=[*pois, place(4, 0, shop="supermarket")]
    )
    scores_by_category = {
        row.category: row[2:] for row in walk_score_simple(spark, input_dir).collect()
    }
    expected_total = 6.67 * (3 + 2 / math.e)
    assert len(scores_by_category) == 9 and scores_by_category["banks"] == (
        None,
        0,
        pytest.approx(expected_total),
    )
    assert scores_by_category["coffee"] == pytest.approx(
        (800, 6.67 * 2 / math.e, expected_total)
    )


def test_value_counts_break_ties_lexicographically(spark, tmp_path):
    values = [(2, "new"), (10, "New"), (None, "new"), (None, None)]
    listings = [
        {"bedrooms": bedrooms, "listing_update": {"update_reason": reason}}
        for bedrooms, reason in values
    ]
    listings[0] |= monthly(600.0)
    expected = [
        ("bedrooms", "10", 1, 1),
        ("bedrooms", "2", 1, 2),
        ("update_reason", "New", 1, 2),
    ]
    assert collect_sorted_rows(
        listing_value_counts(spark, write_scored_listings(tmp_path, *listings))
    ) == [*expected, ("update_reason", "new", 2, 1)]


def test_null_profile_counts_null_structs_but_not_empty_values(spark, tmp_path):
    input_dir = write_scored_listings(
        tmp_path,
        {},
        {"price": None},
        {"price": {"amount": 0.0}, "first_visible_date": "soon"},
    )
    counts_by_column = {
        row[0]: row[1:] for row in null_profile(spark, input_dir).collect()
    }
    assert [
        counts_by_column[name]
        for name in ("price.amount", "price.frequency", "students")
    ] == [(1, 2), (2, 1), (3, 0)]
    assert (
        counts_by_column["summary"]
        == counts_by_column["feature_list"]
        == counts_by_column["first_visible_date"]
        == (0, 3)
    )


def test_best_model_runs_selects_finished_runs_and_breaks_ties_by_run_id(
    spark, tmp_path
):
    scores = [
        ("b", "x", 5.0),
        ("c", "x", 5.0),
        ("d", "x", math.nan),
        ("e", "y", None),
        ("a", None, 5.0),
    ]
    runs = [
        {"run_id": run_id, "model_type": model_type, "rmse": rmse, "status": "FINISHED"}
        for run_id, model_type, rmse in scores
    ]
    runs[0] |= {
        "model_version": 3,
        "params": [("seed", "1"), ("features", "first"), ("features", "second")],
    }
    input_dir = write_tables(
        tmp_path,
        model_runs=[*runs, runs[1] | {"run_id": "f", "rmse": 1.0, "status": "FAILED"}],
    )
    expected = [
        ("x", 2, "b", 5, 3, "first", False),
        (None, 1, "a", 5, None, None, True),
    ]
    assert collect_sorted_rows(best_model_runs(spark, input_dir)) == expected


def test_data_quality_and_residuals_ignore_nan(spark, tmp_path):
    defaults = dict.fromkeys(
        ["bathrooms", "longitude", "latitude", "walk_score", "prediction"], 10.0
    ) | {"run_at": NOW}
    values = [
        ("reference", 1.0, 11.0),
        ("reference", 2.0, 3.0),
        ("reference", math.nan, 99.0),
    ]
    values += [
        ("current", 4.0, 99.0),
        ("current", math.nan, 99.0),
        ("current", None, 99.0),
    ]
    predictions = [
        defaults
        | {"row_no": row_no, "side": side, "bedrooms": bedrooms, "target": target}
        for row_no, (side, bedrooms, target) in enumerate(values)
    ]
    input_dir = write_tables(tmp_path, rent_predictions=predictions)
    assert collect_sorted_rows(prediction_residuals(spark, input_dir)) == [
        (NOW, 0, 11, 10, 1, 5),
        (NOW, 1, 3, 10, -7, 5),
    ]
    bedroom_stats = (
        data_quality(spark, input_dir).filter("column_name = 'bedrooms'").first()
    )
    assert (
        bedroom_stats.reference_mean,
        bedroom_stats.current_mean,
        *bedroom_stats[4:],
    ) == (1.5, 4, 1, 2)


def test_drift_panel_limits_only_drift_share_series_and_sorts_nulls_last(
    spark, tmp_path
):
    metric_names = ("share_of_drifted_columns", "target_drift_score")
    older_metrics = [
        (name, NOW - hours * HOUR, 0.0)
        for name in metric_names
        for hours in range(1, 56)
    ]
    input_dir = write_model_metrics(
        tmp_path,
        *older_metrics,
        *((metric_names[0], NOW, value) for value in (math.nan, 0.1, 0.2)),
    )
    actual = sorted(
        collect_sorted_rows(panels.panel_drift_series(spark, input_dir)),
        key=lambda row: row[:2],
    )
    assert [row[1:] for row in actual[:4]] == [
        (1, NOW, 0.2),
        (2, NOW, 0.1),
        (3, NOW, None),
        (4, NOW - HOUR, 0),
    ]
    assert [sum(row[0] == name for row in actual) for name in metric_names] == [50, 55]


def test_feature_means_use_max_value_per_timestamp(spark, tmp_path):
    metrics = (("bedrooms_current_mean", NOW, value) for value in (1.0, 2.0, math.nan))
    input_dir = write_model_metrics(
        tmp_path,
        *metrics,
        ("bedrooms_reference_mean", NOW - HOUR, None),
        ("price_current_mean", NOW, 1.0),
    )
    result_df = panels.panel_feature_means(spark, input_dir)
    assert collect_sorted_rows(result_df) == [
        ("bedrooms", NOW - HOUR, None, None),
        ("bedrooms", NOW, 2, None),
    ]


def test_latest_r2_ignores_null_and_nan(spark, tmp_path):
    values = [
        (NOW, math.nan),
        (NOW, None),
        (NOW - HOUR, 0.5),
        (NOW - HOUR, 0.6),
        (NOW - 2 * HOUR, 0.9),
    ]
    input_dir = write_model_metrics(
        tmp_path,
        *(("current_r2", *value) for value in values),
        ("reference_r2", NOW, math.nan),
    )
    assert collect_sorted_rows(panels.panel_latest_r2(spark, input_dir)) == [
        ("current_r2", NOW - HOUR, 0.6)
    ]


@pytest.mark.parametrize(
    ("counts", "totals"),
    [
        ([], (None, None, None)),
        ([(0, 0)], (0, 0, None)),
        ([(3, 0), (0, 1)], (3, 1, 75)),
    ],
)
def test_crawl_totals(spark, tmp_path, counts, totals):
    runs = [
        {"item_scraped_count": item_count, "log_count_error": error_count}
        for item_count, error_count in counts
    ]
    assert collect_sorted_rows(
        panels.panel_crawl_totals(spark, write_tables(tmp_path, crawl_runs=runs))
    ) == [totals]


def test_crawl_runs_panel_keeps_latest_fifty_and_breaks_ties_by_higher_id(
    spark, tmp_path
):
    runs = [
        {"crawl_id": crawl_id, "created_at": NOW, "finish_time": NOW + 9 * HOUR}
        for crawl_id in range(1, 52)
    ]
    runs += [{"crawl_id": 0, "finish_time": NOW + HOUR}, {"crawl_id": 99}]
    result_df = panels.panel_crawl_runs(spark, write_tables(tmp_path, crawl_runs=runs))
    assert sorted(row.crawl_id for row in result_df.collect()) == [0, *range(3, 52)]
