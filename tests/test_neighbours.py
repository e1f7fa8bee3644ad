"""Compare the nearest-neighbour join and walk scores with a brute-force search."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from rentscope.operators.neighbours import AxisOrder, NeighbourQuery, PlaceIndex
from rentscope.operators.walk_score import (
    POI_TIE_BREAKERS,
    WEIGHTS,
    WalkScorer,
    score_by_category,
)
from rentscope.plans.geography.pois import load_pois
from rentscope.plans.walkability.scoring import (
    approx_walk_scores,
    load_listing_locations,
    score_new_listings,
)
from rentscope.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    run_reference_query,
    create_df,
)

POINTS_SCHEMA = "id bigint, longitude double, latitude double"
PLACES_SCHEMA = "place_id bigint, category string, lon double, lat double"
POIS_SCHEMA = (
    "feature_id bigint, poi_type string, category string, lon double, lat double"
)


@pytest.fixture(params=[1_000, -1], ids=["broadcast", "shuffled"])
def max_broadcast(request):
    return request.param


def generate_coordinates(seed, size):
    """Generate points covering a town, a dense cluster, exact duplicates, the antimeridian, a pole and a sparse region."""
    rng = random.Random(seed)
    town = [(-0.1, 51.5, 0.05), (-0.11, 51.51, 0.0005), (-0.1, 51.5, 0)]
    areas = [*town, (180, 10, 0.01), (40, 89.995, 0.004), (0, 0, 80)]
    coordinates = (
        (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
        for lon, lat, spread in rng.choices(areas, k=size)
    )
    return [(lon - 360 if lon > 180 else lon, lat) for lon, lat in coordinates]


def haversine_metres(point, place, axis_order):
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, coords if axis_order is AxisOrder.TRUE else coords[::-1])
        for coords in (point, place)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 12_742_000 * math.asin(
        math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    )


def brute_force_neighbours(point, places, query):
    category_counts, neighbours = Counter(), []
    by_distance = sorted(
        (haversine_metres(point, place[2:], query.axes), *place[:2]) for place in places
    )
    for distance, place_id, category in by_distance[: query.count]:
        category_counts[category] += 1
        if distance <= query.within_m and (
            not query.quotas
            or category_counts[category] <= query.quotas.get(category, 0)
        ):
            neighbours.append((distance, place_id, category))
    return neighbours


@pytest.mark.parametrize(
    "wanted",
    [
        NeighbourQuery(7),
        NeighbourQuery(7, axes=AxisOrder.EXCHANGED, max_candidates=60, max_points=8),
        NeighbourQuery(5, within_m=1_500, max_candidates=40, max_points=8),
        NeighbourQuery(
            within_m=2_000,
            quotas={"a": 2, "c": 4},
            axes=AxisOrder.EXCHANGED,
            max_candidates=50,
        ),
        NeighbourQuery(6, within_m=2_000, quotas={"a": 1, "b": 3}),
        NeighbourQuery(1_000),
    ],
)
def test_join_matches_brute_force(spark, wanted, max_broadcast):
    places = [
        (i, "abc"[i % 3], *coords)
        for i, coords in enumerate(generate_coordinates(1, 600))
    ]
    points = [(i, *coords) for i, coords in enumerate(generate_coordinates(2, 150))]
    wanted = replace(wanted, ties=("place_id",), max_broadcast=max_broadcast)
    index = PlaceIndex(create_df(spark, PLACES_SCHEMA, places), ["place_id"], wanted)
    rows = index.nearest_to(create_df(spark, POINTS_SCHEMA, points)).collect()

    assert sorted(row.id for row in rows) == list(range(len(points)))
    for row in rows:
        expected = brute_force_neighbours((row.longitude, row.latitude), places, wanted)
        for name in wanted.quotas:
            assert row.neighbours[name] == pytest.approx(
                [dist for dist, _, category in expected if category == name], abs=1e-6
            )
        if not wanted.quotas:
            assert [place.place_id for place in row.neighbours] == [
                place_id for _, place_id, _ in expected
            ]
            assert [place.distance_m for place in row.neighbours] == pytest.approx(
                [dist for dist, *_ in expected], abs=1e-6
            )


def test_handles_invalid_coordinates(spark, max_broadcast):
    places_df = create_df(
        spark,
        PLACES_SCHEMA,
        [(1, "a", None, 0.0), (2, "a", math.nan, 0.0), (3, "a", 0.0, 91.0)],
    )
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(1, 0.0, 0.0), (2, None, 0.0), (3, 181.0, 0.0), (4, 0.0, math.nan)],
    )
    result_df = PlaceIndex(
        places_df, ["place_id"], NeighbourQuery(3, max_broadcast=max_broadcast)
    ).nearest_to(points_df)
    assert {row.id: row.neighbours for row in result_df.collect()} == {
        1: [],
        2: None,
        3: None,
        4: None,
    }


def test_empty_points_return_no_rows(spark, max_broadcast):
    places_df = create_df(spark, PLACES_SCHEMA, [(1, "a", 0.0, 0.0)])
    index = PlaceIndex(
        places_df, ["place_id"], NeighbourQuery(3, max_broadcast=max_broadcast)
    )
    assert index.nearest_to(create_df(spark, POINTS_SCHEMA, [])).count() == 0


def test_places_are_broadcast_up_to_threshold_and_shuffled_above_it(
    spark, sample_tables
):
    pois_df = load_pois(spark, sample_tables)
    listings_df = load_listing_locations(spark, sample_tables)
    expected = run_reference_query(sample_tables, "nearest_pois").select(
        ["id", "nth", "feature_id"]
    )
    num_pois = pois_df.count()
    for threshold, operator in (
        (num_pois, "MapInArrow"),
        (num_pois // 2, "FlatMapCoGroupsInArrow"),
    ):
        query = NeighbourQuery(
            100,
            ties=POI_TIE_BREAKERS,
            axes=AxisOrder.EXCHANGED,
            max_broadcast=threshold,
        )
        result_df = (
            PlaceIndex(pois_df, ["feature_id"], query)
            .nearest_to(listings_df)
            .select("id", posexplode("neighbours"))
        )
        assert operator in get_executed_plan(result_df.groupBy().count())
        assert_rows_equal(
            result_df.selectExpr("id", "pos + 1 AS nth", "col.feature_id"), expected
        )


def test_all_amenities_at_zero_distance_give_maximum_score(spark):
    pois = [(i, "any", category, -1.0, 52.0) for category in WEIGHTS for i in range(10)]
    scored_df = WalkScorer(create_df(spark, POIS_SCHEMA, pois)).score(
        create_df(spark, POINTS_SCHEMA, [(1, -1.0, 52.0), (2, -2.0, 52.0)])
    )
    assert {row.id: row.walk_score for row in scored_df.collect()} == pytest.approx(
        {1: 100.05, 2: 0}
    )


def test_uncategorised_pois_exhaust_neighbour_limit_unless_scored_by_category(spark):
    uncategorised_pois = [(i, "arts_center", None, -1.0, 52.0) for i in range(100)]
    pois_df = create_df(
        spark,
        POIS_SCHEMA,
        [*uncategorised_pois, (100, "grocery", "grocery", -1.0, 52.0)],
    )
    point_df = create_df(spark, POINTS_SCHEMA, [(1, -1.0, 52.0)])
    assert WalkScorer(pois_df).score(point_df).first().walk_score == 0
    assert score_by_category(point_df, pois_df).first().walk_score == pytest.approx(
        3 * 6.67
    )


def test_approximate_scores_are_within_tolerance(spark, sample_tables):
    exact = (
        run_reference_query(sample_tables, "walk_score_true_distance")
        .to_pandas()
        .set_index("id")
        .legacy_walk_score
    )
    estimates = (
        approx_walk_scores(spark, sample_tables).toPandas().set_index("id").walk_score
    )
    assert sorted(estimates.index) == sorted(exact.index)
    errors = np.abs(estimates - exact)
    assert errors.mean() <= 0.75 and (errors <= 2).mean() >= 0.9


def test_scoring_is_idempotent_and_preserves_existing_scores(
    spark, tiny_tables, output_dir
):
    num_added = score_new_listings(spark, tiny_tables, output_dir).count()
    assert (
        num_added > 0
        and score_new_listings(spark, tiny_tables, output_dir).count() == 0
    )

    before_df, after_df = (
        read_table(spark, base_dir, "walk_scores")
        for base_dir in (tiny_tables, output_dir)
    )
    assert (
        after_df.select("score_id").distinct().count()
        == after_df.count()
        == before_df.count() + num_added
    )
    assert_rows_equal(
        after_df.where(col("score_id") <= before_df.agg(F.max("score_id")).first()[0]),
        before_df,
    )
