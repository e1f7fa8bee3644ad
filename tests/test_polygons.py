"""Tests for point-in-polygon joins on hand-built polygons."""

import math

from rentscope.operators.polygons import assign_boroughs, summarise_boroughs
from tests.support import create_df, table

POINTS_SCHEMA = "record_id bigint, longitude double, latitude double"


def make_square_ring(west, south, side):
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


def make_borough(boundary_id, name, *rings, level=8):
    return {
        "id": boundary_id,
        "region_file": "r",
        "name": name,
        "admin_level": level,
        "rings": list(rings),
    }


def test_handles_holes_enclaves_overlaps_and_malformed_rings(spark):
    concave_ring = [
        (20, 0),
        (20, 4),
        (22, 1),
        (24, 4),
        None,
        (math.nan, 9),
        (24, 0),
        (20, 0),
    ]
    boundaries = [
        make_borough(
            5,
            "outer",
            make_square_ring(0, 0, 10),
            make_square_ring(2, 2, 3),
            None,
            make_square_ring(4, 4, 3),
            make_square_ring(11, 1, 1),
        ),
        make_borough(6, None, make_square_ring(2.5, 2.5, 1)[::-1]),
        make_borough(4, "overlap", make_square_ring(9, 9, 2)),
        make_borough(7, "notched", concave_ring),
        make_borough(1, "county", make_square_ring(-50, -50, 100), level=6),
        make_borough(2, "no outline", [], make_square_ring(0, 0, 10)),
        make_borough(3, "no rings"),
    ]
    expected = {
        (1, 1): 5,
        (2.2, 2.2): None,
        (4.5, 4.5): None,
        (3, 3): 6,
        (9.5, 9.5): 4,
        (11.5, 1.5): None,
        (22, 2): None,
        (21, 1): 7,
        (None, 1): None,
        (1, 1e300): None,
    }
    points_df = create_df(
        spark, POINTS_SCHEMA, [(i, *coords) for i, coords in enumerate(expected)]
    )
    result_df = assign_boroughs(points_df, table(spark, "boundaries", boundaries))
    assert [row.boundary_id for row in sorted(result_df.collect())] == list(
        expected.values()
    )


def test_borough_in_two_extracts_does_not_double_count_listings(spark):
    boundaries = [
        make_borough(1, "b", make_square_ring(0, 0, 2)),
        make_borough(1, "B", make_square_ring(1, 1, 2)),
        make_borough(2, "empty"),
    ]
    rows = [(1, 1.5, 1.5, 100.0, 10), (2, 2.5, 2.5, 300.0, None)]
    listings_df = create_df(
        spark, f"{POINTS_SCHEMA}, price double, walk_score int", rows
    )
    result_df = summarise_boroughs(
        listings_df, table(spark, "boundaries", boundaries)
    ).drop("rings")
    assert sorted(result_df.collect()) == [
        (1, "B", 2, 200, 10),
        (2, "empty", 0, None, None),
    ]
