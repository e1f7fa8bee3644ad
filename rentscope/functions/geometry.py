"""Geometry expressions for coordinates in degrees. A vertex is a struct of ``lon`` and ``lat``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    atan,
    ceil,
    cos,
    degrees,
    floor,
    get,
    hypot,
    lit,
    log,
    radians,
    rint,
    sin,
    sinh,
    struct,
    tan,
    transform,
    try_divide,
    when,
)

from rentscope.functions.basics import evaluate_once, is_finite, is_true

EARTH_RADIUS_M = 6_371_000.0

# The latitude at which the maps are centred and their hexagons are true to scale.
MAP_CENTRE_LATITUDE = 52.2323
_MAP_PARALLEL_RADIUS_M = EARTH_RADIUS_M * math.cos(math.radians(MAP_CENTRE_LATITUDE))

# Areas below this fraction of the squared perimeter are treated as floating-point error.
_RING_AREA_EPSILON = 1e-12


def is_valid_coordinate(
    longitude: Column, latitude: Column, max_latitude: float = 90.0
) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return is_true((F.abs(longitude) <= 180.0) & (F.abs(latitude) <= max_latitude))


def finite_vertices(ring: Column) -> Column:
    """Drop the vertices of a ring that have a null or non-finite coordinate."""
    return F.filter(ring, lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat))


def unit_vector(azimuth: Column, elevation: Column) -> tuple[Column, Column, Column]:
    """Convert an azimuth (longitude) and elevation (latitude) in degrees to (x, y, z) on the unit sphere."""
    azimuth = radians(azimuth)
    elevation = radians(elevation)
    return cos(elevation) * cos(azimuth), cos(elevation) * sin(azimuth), sin(elevation)


def centroid(geom_type: Column, vertices: Column) -> Column:
    """Compute a geometry's centroid in Web Mercator and return it as a vertex.

    A Polygon is weighted by area; a LineString or zero-area Polygon is weighted by length. Other geometry types and
    zero-length geometries fall back to their first vertex.
    """
    origin = get(vertices, 0)
    is_polygon = geom_type == "Polygon"

    def centroid_from_moments(sums: Column) -> Column:
        has_area = is_polygon & (
            F.abs(sums.area) > _RING_AREA_EPSILON * sums.length * sums.length
        )
        x = when(has_area, try_divide(sums.area_x, sums.area)).otherwise(
            try_divide(sums.length_x, sums.length)
        )
        y = when(has_area, try_divide(sums.area_y, sums.area)).otherwise(
            try_divide(sums.length_y, sums.length)
        )
        lon = origin.lon + degrees(x)
        lat = degrees(atan(sinh(_mercator_y(origin.lat) + y)))
        return when(
            sums.length > 0, struct(lon.alias("lon"), lat.alias("lat"))
        ).otherwise(origin)

    def project_path(origin_y: Column) -> Column:
        """Project vertices relative to the first one, to avoid precision loss in the area of small buildings."""
        return transform(
            when(is_polygon, array_append(vertices, origin)).otherwise(vertices),
            lambda v: struct(
                radians(v.lon - origin.lon).alias("x"),
                (_mercator_y(v.lat) - origin_y).alias("y"),
            ),
        )

    sums = evaluate_once(
        evaluate_once(_mercator_y(origin.lat), project_path), _path_moments
    )
    return when(
        is_polygon | (geom_type == "LineString"),
        evaluate_once(sums, centroid_from_moments),
    ).otherwise(origin)


def to_hex_coordinates(
    longitude: Column, latitude: Column, radius_m: float
) -> tuple[Column, Column]:
    """Return the axial coordinates (q, r) of the pointy-top map hexagon with the nearest centre."""
    grid_y = EARTH_RADIUS_M * radians(latitude) / (1.5 * radius_m)
    grid_x = _MAP_PARALLEL_RADIUS_M * radians(longitude) / (math.sqrt(3) * radius_m)

    def squared_distance(r: Column) -> Column:
        q = grid_x - r / 2
        return 3 * F.pow(q - rint(q), 2) + 2.25 * F.pow(grid_y - r, 2)

    # The nearest centre is in the grid row immediately below or above the point.
    row_below = floor(grid_y)
    row_above = ceil(grid_y)
    r = when(
        squared_distance(row_below) <= squared_distance(row_above), row_below
    ).otherwise(row_above)
    return floor(rint(grid_x - r / 2)), r


def hexagon_centre(q: Column, r: Column, radius_m: float) -> tuple[Column, Column]:
    """Return the longitude and latitude of a map hexagon's centre."""
    x = radius_m * math.sqrt(3) * (q + r / 2)
    y = 1.5 * radius_m * r
    return degrees(x / _MAP_PARALLEL_RADIUS_M), degrees(y / EARTH_RADIUS_M)


def _mercator_y(latitude: Column) -> Column:
    return log(tan(math.pi / 4 + radians(latitude) / 2))


def _path_moments(path: Column) -> Column:
    """Compute the signed area and length of a path of (x, y) points, along with the first moments of each."""
    names = ("area", "area_x", "area_y", "length", "length_x", "length_y")

    def add_segment(acc: Column, end: Column) -> Column:
        start = acc.previous
        area = (start.x * end.y - end.x * start.y) / 2
        length = hypot(end.x - start.x, end.y - start.y)
        x, y = start.x + end.x, start.y + end.y
        terms = (
            area,
            area * x / 3,
            area * y / 3,
            length,
            length * x / 2,
            length * y / 2,
        )
        return struct(
            end.alias("previous"),
            *((acc[name] + term).alias(name) for name, term in zip(names, terms)),
        )

    initial = struct(
        get(path, 0).alias("previous"), *(lit(0.0).alias(name) for name in names)
    )
    return aggregate(path, initial, add_segment)
