"""A point-in-polygon join implemented as two equi-joins.

A grid index matches each point to the polygons whose bounding box contains it. Each polygon is also split into
horizontal bands of a few edges, so ray casting only tests the edges in the point's band, regardless of ring size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    zip_with,
)

from rentscope.functions.basics import evaluate_once
from rentscope.functions.geometry import finite_vertices
from rentscope.operators.keyed import lookup
from rentscope.scratch import materialise
from rentscope.session import run_concurrently

BOROUGH_ADMIN_LEVEL = 8

_CELL_DEGREES = 0.25
_EDGES_PER_BAND = 8


def filter_boroughs(boundaries: DataFrame) -> DataFrame:
    """Keep borough-level boundaries and rename ``id`` to ``boundary_id``."""
    return boundaries.filter(
        col("admin_level") == BOROUGH_ADMIN_LEVEL
    ).withColumnRenamed("id", "boundary_id")


def join_containing_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Inner join each point to every polygon row that contains it, adding that row's ``boundary_id``.

    ``rings`` holds the exterior ring followed by any holes. Rings need not be closed and may use either winding order.
    Longitude and latitude are treated as planar coordinates.
    """
    prepared_polygons = _prepare_polygons(polygons)
    cells = (
        prepared_polygons.drop("rings")
        .withColumn(
            "cell_x",
            explode(sequence(_cell_index(col("west")), _cell_index(col("east")))),
        )
        .withColumn(
            "cell_y",
            explode(sequence(_cell_index(col("south")), _cell_index(col("north")))),
        )
    )
    polygons_by_cell, edges_by_band = run_concurrently(
        points.sparkSession,
        lambda: materialise(cells),
        lambda: materialise(_edges_by_band(prepared_polygons)),
    )
    x, y = col("longitude"), col("latitude")
    return (
        points.filter(x.isNotNull() & y.isNotNull())
        .withColumns({"cell_x": _cell_index(x), "cell_y": _cell_index(y)})
        .join(polygons_by_cell, ["cell_x", "cell_y"])
        .filter(
            x.between(col("west"), col("east")) & y.between(col("south"), col("north"))
        )
        .withColumn("band", _band_index(y))
        .join(edges_by_band, ["shape_no", "band"])
        .filter(_is_inside(x, y, col("edges")))
        .select(*points.columns, "boundary_id")
    )


def assign_boroughs(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the borough id and name for each ``record_id``, or nulls if unmatched. Ties go to the lowest id."""
    boroughs = filter_boroughs(boundaries)
    matches = join_containing_polygons(
        points.select("record_id", "longitude", "latitude"), boroughs
    )
    candidates = matches.unionByName(
        points.select("record_id"), allowMissingColumns=True
    )
    assignments = candidates.groupBy("record_id").agg(
        F.min("boundary_id").alias("boundary_id")
    )
    borough_names = boroughs.groupBy("boundary_id").agg(
        F.min("name").alias("borough_name")
    )
    enriched = lookup(assignments, borough_names, ["boundary_id"], salt_by="record_id")
    return enriched.select("record_id", "boundary_id", "borough_name")


def summarise_boroughs(listings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each borough's listing count, mean rent, mean walk score and most detailed geometry."""
    boroughs = filter_boroughs(boundaries)
    matches = join_containing_polygons(
        listings.select("record_id", "longitude", "latitude", "price", "walk_score"),
        boroughs,
    )
    # Deduplicate because a borough that appears in two map extracts matches its listings twice.
    borough_listings = matches.select(
        "boundary_id", "record_id", "price", "walk_score"
    ).distinct()
    listing_stats = borough_listings.groupBy("boundary_id").agg(
        count("*").alias("property_count"),
        avg("price").alias("avg_price"),
        avg("walk_score").alias("mean_walk_score"),
    )
    sort_key = struct(size(get("rings", 0)), "rings")
    geometries = boroughs.groupBy("boundary_id").agg(
        F.min("name").alias("borough_name"), max_by("rings", sort_key).alias("rings")
    )
    return geometries.join(listing_stats, "boundary_id", "left").fillna(
        {"property_count": 0}
    )


def _prepare_polygons(polygons: DataFrame) -> DataFrame:
    """Add a unique id, bounding box and band count to each polygon, dropping those that are empty or have no height."""
    exterior_ring = get("rings", 0)
    with_bounds = polygons.withColumn(
        "rings", transform("rings", finite_vertices)
    ).select(
        "boundary_id",
        "rings",
        array_min(exterior_ring.lon).alias("west"),
        array_max(exterior_ring.lon).alias("east"),
        array_min(exterior_ring.lat).alias("south"),
        array_max(exterior_ring.lat).alias("north"),
        ceil(size(flatten(array_compact("rings"))) / _EDGES_PER_BAND).alias("bands"),
    )
    return materialise(
        with_bounds.filter("south < north").withColumn(
            "shape_no", monotonically_increasing_id()
        )
    )


def _edges_by_band(prepared_polygons: DataFrame) -> DataFrame:
    ring = col("ring")
    edges = zip_with(
        ring,
        array_append(F.slice(ring, 2, size(ring)), get(ring, 0)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    polygon_columns = ("shape_no", "south", "north", "bands")
    return (
        prepared_polygons.select(
            *polygon_columns, posexplode("rings").alias("ring_no", "ring")
        )
        .filter(size(ring) > 2)
        .select(*polygon_columns, "ring_no", inline(edges))
        .filter(col("start.lat") != col("end.lat"))
        .withColumn(
            "band",
            explode(
                sequence(_band_index(col("start.lat")), _band_index(col("end.lat")))
            ),
        )
        .groupBy("shape_no", "band")
        .agg(collect_list(struct("ring_no", "start", "end")).alias("edges"))
    )


def _cell_index(degrees: Column) -> Column:
    return floor(greatest(least(degrees, lit(180.0)), lit(-180.0)) / _CELL_DEGREES)


def _band_index(latitude: Column) -> Column:
    fraction = try_divide(latitude - col("south"), col("north") - col("south"))
    return floor(greatest(least(fraction, lit(1.0)), lit(0.0)) * col("bands"))


def _is_inside(x: Column, y: Column, edges: Column) -> Column:
    """Test containment by the even-odd rule: an eastward ray crosses only the exterior ring an odd number of times."""

    def intersects_ray(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        intersection_x = start.lon + (y - start.lat) / (end.lat - start.lat) * (
            end.lon - start.lon
        )
        return ((start.lat > y) != (end.lat > y)) & (x < intersection_x)

    def enclosing_rings(crossings: Column) -> Column:
        return F.filter(
            array_distinct(crossings),
            lambda ring_no: size(F.filter(crossings, lambda n: n == ring_no)) % 2 == 1,
        )

    return evaluate_once(
        F.filter(edges, intersects_ray).ring_no, enclosing_rings
    ) == array(lit(0))
