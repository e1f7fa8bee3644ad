"""GeoJSON boundary exports for the maps, and spatial joins of listings to boroughs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    lit,
    transform,
    zeroifnull,
)

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.operators.listings import flatten
from rentscope.operators.polygons import assign_boroughs, summarise_boroughs
from rentscope.plans.dashboard.extract import load_extract
from rentscope.scratch import resolve_output_dir
from rentscope.sources.geojson import to_geojson_polygon, publish_collections
from rentscope.sources.runs import run_output_dir
from rentscope.sources.tables import read_table


def export_boundaries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write each region's boundaries to ``<region>.geojson``; return their ring and vertex counts and bounding boxes."""
    features = read_table(spark, input_dir, "boundaries").select(
        col("region_file").alias("collection"),
        col("id").alias("boundary_id"),
        "name",
        "admin_level",
        to_geojson_polygon(col("rings")).alias("geometry"),
    )
    published = publish_collections(
        features,
        run_output_dir(resolve_output_dir(spark, output_dir), "boundaries", run_time),
    )
    rings = col("geometry.coordinates")
    lons = transform(F.flatten(rings), lambda vertex: vertex[0])
    lats = transform(F.flatten(rings), lambda vertex: vertex[1])
    return published.select(
        col("collection").alias("region_file"),
        "boundary_id",
        "name",
        "admin_level",
        zeroifnull(array_size(rings)).alias("ring_count"),
        zeroifnull(array_size(lons)).alias("vertex_count"),
        array_min(lons).alias("min_lon"),
        array_min(lats).alias("min_lat"),
        array_max(lons).alias("max_lon"),
        array_max(lats).alias("max_lat"),
    )


def listing_boroughs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the borough of every stored listing row, or nulls if it falls outside all boroughs."""
    listings = flatten(read_table(spark, input_dir, "listings"))
    return assign_boroughs(listings, read_table(spark, input_dir, "boundaries"))


def borough_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the listing count, mean rent and mean walk score per borough; also write GeoJSON for the walk-score map."""
    boroughs = summarise_boroughs(
        load_extract(spark, input_dir), read_table(spark, input_dir, "boundaries")
    )
    features = boroughs.withColumns(
        {"collection": lit("boroughs"), "geometry": to_geojson_polygon(col("rings"))}
    )
    run_dir = run_output_dir(
        resolve_output_dir(spark, output_dir), "borough_map", run_time
    )
    return publish_collections(features.drop("rings"), run_dir).drop(
        "collection", "geometry"
    )
