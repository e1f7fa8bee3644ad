"""Reports on the proximity of listings to amenities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    inline,
    lit,
    posexplode,
    rint,
    sequence,
)

from rentscope.operators.listings import clean_listings
from rentscope.operators.neighbours import AxisOrder, NeighbourQuery, PlaceIndex
from rentscope.operators.walk_score import (
    NUM_NEIGHBOURS,
    POI_TIE_BREAKERS,
    SEARCH_RADIUS_M,
    WalkScorer,
    distance_decay,
)
from rentscope.plans.geography.pois import load_pois
from rentscope.plans.walkability.scoring import load_listing_locations
from rentscope.session import run_concurrently
from rentscope.sources.tables import read_table


def nearest_pois(
    spark: SparkSession,
    input_dir: str,
    count: int = NUM_NEIGHBOURS,
    axes: AxisOrder = AxisOrder.EXCHANGED,
) -> DataFrame:
    """Return each listing's nearest POIs with no radius limit, ranked by distance in ``nth``."""
    poi_cols = (*POI_TIE_BREAKERS, "category")
    index = PlaceIndex(
        load_pois(spark, input_dir),
        poi_cols,
        NeighbourQuery(count, ties=POI_TIE_BREAKERS, axes=axes),
    )
    neighbours = index.nearest_to(load_listing_locations(spark, input_dir)).select(
        "id", posexplode("neighbours")
    )
    return neighbours.select("id", (col("pos") + 1).alias("nth"), "col.*").select(
        "id", "nth", *poi_cols, "distance_m"
    )


def distance_decay_curve(
    spark: SparkSession, input_dir: str, points: int = 500
) -> DataFrame:
    """Return the decay at evenly spaced distances, with the number of listings that have a POI within each distance."""

    def distance_at(point_no: Column) -> Column:
        return point_no * SEARCH_RADIUS_M / (points - 1)

    index = PlaceIndex(
        load_pois(spark, input_dir),
        (),
        NeighbourQuery(1, SEARCH_RADIUS_M, axes=AxisOrder.EXCHANGED),
    )
    nearest = index.nearest_to(load_listing_locations(spark, input_dir)).select(
        inline("neighbours")
    )
    closest_point = rint(col("distance_m") * (points - 1) / SEARCH_RADIUS_M).cast("int")
    first_point = closest_point + (col("distance_m") > distance_at(closest_point)).cast(
        "int"
    )
    listing_counts = (
        nearest.groupBy(first_point.alias("first_point"))
        .count()
        .select(
            explode(sequence("first_point", lit(points - 1))).alias("point_no"), "count"
        )
    )
    zero_counts = spark.range(0, points, numPartitions=1).select(
        col("id").cast("int").alias("point_no"), lit(0)
    )
    curve = (
        listing_counts.union(zero_counts)
        .groupBy("point_no")
        .agg(F.sum("count").alias("listings_within"))
    )
    distance = distance_at(col("point_no"))
    decay = distance_decay(distance)
    return curve.select(
        "point_no",
        distance.alias("distance_m"),
        decay.alias("decay"),
        "listings_within",
    )


def walkability_by_price_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate walk scores by price category, recomputing them from the raw listings and POIs."""
    listings = read_table(spark, input_dir, "listings")
    pois = load_pois(spark, input_dir)
    cleaned, scorer = run_concurrently(
        spark, lambda: clean_listings(listings), lambda: WalkScorer(pois)
    )
    scored = scorer.score(
        cleaned.select("record_id", "price", "price_category", "longitude", "latitude")
    )
    return scored.groupBy("price_category").agg(
        F.count("*").alias("listing_count"),
        F.count("walk_score").alias("scored_count"),
        avg("price").alias("mean_price"),
        avg("walk_score").alias("mean_walk_score"),
    )
