"""Extract and categorise points of interest (POIs) from tagged map features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    forall,
    inline,
    lit,
    radians,
    size,
    try_element_at,
    when,
)

from rentscope.functions.basics import is_true, sum_columns
from rentscope.functions.geometry import centroid, is_valid_coordinate

# The supported values of each map tag, mapped to their amenity category.
CATEGORY_BY_TAG = {
    "shop": {
        "convenience": "grocery",
        "supermarket": "grocery",
        "greengrocer": "grocery",
        "grocery": "grocery",
        "clothes": "restaurants",
        "toys": "shopping",
        "shoes": "shopping",
        "gift": "shopping",
        "books": "books",
    },
    "amenity": {
        "restaurant": "restaurants",
        "bar": "restaurants",
        "cafe": "coffee",
        "bank": "banks",
        "park": "parks",
        "school": "schools",
        "library": "books",
        "cinema": "entertainment",
        "theatre": "entertainment",
        "arts_center": None,
    },
    "leisure": {"park": "parks"},
}

# Web Mercator is undefined at the poles.
_MAX_LATITUDE = 85.0


def filter_tagged_features(features: DataFrame) -> DataFrame:
    """Keep map features with at least one supported tag value. The predicate is pushed down to the Parquet scan."""
    shop, amenity, leisure = (
        col(tag).isin(*values) for tag, values in CATEGORY_BY_TAG.items()
    )
    return features.filter(shop | amenity | leisure)


def extract_pois(features: DataFrame) -> DataFrame:
    """Return a POI at the centroid of each feature with a supported tag value, no other tag and a valid geometry."""
    coords = col("coords")
    tag_count = sum_columns(
        _is_non_blank(col(tag)).cast("int") for tag in CATEGORY_BY_TAG
    )
    has_valid_geometry = (size(coords) > 0) & forall(
        coords, lambda pt: is_valid_coordinate(pt.lon, pt.lat, _MAX_LATITUDE)
    )
    centroids = (
        filter_tagged_features(features)
        .filter((tag_count == 1) & has_valid_geometry)
        .select(
            "feature_id",
            "region_file",
            coalesce(
                *(when(_is_non_blank(col(tag)), col(tag)) for tag in CATEGORY_BY_TAG)
            ).alias("poi_type"),
            inline(array(centroid(col("geom_type"), coords))),
        )
    )
    return centroids.select(
        "feature_id",
        "region_file",
        "poi_type",
        poi_category(col("poi_type")).alias("category"),
        "lon",
        "lat",
        radians("lon").alias("lon_rad"),
        radians("lat").alias("lat_rad"),
    )


def poi_category(poi_type: Column) -> Column:
    """Return the amenity category of a POI type, or null if it has none."""
    categories = {
        value: category
        for values in CATEGORY_BY_TAG.values()
        for value, category in values.items()
    }
    return try_element_at(
        create_map(*(lit(text) for pair in categories.items() for text in pair)),
        poi_type,
    )


def _is_non_blank(tag: Column) -> Column:
    return is_true(tag.rlike(r"\P{IsWhite_Space}"))
