"""Walk scores: rate a point from 0 to about 100 by the amenities within walking distance."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    floor,
    get,
    lit,
    radians,
    struct,
    when,
    zeroifnull,
)

from rentscope.functions.basics import stack_rows, sum_columns
from rentscope.functions.geometry import EARTH_RADIUS_M
from rentscope.operators.keyed import lookup
from rentscope.operators.neighbours import AxisOrder, NeighbourQuery, PlaceIndex

Weights = Mapping[str, tuple[float, ...]]

# Amenity weights for each category, ordered by distance rank (nearest first).
WEIGHTS = {
    "grocery": (3,),
    "restaurants": (0.75, 0.45, 0.25, 0.25, 0.225, 0.225, 0.225, 0.225, 0.2, 0.2),
    "shopping": (0.5, 0.45, 0.4, 0.35, 0.3),
    "coffee": (1.25, 0.75),
    "banks": (1,),
    "parks": (1,),
    "schools": (1,),
    "books": (1,),
    "entertainment": (1,),
}
CATEGORIES = tuple(WEIGHTS)

# The simplified score assigns a category's full weight to its nearest amenity.
SIMPLE_WEIGHTS = {
    "grocery": (3,),
    "restaurants": (3,),
    "shopping": (2,),
    "coffee": (2,),
    "banks": (1,),
    "parks": (1,),
    "schools": (1,),
    "books": (1,),
    "entertainment": (1,),
}

# The weights sum to 15; this factor scales the maximum score to about 100.
POINTS_PER_WEIGHT = 6.67

NUM_NEIGHBOURS = 100
SEARCH_RADIUS_M = 2_000.0
POI_TIE_BREAKERS = ("feature_id", "poi_type")


def distance_decay(distance_m: Column) -> Column:
    """Return the decay factor for an amenity at a given distance: 91% at 500 m, 37% at 800 m and 5% at 1 km."""
    return exp(-F.pow(distance_m / 800, 5))


class WalkScorer:
    """Scores points by their 100 nearest POIs. Uncategorised POIs score zero but count towards that limit.

    Stored scores were computed with longitude and latitude swapped in the distance formula. New scores must stay
    comparable with them, so that is the default; use ``AxisOrder.TRUE`` for true distances in metres.
    """

    def __init__(
        self,
        pois: DataFrame,
        axes: AxisOrder = AxisOrder.EXCHANGED,
        reach_m: float = SEARCH_RADIUS_M,
    ):
        self._index = PlaceIndex(
            pois,
            (),
            NeighbourQuery(
                NUM_NEIGHBOURS,
                reach_m,
                _category_quotas(WEIGHTS),
                POI_TIE_BREAKERS,
                axes,
            ),
        )

    def score(self, points: DataFrame) -> DataFrame:
        """Add one score column per category and ``walk_score``; all are null where the coordinates are invalid."""
        category_scores = {
            name: _weighted_decay(name, WEIGHTS[name]) for name in CATEGORIES
        }
        scored = (
            self._index.nearest_to(points)
            .withColumns(category_scores)
            .drop("neighbours")
        )
        return scored.withColumn(
            "walk_score", sum_columns(map(col, CATEGORIES)) * POINTS_PER_WEIGHT
        )


def score_by_category(
    points: DataFrame,
    pois: DataFrame,
    weights: Weights = WEIGHTS,
    axes: AxisOrder = AxisOrder.EXCHANGED,
) -> DataFrame:
    """Return one row per point and category, searching categories independently with no shared neighbour limit.

    Adds ``category``, ``nearest_m`` (null if no POI is in range), ``points``, and their total as ``walk_score``.
    """
    index = PlaceIndex(
        pois,
        (),
        NeighbourQuery(
            within_m=SEARCH_RADIUS_M, quotas=_category_quotas(weights), axes=axes
        ),
    )
    category_scores = {
        name: _weighted_decay(name, rank_weights) * POINTS_PER_WEIGHT
        for name, rank_weights in weights.items()
    }
    category_rows = stack_rows(
        {
            "category": name,
            "nearest_m": get(f"neighbours.{name}", 0),
            "points": col(name),
        }
        for name in weights
    )
    scored = (
        index.nearest_to(points)
        .withColumns(category_scores)
        .withColumn("walk_score", sum_columns(map(col, weights)))
    )
    return scored.select(*points.columns, category_rows, "walk_score")


def estimate_walk_scores(
    points: DataFrame,
    pois: DataFrame,
    cell_size_m: float = 30.0,
    reach_m: float = 1_200.0,
) -> DataFrame:
    """Add an estimated ``walk_score`` to each ``id``, shared by all points in the same grid cell.

    Each cell is scored once, at the centroid of its points, so the search scales with the built-up area rather than
    the number of listings. Amenities beyond the default search radius would add less than 0.06 points in total.
    """
    cell_indices = (
        floor(radians(name) * (EARTH_RADIUS_M / cell_size_m)).alias(name)
        for name in ("longitude", "latitude")
    )
    gridded = points.withColumn("plot", struct(*cell_indices))
    centroids = gridded.groupBy("plot").agg(
        avg("longitude").alias("longitude"), avg("latitude").alias("latitude")
    )
    scores = (
        WalkScorer(pois, reach_m=reach_m).score(centroids).select("plot", "walk_score")
    )
    return lookup(gridded, scores, ["plot"], salt_by="id").drop("plot")


def build_score_documents(scored: DataFrame, processing_timestamp: float) -> DataFrame:
    """Convert scored listings to the nested schema of the walk-score store. The store adds ``score_id``."""
    return scored.select(
        "id",
        struct("latitude", "longitude").alias("location"),
        struct(*CATEGORIES, "walk_score").alias("scores"),
        lit(processing_timestamp).alias("processing_timestamp"),
    )


def _category_quotas(weights: Weights) -> dict[str, int]:
    return {category: len(rank_weights) for category, rank_weights in weights.items()}


@cache
def _weighted_decay(category: str, weights: tuple[float, ...]) -> Column:
    """Sum the i-th weight times the decay at the category's i-th distance. Missing amenities contribute zero."""
    distances = col("neighbours")[category]
    terms = (
        zeroifnull(weight * distance_decay(get(distances, rank)))
        for rank, weight in enumerate(weights)
    )
    return when(distances.isNotNull(), sum_columns(terms))
