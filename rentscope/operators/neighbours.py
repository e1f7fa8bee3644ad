"""An exact k-nearest-neighbour join on the sphere, between two tables of any size.

Both sides are projected onto the unit sphere. Up to a million places (by default) are broadcast, and the points are
searched partition by partition. Above that threshold, ``GridJoin`` shuffles both sides.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when, zeroifnull
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from rentscope.functions.geometry import (
    EARTH_RADIUS_M,
    is_valid_coordinate,
    unit_vector,
)
from rentscope.operators.grid_join import GridJoin, grid_index
from rentscope.operators.ranking import top_n_per_group
from rentscope.operators.tile_search import XYZ, TileSearch
from rentscope.scratch import materialise
from rentscope.session import ensure_parallelism


class AxisOrder(Enum):
    """Whether longitude and latitude are used as given or swapped in the haversine formula."""

    TRUE = "true"
    EXCHANGED = "exchanged"


@dataclass(frozen=True)
class NeighbourQuery:
    """Parameters of the nearest-neighbour search around each point.

    ``count`` is the number of nearest places overall, and ``quotas`` the number per ``category``. If both are set,
    the quotas are filled from the ``count`` nearest only. The ``ties`` columns break ties between equal distances.
    The ``max_`` settings limit broadcast and task sizes, and never affect the result.
    """

    count: int | None = None
    within_m: float = math.inf
    quotas: Mapping[str, int] = field(default_factory=dict)
    ties: tuple[str, ...] = ()
    axes: AxisOrder = AxisOrder.TRUE
    max_broadcast: int = 1_000_000
    max_candidates: int = 32_768
    max_points: int = 10_000

    @property
    def reach(self) -> float:
        """The search radius ``within_m`` as a chord length on the unit sphere."""
        angle = self.within_m / EARTH_RADIUS_M
        return 2 * math.sin(angle / 2) if angle < math.pi else math.inf

    @property
    def layers(self) -> list[int]:
        """The number of neighbours to find in each independently searched layer: all places, or each category."""
        return [self.count] if self.count else list(self.quotas.values())


class PlaceIndex:
    """An index of places with ``lon`` and ``lat``, reusable across joins. ``columns`` are included in the output."""

    def __init__(
        self, places: DataFrame, columns: Sequence[str], query: NeighbourQuery
    ):
        self._axes = query.axes
        self._neighbours = _neighbours_type(places.select(*columns).schema, query)
        required_cols = list(dict.fromkeys([*query.ties, *columns]))
        quota_position = (
            array_position(lit(list(query.quotas)), col("category"))
            if query.quotas
            else lit(0)
        )
        layered_df = (
            places.select(
                *required_cols,
                "lon",
                "lat",
                (zeroifnull(quota_position) - 1).cast("int").alias("quota_no"),
            )
            .withColumn("layer", lit(0) if query.count else col("quota_no"))
            .filter(is_valid_coordinate(col("lon"), col("lat")) & (col("layer") >= 0))
        )
        # The grid cannot split places with identical coordinates, but only the first k of them can be neighbours.
        candidates = top_n_per_group(
            layered_df,
            ["lon", "lat", "layer"],
            [*required_cols, "quota_no"],
            max(query.layers),
        )
        projected_df = self._positioned(candidates, "lon", "lat").drop(
            "lon", "lat", "nth"
        )
        observation = Observation()
        projected_df = materialise(
            projected_df.observe(observation, F.count("*").alias("places"))
        )

        search = TileSearch(
            tuple(columns), query.ties, query.layers, query.quotas, query.reach
        )
        if observation.get["places"] <= query.max_broadcast:
            broadcast_places = places.sparkSession.sparkContext.broadcast(
                search.in_tie_order(projected_df.toArrow())
            )
            self._strategy = _BroadcastJoin(broadcast_places, search, query.max_points)
        else:
            self._strategy = GridJoin(
                projected_df, search, query.max_candidates, query.max_points
            )

    def nearest_to(self, points: DataFrame) -> DataFrame:
        """Add ``neighbours`` to distinct rows with ``longitude`` and ``latitude``; null where those are invalid.

        It is an array of ``distance_m`` and the output columns of the places within the search radius, nearest first.
        If quotas are set, it is instead a struct with an array of distances for each category.
        """
        projected_df = self._positioned(points, "longitude", "latitude")
        schema = projected_df.schema.toNullable().add("neighbours", self._neighbours)
        neighbours = when(col("x").isNotNull(), col("neighbours"))
        return self._strategy.join(projected_df, schema).select(
            *points.columns, neighbours.alias("neighbours")
        )

    def _positioned(self, df: DataFrame, lon_col: str, lat_col: str) -> DataFrame:
        is_valid = is_valid_coordinate(col(lon_col), col(lat_col))
        axis_cols = (
            (lon_col, lat_col) if self._axes is AxisOrder.TRUE else (lat_col, lon_col)
        )
        azimuth, elevation = (when(is_valid, col(name)) for name in axis_cols)
        return df.withColumns(dict(zip(XYZ, unit_vector(azimuth, elevation))))


@dataclass(frozen=True)
class _BroadcastJoin:
    places: Broadcast
    search: TileSearch
    max_points: int

    def join(self, points: DataFrame, schema: StructType) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(self.max_points):
                    yield from self.search.run(
                        pa.table(chunk), self.places.value
                    ).to_batches()

        # Sort for spatial locality, so that the points in a batch share more of their candidates.
        sort_keys = [grid_index(col(axis), level) for level in (6, 10) for axis in XYZ]
        return (
            ensure_parallelism(points)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(search_partition, schema)
        )


def _neighbours_type(place_schema: StructType, query: NeighbourQuery) -> DataType:
    if query.quotas:
        return StructType(
            [
                StructField(category, ArrayType(DoubleType()))
                for category in query.quotas
            ]
        )
    return ArrayType(
        StructType(
            [StructField("distance_m", DoubleType()), *place_schema.toNullable()]
        )
    )
