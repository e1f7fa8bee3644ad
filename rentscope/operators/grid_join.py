"""Nearest-neighbour join for places too numerous to broadcast: both sides are partitioned by an adaptive grid.

The grid is three-dimensional, so the poles and the date line need no special handling. A grid cube of points is
called a tile, and a grid cube of places a cell.

1. Pair tiles with cells using only their bounding boxes and counts. A cell is pruned once closer cells are
   guaranteed to contain k places for every point in the tile.
2. If a tile still has too many candidates, subdivide it and its cells and repeat step 1.
   The grid therefore stays coarse in sparse areas and is refined as needed in dense ones.
3. Cogroup each tile with its candidates in one task. A tile with many points is first split into slices.

The number of points and places per task is bounded, regardless of spatial skew.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rentscope.functions.basics import alias_columns, is_true, sum_columns
from rentscope.operators.keyed import present_in
from rentscope.operators.tile_search import DISTANCE_TOLERANCE, XYZ, TileSearch
from rentscope.scratch import materialise
from rentscope.session import get_shuffle_partitions

# At level n, a cube's side is the Earth's radius divided by 2**n: from 800 km down to micrometres.
_GRID_LEVELS = (3, 6, 8, 10, 12, 14, 16, 18, 20, 22, 25, 28, 31, 34, 37, 40)

# Minimum points per slice. Slices grow beyond this when that avoids replicating many candidates.
_MIN_SLICE_SIZE = 2_048


@dataclass(frozen=True)
class GridJoin:
    """Grid-based join. ``places`` lie on the unit sphere and should be materialised, as each grid level reads them."""

    places: DataFrame
    search: TileSearch
    max_candidates: int
    max_points: int

    def join(self, points: DataFrame, schema: StructType) -> DataFrame:
        """Return the points with a ``neighbours`` column added, conforming to ``schema``."""
        search, points, columns = self.search, materialise(points), points.columns
        valid_points = points.filter(col("x").isNotNull())
        levels, pairs = self._pair_tiles_with_cells(valid_points)

        exploded_grid_key = explode(array(*map(_grid_key, levels)))
        slice_size = least(
            greatest(col("candidates") / 4, lit(_MIN_SLICE_SIZE)), lit(self.max_points)
        )
        num_slices = ceil(col("points") / slice_size)
        sliced_points = (
            valid_points.withColumn("tile", exploded_grid_key)
            .join(
                pairs.filter("is_first").select("tile", "points", "candidates"), "tile"
            )
            .select(
                "tile",
                pmod(xxhash64(*points.columns), num_slices).alias("slice"),
                *valid_points.columns,
            )
        )
        candidates = (
            self.places.withColumn("cell", exploded_grid_key)
            .join(
                pairs.filter("in_reach").withColumnRenamed("tile", "for_tile"),
                ["cell", "layer"],
            )
            .filter(_min_distance_to_tile(XYZ, XYZ) <= col("bound"))
            .select(
                "for_tile",
                explode(sequence(lit(0), num_slices - 1)).alias("slice"),
                *self.places.columns,
            )
        )

        cogrouped = _group_by_slice(sliced_points, "tile").cogroup(
            _group_by_slice(candidates, "for_tile")
        )
        neighbours_df = cogrouped.applyInArrow(
            lambda tile, places: search.run(
                tile.select(columns), search.in_tie_order(places)
            ),
            schema,
        )
        return neighbours_df.unionByName(
            points.filter(col("x").isNull()), allowMissingColumns=True
        )

    def _pair_tiles_with_cells(self, points: DataFrame) -> tuple[list[int], DataFrame]:
        """Return the grid levels used and each final tile paired with the cells that may contain its neighbours."""
        # Start with tiles much wider than the search radius, so that few places are replicated across tile edges.
        coarse_levels = [
            level for level in _GRID_LEVELS if 2.0**-level >= 8 * self.search.reach
        ]
        start_level, *finer_levels = (
            level for level in _GRID_LEVELS if level >= max(coarse_levels, default=0)
        )
        is_oversized = col("candidates") > self.max_candidates
        levels, final_pairs = [start_level], []
        pairs = self._prune(self._cells_in_reach(points, start_level))
        for level in finer_levels:
            oversized_pairs = pairs.filter(is_oversized & col("in_reach"))
            if oversized_pairs.isEmpty():
                break
            final_pairs.append(pairs.filter(~is_oversized))
            pairs = self._prune(
                self._subdivide(oversized_pairs, points, levels[-1], level)
            )
            levels.append(level)
        return levels, reduce(DataFrame.unionByName, final_pairs, pairs)

    def _cells_in_reach(self, points: DataFrame, level: int) -> DataFrame:
        """Pair each tile with the cells that intersect its bounding box expanded by the search radius."""
        tiles = _aggregate_tiles(points, level)
        for axis in XYZ:
            low = greatest(col(f"tile_low_{axis}") - self.search.reach, lit(-1.0))
            high = least(col(f"tile_high_{axis}") + self.search.reach, lit(1.0))
            tiles = tiles.withColumn(
                axis, explode(sequence(grid_index(low, level), grid_index(high, level)))
            )
        tiles = tiles.withColumn("cell", struct(lit(level).alias("level"), *XYZ))
        return tiles.join(_aggregate_cells(self.places, level), "cell", "left")

    def _subdivide(
        self,
        oversized_pairs: DataFrame,
        points: DataFrame,
        parent_level: int,
        child_level: int,
    ) -> DataFrame:
        """Subdivide each oversized tile and its cells, and pair the child tiles with the child cells."""
        parents = oversized_pairs.select(
            col("tile").alias("parent_tile"), col("cell").alias("parent_cell"), "layer"
        )
        points = points.withColumn("parent_tile", _grid_key(parent_level))
        places = self.places.withColumn("parent_cell", _grid_key(parent_level))
        tiles = _aggregate_tiles(
            present_in(points, parents, ["parent_tile"]), child_level, "parent_tile"
        )
        cells = _aggregate_cells(
            present_in(places, parents, ["parent_cell", "layer"]),
            child_level,
            "parent_cell",
        )
        return parents.join(tiles, "parent_tile").join(cells, ["parent_cell", "layer"])

    def _prune(self, pairs: DataFrame) -> DataFrame:
        """Keep the cells that may contain a neighbour, and at least one row per tile even if it has no such cell.

        ``bound`` is an upper bound on the distance from any point in the tile to its requested neighbours.
        """
        low_cols, high_cols = (
            [f"cell_{corner}_{axis}" for axis in XYZ] for corner in ("low", "high")
        )
        tile_window = Window.partitionBy("tile")
        layer_window = Window.partitionBy("tile", "layer")
        has_k_places = col("so_far") >= lit(self.search.layers)[col("layer")]
        knn_upper_bound = F.min(
            when(has_k_places, col("farthest") + DISTANCE_TOLERANCE)
        ).over(layer_window)
        return materialise(
            pairs.withColumns(
                {
                    "closest": _min_distance_to_tile(low_cols, high_cols),
                    "farthest": _max_distance_to_tile(low_cols, high_cols),
                }
            )
            .select(
                "tile",
                "points",
                *_bounding_box_aggregates("tile"),
                "cell",
                "layer",
                "places",
                "closest",
                "farthest",
            )
            .repartition("tile")
            .withColumn(
                "so_far", F.sum("places").over(layer_window.orderBy("farthest"))
            )
            .withColumn("bound", least(knn_upper_bound, lit(self.search.reach)))
            .withColumn(
                "in_reach",
                is_true((col("places") > 0) & (col("closest") <= col("bound"))),
            )
            .withColumn(
                "is_first",
                row_number().over(tile_window.orderBy("layer", "farthest")) == 1,
            )
            .filter(col("in_reach") | col("is_first"))
            .withColumn(
                "candidates",
                F.sum(when(col("in_reach"), col("places")).otherwise(0)).over(
                    tile_window
                ),
            )
            .drop("places", "closest", "farthest", "so_far")
        )


def grid_index(coordinate: Column, level: int) -> Column:
    return floor(coordinate * float(2**level))


def _grid_key(level: int) -> Column:
    return struct(
        lit(level).alias("level"),
        *(grid_index(col(axis), level).alias(axis) for axis in XYZ),
    )


def _bounding_box_aggregates(prefix: str) -> dict[str, Column]:
    agg_funcs = {"low": F.min, "high": F.max}
    return {
        f"{prefix}_{corner}_{axis}": agg_func(axis)
        for corner, agg_func in agg_funcs.items()
        for axis in XYZ
    }


def _aggregate_tiles(points: DataFrame, level: int, *keys: str) -> DataFrame:
    bbox_cols = alias_columns(_bounding_box_aggregates("tile"))
    return points.groupBy(*keys, _grid_key(level).alias("tile")).agg(
        count("*").alias("points"), *bbox_cols
    )


def _aggregate_cells(places: DataFrame, level: int, *keys: str) -> DataFrame:
    bbox_cols = alias_columns(_bounding_box_aggregates("cell"))
    return places.groupBy(*keys, "layer", _grid_key(level).alias("cell")).agg(
        count("*").alias("places"), *bbox_cols
    )


def _min_distance_to_tile(low_cols: Sequence[str], high_cols: Sequence[str]) -> Column:
    """Return the minimum distance between the tile's bounding box and the box with the given corners."""
    return _euclidean_norm(
        greatest(
            col(low) - col(f"tile_high_{axis}"),
            col(f"tile_low_{axis}") - col(high),
            lit(0.0),
        )
        for axis, low, high in zip(XYZ, low_cols, high_cols)
    )


def _max_distance_to_tile(low_cols: Sequence[str], high_cols: Sequence[str]) -> Column:
    """Return the maximum distance between the tile's bounding box and the box with the given corners."""
    return _euclidean_norm(
        greatest(
            col(high) - col(f"tile_low_{axis}"), col(f"tile_high_{axis}") - col(low)
        )
        for axis, low, high in zip(XYZ, low_cols, high_cols)
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum_columns(component * component for component in components))


def _group_by_slice(df: DataFrame, tile_col: str) -> GroupedData:
    """Group by tile and slice. The partition count is fixed, because sizing by bytes ignores that work is CPU-bound."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), tile_col, "slice"
    ).groupBy(tile_col, "slice")
