"""Spatial joins between positions and bridges, by zone, watch box or distance.

Each area is indexed by the grid cells its bounding box intersects, so a spatial join is an
equi-join on the cell followed by an exact predicate. Large areas use coarser grids, which keeps
every area under 300 cells.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    cos,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    radians,
    sequence,
    when,
)

from spanwatch.functions import geometry
from spanwatch.functions.geometry import Point
from spanwatch.operators.joins import BROADCAST_THRESHOLD_BYTES, salted_join
from spanwatch.session import materialize

CELL_DEGREES = (0.0625, 1.0, 16.0, 256.0)
_CELLS_ACROSS = 16
_GRID_LIMIT_DEGREES = 1024.0
_ENTRY_BYTES = 128
_EDGE_BYTES = 64
# Cell size goes last: most rows share it, and sorting is fastest when the first column breaks ties.
_CELL_KEY = ["_cell_column", "_cell_row", "_cell_size"]
_BBOX_COLUMNS = ["_south", "_north", "_west", "_east"]


def join_zones(
    positions: DataFrame,
    bridges: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    compute_once: bool = False,
) -> DataFrame:
    """Join each position to the bridges whose zone strictly contains it.

    Adds `bridge_id`, `bridge_latitude` and `bridge_longitude`. Zones are planar polygons using the
    even-odd rule; a zone with a missing coordinate or fewer than three vertices matches nothing.

    If the zones are too large to broadcast, the positions are scanned twice. `compute_once`
    materializes them in that case, which is worthwhile if they cost more than a table scan.
    """
    polygons = bridges.filter(
        (F.size("vertices") >= 3)
        & forall(
            "vertices", lambda vertex: Point(vertex["lat"], vertex["lon"]).is_present()
        )
    )
    latitudes = col("vertices.lat")
    longitudes = col("vertices.lon")
    cells = _explode_to_cells(
        polygons,
        Point(array_min(latitudes), array_min(longitudes)),
        Point(array_max(latitudes), array_max(longitudes)),
        geometry.build_polygon_edges("vertices").alias("_edges"),
    ).withColumn("_edges", F.filter("_edges", _may_intersect_cell_ray))
    entry_bytes = F.size("_edges") * _EDGE_BYTES + _ENTRY_BYTES
    candidates = _join_on_cells(
        positions, cells, entry_bytes, broadcast_bytes, compute_once
    )
    is_inside = geometry.is_strictly_inside("_edges", "longitude", "latitude")
    return candidates.filter(is_inside).drop("_edges")


def join_watch_boxes(
    positions: DataFrame,
    bridges: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join each position to the bridges whose watch box contains it (bounds inclusive)."""
    cells = _explode_to_cells(bridges, Point.named("min_"), Point.named("max_"))
    return _join_on_cells(positions, cells, lit(_ENTRY_BYTES), broadcast_bytes)


def join_within_distance(
    positions: DataFrame,
    bridges: DataFrame,
    radius_m: float,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join each position to the bridges less than `radius_m` away, adding `distance_m`.

    Uses great-circle distances, which may cross a pole or the antimeridian.
    """
    centre = Point.named()
    radius_deg = math.degrees(radius_m / geometry.EARTH_RADIUS_M) * 1.001
    spans_pole = F.abs(centre.latitude) + radius_deg >= 90
    half_width = radius_deg / cos(radians(F.abs(centre.latitude) + radius_deg))
    spans_all_lons = spans_pole | (half_width >= 179)
    lon_offsets = when(spans_all_lons, lit([0.0])).otherwise(lit([-360.0, 0.0, 360.0]))
    shifted_lon = centre.longitude + col("_turn")
    west = when(spans_all_lons, -180.0).otherwise(
        greatest(shifted_lon - half_width, lit(-180.0))
    )
    east = when(spans_all_lons, 180.0).otherwise(
        least(shifted_lon + half_width, lit(180.0))
    )
    cells = _explode_to_cells(
        bridges.filter(centre.is_possible()).withColumn("_turn", explode(lon_offsets)),
        Point(centre.latitude - radius_deg, west),
        Point(centre.latitude + radius_deg, east),
    )
    ship = Point.named()
    valid_positions = positions.filter(ship.is_possible())
    return (
        _join_on_cells(valid_positions, cells, lit(_ENTRY_BYTES), broadcast_bytes)
        .withColumn(
            "distance_m", geometry.great_circle_distance(ship, Point.named("bridge_"))
        )
        .filter(col("distance_m") < radius_m)
    )


def _cell_index(degrees: Column) -> Column:
    """Return the cell index, clamping out-of-range and infinite coordinates to the grid limits."""
    clamped = greatest(
        least(degrees, lit(_GRID_LIMIT_DEGREES)), lit(-_GRID_LIMIT_DEGREES)
    )
    return floor(clamped / col("_cell_size"))


def _may_intersect_cell_ray(edge: Column) -> Column:
    return (
        (_cell_index(edge["south"]) <= col("_cell_row"))
        & (_cell_index(edge["north"]) >= col("_cell_row"))
        & (_cell_index(edge["east"]) >= col("_cell_column"))
    )


def _explode_to_cells(
    bridges: DataFrame, bbox_min: Point, bbox_max: Point, *extra_columns: Column
) -> DataFrame:
    """Return one row per bridge and grid cell that its bounding box intersects."""
    bounds = [
        bbox_min.latitude,
        bbox_max.latitude,
        bbox_min.longitude,
        bbox_max.longitude,
    ]
    boxes = bridges.select(
        "bridge_id",
        col("latitude").alias("bridge_latitude"),
        col("longitude").alias("bridge_longitude"),
        *[
            geometry.nan_to_null(bound).alias(name)
            for bound, name in zip(bounds, _BBOX_COLUMNS, strict=True)
        ],
        *extra_columns,
    ).filter("_south <= _north AND _west <= _east")
    south, north, west, east = map(col, _BBOX_COLUMNS)
    extent = greatest(north - south, east - west)
    candidate_sizes = [
        when(extent <= size * _CELLS_ACROSS, size) for size in CELL_DEGREES[:-1]
    ]
    return (
        boxes.withColumn(
            "_cell_size", coalesce(*candidate_sizes, lit(CELL_DEGREES[-1]))
        )
        .withColumn(
            "_cell_row", explode(sequence(_cell_index(south), _cell_index(north)))
        )
        .withColumn(
            "_cell_column", explode(sequence(_cell_index(west), _cell_index(east)))
        )
    )


def _join_on_cells(
    positions: DataFrame,
    cells: DataFrame,
    entry_bytes: Column,
    broadcast_bytes: int,
    compute_once: bool = False,
) -> DataFrame:
    """Join positions to the bounding boxes that contain them.

    Estimates the size of the cell index and broadcasts it if it is small enough. Otherwise uses a
    shuffle join, salted because a harbour's cell can be a hot key.
    """
    bytes_by_grid = dict(cells.groupBy("_cell_size").agg(F.sum(entry_bytes)).collect())
    cell_sizes = sorted(bytes_by_grid) or [CELL_DEGREES[0]]
    can_broadcast = sum(bytes_by_grid.values()) <= broadcast_bytes
    if compute_once and not can_broadcast:
        positions = materialize(positions)
    point = Point.named()
    indexed_positions = (
        positions.filter(point.is_present())
        .withColumn("_cell_size", explode(lit(cell_sizes)))
        .withColumn("_cell_row", _cell_index(point.latitude))
        .withColumn("_cell_column", _cell_index(point.longitude))
    )
    if can_broadcast:
        joined = indexed_positions.join(broadcast(cells), _CELL_KEY)
    else:
        joined = salted_join(
            indexed_positions, cells, _CELL_KEY, spread_by=positions.columns
        )
    in_bbox = "latitude BETWEEN _south AND _north AND longitude BETWEEN _west AND _east"
    return joined.filter(in_bbox).drop(*_CELL_KEY, *_BBOX_COLUMNS)
