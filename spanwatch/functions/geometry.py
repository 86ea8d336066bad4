"""Bearings, distances and point-in-polygon tests. Angles are in degrees, distances in metres."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    degrees,
    expr,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


class Point(NamedTuple):
    """A geographic point defined by latitude and longitude columns."""

    latitude: Column
    longitude: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Point":
        """Build a point from the columns `<prefix>latitude` and `<prefix>longitude`."""
        return cls(col(f"{prefix}latitude"), col(f"{prefix}longitude"))

    def is_present(self) -> Column:
        """Check that neither coordinate is null or NaN."""
        return (
            nan_to_null(self.latitude).isNotNull()
            & nan_to_null(self.longitude).isNotNull()
        )

    def is_possible(self) -> Column:
        """Check that both coordinates are within their valid ranges; never null."""
        return is_true(
            self.latitude.between(-90, 90) & self.longitude.between(-180, 180)
        )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(value, lit(None))


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def signed_bearing(origin: Point, target: Point) -> Column:
    """Return the initial great-circle bearing in (-180, 180], east positive; 0 at the target."""
    lat1 = radians(origin.latitude)
    lat2 = radians(target.latitude)
    delta_lon = radians(target.longitude - origin.longitude)
    east = cos(lat2) * sin(delta_lon)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(delta_lon)
    bearing = degrees(atan2(east, north))
    return when(bearing == -180.0, 180.0).otherwise(bearing)


def compass_bearing(origin: Point, target: Point) -> Column:
    """Return the initial great-circle bearing in [0, 360), clockwise from north."""
    return pmod(signed_bearing(origin, target), lit(360.0))


def angle_between(first: Column, second: Column) -> Column:
    """Return the smaller angle between two compass directions."""
    diff = F.abs(first - second)
    return least(diff, 360.0 - diff)


def great_circle_distance(origin: Point, target: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    cos_product = cos(radians(origin.latitude)) * cos(radians(target.latitude))
    hav_lat = _haversine(target.latitude - origin.latitude)
    hav_lon = _haversine(target.longitude - origin.longitude)
    hav = hav_lat + cos_product * hav_lon
    return _arc_length(when(hav > 1.0, 1.0).when(hav < 0.0, 0.0).otherwise(hav))


def legacy_distance(origin: Point, target: Point) -> Column:
    """Compute the incorrect legacy distance that stored features and trained models depend on.

    It differs from the haversine formula by using the origin's longitude in place of the target's
    latitude and swapping the coordinate deltas. Returns null if the arcsine input is out of range.
    """
    cos_product = cos(radians(origin.latitude)) * cos(radians(origin.longitude))
    hav_lat = _haversine(target.latitude - origin.latitude)
    hav_lon = _haversine(target.longitude - origin.longitude)
    return nan_to_null(_arc_length(hav_lon + cos_product * hav_lat))


def _haversine(angle: Column) -> Column:
    sin_half_angle = sin(radians(angle) / 2)
    return sin_half_angle * sin_half_angle


def _arc_length(haversine: Column) -> Column:
    return asin(sqrt(haversine)) * (2 * EARTH_RADIUS_M)


def build_polygon_edges(vertices: str) -> Column:
    """Build the edges of a closed polygon from a column of `(lon, lat)` vertices.

    Each edge has a bounding box: `south`, `north`, `west` and `east`. `foot` is the longitude of
    its southern endpoint, and `run` is the eastward offset in degrees to its other endpoint.
    """
    next_vertices = (
        f"transform({vertices}, (v, i) -> {vertices}[(i + 1) % size({vertices})])"
    )
    return expr(f"""
        zip_with({vertices}, {next_vertices}, (a, b) -> struct(
            least(a.lat, b.lat) AS south, greatest(a.lat, b.lat) AS north,
            least(a.lon, b.lon) AS west, greatest(a.lon, b.lon) AS east,
            if(a.lat <= b.lat, a.lon, b.lon) AS foot,
            if(a.lat <= b.lat, b.lon - a.lon, a.lon - b.lon) AS run))""")


def is_strictly_inside(edges: str, x: str, y: str) -> Column:
    """Test the point `(x, y)` against a column of edges by the even-odd rule; null on the boundary.

    The ray is cast eastward, so `edges` may omit any edge that lies entirely north, south or
    west of the point.
    """
    cross_product = f"e.run * ({y} - e.south) - (e.north - e.south) * ({x} - e.foot)"
    return expr(f"""
        aggregate({edges}, 0, (crossings, e) -> CASE
            WHEN {y} < e.south OR {y} > e.north OR {x} > e.east THEN crossings
            WHEN {x} < e.west OR {cross_product} > 0 THEN crossings + int({y} < e.north)
            WHEN {cross_product} < 0 THEN crossings END) % 2 = 1""")
