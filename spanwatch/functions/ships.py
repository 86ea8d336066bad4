"""Row-level rules for ship records: field validation and position relative to a bridge."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanwatch.functions import geometry
from spanwatch.functions.geometry import Point, is_true, nan_to_null

# AIS reports 0 when a ship type or dimension is not available.
ZERO_AS_UNKNOWN_COLUMNS = [
    "ship_type",
    "length",
    "width",
    "dim_a",
    "dim_b",
    "dim_c",
    "dim_d",
]
GUARDED_COLUMNS = ["ship_name", *ZERO_AS_UNKNOWN_COLUMNS]
REQUIRED_COLUMNS = ["length", "width", "ship_type", "ship_heading", "ship_speed"]

# Type codes of the ships that a bridge opens for: sailing ships, cargo ships and tankers.
LARGER_SHIP_TYPES = [36, *range(70, 89)]
NEAR_DISTANCE_M = 1000.0
HEADING_TOLERANCE_DEGREES = 10.0


def is_valid(column: str) -> Column:
    """Check that the column holds a usable value; never null.

    A ship name must not be blank or contain `@`, the AIS padding character.
    """
    value = col(column)
    if column == "ship_name":
        return is_true(~value.contains("@") & value.rlike(r"\P{IsWhite_Space}"))
    if column in ZERO_AS_UNKNOWN_COLUMNS:
        return is_true(value != 0)
    return value.isNotNull()


def is_complete() -> Column:
    """Check that every field required by the traffic features is valid; never null."""
    all_valid = is_valid("ship_id")
    for column in REQUIRED_COLUMNS:
        all_valid &= is_valid(column)
    return all_valid


def is_moving() -> Column:
    """Check whether the ship reports a positive speed."""
    return is_true(nan_to_null(col("ship_speed")) > 0)


def is_larger() -> Column:
    """Check whether the ship is of a type that bridges open for."""
    return is_true(col("ship_type").isin(LARGER_SHIP_TYPES))


class Approach(NamedTuple):
    """Ship position and heading relative to the bridge at `bridge_latitude`, `bridge_longitude`."""

    bearing_deg: Column
    distance_m: Column
    is_towards: Column
    is_near: Column


def legacy_approach() -> Approach:
    """Compute the approach as stored features define it: legacy distance, no heading wraparound."""
    ship = Point.named()
    bridge = Point.named("bridge_")
    bearing = geometry.signed_bearing(ship, bridge)
    distance = geometry.legacy_distance(ship, bridge)
    is_towards = F.abs(col("ship_heading") - bearing) <= HEADING_TOLERANCE_DEGREES
    return Approach(
        bearing, distance, is_true(is_towards), is_true(distance < NEAR_DISTANCE_M)
    )


def true_approach() -> Approach:
    """Compute the approach using great-circle distance, with headings wrapping at 360 degrees."""
    ship = Point.named()
    bridge = Point.named("bridge_")
    bearing = geometry.compass_bearing(ship, bridge)
    distance = geometry.great_circle_distance(ship, bridge)
    heading = col("ship_heading")
    in_range = (heading >= 0) & (heading < 360)
    is_towards = in_range & (
        geometry.angle_between(heading, bearing) <= HEADING_TOLERANCE_DEGREES
    )
    return Approach(
        bearing, distance, is_true(is_towards), is_true(distance < NEAR_DISTANCE_M)
    )
