"""Queries that resample stored positions to the time grid and join them to bridges."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, expr, inline, lit, struct

from spanwatch.functions import ships
from spanwatch.functions.times import QUARTER_HOURS, seconds_between
from spanwatch.operators import checks, resampling, visits
from spanwatch.operators.labels import HORIZON
from spanwatch.operators.spatial import join_zones
from spanwatch.sources.bridge_states import to_utc_events
from spanwatch.sources.inputs import read_input, read_inputs

_ZONE_MATCH_KEY = ["bridge_id", "ship_id", "time"]


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ship's track to 15-minute slots, backward-filling from the next observation."""
    positions = read_input(spark, data_dir, "vessel_positions")
    return resampling.spans_to_tracks(resampling.next_observation_spans(positions))


def resample_tracks_causal(
    spark: SparkSession, data_dir: str, max_age: timedelta = resampling.MAX_AGE
) -> DataFrame:
    """Resample each ship's track to 15-minute slots, forward-filling for up to `max_age`."""
    positions = read_input(spark, data_dir, "vessel_positions")
    return resampling.spans_to_tracks(
        resampling.past_observation_spans(positions, max_age)
    )


def resample_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per ship how far `resample_tracks` looks ahead to fill its slots."""
    lookahead = seconds_between(F.col("time"), F.col("observed_at"))
    return (
        resample_tracks(spark, data_dir)
        .groupBy("ship_id")
        .agg(
            count("*").alias("slots"),
            count_if(lookahead >= QUARTER_HOURS.step.total_seconds()).alias(
                "borrowed_slots"
            ),
            count_if(lookahead > HORIZON.total_seconds()).alias("beyond_horizon_slots"),
            F.max(lookahead).alias("max_lookahead_seconds"),
            avg(lookahead).alias("mean_lookahead_seconds"),
        )
    )


def impossible_moves(
    spark: SparkSession, data_dir: str, max_knots: float = checks.MAX_SPEED_KNOTS
) -> DataFrame:
    """Find ship IDs with impossible position jumps, where resampling would merge several ships."""
    return checks.detect_track_jumps(
        read_input(spark, data_dir, "vessel_positions"), max_knots
    )


def geofence_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each position to every bridge whose zone contains it."""
    return _positions_in_zones(spark, data_dir).select(
        *_ZONE_MATCH_KEY, "latitude", "longitude"
    )


def bridge_approach_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bearing, distance and four traffic flags the features use per in-zone position."""
    approach = ships.legacy_approach()
    return _positions_in_zones(spark, data_dir).select(
        *_ZONE_MATCH_KEY,
        approach.bearing_deg.alias("bearing_deg"),
        approach.distance_m.alias("distance_m"),
        ships.is_moving().alias("is_moving"),
        approach.is_towards.alias("is_towards"),
        approach.is_near.alias("is_near"),
        ships.is_larger().alias("is_larger"),
    )


def bridge_approach_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the great-circle bearing, distance and approach flags per in-zone position."""
    approach_cols = [
        col.alias(name) for name, col in ships.true_approach()._asdict().items()
    ]
    return _positions_in_zones(spark, data_dir).select(*_ZONE_MATCH_KEY, *approach_cols)


def geometry_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per bridge how often the legacy near and towards flags match great-circle geometry."""
    legacy = ships.legacy_approach()
    actual = ships.true_approach()
    flag_pairs = [
        struct(lit(name).alias("flag_name"), old.alias("legacy"), new.alias("actual"))
        for name, old, new in [
            ("is_near", legacy.is_near, actual.is_near),
            ("is_towards", legacy.is_towards, actual.is_towards),
        ]
    ]
    return (
        _positions_in_zones(spark, data_dir)
        .select("bridge_id", inline(array(*flag_pairs)))
        .groupBy("bridge_id", "flag_name")
        .agg(
            expr("count_if(legacy AND actual) AS both_set"),
            expr("count_if(legacy AND NOT actual) AS legacy_only"),
            expr("count_if(actual AND NOT legacy) AS true_only"),
            expr("count_if(NOT legacy AND NOT actual) AS neither_set"),
        )
    )


def zone_visits(
    spark: SparkSession, data_dir: str, max_gap: timedelta = visits.MAX_GAP
) -> DataFrame:
    """Sessionize positions into ship visits to bridge zones, with arrival and last-seen times."""
    return visits.sessionize_visits(
        *read_inputs(spark, data_dir, "vessel_positions", "bridges"), max_gap
    )


def ships_before_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ships within 1 km of the bridge in the 30 minutes before each opening."""
    positions, bridges, state_changes = read_inputs(
        spark, data_dir, "vessel_positions", "bridges", "bridge_events"
    )
    return visits.find_ships_near_before_openings(
        positions, bridges, to_utc_events(state_changes)
    )


def _positions_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_zones(*read_inputs(spark, data_dir, "vessel_positions", "bridges"))
