"""Queries that profile the log and the positions table, and list ships and tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
)

from spanwatch.functions.geometry import Point
from spanwatch.functions.times import format_utc_date
from spanwatch.jobs.exploration import explore_log
from spanwatch.operators import exploration, profiles
from spanwatch.operators.rows import top_counts
from spanwatch.operators.spatial import join_watch_boxes
from spanwatch.sources.inputs import read_input, read_inputs
from spanwatch.storage.warehouse import Warehouse

# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
_SKETCH_BITS = 14


def explore_vessel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard data quality and track reports, and return a summary per ship."""
    log, bridges = read_inputs(spark, data_dir, "vessel_log", "bridges")
    return explore_log(Warehouse.scratch(spark), log, bridges)


def preview_log_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` log rows, ordered by `log_id`."""
    return _read_log(spark, data_dir).orderBy("log_id").limit(count)


def describe_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric log column."""
    return profiles.describe(_read_log(spark, data_dir).drop("log_id"))


def log_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each log column."""
    return profiles.null_profile(_read_log(spark, data_dir).drop("log_id"))


def approx_position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the stored measurements to profile a large history quickly."""
    measure_cols = [
        "latitude",
        "longitude",
        "length",
        "width",
        "ship_heading",
        "ship_speed",
    ]
    positions = read_input(spark, data_dir, "vessel_positions")
    return profiles.approximate_percentiles(positions.select(*measure_cols))


def distinct_ships_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct ship counts from the log, overall and per day."""
    return exploration.count_ships_by_day(_read_log(spark, data_dir))


def approx_distinct_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ships per watch box and day, merging daily sketches for the total."""
    nearby_positions = join_watch_boxes(
        *read_inputs(spark, data_dir, "vessel_positions", "bridges")
    )
    daily_sketches = (
        exploration.filter_valid_times(nearby_positions)
        .groupBy("bridge_id", format_utc_date(col("time")).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            hll_sketch_agg("ship_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    approx_ship_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn("scope", explode(array("day", lit("all"))))
        .groupBy("bridge_id", "scope")
        .agg(F.sum("rows").alias("reports"), approx_ship_count.alias("ships"))
    )


def most_reported_ships(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ship IDs with the most log rows."""
    return top_counts(_read_log(spark, data_dir), "ship_id", "reports", count)


def size_histogram(
    spark: SparkSession, data_dir: str, length_bin: int = 10, width_bin: int = 2
) -> DataFrame:
    """Compute a 2D histogram of ship length and width."""
    return exploration.count_by_size_bin(
        _read_log(spark, data_dir), length_bin, width_bin
    )


def inconsistent_ship_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ships that did not report exactly one distinct type, with their reported types."""
    return exploration.inconsistent_types(_read_log(spark, data_dir))


def rows_of_inconsistent_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows for ships with an inconsistent reported type, for inspection."""
    log = _read_log(spark, data_dir)
    rows = exploration.filter_by_ships(
        log, exploration.type_counts(log).filter("type_count != 1")
    )
    return rows.select(
        "log_id", "ship_id", "ship_name", "time", "ship_type", "length", "width"
    )


def type_consistency_near_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ships in each bridge's watch box and list those without one consistent type."""
    log, bridges = read_inputs(spark, data_dir, "vessel_log", "bridges")
    type_counts = exploration.type_counts(
        join_watch_boxes(log, bridges), within=["bridge_id"]
    )
    inconsistent_ids = collect_list(expr("if(type_count != 1, ship_id, NULL)"))
    return (
        type_counts.unionByName(bridges.select("bridge_id"), allowMissingColumns=True)
        .groupBy("bridge_id")
        .agg(
            F.count("ship_id").alias("ships"),
            sort_array(inconsistent_ids).alias("inconsistent_ship_ids"),
        )
    )


def constant_eta_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ETA fields are constant, and therefore uninformative, for each ship."""
    return exploration.eta_variation(_read_log(spark, data_dir))


def latest_ship_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each ship."""
    return exploration.latest_positions(_read_log(spark, data_dir))


def ships_near_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count and first and last timestamps per bridge watch box and ship."""
    nearby_reports = join_watch_boxes(
        *read_inputs(spark, data_dir, "vessel_log", "bridges")
    )
    return (
        exploration.with_parsed_time(nearby_reports)
        .groupBy("bridge_id", "ship_id")
        .agg(
            F.count("*").alias("reports"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def ship_speed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's speed time series, with seconds elapsed since its first report."""
    return exploration.speed_timeline(_read_log(spark, data_dir))


def inspect_one_ship(
    spark: SparkSession, data_dir: str, ship_id: int | None = None
) -> DataFrame:
    """Return one ship's log rows with nearby bridges, defaulting to the most reported ship."""
    log, bridges = read_inputs(spark, data_dir, "vessel_log", "bridges")
    if ship_id is None:
        (ship_id,) = (
            top_counts(log, "ship_id", "reports", 1).agg(F.min("ship_id")).first()
        )
    rows = exploration.with_parsed_time(
        log.filter(col("ship_id") == lit(ship_id))
    ).select(
        "log_id", "ship_id", "time", "ship_name", "latitude", "longitude", "ship_speed"
    )
    return exploration.with_nearby_bridges(rows, bridges)


def track_bounds(
    spark: SparkSession, data_dir: str, padding_degrees: float = 0.01
) -> DataFrame:
    """Compute the padded bounding box of each ship's track."""
    bounds_aggs = []
    for axis in ("latitude", "longitude"):
        bounds_aggs.append((F.min(axis) - padding_degrees).alias(f"min_{axis}"))
        bounds_aggs.append((F.max(axis) + padding_degrees).alias(f"max_{axis}"))
    positions = _read_log(spark, data_dir).filter(Point.named().is_present())
    return positions.groupBy("ship_id").agg(F.count("*").alias("points"), *bounds_aggs)


def ship_paths(
    spark: SparkSession,
    data_dir: str,
    max_segment_points: int = exploration.MAX_SEGMENT_POINTS,
) -> DataFrame:
    """Split each ship's path into segments of time-ordered points for plotting as polylines."""
    return exploration.build_path_segments(
        _read_log(spark, data_dir), max_segment_points
    )


def tracks_of_ships_near_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full track, with sequence numbers, of each ship ever seen in a watch box."""
    return exploration.tracks_near_bridges(
        *read_inputs(spark, data_dir, "vessel_log", "bridges")
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vessel_log")
