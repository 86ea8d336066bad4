"""Exploratory reports on the ships and tracks in the collector's log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from spanwatch.functions.geometry import Point
from spanwatch.functions.times import format_utc_date, feed_time, seconds_between
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.ordered import with_row_number, with_running_totals
from spanwatch.operators.rows import last_per_key, with_column_evaluated_once
from spanwatch.operators.spatial import join_watch_boxes
from spanwatch.schemas import ETA_COLUMNS

MAX_SEGMENT_POINTS = 250


def with_parsed_time(log: DataFrame) -> DataFrame:
    """Parse the `time` string into a timestamp; unparseable values become null."""
    parsed = with_column_evaluated_once(log, "_instant", feed_time(col("time")))
    return parsed.withColumn("time", col("_instant")).drop("_instant")


def filter_valid_times(log: DataFrame) -> DataFrame:
    """Parse `time` into a timestamp and drop rows where it is missing or unparseable."""
    return with_parsed_time(log).filter("time IS NOT NULL")


def ship_summaries(log: DataFrame, bridges: DataFrame) -> DataFrame:
    """Summarize each ship's report count, time range, and distinct types, ETAs and nearby bridges."""
    has_eta = " AND ".join(f"{name} IS NOT NULL" for name in ETA_COLUMNS)
    # Pre-aggregate so that the two distinct counts don't triple the shuffle size.
    pre_aggregated = (
        with_parsed_time(log)
        .groupBy("ship_id", "ship_type", *ETA_COLUMNS)
        .agg(
            count("*").alias("rows"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    ships = pre_aggregated.groupBy("ship_id").agg(
        F.sum("rows").alias("reports"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        count_distinct("ship_type").alias("type_count"),
        count_distinct(when(expr(has_eta), struct(*ETA_COLUMNS))).alias("eta_count"),
    )
    nearby_by_ship = join_watch_boxes(log, bridges).groupBy("ship_id")
    bridge_counts = nearby_by_ship.agg(
        count_distinct("bridge_id").alias("bridges_near")
    )
    return ships.join(bridge_counts, "ship_id", "left").fillna({"bridges_near": 0})


def count_ships_by_day(log: DataFrame) -> DataFrame:
    """Count `reports` and distinct `ships` per scope: 'all', each UTC date, and 'unknown'."""
    day = coalesce(format_utc_date(feed_time(col("time"))), lit("unknown"))
    aggs = [count_distinct("ship_id").alias("ships"), count("*").alias("reports")]
    overall = log.agg(lit("all").alias("scope"), *aggs)
    return overall.unionByName(log.groupBy(day.alias("scope")).agg(*aggs))


def count_by_size_bin(
    log: DataFrame, length_bin: int = 10, width_bin: int = 2
) -> DataFrame:
    """Count `reports` and distinct `ships` for each non-empty (length, width) bin."""
    bins = [
        (col(name) - pmod(name, lit(bin_size))).alias(f"{name}_from")
        for name, bin_size in [("length", length_bin), ("width", width_bin)]
    ]
    return (
        log.dropna(subset=["length", "width"])
        .groupBy(*bins)
        .agg(count("*").alias("reports"), count_distinct("ship_id").alias("ships"))
    )


def type_counts(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count each ship's distinct non-null types; a consistent ship has exactly one."""
    return log.groupBy(*within, "ship_id").agg(
        count_distinct("ship_type").alias("type_count")
    )


def inconsistent_types(log: DataFrame) -> DataFrame:
    """Return ships with zero or multiple types, listing the reported values in first-seen order."""
    reported_types = log.groupBy("ship_id", "ship_type").agg(
        F.min("log_id").alias("first_seen")
    )
    ordered = array_sort(collect_list(struct("first_seen", "ship_type")))
    return (
        reported_types.groupBy("ship_id")
        .agg(
            count("ship_type").alias("type_count"),
            ordered["ship_type"].alias("ship_types"),
        )
        .filter("type_count != 1")
    )


def filter_by_ships(log: DataFrame, ships: DataFrame) -> DataFrame:
    """Return the log rows whose `ship_id` appears in `ships`."""
    ship_ids = ships.select("ship_id").distinct()
    return lookup_join(
        log, ship_ids, ["ship_id"], spread_by=["log_id"], how="left_semi"
    )


def eta_variation(log: DataFrame) -> DataFrame:
    """Compute the count, min, max, standard deviation and `is_constant` per ship and ETA field."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS field_name, count({name}) AS value_count,
            min({name}) AS minimum, max({name}) AS maximum, stddev_samp({name}) AS std)"""
        for name in ETA_COLUMNS
    )
    is_constant = expr("value_count >= 2 AND minimum = maximum")
    return (
        log.groupBy("ship_id")
        .agg(expr(f"array({stats_sql}) AS lines"))
        .select("ship_id", inline("lines"))
        .withColumn("std", when(is_constant, 0.0).otherwise(col("std")))
        .withColumn("is_constant", is_constant)
    )


def latest_positions(log: DataFrame) -> DataFrame:
    """Return each ship's row with the latest valid time, breaking ties by lowest `log_id`."""
    positions = filter_valid_times(log).select(
        "ship_id",
        "log_id",
        "time",
        "ship_name",
        "latitude",
        "longitude",
        "ship_type",
        "ship_heading",
        "ship_speed",
    )
    return last_per_key(positions, ["ship_id"], struct("time", bitwise_not("log_id")))


def speed_timeline(log: DataFrame) -> DataFrame:
    """Return the speed, point number and seconds since track start for rows with a valid time."""
    points = filter_valid_times(log).selectExpr(
        "log_id", "ship_id", "time", "ship_speed", "1 AS points"
    )
    aggs = {"points": F.sum, "time": F.min}
    return with_running_totals(points, ["ship_id"], ["time", "log_id"], aggs).select(
        "log_id",
        "ship_id",
        (zeroifnull("points_before") + 1).alias("point_no"),
        "time",
        zeroifnull(seconds_between(col("time_before"), col("time"))).alias(
            "elapsed_seconds"
        ),
        "ship_speed",
    )


def build_path_segments(
    log: DataFrame, max_points: int = MAX_SEGMENT_POINTS
) -> DataFrame:
    """Split ship paths into segments of at most `max_points`, skipping single-point paths."""
    valid_rows = filter_valid_times(log.filter(Point.named().is_present()))
    points = valid_rows.select("ship_id", "log_id", "time", "latitude", "longitude")
    numbered = with_row_number(points, "point_no", ["ship_id"], ["time", "log_id"])
    segment_no = expr(f"int((point_no - 1) div {max_points} + 1) AS piece_no")
    point = struct("point_no", struct("time", "latitude", "longitude").alias("point"))
    segments = numbered.groupBy("ship_id", segment_no).agg(
        sort_array(collect_list(point))["point"].alias("path")
    )
    if max_points > 1:
        return segments.filter("piece_no > 1 OR size(path) > 1")
    eligible_ids = numbered.filter("point_no = 2").select("ship_id")
    return lookup_join(
        segments, eligible_ids, ["ship_id"], spread_by=["piece_no"], how="left_semi"
    )


def tracks_near_bridges(log: DataFrame, bridges: DataFrame) -> DataFrame:
    """Return the full tracks of ships seen in any watch box, numbered by the raw `time` string."""
    points = log.select(
        "log_id", "ship_id", "time", "latitude", "longitude", "ship_name"
    )
    tracks = filter_by_ships(points, join_watch_boxes(points, bridges))
    order_by = [asc_nulls_last("time"), "log_id"]
    return with_row_number(tracks, "point_no", ["ship_id"], order_by).select(
        "log_id",
        "ship_id",
        "point_no",
        substring_index("time", ".", 1).alias("short_time"),
        "latitude",
        "longitude",
        "ship_name",
    )


def with_nearby_bridges(log: DataFrame, bridges: DataFrame) -> DataFrame:
    """Add `near_bridge_ids`, the sorted ids of bridges whose watch box contains the position."""
    ids = sort_array(collect_list("bridge_id")).alias("near_bridge_ids")
    nearby = join_watch_boxes(log, bridges).groupBy("log_id").agg(ids)
    ids_or_empty = coalesce("near_bridge_ids", array().cast("array<bigint>"))
    return log.join(nearby, "log_id", "left").withColumn(
        "near_bridge_ids", ids_or_empty
    )
