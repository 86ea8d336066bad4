"""Data quality checks for ship records loaded from the log and history into the positions table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from spanwatch.functions.geometry import (
    Point,
    great_circle_distance,
    is_true,
    nan_to_null,
)
from spanwatch.functions.ships import is_valid
from spanwatch.functions.times import HOURS, feed_time, seconds_between
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.ordered import with_running_totals
from spanwatch.operators.resampling import track_points
from spanwatch.operators.rows import last_per_key, with_column_evaluated_once
from spanwatch.schemas import POSITION, POSITION_KEY

MAX_SPEED_KNOTS = 100.0
POSITION_ERROR_M = 100.0
_NAUTICAL_MILE_M = 1852.0


def log_to_positions(log: DataFrame) -> DataFrame:
    """Convert log rows with a non-null time to positions, deduplicated to the last row per key."""
    positions = log.filter("time IS NOT NULL").select("log_id", *POSITION)
    return last_per_key(positions, POSITION_KEY, "log_id").select(*POSITION)


def with_rule_violations(log: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of the validation rules that each row violates."""
    duplicate_keys = (
        log.filter("time IS NOT NULL")
        .groupBy(*POSITION_KEY)
        .agg(F.max("log_id").alias("last_log_id"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        log, duplicate_keys, POSITION_KEY, spread_by=["log_id"], how="left"
    )
    violations = [
        when(condition, name) for name, condition in _violation_conditions().items()
    ]
    return joined.select(
        *log.columns, array_compact(array(*violations)).alias("broken_rules")
    )


def summarize_history_overlap(parsed_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the total, valid, already stored and new lines, and the new keys, per history file."""
    # Only valid lines have a key. A file's remaining lines form a single group with a null key.
    key_counts = parsed_lines.groupBy("file_name", *POSITION_KEY).agg(
        count("*").alias("lines")
    )
    stored_keys = stored.select(*POSITION_KEY, lit(True).alias("is_stored"))
    is_valid_line = col("time").isNotNull()
    is_stored = is_true(col("is_stored"))

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return (
        key_counts.join(stored_keys, POSITION_KEY, "left")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_if(is_valid_line).alias("ok_lines"),
            count_lines_if(is_stored).alias("already_stored"),
            count_lines_if(is_valid_line & ~is_stored).alias("left_to_add"),
            count_if(is_valid_line & ~is_stored).alias("keys_to_add"),
        )
    )


def reconcile_by_hour(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the log-only, table-only, matching and mismatched keys per hour."""
    values = struct(*[name for name in POSITION if name not in POSITION_KEY])
    joined = (
        log_to_positions(log)
        .select(*POSITION_KEY, values.alias("logged"))
        .join(
            stored.select(*POSITION_KEY, values.alias("stored")), POSITION_KEY, "full"
        )
    )
    return (
        with_column_evaluated_once(joined, "instant", feed_time(col("time")))
        .filter("instant IS NOT NULL")
        .groupBy(HOURS.round_down(col("instant")).alias("hour_start"))
        .agg(
            expr("count_if(stored IS NULL) AS log_only"),
            expr("count_if(logged IS NULL) AS store_only"),
            expr("count_if(logged = stored) AS matching"),
            expr("count_if(logged != stored) AS differing"),
        )
    )


def detect_track_jumps(
    positions: DataFrame, max_knots: float = MAX_SPEED_KNOTS
) -> DataFrame:
    """Find ships whose tracks imply impossible speeds, e.g. when transponders share an id.

    `moves` counts the steps between consecutive valid positions, and `jumps` counts those that
    exceed `max_knots` after allowing for position error.
    """
    points = track_points(positions).filter(Point.named().is_possible())
    observations = points.withColumn(
        "stop", struct("observed_at", "latitude", "longitude")
    )
    steps = with_running_totals(
        observations, ["ship_id"], ["observed_at"], {"stop": F.max}
    )
    distance_m = great_circle_distance(Point.named("stop_before."), Point.named())
    elapsed_hours = (
        seconds_between(col("stop_before.observed_at"), col("observed_at")) / 3600
    )
    max_distance_m = elapsed_hours * (max_knots * _NAUTICAL_MILE_M) + POSITION_ERROR_M
    return (
        steps.withColumn("jump_m", when(distance_m > max_distance_m, distance_m))
        .groupBy("ship_id")
        .agg(
            count("stop_before").alias("moves"),
            count("jump_m").alias("jumps"),
            F.max("jump_m").alias("longest_jump_m"),
        )
        .filter("jumps > 0")
    )


def _violation_conditions() -> dict[str, Column]:
    return {
        "length": ~is_valid("length"),
        "width": ~is_valid("width"),
        "ship_type": ~is_valid("ship_type"),
        "ship_heading": nan_to_null(col("ship_heading")).isNull(),
        "ship_speed": nan_to_null(col("ship_speed")).isNull(),
        "time": feed_time(col("time")).isNull(),
        "position": ~Point.named().is_possible(),
        "repeated_key": col("log_id") < col("last_log_id"),
    }
