"""Sessionize ship visits to bridge zones and find ships near a bridge before it opens."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit

from spanwatch.functions.geometry import is_true
from spanwatch.functions.ships import NEAR_DISTANCE_M
from spanwatch.functions.times import TimeGrid, feed_time
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.labels import HORIZON
from spanwatch.operators.ordered import with_row_number
from spanwatch.operators.resampling import track_points
from spanwatch.operators.rows import explode_range, with_column_evaluated_once
from spanwatch.operators.spatial import join_zones, join_within_distance
from spanwatch.sources.bridge_states import openings

MAX_GAP = timedelta(minutes=30)
BLOCK_OBSERVATIONS = 250_000


def sessionize_visits(
    positions: DataFrame,
    bridges: DataFrame,
    max_gap: timedelta = MAX_GAP,
    block_size: int = BLOCK_OBSERVATIONS,
) -> DataFrame:
    """Group a ship's consecutive observations in a zone into visits, split at gaps over `max_gap`.

    Runs are first merged within blocks of a track. Only those that touch a block boundary (at most
    two per block) are then merged across the whole track.
    """
    numbered = with_row_number(
        track_points(positions), "point_no", ["ship_id"], ["observed_at"]
    )
    point_runs = join_zones(numbered, bridges).selectExpr(
        "bridge_id",
        "ship_id",
        "point_no AS first_no",
        "point_no AS last_no",
        "observed_at AS first_time",
        "observed_at AS last_time",
    )
    block_runs = _merge_adjacent_runs(
        point_runs, expr(f"first_no div {block_size}"), max_gap
    )
    at_boundary = f"first_no % {block_size} = 0 OR (last_no + 1) % {block_size} = 0"
    visits = _merge_adjacent_runs(
        block_runs, expr(f"if({at_boundary}, 0, first_no)"), max_gap
    )
    return visits.selectExpr(
        "bridge_id",
        "ship_id",
        "first_time",
        "last_time",
        "last_no - first_no + 1 AS observations",
    )


def find_ships_near_before_openings(
    positions: DataFrame,
    bridges: DataFrame,
    events: DataFrame,
    radius_m: float = NEAR_DISTANCE_M,
    lookback: timedelta = HORIZON,
) -> DataFrame:
    """Count each ship's reports within `radius_m` of a bridge in each opening's lookback window."""
    period_grid = TimeGrid(lookback)
    observed_at = col("observed_at")
    opened_at = col("opened_at")
    window_start = opened_at - lit(lookback)
    nearby_positions = with_column_evaluated_once(
        join_within_distance(positions, bridges, radius_m),
        "observed_at",
        feed_time(col("time")),
    )
    opening_periods = explode_range(
        openings(events).distinct(),
        "period",
        period_grid.floor(window_start),
        period_grid.floor(opened_at),
    )
    candidates = lookup_join(
        nearby_positions.withColumn("period", period_grid.floor(observed_at)),
        opening_periods,
        ["bridge_id", "period"],
        spread_by=["ship_id", "observed_at"],
    )
    return (
        candidates.filter(observed_at.between(window_start, opened_at))
        .groupBy("bridge_id", "opened_at", "ship_id")
        .agg(count("*").alias("reports"), F.min("distance_m").alias("min_distance_m"))
    )


def _merge_adjacent_runs(
    runs: DataFrame, scope: Column, max_gap: timedelta
) -> DataFrame:
    """Merge consecutive runs at most `max_gap` apart within each bridge, ship and `scope`."""
    group_by = ["bridge_id", "ship_id", "scope"]
    window = Window.partitionBy(*group_by).orderBy("first_no")
    is_consecutive = lag("last_no").over(window) + 1 == col("first_no")
    is_within_gap = col("first_time") <= lag("last_time").over(window) + lit(max_gap)
    return (
        runs.withColumn("scope", scope)
        .withColumn("starts_run", ~is_true(is_consecutive & is_within_gap))
        .withColumn("run_no", count_if("starts_run").over(window))
        .groupBy(*group_by, "run_no")
        .agg(
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
