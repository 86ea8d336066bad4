"""Resample irregular tracks onto a time grid.

Resampling produces *spans*: an observation plus the range of slots it fills. Predicates that depend
only on the observation can then be evaluated once per span, before it is exploded into slots.

Only one observation per ship and slot is used, and the rest are dropped before the shuffle. A
ship's window partition is therefore bounded by the number of slots, regardless of reporting rate.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, least, lit, struct

from spanwatch.functions.times import QUARTER_HOURS, TimeGrid, epoch_micros, feed_time
from spanwatch.operators.rows import (
    first_per_key,
    explode_range,
    top_n_per_group,
    with_column_evaluated_once,
)

MEASURES = [
    "latitude",
    "longitude",
    "length",
    "width",
    "ship_type",
    "ship_heading",
    "ship_speed",
]
MAX_AGE = timedelta(minutes=30)


def deduplicate_observations(positions: DataFrame) -> DataFrame:
    """Parse `time` as `observed_at`, drop unparseable rows and add a `precedence` tie-breaker.

    Callers resolve duplicates per ship and timestamp by keeping the lowest `precedence`: the
    smallest time string and then, for log rows, the one appended last.
    """
    revision = "~log_id" if "log_id" in positions.columns else "0L"
    return (
        with_column_evaluated_once(positions, "observed_at", feed_time(col("time")))
        .filter("observed_at IS NOT NULL")
        .selectExpr(
            "ship_id",
            "observed_at",
            f"struct(time AS text, {revision} AS revision) AS precedence",
            *MEASURES,
        )
    )


def track_points(positions: DataFrame) -> DataFrame:
    """Return one position per ship and observation timestamp."""
    points = deduplicate_observations(positions).select(
        "ship_id", "observed_at", "precedence", "latitude", "longitude"
    )
    return first_per_key(points, ["ship_id", "observed_at"], "precedence").drop(
        "precedence"
    )


def get_first_per_slot(
    observations: DataFrame, grid: TimeGrid = QUARTER_HOURS
) -> DataFrame:
    """Return the earliest observation per ship and `slot`.

    Most slots have only one or two rows, so ranking is cheaper than a struct aggregation.
    """
    key = ["ship_id", "slot"]
    order = [col("observed_at"), col("precedence")]
    slotted = observations.withColumn("slot", grid.floor(col("observed_at")))
    non_key_columns = [name for name in slotted.columns if name not in key]
    return top_n_per_group(slotted, key, order, 1).select(*key, *non_key_columns)


def build_backward_fill_spans(first_observations: DataFrame) -> DataFrame:
    """Build a span per `get_first_per_slot` row, covering its slot and the gap before it."""
    previous_slot = lag("slot").over(Window.partitionBy("ship_id").orderBy("slot"))
    spans = first_observations.withColumn(
        "first_slot", coalesce(previous_slot + 1, "slot")
    )
    return spans.withColumnRenamed("slot", "last_slot").drop("precedence")


def next_observation_spans(
    positions: DataFrame, grid: TimeGrid = QUARTER_HOURS
) -> DataFrame:
    """Build spans that backward-fill slots from the ship's next observation, with no gap limit."""
    return build_backward_fill_spans(
        get_first_per_slot(deduplicate_observations(positions), grid)
    )


def past_observation_spans(
    positions: DataFrame, max_age: timedelta = MAX_AGE, grid: TimeGrid = QUARTER_HOURS
) -> DataFrame:
    """Build spans that forward-fill slots from the latest observation, up to `max_age` old."""
    observed_at = col("observed_at")
    slotted = deduplicate_observations(positions).withColumn(
        "first_slot", grid.ceil(observed_at)
    )
    newest_first = struct(-epoch_micros(observed_at), "precedence")
    latest = first_per_key(slotted, ["ship_id", "first_slot"], newest_first)
    next_slot = lead("first_slot").over(
        Window.partitionBy("ship_id").orderBy("first_slot")
    )
    last_slot = least(grid.floor(observed_at + lit(max_age)), next_slot - 1)
    return latest.withColumn("last_slot", last_slot).drop("precedence")


def explode_spans(spans: DataFrame, partition_column: str = "ship_id") -> DataFrame:
    """Explode each span into one row per `slot`. A bad timestamp can make a span cover decades."""
    exploded = explode_range(
        spans, "slot", col("first_slot"), col("last_slot"), deal_by=[partition_column]
    )
    return exploded.drop("first_slot", "last_slot")


def spans_to_tracks(spans: DataFrame, grid: TimeGrid = QUARTER_HOURS) -> DataFrame:
    """Return resampled tracks: one row per ship and slot, with the slot's start as `time`."""
    time = grid.start(col("slot")).alias("time")
    return explode_spans(spans).select("ship_id", time, "observed_at", *MEASURES)
