"""Label each slot by whether the bridge opens within the horizon from the slot's start.

Each opening is exploded into the two or three slots that it labels positive, which replaces a
range join between slots and events with an equi-join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    expr,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from spanwatch.functions.times import QUARTER_HOURS, TimeGrid, seconds_between
from spanwatch.operators.ordered import with_running_totals
from spanwatch.operators.rows import explode_range
from spanwatch.schemas import LABEL
from spanwatch.sources.bridge_states import CLOSED, OPENED, openings

HORIZON = timedelta(minutes=30)


def positive_slots(
    events: DataFrame, horizon: timedelta = HORIZON, grid: TimeGrid = QUARTER_HOURS
) -> DataFrame:
    """Return each distinct `(bridge_id, slot)` with an opening in its horizon, bounds inclusive."""
    opened_at = col("opened_at")
    first = grid.ceil(opened_at - lit(horizon))
    last = grid.floor(opened_at)
    return (
        explode_range(openings(events), "slot", first, last)
        .select("bridge_id", "slot")
        .distinct()
    )


def with_label(
    slots: DataFrame,
    events: DataFrame,
    horizon: timedelta = HORIZON,
    grid: TimeGrid = QUARTER_HOURS,
) -> DataFrame:
    """Add the binary label to rows that have a `bridge_id` and a `slot`."""
    positives = positive_slots(events, horizon, grid).withColumn(LABEL, lit(1))
    # Avoid a broadcast: positives grow with the data and Spark's size estimate ignores the explode.
    return slots.join(positives.hint("merge"), ["bridge_id", "slot"], "left").fillna(
        {LABEL: 0}
    )


def is_final(
    slot_start: Column, last_event: Column, horizon: timedelta = HORIZON
) -> Column:
    """Check whether the bridge has reported an event at or after the end of the slot's horizon."""
    return slot_start + lit(horizon) <= last_event


def build_label_series(
    events: DataFrame, horizon: timedelta = HORIZON, grid: TimeGrid = QUARTER_HOURS
) -> DataFrame:
    """Return the label and `is_final` for every `slot` from a bridge's first event to its last.

    Only slots affected by an event are shuffled. The gaps between them are filled afterwards.
    """
    time = col("time")
    is_opening = col("state") == OPENED
    in_horizon = time <= grid.start(col("reached")) + lit(horizon)
    first_slot = least(
        when(is_opening, grid.ceil(time - lit(horizon))), grid.floor(time)
    )
    bridge_window = Window.partitionBy("bridge_id")
    event_slots = (
        explode_range(events, "reached", first_slot, grid.floor(time))
        .groupBy("bridge_id", "reached")
        .agg(
            bool_or(is_opening & in_horizon).alias("opens"),
            F.min(F.min(time)).over(bridge_window).alias("first_event"),
            F.max(F.max(time)).over(bridge_window).alias("last_event"),
            lead("reached")
            .over(bridge_window.orderBy("reached"))
            .alias("next_reached"),
        )
        .filter(col("reached") >= grid.floor(col("first_event")))
    )
    gap_end = expr("nvl(next_reached - 1, reached)")
    slots = explode_range(
        event_slots, "slot", col("reached"), gap_end, deal_by=["bridge_id"]
    )
    return slots.select(
        "bridge_id",
        "slot",
        expr("int(opens AND slot = reached)").alias(LABEL),
        is_final(grid.start(col("slot")), col("last_event"), horizon).alias("is_final"),
    )


def build_open_intervals(events: DataFrame) -> DataFrame:
    """Pair each distinct opening with the bridge's next strictly later event, if any.

    `ended_by` is 'closing', 'opening' (when the closing event is missing) or 'fault'. If several
    events share a timestamp, the lowest state is used.
    """
    deduplicated = events.groupBy("bridge_id", "time").agg(
        bool_or(col("state") == OPENED).alias("is_opening"),
        struct("time", F.min("state").alias("state")).alias("event"),
    )
    paired = with_running_totals(
        deduplicated, ["bridge_id"], [desc("time")], {"event": F.min}
    )
    end = col("event_before")
    ended_by = when(end["state"] == CLOSED, "closing").when(
        end["state"] == OPENED, "opening"
    )
    return paired.filter("is_opening").select(
        "bridge_id",
        col("time").alias("opened_at"),
        end["time"].alias("ended_at"),
        ended_by.when(end.isNotNull(), "fault").alias("ended_by"),
        seconds_between(col("time"), end["time"]).alias("open_seconds"),
    )


def class_balance_aggs() -> list[Column]:
    """Return aggregates for `negatives`, `positives` and their `ratio` (null if no positives)."""
    negatives = count_if(col(LABEL) == 0)
    positives = count_if(col(LABEL) == 1)
    ratio = try_divide(negatives, positives)
    return [
        negatives.alias("negatives"),
        positives.alias("positives"),
        ratio.alias("ratio"),
    ]
