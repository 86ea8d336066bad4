"""Replay a timer that is only checked when a message arrives.

The next tick is the first arrival at least one interval after the previous tick. Each tick depends
on all earlier ones, but the chain can be resolved in parallel by pointer doubling. Each arrival
points to the one that would tick next. In each iteration, known ticks assign tick numbers to their
targets and every pointer's jump distance doubles. Unnumbered arrivals with no incoming pointer can
no longer be ticks and are pruned. A day of data takes eleven iterations and a year takes twenty,
and rows stay evenly distributed across tasks regardless of the message rate.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    when,
)

from spanwatch.functions.times import TimeGrid
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.ordered import with_running_totals
from spanwatch.operators.rows import explode_range
from spanwatch.session import materialize, write_out


def compute_ticks(messages: DataFrame, interval: timedelta) -> DataFrame:
    """Return `(tick_no, received_at, message_id)` for each tick; tick 0 is the timer's start."""
    arrivals = materialize(
        messages.groupBy("received_at").agg(F.min("message_id").alias("message_id"))
    )
    chain = write_out(_link_next_ticks(arrivals, interval))
    stride = 1
    while chain.filter("tick_no = 0 AND jump IS NOT NULL").collect():
        chain = write_out(_double_jump_pointers(chain, stride))
        stride = 2 * stride
    ticks = chain.filter("tick_no IS NOT NULL").join(arrivals, "received_at")
    return ticks.select("tick_no", "received_at", "message_id")


def compute_drifting_pushes(
    messages: DataFrame,
    interval: timedelta = timedelta(seconds=60),
    ticks_per_push: int = 10,
) -> DataFrame:
    """Count messages and distinct ships per push, closing a push every `ticks_per_push` ticks."""
    messages = materialize(messages.select("received_at", "message_id", "ship_id"))
    arrival = struct("received_at", "message_id")
    boundaries = (
        compute_ticks(messages, interval)
        .filter(col("tick_no") % ticks_per_push == 0)
        .select(
            expr(f"tick_no div {ticks_per_push} AS closes"), arrival.alias("arrival")
        )
    )
    pushes = (
        boundaries.withColumn("push_no", expr("explode(array(closes, closes + 1))"))
        .groupBy("push_no")
        .agg(F.min("arrival").alias("opening"), F.max("arrival").alias("closing"))
        .filter("opening < closing")
    )
    # A push lasts at least one period, so at most two pushes overlap any period.
    period_grid = TimeGrid(interval * ticks_per_push)
    first, last = (
        period_grid.floor(col(f"{bound}.received_at"))
        for bound in ("opening", "closing")
    )
    candidates = lookup_join(
        messages.withColumn("period", period_grid.floor(col("received_at"))),
        explode_range(pushes, "period", first, last),
        ["period"],
        spread_by=["message_id"],
    )
    push_started = (arrival > col("opening")) | (col("push_no") == 1)
    return (
        candidates.filter(push_started & (arrival <= col("closing")))
        .groupBy(
            "push_no",
            col("closing.message_id").alias("closing_message_id"),
            col("closing.received_at").alias("closed_at"),
        )
        .agg(count("*").alias("updates"), count_distinct("ship_id").alias("ships"))
    )


def _link_next_ticks(arrivals: DataFrame, interval: timedelta) -> DataFrame:
    """Point `jump` at the first arrival at least `interval` later; mark the earliest as tick 0."""
    received_at = col("received_at")
    (start_time,) = arrivals.agg(F.min(received_at).cast("string")).first()
    candidates = arrivals.select(received_at.alias("due"), received_at.alias("offer"))
    probes = arrivals.select((received_at + lit(interval)).alias("due"), received_at)
    timeline = candidates.unionByName(probes, allowMissingColumns=True)
    reverse_scan = with_running_totals(
        timeline, [], [desc("due"), desc("offer")], {"offer": F.min}
    )
    return reverse_scan.filter(received_at.isNotNull()).select(
        received_at,
        col("offer_before").alias("jump"),
        when(received_at.cast("string") == start_time, 0).cast("long").alias("tick_no"),
    )


def _double_jump_pointers(chain: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-doubling iteration on a chain whose jumps each span `stride` ticks."""
    jump_targets = chain.groupBy(col("jump").alias("received_at")).agg(
        (F.max("tick_no") + stride).alias("tick_no")
    )
    # Jumps are monotonic, so none points back to an already numbered tick.
    candidates = chain.drop("tick_no").join(jump_targets, "received_at")
    pruned_chain = chain.filter("tick_no IS NOT NULL").unionByName(candidates)
    next_jumps = chain.selectExpr("received_at AS jump", "jump AS further")
    return pruned_chain.join(next_jumps, "jump", "left").selectExpr(
        "received_at", "further AS jump", "tick_no"
    )
