"""Filter and count flattened messages by ship and by ten-minute push."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    map_from_entries,
    struct,
    when,
)

from spanwatch.functions.geometry import is_true
from spanwatch.functions.ships import REQUIRED_COLUMNS, is_complete, is_valid
from spanwatch.functions.times import PUSHES
from spanwatch.operators.rows import last_per_key, top_n_per_group
from spanwatch.schemas import POSITION, POSITION_KEY


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    west: float
    north: float
    east: float

    def holds_ship(self) -> Column:
        """Return whether the row's position is inside the box."""
        in_latitude_range = col("latitude").between(self.south, self.north)
        return is_true(
            in_latitude_range & col("longitude").between(self.west, self.east)
        )


@dataclass(frozen=True)
class Subscription:
    """A message filter: type not in `skip`, type in `allow`, and position in any of `boxes`.

    An empty list disables the corresponding condition.
    """

    skip: Sequence[str] = ()
    allow: Sequence[str] = ()
    boxes: Sequence[BoundingBox] = ()

    def passes(self) -> Column:
        """Return whether the flattened message matches the subscription."""
        predicate = ~col("message_type").isin(list(self.skip))
        if self.allow:
            predicate &= col("message_type").isin(list(self.allow))
        if self.boxes:
            predicate &= reduce(or_, [box.holds_ship() for box in self.boxes])
        return predicate


ALL_MESSAGES = Subscription()
TYPE_FILTERS = {
    "positions_only": Subscription(allow=["PositionReport"]),
    "skip_frequent": Subscription(
        skip=[
            "PositionReport",
            "UnknownMessage",
            "DataLinkManagementMessage",
            "StandardClassBPositionReport",
        ]
    ),
}


def with_push_start(messages: DataFrame) -> DataFrame:
    """Add `push_start`, the arrival time rounded down to a ten-minute boundary."""
    return messages.withColumn("push_start", PUSHES.round_down(col("received_at")))


def pushes_to_positions(records: DataFrame) -> DataFrame:
    """Convert records with a non-empty time to position rows, keeping the latest push per key."""
    timestamped = records.filter("time != ''").select("push_start", *POSITION)
    return last_per_key(timestamped, POSITION_KEY, "push_start").select(*POSITION)


def rank_ships_per_push(ships: DataFrame, count: int) -> DataFrame:
    """Return each push's top ships by `updates`, breaking ties by lowest `first_message_id`."""
    order = [desc("updates"), asc("first_message_id")]
    return top_n_per_group(ships, ["push_start"], order, count)


def type_counts(messages: DataFrame) -> DataFrame:
    """Count each ship's messages, both in total and as a map keyed by message type."""
    counts = (
        messages.filter("ship_id IS NOT NULL")
        .groupBy("ship_id", "message_type")
        .count()
    )
    entries = array_sort(collect_list(struct("message_type", "count")))
    return counts.groupBy("ship_id").agg(
        map_from_entries(entries).alias("type_counts"), F.sum("count").alias("updates")
    )


def summarize_completeness(parsed_messages: DataFrame) -> DataFrame:
    """Count received, parsed and anonymous messages, and distinct and complete ships, per push."""
    # Completeness only requires a valid value in each required column, so no full merge is needed.
    valid_value_aggs = [
        F.max(when(is_valid(name), col(name))).alias(name) for name in REQUIRED_COLUMNS
    ]
    ships = (
        with_push_start(parsed_messages)
        .groupBy("push_start", "ship_id")
        .agg(
            F.count("*").alias("received"),
            F.count("message_type").alias("updates"),
            *valid_value_aggs
        )
    )
    return ships.groupBy("push_start").agg(
        F.sum("received").alias("received"),
        F.sum("updates").alias("updates"),
        F.sum(expr("if(ship_id IS NULL, updates, 0)")).alias("anonymous"),
        F.count("ship_id").alias("ships"),
        count_if(is_complete()).alias("complete_ships"),
    )
