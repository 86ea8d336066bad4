"""Streaming aggregations that maintain exact counts of messages and distinct ships."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count, count_if, desc, lit, min_by

from spanwatch.functions.ships import is_moving
from spanwatch.functions.times import MINUTES, QUARTER_HOURS
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.pushes import with_push_start
from spanwatch.operators.rows import top_n_per_group
from spanwatch.operators.spatial import join_zones
from spanwatch.schemas import BOOLEAN, INT, LONG, SLOT_KEY, TEXT, TIME, build_schema
from spanwatch.session import cached
from spanwatch.sources.messages import flatten, parse_headers
from spanwatch.storage.table import TableSpec
from spanwatch.storage.warehouse import Warehouse, partition_by_day
from spanwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from spanwatch.streaming.ships import is_late, with_sent_at
from spanwatch.streaming.state import merge_partial_counts

PROGRESS_TALLIES = TableSpec(
    "progress_tallies",
    build_schema(push_start=TIME, minute_start=TIME, ship_id=LONG, messages=LONG),
    partition=partition_by_day("push_start"),
)
PROGRESS = TableSpec(
    "progress",
    build_schema(minute_start=TIME, push_start=TIME, updates=LONG, ships=LONG),
    ["minute_start"],
    partition_by_day("minute_start"),
)
SHIP_TALLIES = TableSpec(
    "ship_tallies",
    build_schema(
        push_start=TIME,
        heard_in=TIME,
        ship_id=LONG,
        updates=LONG,
        message_id=LONG,
        ship_name=TEXT,
    ),
    partition=partition_by_day("push_start"),
)
BUSIEST_SHIPS = TableSpec(
    "busiest_ships",
    build_schema(
        minute_start=TIME,
        place=INT,
        push_start=TIME,
        ship_id=LONG,
        ship_name=TEXT,
        updates=LONG,
    ),
    ["minute_start", "place"],
    partition_by_day("minute_start"),
)
ZONE_TALLIES = TableSpec(
    "zone_tallies",
    build_schema(
        bridge_id=LONG, time=TIME, ship_id=LONG, messages=LONG, has_moved=BOOLEAN
    ),
    partition=partition_by_day("time"),
)
ZONE_TRAFFIC = TableSpec(
    "zone_traffic",
    build_schema(
        bridge_id=LONG, time=TIME, messages=LONG, ships=LONG, moving_ships=LONG
    ),
    SLOT_KEY,
    partition_by_day("time"),
)


def stream_progress(
    warehouse: Warehouse, raw_stream: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain per-minute running counts of messages and distinct ships within each push."""
    counts_table = warehouse.table(PROGRESS_TALLIES)
    progress_table = warehouse.table(PROGRESS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("messages")
        )
        merge_partial_counts(
            counts_table,
            progress_table,
            counts_df,
            batch_id,
            ["push_start"],
            _aggregate_progress_by_minute,
        )

    minute_start = MINUTES.round_down(col("received_at")).alias("minute_start")
    message_stream = with_push_start(parse_headers(raw_stream)).select(
        "push_start", minute_start, "ship_id"
    )
    run_stream(warehouse, PROGRESS.name, message_stream, process_batch, trigger)


def keep_busiest_ships(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
    top_n: int = 3,
) -> None:
    """Maintain the top ships per minute, ranked by running update count within the push.

    Each ship's name comes from its first message. Ties are broken by the earliest first message.
    """
    counts_table = warehouse.table(SHIP_TALLIES)
    ranking_table = warehouse.table(BUSIEST_SHIPS)

    def rank_ships(counts_df: DataFrame) -> DataFrame:
        minutes_df = counts_df.selectExpr(
            "push_start", "heard_in AS minute_start"
        ).distinct()
        joined_df = lookup_join(
            counts_df.dropna(subset="ship_id"), minutes_df, ["push_start"], ["ship_id"]
        )
        cumulative_df = _aggregate_updates_by_ship(
            joined_df.filter("heard_in <= minute_start"), "minute_start"
        )
        order_by = [desc("updates"), asc("message_id")]
        return top_n_per_group(cumulative_df, ["minute_start"], order_by, top_n)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = _aggregate_updates_by_ship(batch_df, "heard_in")
        merge_partial_counts(
            counts_table, ranking_table, counts_df, batch_id, ["push_start"], rank_ships
        )

    derived_cols = {
        "heard_in": MINUTES.round_down(col("received_at")),
        "updates": lit(1),
    }
    message_stream = with_push_start(parse_headers(raw_stream)).withColumns(
        derived_cols
    )
    update_stream = message_stream.select(*SHIP_TALLIES.schema.names)
    run_stream(warehouse, BUSIEST_SHIPS.name, update_stream, process_batch, trigger)


def keep_zone_traffic(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    bridges: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain message, ship and moving-ship counts per zone and 15-minute event-time window."""
    counts_table = warehouse.table(ZONE_TALLIES)
    traffic_table = warehouse.table(ZONE_TRAFFIC)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            zone_messages_df = join_zones(batch_df, bridges).withColumn(
                "messages", lit(1)
            )
            counts_df = _aggregate_traffic_by_ship(zone_messages_df)
            merge_partial_counts(
                counts_table,
                traffic_table,
                counts_df,
                batch_id,
                SLOT_KEY,
                _aggregate_traffic_by_slot,
            )

    slot_start = QUARTER_HOURS.round_down(col("sent_at")).alias("time")
    on_time_stream = with_sent_at(flatten(raw_stream)).filter(~is_late())
    has_moved = is_moving().alias("has_moved")
    position_stream = on_time_stream.select(
        slot_start, "ship_id", "latitude", "longitude", has_moved
    )
    run_stream(warehouse, ZONE_TRAFFIC.name, position_stream, process_batch, trigger)


def _aggregate_progress_by_minute(tallies: DataFrame) -> DataFrame:
    """Compute running totals per push, counting each ship once, in the minute it first appears."""
    per_ship_df = tallies.groupBy("push_start", "minute_start", "ship_id").agg(
        F.sum("messages").alias("messages")
    )
    first_seen_minute = F.min("minute_start").over(
        Window.partitionBy("push_start", "ship_id")
    )
    is_new_ship = col("ship_id").isNotNull() & (
        col("minute_start") == first_seen_minute
    )
    cumulative_window = Window.partitionBy("push_start").orderBy("minute_start")
    return (
        per_ship_df.withColumn("is_newcomer", is_new_ship)
        .groupBy("minute_start", "push_start")
        .agg(
            F.sum(F.sum("messages")).over(cumulative_window).alias("updates"),
            F.sum(count_if("is_newcomer")).over(cumulative_window).alias("ships"),
        )
    )


def _aggregate_updates_by_ship(tallies: DataFrame, minute_col: str) -> DataFrame:
    return tallies.groupBy("push_start", minute_col, "ship_id").agg(
        F.sum("updates").alias("updates"),
        min_by("ship_name", "message_id").alias("ship_name"),
        F.min("message_id").alias("message_id"),
    )


def _aggregate_traffic_by_ship(df: DataFrame) -> DataFrame:
    return df.groupBy(*SLOT_KEY, "ship_id").agg(
        F.sum("messages").alias("messages"), bool_or("has_moved").alias("has_moved")
    )


def _aggregate_traffic_by_slot(tallies: DataFrame) -> DataFrame:
    return (
        _aggregate_traffic_by_ship(tallies)
        .groupBy(*SLOT_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("ships"),
            count_if("has_moved").alias("moving_ships"),
        )
    )
