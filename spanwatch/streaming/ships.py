"""Streaming jobs for live ship state, snapshots, closed pushes and deduplicated messages."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spanwatch.functions.ships import is_complete
from spanwatch.functions.times import PUSHES, feed_time
from spanwatch.operators import folding
from spanwatch.operators.pushes import with_push_start
from spanwatch.operators.rows import first_per_key, with_column_evaluated_once
from spanwatch.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    SHIP_RECORD,
    TEXT,
    TIME,
    build_schema,
)
from spanwatch.session import cached
from spanwatch.sources.messages import flatten, parse_headers
from spanwatch.storage.files import Journal
from spanwatch.storage.table import KeyBounds, TableSpec
from spanwatch.storage.warehouse import Warehouse, partition_by_day, partition_by_hash
from spanwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from spanwatch.streaming.state import make_state_spec, merge_ship_state

ALLOWED_LATENESS = timedelta(minutes=10)

LIVE_SHIPS = TableSpec(
    "live_ships",
    build_schema(
        **SHIP_RECORD, updates=LONG, last_received_at=TIME, is_complete=BOOLEAN
    ),
    ["ship_id"],
    partition_by_hash("ship_id", 8),
)
SNAPSHOT_STATE = make_state_spec("snapshot_folds", "window_start")
SNAPSHOTS = TableSpec(
    "snapshots",
    build_schema(window_start=TIME, **SHIP_RECORD),
    ["window_start", "ship_id"],
    partition_by_day("window_start"),
)
OPEN_PUSHES = make_state_spec("open_pushes", "push_start")
CLOSED_PUSHES = TableSpec(
    "closed_pushes",
    build_schema(push_start=TIME, **SHIP_RECORD),
    ["push_start", "ship_id"],
    partition_by_day("push_start"),
)
LATE_MESSAGES = TableSpec(
    "late_messages",
    build_schema(message_id=LONG, received_at=TIME, message_type=TEXT, **SHIP_RECORD),
    ["message_id", "received_at"],
    partition_by_day("received_at"),
)
MESSAGES_AFTER_CLOSING = replace(LATE_MESSAGES, name="messages_after_closing")
UNIQUE_MESSAGES = TableSpec(
    "unique_messages",
    build_schema(
        ship_id=LONG,
        time=TIME,
        message_id=LONG,
        message_type=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    ["ship_id", "time"],
    partition_by_day("time"),
)


def with_sent_at(messages_df: DataFrame) -> DataFrame:
    """Add event time `sent_at` to flattened messages, keeping those with a ship ID and valid time."""
    identified_df = messages_df.filter("ship_id IS NOT NULL")
    return with_column_evaluated_once(
        identified_df, "sent_at", feed_time(col("time"))
    ).filter("sent_at IS NOT NULL")


def is_late() -> Column:
    """Return whether a message arrived late. Unlike a watermark, this is independent of other rows."""
    return col("received_at") > col("sent_at") + lit(ALLOWED_LATENESS)


def stream_live_ships(
    warehouse: Warehouse, raw_stream: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Aggregate each ship's messages into its live state. The state store holds one row per ship."""
    last_received_at = F.max("received_at").alias("last_received_at")
    ships_df = folding.fold(flatten(raw_stream), [], last_received_at)

    def upsert_batch(changed_df: DataFrame, _: int) -> None:
        warehouse.table(LIVE_SHIPS).upsert(
            changed_df.withColumn("is_complete", is_complete())
        )

    run_stream(
        warehouse,
        LIVE_SHIPS.name,
        ships_df,
        upsert_batch,
        trigger,
        output_mode="update",
    )


def stream_snapshots(
    warehouse: Warehouse, raw_stream: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Upsert complete records per ship and ten-minute event-time window.

    Late messages are routed to `LATE_MESSAGES`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            warehouse.table(LATE_MESSAGES).upsert(batch_df.filter(is_late()))
            on_time_df = batch_df.filter(~is_late())
            updated_df = merge_ship_state(
                warehouse.table(SNAPSHOT_STATE), on_time_df, batch_id
            )
        warehouse.table(SNAPSHOTS).upsert(updated_df.filter(is_complete()))

    window_start = PUSHES.round_down(col("sent_at"))
    windowed_df = with_sent_at(flatten(raw_stream)).withColumn(
        "window_start", window_start
    )
    run_stream(warehouse, SNAPSHOTS.name, windowed_df, process_batch, trigger)


def keep_closed_pushes(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
    watermark_delay: timedelta = ALLOWED_LATENESS,
    is_finished: bool = False,
) -> None:
    """Write each push's complete records once, for consumers that require append-only output.

    The feed must be ordered by arrival time to within `watermark_delay`. A push closes when a
    message arrives that long after its end or, if `is_finished` is set, once the feed is consumed.
    Messages for a closed push are routed to `MESSAGES_AFTER_CLOSING`.
    """
    state_table = warehouse.table(OPEN_PUSHES)
    push_start = col("push_start").cast("string")
    close_journal = Journal(warehouse.spark, warehouse.path("checkpoints", "closings"))

    def read_last_close_entry() -> dict:
        entry_number = close_journal.last_number()
        return (
            close_journal.read(entry_number)
            if entry_number
            else {"batch_id": None, "after": "", "upto": ""}
        )

    def publish_closed_pushes(close_entry: dict) -> None:
        lower_bound = close_entry["after"]
        upper_bound = close_entry["upto"]
        if days := {
            day
            for day in state_table.partitions()
            if lower_bound[:10] <= day <= upper_bound[:10]
        }:
            closed_df = state_table.read_within(
                KeyBounds(days, {"push_start": [lower_bound or min(days), upper_bound]})
            )
            warehouse.table(CLOSED_PUSHES).insert_missing(
                closed_df.filter(is_complete())
            )

    def close_pushes(pushes_df: DataFrame, batch_id: int | None) -> None:
        lower_bound, (upper_bound,) = (
            read_last_close_entry()["upto"],
            pushes_df.agg(F.max(push_start)).first(),
        )
        if upper_bound and upper_bound > lower_bound:
            close_entry = {
                "batch_id": batch_id,
                "after": lower_bound,
                "upto": upper_bound,
            }
            close_journal.write(close_journal.last_number() + 1, close_entry)
            publish_closed_pushes(close_entry)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_entry = read_last_close_entry()
        if close_entry["batch_id"] != batch_id:
            with cached(batch_df):
                is_open = push_start > close_entry["upto"]
                warehouse.table(MESSAGES_AFTER_CLOSING).upsert(
                    batch_df.filter(~is_open)
                )
                merge_ship_state(state_table, batch_df.filter(is_open), batch_id)
                cutoff = col("received_at") - lit(watermark_delay + PUSHES.step)
                close_pushes(
                    batch_df.select(PUSHES.round_down(cutoff).alias("push_start")),
                    batch_id,
                )

    # Close entries are journaled before publishing, so replay the last one in case it was interrupted.
    publish_closed_pushes(read_last_close_entry())
    run_stream(
        warehouse,
        OPEN_PUSHES.name,
        with_push_start(flatten(raw_stream)),
        process_batch,
        trigger,
    )
    if is_finished:
        close_pushes(state_table.read(sorted(state_table.partitions())[-1:]), None)


def stream_unique_messages(
    warehouse: Warehouse, raw_stream: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Drop late messages and deduplicate by ship and event time, appending the first to arrive."""

    def append_deduplicated(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = first_per_key(batch_df, UNIQUE_MESSAGES.key, "message_id")
        with cached(deduplicated_df):
            warehouse.table(UNIQUE_MESSAGES).insert_missing(deduplicated_df)

    on_time_df = with_sent_at(parse_headers(raw_stream)).filter(~is_late())
    messages_df = on_time_df.withColumn("time", col("sent_at")).select(
        *UNIQUE_MESSAGES.schema.names
    )
    run_stream(
        warehouse, UNIQUE_MESSAGES.name, messages_df, append_deduplicated, trigger
    )
