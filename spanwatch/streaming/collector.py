"""The collector: writes one complete record per ship and push to a CSV log and the positions table.

Each batch publishes the current state of its pushes. If a later batch has more messages for a push,
its records are updated, so the result is independent of micro-batch boundaries.
"""

import logging
from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, current_timestamp, expr, hour, lit

from spanwatch.functions.ships import is_complete
from spanwatch.functions.times import (
    PUSHES,
    TimeGrid,
    from_zoned_timestamp,
    written_date,
)
from spanwatch.operators.pushes import (
    ALL_MESSAGES,
    Subscription,
    pushes_to_positions,
    with_push_start,
)
from spanwatch.schemas import (
    LONG,
    POSITION,
    POSITION_KEY,
    SHIP_RECORD,
    TEXT,
    TIME,
    build_schema,
)
from spanwatch.session import cached
from spanwatch.sources import messages
from spanwatch.storage.push_log import PushLog
from spanwatch.storage.table import KeyBounds, TableSpec
from spanwatch.storage.warehouse import (
    POSITIONS,
    UNREADABLE_MESSAGES,
    Warehouse,
    partition_by_day,
)
from spanwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from spanwatch.streaming.state import make_state_spec, merge_ship_state

PUSH_STATE = make_state_spec("push_folds", "push_start")
# A claim's `origin` is 'collector', 'backfill' or 'stored'. Null marks a withdrawal (tombstone).
POSITION_CLAIMS = TableSpec(
    "position_claims",
    build_schema(push_start=TIME, origin=TEXT, **POSITION),
    [*POSITION_KEY, "push_start"],
    partition_by_day("time", written_date),
    version=2,
    arrives_by="time",
)
FAILED_PUSHES = TableSpec(
    "failed_pushes", build_schema(push_start=TIME, reason=TEXT), ["push_start"]
)
FAILED_WITHDRAWALS = TableSpec(
    "failed_withdrawals",
    build_schema(ship_id=LONG, time=TEXT, push_start=TIME),
    POSITION_CLAIMS.key,
)
LIVE_TRIGGER = TriggerConfig(every=timedelta(minutes=1))
_MIN_PUSH_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

PositionWriter = Callable[[Warehouse, DataFrame], None]

log = logging.getLogger(__name__)


class PushWriteError(Exception):
    """Raised by a position writer on partial failure. `records` holds the unwritten records."""

    def __init__(self, reason: str, records: DataFrame):
        super().__init__(reason)
        self.records = records


def store_positions(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert pushed records into the positions table, keeping the latest push for each key.

    An update may change a record's time, and therefore its key. The old key then reverts to an
    earlier push or to the row that existed before any push, or is deleted. To support this, the
    claims table retains each push's version of a key (its claim) and every overwritten row.
    """
    claims_df = records.withColumn("origin", lit("collector"))
    _apply_claim_changes(
        warehouse,
        claims_df.unionByName(_get_withdrawals(records), allowMissingColumns=True),
    )


def make_writer_with_downtime(offline_hours: Collection[int]) -> PositionWriter:
    """Return a position writer that rejects pushes starting in the given UTC hours."""

    def write_positions(warehouse: Warehouse, records: DataFrame) -> None:
        is_offline = hour("push_start").isin(list(offline_hours))
        store_positions(warehouse, records.filter(~is_offline))
        if not records.filter(is_offline).isEmpty():
            raise PushWriteError(
                "the positions table is offline", records.filter(is_offline)
            )

    return write_positions


def collect(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
    subscription: Subscription = ALL_MESSAGES,
    store: PositionWriter = store_positions,
) -> None:
    """Run the collector with one push per clock-aligned ten-minute window of arrival time."""
    parsed_stream = with_push_start(messages.parse_messages(raw_stream))
    run_stream(
        warehouse,
        "collector",
        parsed_stream,
        _make_publisher(warehouse, subscription, store),
        trigger,
    )


def collect_live(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    trigger: TriggerConfig = LIVE_TRIGGER,
    subscription: Subscription = ALL_MESSAGES,
    push_grid: TimeGrid = PUSHES,
) -> None:
    """Run the collector with one push per ten minutes of processing time, each with fresh state.

    Messages are assigned to a push by their batch's start time, which Spark restores on replay.
    Batch size is bounded, and a push includes as many batches as fit in its window.
    """
    push_start = push_grid.round_down(from_zoned_timestamp(current_timestamp()))
    parsed_stream = messages.parse_messages(raw_stream).withColumn(
        "push_start", push_start
    )
    publish_batch = _make_publisher(warehouse, subscription, store_positions)
    run_stream(warehouse, "collector", parsed_stream, publish_batch, trigger)


def get_push_log(warehouse: Warehouse) -> PushLog:
    """Return the collector's CSV log."""
    return PushLog(warehouse.spark, warehouse.path("log"))


def read_pushed_records(warehouse: Warehouse) -> DataFrame:
    """Read all pushed records. Unlike the CSV log, this distinguishes empty strings from nulls."""
    state_df = warehouse.table(PUSH_STATE).read()
    return state_df.filter(is_complete()).select("push_start", *SHIP_RECORD)


def repair_from_log(warehouse: Warehouse) -> DataFrame:
    """Restore the position keys a failure-free run would have produced; return the inserted rows.

    Applies withdrawals left pending by failed writes and backfills logged records with missing
    keys. Only the failed pushes are read from the log, and their failure entries are then cleared.
    """
    failures_table = warehouse.table(FAILED_PUSHES)
    withdrawals_table = warehouse.table(FAILED_WITHDRAWALS)
    failed_df = failures_table.read()
    pending_df = withdrawals_table.read()
    logged_df = (
        get_push_log(warehouse).read(failed_df).withColumn("origin", lit("backfill"))
    )
    if not withdrawals_table.is_empty():
        # Skip withdrawals for keys that a later update has restored.
        withdrawals_df = pending_df.join(logged_df, withdrawals_table.key, "left_anti")
        _apply_claim_changes(
            warehouse,
            logged_df.limit(0).unionByName(withdrawals_df, allowMissingColumns=True),
        )
        withdrawals_table.delete(pending_df)
    active_claims_df = (
        warehouse.table(POSITION_CLAIMS)
        .read_near(logged_df)
        .filter("origin IS NOT NULL")
    )
    _record_claims(
        warehouse, logged_df.join(active_claims_df, withdrawals_table.key, "left_anti")
    )
    inserted_df = warehouse.table(POSITIONS).insert_missing(
        pushes_to_positions(logged_df)
    )
    failures_table.delete(failed_df)
    return inserted_df


def read_positions_with_origin(
    warehouse: Warehouse, repaired_df: DataFrame
) -> DataFrame:
    """Read the positions table with each row's `origin`: 'backfill', 'collector' or 'stored'."""
    pushed_df = warehouse.table(POSITION_CLAIMS).read().filter("origin = 'collector'")
    pushed_keys = pushed_df.selectExpr(*POSITION_KEY, "origin AS by_push").distinct()
    repaired_keys = repaired_df.selectExpr(*POSITION_KEY, "'backfill' AS by_repair")
    return (
        warehouse.table(POSITIONS)
        .read()
        .join(pushed_keys, POSITION_KEY, "left")
        .join(repaired_keys, POSITION_KEY, "left")
        .selectExpr(*POSITION, "coalesce(by_repair, by_push, 'stored') AS origin")
    )


def _get_withdrawals(records: DataFrame) -> DataFrame:
    """Return the previous claim keys of records whose time was changed by an update."""
    rekeyed_df = records.filter("previous_time != time")
    return rekeyed_df.selectExpr("ship_id", "previous_time AS time", "push_start")


def _record_claims(warehouse: Warehouse, changes_df: DataFrame) -> KeyBounds:
    """Upsert claims and withdrawals, backing up any existing position on a key's first change."""
    positions_table = warehouse.table(POSITIONS)
    claims_table = warehouse.table(POSITION_CLAIMS)
    changes_df = changes_df.filter("time != ''").select(*POSITION_CLAIMS.schema.names)
    bounds = positions_table.reach_of(changes_df)
    baseline_df = (
        positions_table.read_within(bounds)
        .join(changes_df, POSITION_KEY, "left_semi")
        .join(claims_table.read_within(bounds), POSITION_KEY, "left_anti")
        .withColumns({"push_start": expr(_MIN_PUSH_START), "origin": lit("stored")})
    )
    claims_table.upsert(changes_df.unionByName(baseline_df), reach=bounds)
    return bounds


def _apply_claim_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Record the changes and resolve each affected position to its latest active claim."""
    bounds = _record_claims(warehouse, changes_df)
    claims_table = warehouse.table(POSITION_CLAIMS)
    written_df = claims_table.read_last_write()
    active_claims_df = claims_table.read_within(bounds).filter("origin IS NOT NULL")
    latest_df = pushes_to_positions(
        active_claims_df.join(written_df, POSITION_KEY, "left_semi")
    )
    warehouse.table(POSITIONS).upsert(
        latest_df, remove=written_df.filter("origin IS NULL"), reach=bounds
    )


def _make_publisher(
    warehouse: Warehouse, subscription: Subscription, store: PositionWriter
) -> Callable[[DataFrame, int], None]:
    state_table = warehouse.table(PUSH_STATE)
    dead_letter_table = warehouse.table(UNREADABLE_MESSAGES)
    csv_log = get_push_log(warehouse)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not dead_letter_table.has_batch(batch_id):
                dead_letter_table.upsert(
                    messages.filter_malformed_messages(batch_df), batch_id=batch_id
                )
            subscribed_df = messages.filter_valid_records(batch_df).filter(
                subscription.passes()
            )
            bounds = state_table.reach_of(subscribed_df)
            records = merge_ship_state(
                state_table, subscribed_df, batch_id, bounds
            ).filter(is_complete())
        # New messages never make a complete record incomplete, so pushes never need deleting.
        # Safe to broadcast: there is at most one push per time window.
        pushes_df = broadcast(records.select("push_start").distinct())
        full_pushes_df = (
            state_table.read_within(bounds)
            .filter(is_complete())
            .join(pushes_df, "push_start")
        )
        csv_log.write(full_pushes_df, batch_id)
        try:
            store(warehouse, records)
        except Exception as error:
            log.error(
                "Batch %d is in the log but not wholly in the table: %s",
                batch_id,
                error,
            )
            unwritten_df = (
                error.records if isinstance(error, PushWriteError) else records
            )
            warehouse.table(FAILED_WITHDRAWALS).upsert(_get_withdrawals(unwritten_df))
            failed_df = (
                unwritten_df.select("push_start")
                .distinct()
                .withColumn("reason", lit(str(error)))
            )
            warehouse.table(FAILED_PUSHES).upsert(failed_df)

    return publish_batch
