"""Compact the small files written by streams and frequent jobs to keep table reads fast."""

from spanwatch.jobs.collected_log import COLLECTED_LOG
from spanwatch.jobs.refresh import SHIP_DAYS
from spanwatch.session import map_concurrently
from spanwatch.storage.table import MAX_SEGMENTS, Table
from spanwatch.storage.warehouse import (
    EVENTS,
    FEATURES,
    MONITOR,
    POSITIONS,
    UNREADABLE_MESSAGES,
    Warehouse,
)
from spanwatch.streaming import collector, counts, forecasts, ships, slot_features

GROWING_TABLES = [
    POSITIONS,
    EVENTS,
    FEATURES,
    MONITOR,
    UNREADABLE_MESSAGES,
    SHIP_DAYS,
    collector.PUSH_STATE,
    collector.POSITION_CLAIMS,
    collector.FAILED_PUSHES,
    collector.FAILED_WITHDRAWALS,
    COLLECTED_LOG,
    counts.SHIP_TALLIES,
    counts.BUSIEST_SHIPS,
    counts.PROGRESS_TALLIES,
    counts.PROGRESS,
    counts.ZONE_TALLIES,
    counts.ZONE_TRAFFIC,
    forecasts.SLOT_FORECASTS,
    forecasts.OPENINGS,
    forecasts.FORECAST_OUTCOMES,
    ships.LIVE_SHIPS,
    ships.SNAPSHOT_STATE,
    ships.SNAPSHOTS,
    ships.OPEN_PUSHES,
    ships.CLOSED_PUSHES,
    ships.MESSAGES_AFTER_CLOSING,
    ships.LATE_MESSAGES,
    ships.UNIQUE_MESSAGES,
    slot_features.SLOT_OBSERVATIONS,
    slot_features.SLOT_TOTALS,
    slot_features.DAILY_TRACK_ENDS,
    slot_features.TRACK_ENDS,
    slot_features.SERIES_ENDS,
    slot_features.SLOT_FEATURES,
]


def compact_tables(warehouse: Warehouse, max_segments: int = MAX_SEGMENTS) -> list[str]:
    """Compact partitions with too many segments and return the folders no longer in use.

    Stop the streams before running this: if two writes to a table are concurrent, one fails.
    """

    def compact_table(table: Table) -> list[str]:
        table.compact(max_segments)
        return table.unused_folders()

    tables = [table for table in map(warehouse.table, GROWING_TABLES) if table.exists()]
    unused_folders = map_concurrently(warehouse.spark, compact_table, tables)
    unused_folders.append(collector.get_push_log(warehouse).unused_folders())
    return [folder for folders in unused_folders for folder in folders]
