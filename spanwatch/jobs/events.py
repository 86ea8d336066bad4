"""Merge stored state changes and feed responses into the bridge events table."""

from pyspark.sql import DataFrame

from spanwatch.sources import bridge_states
from spanwatch.sources.bridge_states import ALL_EVENTS, EventScope, to_utc_events
from spanwatch.storage.warehouse import (
    EVENTS,
    EVENTS_OUT_OF_RANGE,
    FAILED_ANSWERS,
    Warehouse,
)


def merge_events(
    warehouse: Warehouse,
    state_changes: DataFrame,
    feeds: DataFrame,
    scope: EventScope = ALL_EVENTS,
) -> DataFrame:
    """Insert all stored state changes, then in-scope feed events; return the new feed events."""
    events = warehouse.table(EVENTS)
    events.insert_missing(to_utc_events(state_changes, scope.zone).distinct())
    feed_events = filter_events_in_scope(
        warehouse, read_feed_responses(warehouse, feeds), scope
    )
    return events.insert_missing(feed_events.distinct())


def reload_events(
    warehouse: Warehouse, state_changes: DataFrame, feeds: DataFrame, scope: EventScope
) -> DataFrame:
    """Return in-scope events from both sources, with duplicates. The events table is unchanged."""
    combined = state_changes.unionByName(read_feed_responses(warehouse, feeds))
    return filter_events_in_scope(warehouse, combined, scope)


def read_feed_responses(warehouse: Warehouse, feeds: DataFrame) -> DataFrame:
    """Quarantine failed responses and return the state changes from the rest, with duplicates."""
    responses = bridge_states.parse_responses(feeds)
    warehouse.table(FAILED_ANSWERS).insert_missing(
        bridge_states.failed_answers(responses)
    )
    return bridge_states.extract_state_changes(responses)


def filter_events_in_scope(
    warehouse: Warehouse, state_changes: DataFrame, scope: EventScope
) -> DataFrame:
    """Quarantine events outside the date range and return the rest in UTC, with duplicates."""
    out_of_range = to_utc_events(state_changes.filter(~scope.covers()), scope.zone)
    warehouse.table(EVENTS_OUT_OF_RANGE).insert_missing(out_of_range.distinct())
    return to_utc_events(state_changes.filter(scope.covers()), scope.zone)
