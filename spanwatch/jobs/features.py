"""Build the feature table from stored positions or directly from the raw feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanwatch.functions.ships import is_complete
from spanwatch.functions.times import QUARTER_HOURS
from spanwatch.jobs.events import filter_events_in_scope, read_feed_responses
from spanwatch.operators import features, folding, labels, pushes
from spanwatch.schemas import FEATURE_ROW, LABEL
from spanwatch.session import cached, materialize
from spanwatch.sources import messages
from spanwatch.sources.bridge_states import ALL_EVENTS, EventScope, to_utc_events
from spanwatch.storage.table import Table
from spanwatch.storage.warehouse import (
    CAUSAL_FEATURES,
    FEATURES,
    UNREADABLE_MESSAGES,
    Warehouse,
)
from spanwatch.streaming.slot_features import SLOT_FEATURES


def build_features(
    warehouse: Warehouse, positions: DataFrame, bridges: DataFrame, events: DataFrame
) -> DataFrame:
    """Upsert new and changed feature rows; return the key and `action` of each computed row.

    This resamples all the given positions. Use `refresh_features` for an incremental update.
    """
    features_df = features.feature_rows(positions, bridges, events)
    return warehouse.table(FEATURES).upsert_changes(features_df)


def build_features_from_stream(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Like `build_features`, but from the time series maintained by `keep_slot_features`.

    This reads one row per bridge and slot instead of the positions, so it scales to long histories.
    """
    features_df = features.build_features_from_series(
        warehouse.table(SLOT_FEATURES).read(), events
    )
    return warehouse.table(FEATURES).upsert_changes(features_df)


def build_causal_features(
    warehouse: Warehouse, positions: DataFrame, bridges: DataFrame, events: DataFrame
) -> DataFrame:
    """Like `build_features`, but avoids look-ahead and writes to version 2 of the table."""
    features_df = features.causal_feature_rows(positions, bridges, events)
    return warehouse.table(CAUSAL_FEATURES).upsert_changes(features_df)


def relabel_features(warehouse: Warehouse, events: DataFrame, version: int) -> Table:
    """Relabel the stored features from `events` and write them to another table version."""
    if version == FEATURES.version:
        raise ValueError(
            f"Version {version} is the one that is relabelled; choose another"
        )
    unlabelled = warehouse.table(FEATURES).read().drop(LABEL)
    slots = unlabelled.withColumn("slot", QUARTER_HOURS.floor(col("time")))
    table = warehouse.table(replace(FEATURES, version=version))
    table.upsert_changes(labels.with_label(slots, events).select(*FEATURE_ROW))
    return table


def reprocess_raw_feeds(
    warehouse: Warehouse,
    raw_messages: DataFrame,
    feeds: DataFrame,
    state_changes: DataFrame,
    bridges: DataFrame,
    scope: EventScope = ALL_EVENTS,
) -> None:
    """Build the feature table from raw messages in one batch, using the collector's logic."""
    feed_events = filter_events_in_scope(
        warehouse, materialize(read_feed_responses(warehouse, feeds)), scope
    )
    events = to_utc_events(state_changes, scope.zone).unionByName(feed_events)
    with cached(messages.parse_messages(raw_messages)) as parsed:
        warehouse.table(UNREADABLE_MESSAGES).insert_missing(
            messages.filter_malformed_messages(parsed)
        )
        records = folding.fold(
            pushes.with_push_start(messages.filter_valid_records(parsed)),
            ["push_start"],
        )
        positions = pushes.pushes_to_positions(records.filter(is_complete()))
        build_features(warehouse, positions, bridges, events)
