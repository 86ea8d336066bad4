"""Queries for the traffic series, the labels, and the feature table built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from spanwatch.functions.times import CIVIL_BRIDGE_ZONE, LEGACY_BRIDGE_ZONE
from spanwatch.jobs import history
from spanwatch.jobs.events import reload_events
from spanwatch.jobs.features import (
    build_causal_features,
    relabel_features,
    reprocess_raw_feeds,
)
from spanwatch.jobs.refresh import refresh_features
from spanwatch.operators import features, labels, monitor, profiles
from spanwatch.operators.joins import lookup_join
from spanwatch.plans.prerequisites import (
    STUDY_PERIOD,
    read_feature_inputs,
    build_feature_warehouse,
)
from spanwatch.schemas import LABEL, SLOT_KEY, TRAFFIC_METRICS
from spanwatch.sources.bridge_states import (
    EventScope,
    get_last_event_times,
    to_utc_events,
)
from spanwatch.sources.inputs import read_input, read_inputs
from spanwatch.storage.warehouse import (
    CAUSAL_FEATURES,
    EVENTS,
    FEATURES,
    POSITIONS,
    Warehouse,
)

_CIVIL_EVENTS = EventScope(STUDY_PERIOD.first_day, zone=CIVIL_BRIDGE_ZONE)


def slot_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven traffic metrics per bridge and 15-minute slot, including empty slots."""
    return features.with_slot_time(_load_traffic_series(spark, data_dir))


def label_opening_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each slot by whether the bridge opens within 30 minutes, and flag final labels."""
    events = to_utc_events(read_input(spark, data_dir, "bridge_events"))
    return features.with_slot_time(labels.build_label_series(events))


def label_time_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positive slots per bridge when parsing times at a fixed offset vs. in civil time."""
    state_changes = read_input(spark, data_dir, "bridge_events")
    fixed_offset_slots, civil_time_slots = (
        labels.positive_slots(to_utc_events(state_changes, zone)).withColumn(
            name, lit(True)
        )
        for name, zone in [("fixed", LEGACY_BRIDGE_ZONE), ("civil", CIVIL_BRIDGE_ZONE)]
    )
    return (
        fixed_offset_slots.join(civil_time_slots, ["bridge_id", "slot"], "full")
        .groupBy("bridge_id")
        .agg(
            expr("count(fixed) AS fixed_slots"),
            expr("count(civil) AS civil_slots"),
            expr("count_if(fixed AND civil) AS common_slots"),
        )
    )


def opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening durations to validate the label horizon and find missing close events."""
    return labels.build_open_intervals(
        to_utc_events(read_input(spark, data_dir, "bridge_events"))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative-to-positive slot ratio per bridge, for choosing the class weight."""
    events = to_utc_events(read_input(spark, data_dir, "bridge_events"))
    labelled = labels.with_label(_load_traffic_series(spark, data_dir), events)
    return labelled.groupBy("bridge_id").agg(*labels.class_balance_aggs())


def feature_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots excluded from the feature table, by bridge and reason."""
    reason_aggs = [
        count_if(col("reason") == name).alias(name) for name in features.LOSS_REASONS
    ]
    excluded_counts = (
        _load_traffic_series(spark, data_dir)
        .withColumn("reason", features.loss_reason())
        .groupBy("bridge_id")
        .agg(count("*").alias("slots"), *reason_aggs)
    )
    bridges = read_input(spark, data_dir, "bridges").select("bridge_id")
    return bridges.join(excluded_counts, "bridge_id", "left").fillna(0)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: labelled 15-minute traffic metrics with five lags, per bridge."""
    return build_feature_warehouse(spark, data_dir).table(FEATURES).read()


def build_causal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature table version 2: no look-ahead, corrected geometry and final labels only."""
    warehouse = Warehouse.scratch(spark)
    build_causal_features(warehouse, *read_feature_inputs(spark, data_dir))
    return warehouse.table(CAUSAL_FEATURES).read()


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table after a backfill and return it with each row's merge action.

    Existing rows that a rebuild no longer produces are left unchanged and marked 'stale'.
    """
    positions, bridges, events = read_feature_inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(POSITIONS, starting_as=positions)
    warehouse.table(EVENTS, starting_as=events.distinct())
    refresh_features(warehouse, bridges)
    history.backfill(warehouse, read_input(spark, data_dir, "backfill_lines"))
    actions = refresh_features(warehouse, bridges)
    refreshed = warehouse.table(FEATURES).read().join(actions, SLOT_KEY, "left")
    return refreshed.fillna({"action": "unchanged"})


def relabel_feature_table(
    spark: SparkSession,
    data_dir: str,
    scope: EventScope = _CIVIL_EVENTS,
    version: int = 2,
) -> DataFrame:
    """Relabel the feature rows, using civil time by default, and return old and new labels."""
    warehouse = build_feature_warehouse(spark, data_dir)
    sources = read_inputs(spark, data_dir, "bridge_events", "bridge_feeds")
    events = reload_events(warehouse, *sources, scope)
    new_labels = (
        relabel_features(warehouse, events, version).read().select(*SLOT_KEY, LABEL)
    )
    old_labels = (
        warehouse.table(FEATURES)
        .read()
        .select(*SLOT_KEY, col(LABEL).alias("old_status"))
    )
    last_event_times = get_last_event_times(events).withColumnRenamed(
        "last_event", "last_event_at"
    )
    return lookup_join(
        old_labels.join(new_labels, SLOT_KEY),
        last_event_times,
        ["bridge_id"],
        ["time"],
        "left",
    )


def features_from_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table in one batch from raw messages and status service responses."""
    warehouse = Warehouse.scratch(spark)
    raw_inputs = read_inputs(
        spark, data_dir, "ais_messages", "bridge_feeds", "bridge_events", "bridges"
    )
    reprocess_raw_feeds(warehouse, *raw_inputs, STUDY_PERIOD)
    return warehouse.table(FEATURES).read()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per bridge between the training data and newly collected traffic."""
    baseline_features = features.feature_rows(*read_feature_inputs(spark, data_dir))
    new_features = features_from_raw_feeds(spark, data_dir)
    return profiles.mean_shifts(
        baseline_features, new_features, list(TRAFFIC_METRICS), by=["bridge_id"]
    )


def latest_slot_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback and forecast windows of each bridge's latest feature row."""
    latest_rows = monitor.get_latest_feature_rows(
        features.feature_rows(*read_feature_inputs(spark, data_dir))
    )
    return latest_rows.select(
        *SLOT_KEY,
        "lag_count",
        "history_from",
        "datetime_from",
        "datetime_to",
        "outcome"
    )


def _load_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_traffic_series(
        *read_inputs(spark, data_dir, "vessel_positions", "bridges")
    )
