"""Build labelled feature rows from each slot's traffic metrics and their five lags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, expr, row_number, when

from spanwatch.functions.ships import true_approach
from spanwatch.functions.times import QUARTER_HOURS
from spanwatch.operators import labels, resampling, traffic
from spanwatch.operators.rows import explode_range
from spanwatch.schemas import FEATURE_ROW, LAG_COUNT, LAGGED_TRAFFIC, parse_lag_name
from spanwatch.sources.bridge_states import get_last_event_times

LOSS_REASONS = ["warm_up", "no_ships", "no_size", "shadowed", "kept"]
_SLOTS_PER_BLOCK = 8192


def feature_rows(
    positions: DataFrame, bridges: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the feature table from positions (or log rows) and UTC events."""
    return build_features_from_spans(
        resampling.next_observation_spans(positions), bridges, events
    )


def build_features_from_spans(
    spans: DataFrame, bridges: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the feature table from resampled tracks."""
    return _with_labels_and_lags(
        traffic.aggregate_occupied_slots(spans, bridges), events
    )


def causal_feature_rows(
    positions: DataFrame, bridges: DataFrame, events: DataFrame
) -> DataFrame:
    """Build features without look-ahead, from past observations, true geometry and final labels."""
    spans = resampling.past_observation_spans(positions)
    slots = traffic.aggregate_occupied_slots(spans, bridges, true_approach)
    features = _with_labels_and_lags(slots, events).join(
        get_last_event_times(events), "bridge_id"
    )
    return features.filter(labels.is_final(col("time"), col("last_event"))).select(
        *FEATURE_ROW
    )


def build_features_from_series(series: DataFrame, events: DataFrame) -> DataFrame:
    """Build the feature table from traffic metrics keyed by `bridge_id` and `time`."""
    slots = series.withColumn("slot", QUARTER_HOURS.floor(col("time"))).drop("time")
    return _with_labels_and_lags(slots, events)


def build_traffic_series(positions: DataFrame, bridges: DataFrame) -> DataFrame:
    """Return each bridge's traffic metrics for every `slot` from its first ship to its last."""
    spans = resampling.next_observation_spans(positions)
    return traffic.fill_slot_gaps(traffic.aggregate_occupied_slots(spans, bridges))


def with_slot_time(slots: DataFrame) -> DataFrame:
    """Replace the `slot` index with `time`, the start of that quarter hour."""
    timestamped = slots.withColumn("slot", QUARTER_HOURS.start(col("slot")))
    return timestamped.withColumnRenamed("slot", "time")


def loss_reason() -> Column:
    """Classify each slot of a gap-filled series by `LOSS_REASONS`: 'kept' or why it is dropped."""
    window = traffic.bridge_slot_window()
    has_all_lags = bool_and(traffic.has_sizes()).over(
        window.rowsBetween(-LAG_COUNT, -1)
    )
    return (
        when(row_number().over(window) <= LAG_COUNT, "warm_up")
        .when(col("unique_boats_count") == 0, "no_ships")
        .when(~traffic.has_sizes(), "no_size")
        .when(~has_all_lags, "shadowed")
        .otherwise("kept")
    )


def _with_labels_and_lags(slots: DataFrame, events: DataFrame) -> DataFrame:
    """Add labels before lags, while rows are narrow and still partitioned by bridge and slot."""
    return with_slot_time(_with_lags(labels.with_label(slots, events))).select(
        *FEATURE_ROW
    )


def _with_lags(slots: DataFrame) -> DataFrame:
    """Add lag features, keeping only slots whose current and lagged metrics are all non-null.

    A null invalidates its slot and the next five, so it is enough to find six consecutive non-null
    slots, and empty slots never need to be generated. Each series is partitioned into blocks that
    also include the last five slots of the previous block.
    """
    block, overlap_block = (
        f"floor((slot + {offset}) / {_SLOTS_PER_BLOCK})" for offset in (0, LAG_COUNT)
    )
    valid_slots = explode_range(
        slots.filter(traffic.has_sizes()), "_block", expr(block), expr(overlap_block)
    )
    window = "OVER (PARTITION BY bridge_id, _block ORDER BY slot)"
    lags = [
        f"lag({metric}, {lag}) {window} AS {name}"
        for name in LAGGED_TRAFFIC
        for metric, lag in [parse_lag_name(name)]
    ]
    is_consecutive = (
        f"lag(slot, {LAG_COUNT}) {window} = slot - {LAG_COUNT} AS _ends_run"
    )
    lagged = valid_slots.selectExpr("*", *lags, is_consecutive)
    return lagged.filter(f"_ends_run AND _block = {block}").drop("_ends_run", "_block")
