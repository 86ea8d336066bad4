"""Incrementally refresh the feature table by recomputing only the days affected by changes.

A changed position affects its ship's slots from the previous observation to the next, plus the lag
features of the following five slots. Those days are resampled from their positions. All other days
are read from an index of each ship's first observation per day, which is the only data a slot can
backward-fill from a later day.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    substring,
    when,
    xxhash64,
)

from spanwatch.functions.times import QUARTER_HOURS
from spanwatch.operators import features, labels, resampling
from spanwatch.schemas import LAG_COUNT, LONG, SLOT_KEY, TEXT, build_schema
from spanwatch.storage.files import Journal
from spanwatch.storage.table import Table, TableSpec
from spanwatch.storage.warehouse import (
    EVENTS,
    FEATURES,
    POSITIONS,
    Warehouse,
    partition_by_month,
)
from spanwatch.streaming.slot_features import SLOT_OBSERVATIONS

_OBSERVATION_TYPES = {
    column.name: column.dataType for column in SLOT_OBSERVATIONS.schema
}
SHIP_DAYS = TableSpec(
    "ship_days",
    build_schema(day=TEXT, last=LONG, **_OBSERVATION_TYPES),
    ["ship_id", "day"],
    partition_by_month("day"),
)
_SLOTS_PER_DAY = timedelta(days=1) // QUARTER_HOURS.step
# Positions are partitioned by the date in the raw timestamp, which a time zone offset can shift one
# day from the UTC date. Lag features need one additional day.
_MARGIN_DAYS = 2

DayRanges = list[tuple[int, int]]


def refresh_features(warehouse: Warehouse, bridges: DataFrame) -> DataFrame:
    """Upsert the feature rows affected by position and event changes since the last refresh.

    Returns the keys of the recomputed days with their `action`. Stored rows that are no longer
    produced are left unchanged and reported as 'stale'. A change to `bridges` recomputes all days.
    """
    positions = warehouse.table(POSITIONS)
    events = warehouse.table(EVENTS)
    index = warehouse.table(SHIP_DAYS)
    feature_table = warehouse.table(FEATURES)
    checkpoints = Journal(
        warehouse.spark, warehouse.path("checkpoints", "feature_refreshes")
    )
    (zones_hash,) = bridges.agg(bit_xor(xxhash64(*bridges.columns))).first()
    current_state = {
        "zones": zones_hash,
        "positions": positions.write_number(),
        "events": events.write_number(),
    }
    refresh_id = checkpoints.last_number() + 1
    previous_state = checkpoints.read(refresh_id - 1) if refresh_id > 1 else {}
    if previous_state.get("zones", "none") != zones_hash:
        previous_state |= {"positions": 0, "events": 0}

    changed_dates = sorted(positions.changed_partitions(previous_state["positions"]))
    is_changed = (
        col("day").isin(changed_dates) if previous_state["positions"] else lit(True)
    )
    # When retrying an interrupted refresh, read the index as of the last completed refresh.
    as_of = previous_state.get("index", 0) if index.has_batch(refresh_id) else None
    outdated = index.read_since(0, as_of).filter(is_changed)
    index.upsert(
        _aggregate_ship_days(positions.read(changed_dates)),
        index.read().filter(is_changed),
        refresh_id,
    )
    ship_days = index.read().unionByName(outdated).withColumn("is_changed", is_changed)
    relabelled = labels.positive_slots(events.read_since(previous_state["events"]))
    day_ranges = _to_day_ranges(
        _get_affected_slot_ranges(ship_days).union(relabelled.select("slot", "slot"))
    )

    spans = _build_spans_for_days(day_ranges, positions, index)
    is_affected = _overlaps_day_ranges(
        day_ranges, *[QUARTER_HOURS.floor(col("time"))] * 2
    )
    recomputed = features.build_features_from_spans(
        spans, bridges, events.read()
    ).filter(is_affected)
    actions = feature_table.upsert_changes(recomputed)
    checkpoints.write(refresh_id, current_state | {"index": index.write_number()})
    stored_keys = feature_table.read(
        _filter_dates_in_ranges(day_ranges, feature_table.partitions())
    ).select(*SLOT_KEY)
    return stored_keys.join(actions, SLOT_KEY, "left").fillna({"action": "stale"})


def _aggregate_ship_days(positions: DataFrame) -> DataFrame:
    slot = QUARTER_HOURS.floor(col("observed_at"))
    observations = resampling.deduplicate_observations(positions).withColumn(
        "slot", slot
    )
    first_observation = min_by(
        struct(*_OBSERVATION_TYPES), struct("observed_at", "precedence")
    )
    return (
        observations.groupBy(
            "ship_id", substring("precedence.text", 1, 10).alias("day")
        )
        .agg(F.max("slot").alias("last"), first_observation.alias("first"))
        .select("day", "last", "first.*")
    )


def _get_affected_slot_ranges(ship_days: DataFrame) -> DataFrame:
    """Return each changed day's slot ranges, extended to the ship's nearest unchanged slots."""
    endpoint = col("end")
    endpoints = ship_days.withColumn("end", explode(array("slot", "last")))
    ship_window = Window.partitionBy("ship_id")
    unchanged_slot = when(~col("is_changed"), endpoint)
    previous_slot = F.max(unchanged_slot).over(
        ship_window.orderBy(endpoint).rangeBetween(Window.unboundedPreceding, -1)
    )
    next_slot = F.min(unchanged_slot).over(
        ship_window.orderBy(-endpoint).rangeBetween(Window.unboundedPreceding, -1)
    )
    low = least(coalesce(previous_slot, F.min(endpoint).over(ship_window)), "slot")
    high = (
        greatest(coalesce(next_slot, F.max(endpoint).over(ship_window)), "last")
        + LAG_COUNT
    )
    return (
        endpoints.withColumns({"low": low, "high": high})
        .filter("is_changed")
        .select("low", "high")
    )


def _to_day_ranges(slot_ranges: DataFrame) -> DayRanges:
    """Convert slot ranges to merged ranges of epoch days, collecting at most one row per day."""
    low, high = (floor(col(name) / _SLOTS_PER_DAY) for name in ("low", "high"))
    merged: DayRanges = []
    for first, last in sorted(slot_ranges.groupBy(low).agg(F.max(high)).collect()):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _filter_dates_in_ranges(
    day_ranges: DayRanges, dates: Iterable[str], margin_days: int = 0
) -> list[str]:
    def is_in_range(date_str: str) -> bool:
        epoch_day = (date.fromisoformat(date_str) - date(1970, 1, 1)).days
        return any(
            first - margin_days <= epoch_day <= last + margin_days
            for first, last in day_ranges
        )

    # Skip non-date partitions, which contain only unparseable timestamps.
    return [
        date_str
        for date_str in dates
        if len(date_str) == 10 and "0001" <= date_str < "a" and is_in_range(date_str)
    ]


def _overlaps_day_ranges(
    day_ranges: DayRanges, first_slot: Column, last_slot: Column
) -> Column:
    conditions = [
        (last_slot >= first * _SLOTS_PER_DAY)
        & (first_slot < (last + 1) * _SLOTS_PER_DAY)
        for first, last in day_ranges
    ]
    return reduce(or_, conditions, lit(False))


def _build_spans_for_days(
    day_ranges: DayRanges, positions: Table, index: Table
) -> DataFrame:
    """Build spans for all ships, valid for the given days and the five slots before each."""
    dates = _filter_dates_in_ranges(day_ranges, positions.partitions(), _MARGIN_DAYS)
    observations = resampling.deduplicate_observations(positions.read(dates))
    index_rows = (
        index.read().filter(~col("day").isin(dates)).select(observations.columns)
    )
    spans = resampling.build_backward_fill_spans(
        resampling.get_first_per_slot(observations.union(index_rows))
    )
    return spans.filter(
        _overlaps_day_ranges(
            day_ranges, col("first_slot"), col("last_slot") + LAG_COUNT
        )
    )
