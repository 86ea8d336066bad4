"""Incrementally update each bridge's traffic series from log rows, with no limit on lateness.

The state holds each ship's first observation per slot and the additive totals per bridge and slot.
Each batch resamples only its own rows and their stored neighbours, both before and after the
update, and adds the delta to the totals. Small tables store the bounds of each track and series,
so a batch reads only the day partitions that it affects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, expr, lit

from spanwatch.functions.times import QUARTER_HOURS, format_utc_date
from spanwatch.operators import resampling, traffic
from spanwatch.operators.features import with_slot_time
from spanwatch.operators.rows import explode_range
from spanwatch.schemas import (
    LONG,
    POSITION,
    SLOT_KEY,
    TEXT,
    TIME,
    TRAFFIC_METRICS,
    build_schema,
)
from spanwatch.session import materialize
from spanwatch.storage.table import Table, TableSpec
from spanwatch.storage.warehouse import (
    Warehouse,
    partition_by_day,
    partition_by_hash,
    partition_by_month,
)
from spanwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

SLOT_OBSERVATIONS = TableSpec(
    "slot_observations",
    build_schema(
        ship_id=LONG,
        slot=LONG,
        observed_at=TIME,
        precedence=build_schema(text=TEXT, revision=LONG),
        **{name: POSITION[name] for name in resampling.MEASURES},
    ),
    ["ship_id", "slot"],
    partition_by_day("slot", QUARTER_HOURS.start),
)
SLOT_TOTALS = TableSpec(
    "slot_totals",
    build_schema(
        bridge_id=LONG, slot=LONG, **dict.fromkeys(traffic.TOTAL_COLUMNS, LONG)
    ),
    ["bridge_id", "slot"],
    partition_by_day("slot", QUARTER_HOURS.start),
)
DAILY_TRACK_ENDS = TableSpec(
    "daily_track_ends",
    build_schema(ship_id=LONG, day=TEXT, first=LONG, last=LONG),
    ["ship_id", "day"],
    partition_by_month("day"),
)
TRACK_ENDS = TableSpec(
    "track_ends",
    build_schema(ship_id=LONG, first=LONG, last=LONG),
    ["ship_id"],
    partition_by_hash("ship_id", 8),
)
SERIES_ENDS = TableSpec(
    "series_ends", build_schema(bridge_id=LONG, first=LONG, last=LONG), ["bridge_id"]
)
SLOT_FEATURES = TableSpec(
    "slot_features",
    build_schema(bridge_id=LONG, time=TIME, **TRAFFIC_METRICS),
    SLOT_KEY,
    partition_by_day("time"),
)
_IS_OCCUPIED = "unique_boats_count > 0"


def keep_slot_features(
    warehouse: Warehouse,
    log_stream: DataFrame | Table,
    bridges_df: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Incrementally maintain `SLOT_FEATURES` as the traffic series of all log rows received so far.

    Totals reflect the zones in effect when each row was processed. If `bridges_df` changes, rebuild
    the state from scratch.
    """
    tracks = warehouse.table(SLOT_OBSERVATIONS)
    totals = warehouse.table(SLOT_TOTALS)
    track_bounds = warehouse.table(TRACK_ENDS)
    daily_bounds = warehouse.table(DAILY_TRACK_ENDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            resampling.get_first_per_slot(resampling.deduplicate_observations(batch_df))
        )
        before_df = _read_neighbouring_observations(
            tracks, track_bounds, daily_bounds, incoming_df
        )
        after_df = resampling.get_first_per_slot(before_df.unionByName(incoming_df))
        # Write the totals first: `before_df` can't be reconstructed once the tracks are updated.
        if not totals.has_batch(batch_id):
            delta_df = materialize(
                _compute_totals_delta(before_df, after_df, bridges_df)
            )
            updated_totals_df = traffic.slot_totals(
                delta_df.unionByName(totals.read_matching(delta_df))
            )
            totals.upsert(updated_totals_df, batch_id=batch_id)
        tracks.upsert(after_df.join(incoming_df, tracks.key, "left_semi"))
        for bounds_table in (daily_bounds, track_bounds):
            _extend_track_bounds(bounds_table, incoming_df)
        _update_series(
            warehouse.table(SLOT_FEATURES), warehouse.table(SERIES_ENDS), totals
        )

    run_stream(warehouse, SLOT_FEATURES.name, log_stream, process_batch, trigger)


def _read_neighbouring_observations(
    tracks: Table, track_bounds: Table, daily_bounds: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read the stored observation in each incoming slot, plus the nearest one before and after it.

    A neighbour is either on the same day or the ship's first or last observation on another day.
    """
    if tracks.is_empty():
        return tracks.read()
    with_bounds_df = materialize(
        _select_slots_with_day(incoming_df).join(track_bounds.read(), "ship_id")
    )
    enclosing_df = _read_enclosing_daily_bounds(
        daily_bounds, with_bounds_df.filter("slot BETWEEN first AND last")
    )
    boundary_slots_df = _explode_boundary_slots(
        with_bounds_df.drop("slot").unionByName(enclosing_df)
    )
    slots_df = (
        incoming_df.selectExpr(*tracks.key, "true AS is_fresh")
        .union(tracks.read_near(incoming_df).selectExpr(*tracks.key, "false"))
        .union(boundary_slots_df.selectExpr(*tracks.key, "false"))
    )
    neighbour_window = Window.partitionBy("ship_id").orderBy("slot").rowsBetween(-1, 1)
    is_wanted = bool_or(bool_or("is_fresh")).over(neighbour_window).alias("is_wanted")
    lookup_keys_df = slots_df.groupBy(*tracks.key).agg(is_wanted).filter("is_wanted")
    return materialize(tracks.read_matching(materialize(lookup_keys_df)))


def _read_enclosing_daily_bounds(daily_bounds: Table, late_df: DataFrame) -> DataFrame:
    """Read the ships' daily bounds, widening the month range only until every late slot is enclosed."""
    late_months = daily_bounds.partitions_of(late_df)
    if not late_months:
        return daily_bounds.read(())
    months = sorted(daily_bounds.partitions() | late_months)
    low = months.index(min(late_months))
    high = months.index(max(late_months)) + 1
    step = 1
    while True:
        bounds_df = daily_bounds.read(months[max(low, 0) : high]).join(
            late_df, "ship_id", "left_semi"
        )
        if low <= 0 and high >= len(months):
            return bounds_df
        coverage_df = _get_slot_bounds(
            _explode_boundary_slots(bounds_df), "ship_id"
        ).toDF("ship_id", "low", "high")
        is_enclosed = "(low < slot OR low <= first) AND (high > slot OR high >= last)"
        if (
            late_df.join(coverage_df, "ship_id", "left")
            .filter(f"({is_enclosed}) IS NOT TRUE")
            .isEmpty()
        ):
            return bounds_df
        low = low - step
        high = high + step
        step = 2 * step


def _select_slots_with_day(observations_df: DataFrame) -> DataFrame:
    day = format_utc_date(QUARTER_HOURS.start(col("slot")))
    return observations_df.select("ship_id", day.alias("day"), "slot")


def _compute_totals_delta(
    before_df: DataFrame, after_df: DataFrame, bridges_df: DataFrame
) -> DataFrame:
    """Compute the non-zero changes in slot totals between the old and new partial tracks.

    Spans not adjacent to an incoming observation have the same error in both, so they cancel out.
    """
    added_df = resampling.build_backward_fill_spans(after_df).withColumn("sign", lit(1))
    retracted_df = resampling.build_backward_fill_spans(before_df).withColumn(
        "sign", lit(-1)
    )
    contributions_df = traffic.compute_ship_contributions(
        added_df.unionByName(retracted_df), bridges_df
    )
    signed_df = contributions_df.withColumns(
        {name: expr(f"{name} * sign") for name in traffic.TOTAL_COLUMNS}
    )
    return traffic.slot_totals(signed_df).filter(
        " OR ".join(f"{name} != 0" for name in traffic.TOTAL_COLUMNS)
    )


def _extend_track_bounds(track_bounds: Table, incoming_df: DataFrame) -> None:
    slots_df = _select_slots_with_day(incoming_df).select(*track_bounds.key, "slot")
    boundary_slots_df = _explode_boundary_slots(track_bounds.read_matching(slots_df))
    track_bounds.upsert(
        _get_slot_bounds(slots_df.unionByName(boundary_slots_df), *track_bounds.key)
    )


def _update_series(series: Table, series_bounds: Table, totals: Table) -> None:
    """Upsert changed and newly covered slots, and delete slots outside the new series bounds."""
    changed_df = totals.read_last_write()
    old_bounds_df = series_bounds.read().join(changed_df, "bridge_id", "left_semi")
    new_bounds_df = materialize(
        _compute_updated_bounds(changed_df, old_bounds_df, totals)
    )
    in_bounds_df = changed_df.join(new_bounds_df, "bridge_id").filter(
        "slot BETWEEN first AND last"
    )
    upserts_df = in_bounds_df.join(
        _get_slots_outside_bounds(new_bounds_df, old_bounds_df), totals.key, "full"
    )
    deletes_df = _get_slots_outside_bounds(old_bounds_df, new_bounds_df)
    series.upsert(
        with_slot_time(traffic.compute_traffic_metrics(upserts_df)),
        remove=with_slot_time(deletes_df),
    )
    series_bounds.upsert(new_bounds_df, remove=old_bounds_df)


def _compute_updated_bounds(
    changed_df: DataFrame, old_bounds_df: DataFrame, totals: Table
) -> DataFrame:
    """Compute each changed series' bounds, rescanning its history only if a boundary slot emptied."""
    boundary_slots_df = _explode_boundary_slots(old_bounds_df)
    occupied_df = boundary_slots_df.join(
        changed_df, totals.key, "left_anti"
    ).unionByName(changed_df.filter(_IS_OCCUPIED).select(*totals.key))
    emptied_df = boundary_slots_df.join(
        changed_df.filter(f"NOT {_IS_OCCUPIED}"), totals.key, "left_semi"
    )
    if not emptied_df.isEmpty():
        history_df = (
            totals.read()
            .filter(_IS_OCCUPIED)
            .join(emptied_df, "bridge_id", "left_semi")
        )
        occupied_df = occupied_df.unionByName(history_df.select(*totals.key))
    return _get_slot_bounds(occupied_df, "bridge_id")


def _get_slot_bounds(slots_df: DataFrame, *key_columns: str) -> DataFrame:
    return slots_df.groupBy(*key_columns).agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )


def _explode_boundary_slots(bounds_df: DataFrame) -> DataFrame:
    return bounds_df.withColumn("slot", explode(array("first", "last"))).drop(
        "first", "last"
    )


def _get_slots_outside_bounds(
    bounds_df: DataFrame, excluded_bounds_df: DataFrame
) -> DataFrame:
    """Return each bridge's slots that are within `bounds_df` but outside `excluded_bounds_df`."""
    excluded_df = excluded_bounds_df.selectExpr(
        "bridge_id", "first AS other_first", "last AS other_last"
    )
    ranges_df = bounds_df.join(excluded_df, "bridge_id", "left").selectExpr(
        "bridge_id",
        """stack(2,
            first, least(last, other_first - 1),
            nvl2(other_last, greatest(first, other_last + 1), NULL), last) AS (low, high)""",
    )
    slots_df = explode_range(
        ranges_df, "slot", col("low"), col("high"), deal_by=["bridge_id"]
    )
    return slots_df.select("bridge_id", "slot")
