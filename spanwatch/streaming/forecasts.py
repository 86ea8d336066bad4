"""Streaming jobs that score incoming feature rows and match forecasts to bridge openings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from spanwatch.functions.times import monitor_time
from spanwatch.models.registry import SavedModel
from spanwatch.operators import monitor
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.labels import HORIZON
from spanwatch.schemas import (
    DOUBLE,
    LABEL,
    LONG,
    MONITOR_KEY,
    SLOT_KEY,
    TEXT,
    TIME,
    build_schema,
)
from spanwatch.session import cached, materialize
from spanwatch.sources.bridge_states import openings, to_utc_events
from spanwatch.storage.table import Table, TableSpec
from spanwatch.storage.warehouse import (
    FEATURES,
    Warehouse,
    partition_by_day,
    partition_by_month,
)
from spanwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_MULTI_MONTH_PARTITION = "several"
_FORECAST_COLUMNS = [*MONITOR_KEY, "prediction"]


def _window_month_partition() -> Column:
    """Return the window's month or the multi-month partition, so an opening affects at most two."""
    start_month, end_month = (
        partition_by_month(column, monitor_time)()
        for column in ("datetime_from", "datetime_to")
    )
    return when(start_month == end_month, start_month).otherwise(_MULTI_MONTH_PARTITION)


SLOT_FORECASTS = TableSpec(
    "slot_forecasts",
    build_schema(
        bridge_id=LONG,
        time=TIME,
        forecast_to=TIME,
        probability=DOUBLE,
        prediction=TEXT,
        outcome=TEXT,
    ),
    SLOT_KEY,
    partition_by_day("time"),
)
OPENINGS = TableSpec(
    "openings",
    build_schema(bridge_id=LONG, opened_at=TIME),
    ["bridge_id", "opened_at"],
    partition_by_month("opened_at"),
)
FORECAST_OUTCOMES = TableSpec(
    "forecast_outcomes",
    build_schema(
        bridge_id=LONG,
        datetime_from=TEXT,
        datetime_to=TEXT,
        prediction=TEXT,
        openings=LONG,
        first_opening=TIME,
    ),
    MONITOR_KEY,
    _window_month_partition,
)


def stream_slot_forecasts(
    warehouse: Warehouse, model: SavedModel, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Score feature rows as they are written. Updating a row overwrites its forecast."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        forecasts_df = model.score(batch_df).select(
            *SLOT_KEY,
            (col("time") + lit(HORIZON)).alias("forecast_to"),
            "probability",
            monitor.state_label(col("prediction") == 1).alias("prediction"),
            monitor.state_label(col(LABEL) == 1).alias("outcome"),
        )
        warehouse.table(SLOT_FORECASTS).upsert(forecasts_df)

    run_stream(
        warehouse,
        SLOT_FORECASTS.name,
        warehouse.table(FEATURES),
        process_batch,
        trigger,
    )


def stream_forecast_outcomes(
    warehouse: Warehouse,
    entry_stream: DataFrame,
    state_stream: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain the opening count for each forecast window, regardless of which side arrives first.

    Spark's stream-stream outer join requires a watermark, so both sides are stored in tables. Each
    batch recomputes counts for its own forecasts and for stored ones its openings may fall into.
    """
    openings_table = warehouse.table(OPENINGS)
    outcomes_table = warehouse.table(FORECAST_OUTCOMES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            openings_df = (
                batch_df.filter("opened_at IS NOT NULL")
                .select(*openings_table.key)
                .distinct()
            )
            overlapping_df = _read_overlapping_forecasts(
                outcomes_table, openings_table, openings_table.upsert(openings_df)
            )
            new_forecasts_df = batch_df.filter("opened_at IS NULL").select(
                *_FORECAST_COLUMNS
            )
            affected_df = new_forecasts_df.unionByName(
                overlapping_df.join(new_forecasts_df, MONITOR_KEY, "left_anti")
            )
            windows_df = materialize(
                monitor.with_window(affected_df.dropDuplicates(MONITOR_KEY))
            )
        outcomes_table.upsert(
            monitor.with_openings(
                windows_df, _read_openings_for_windows(openings_table, windows_df)
            )
        )

    forecast_stream = (
        monitor.with_window(entry_stream)
        .filter("has_window")
        .select(*_FORECAST_COLUMNS)
    )
    combined_stream = forecast_stream.unionByName(
        openings(to_utc_events(state_stream)), allowMissingColumns=True
    )
    run_stream(
        warehouse, FORECAST_OUTCOMES.name, combined_stream, process_batch, trigger
    )


def _read_overlapping_forecasts(
    outcomes_table: Table, openings_table: Table, openings_df: DataFrame
) -> DataFrame:
    """Read stored forecasts whose window overlaps their bridge's time range in `openings_df`."""
    existing_df = outcomes_table.read(
        openings_table.partitions_of(openings_df) | {_MULTI_MONTH_PARTITION}
    )
    time_ranges_df = openings_df.groupBy("bridge_id").agg(
        F.min("opened_at").alias("earliest"), F.max("opened_at").alias("latest")
    )
    joined_df = lookup_join(
        monitor.with_window(existing_df),
        time_ranges_df,
        ["bridge_id"],
        spread_by=MONITOR_KEY,
    )
    return joined_df.filter("window_start <= latest AND window_end >= earliest").select(
        *_FORECAST_COLUMNS
    )


def _read_openings_for_windows(
    openings_table: Table, windows_df: DataFrame
) -> DataFrame:
    """Read stored openings for all months from the earliest window start to the latest end."""
    endpoints_df = windows_df.select(
        explode(array("window_start", "window_end")).alias("opened_at")
    )
    months = openings_table.partitions_of(endpoints_df)
    return openings_table.read(
        [
            m
            for m in openings_table.partitions()
            if months and min(months) <= m <= max(months)
        ]
    )
