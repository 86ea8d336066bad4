"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from spanwatch.jobs import collected_log, exploration, validation
from spanwatch.plans.prerequisites import get_or_train_model, build_feature_warehouse
from spanwatch.sources.inputs import read_input, stream_input
from spanwatch.storage.warehouse import POSITIONS, Warehouse
from spanwatch.streaming import collector, counts, forecasts, ships, slot_features
from spanwatch.streaming.runner import AVAILABLE_NOW


def collect_vessel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's pushes: one complete record per ship and 10-minute arrival window."""
    warehouse = Warehouse.scratch(spark)
    collector.collect(warehouse, _read_message_stream(spark, data_dir))
    return collector.read_pushed_records(warehouse)


def repair_failed_inserts(
    spark: SparkSession, data_dir: str, offline_hours: Collection[int] = (6, 7)
) -> DataFrame:
    """Collect during a simulated outage and return the positions table repaired from the log."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(
        POSITIONS, starting_as=read_input(spark, data_dir, "vessel_positions")
    )
    writer = collector.make_writer_with_downtime(offline_hours)
    collector.collect(warehouse, _read_message_stream(spark, data_dir), store=writer)
    return collector.read_positions_with_origin(
        warehouse, collector.repair_from_log(warehouse)
    )


def process_collected_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, validate and backfill from the collector's log, and return a per-ship summary."""
    warehouse = Warehouse.scratch(spark)
    bridges = read_input(spark, data_dir, "bridges")
    collector.collect(warehouse, _read_message_stream(spark, data_dir))
    log = collected_log.load_log(warehouse)
    summaries = exploration.explore_log(warehouse, log, bridges)
    failures = validation.validate_log(warehouse, log)
    restored = collected_log.backfill_from_log(
        Warehouse.scratch(spark).table(POSITIONS), log
    )
    log_table = warehouse.table(collected_log.COLLECTED_LOG)
    slot_features.keep_slot_features(warehouse, log_table, bridges)

    failure_counts = failures.groupBy("ship_id").agg(
        count_distinct("log_id").alias("failing_rows")
    )
    restored_counts = restored.groupBy("ship_id").agg(count("*").alias("restored_rows"))
    metric_cols = [
        "reports",
        "first_time",
        "last_time",
        "type_count",
        "eta_count",
        "bridges_near",
    ]
    return (
        summaries.select("ship_id", *metric_cols)
        .join(failure_counts, "ship_id", "left")
        .join(restored_counts, "ship_id", "left")
        .fillna(0)
    )


def collect_on_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on wall-clock time until it catches up, and return the pushed records."""
    warehouse = Warehouse.scratch(spark)
    collector.collect_live(
        warehouse, _read_message_stream(spark, data_dir), AVAILABLE_NOW
    )
    return collector.read_pushed_records(warehouse)


def stream_closed_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each push's complete records, written exactly once when its window closes."""
    warehouse = Warehouse.scratch(spark)
    ships.keep_closed_pushes(
        warehouse, _read_message_stream(spark, data_dir), is_finished=True
    )
    return warehouse.table(ships.CLOSED_PUSHES).read()


def stream_event_time_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete ship records per 10-minute event-time window, dropping late messages."""
    warehouse = Warehouse.scratch(spark)
    ships.stream_snapshots(warehouse, _read_message_stream(spark, data_dir))
    return warehouse.table(ships.SNAPSHOTS).read()


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by ship and timestamp, dropping late messages."""
    warehouse = Warehouse.scratch(spark)
    ships.stream_unique_messages(warehouse, _read_message_stream(spark, data_dir))
    return warehouse.table(ships.UNIQUE_MESSAGES).read()


def stream_live_ship_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live state table with the best available record for each ship."""
    warehouse = Warehouse.scratch(spark)
    ships.stream_live_ships(warehouse, _read_message_stream(spark, data_dir))
    return warehouse.table(ships.LIVE_SHIPS).read()


def stream_progress_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute, count the messages and distinct ships since the last push."""
    warehouse = Warehouse.scratch(spark)
    counts.stream_progress(warehouse, _read_message_stream(spark, data_dir))
    return warehouse.table(counts.PROGRESS).read()


def stream_busiest_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute, return the top three ships by update count since the last push."""
    warehouse = Warehouse.scratch(spark)
    counts.keep_busiest_ships(warehouse, _read_message_stream(spark, data_dir))
    return warehouse.table(counts.BUSIEST_SHIPS).read()


def stream_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live traffic per zone and 15-minute slot directly from the message stream."""
    warehouse = Warehouse.scratch(spark)
    bridges = read_input(spark, data_dir, "bridges")
    counts.keep_zone_traffic(warehouse, _read_message_stream(spark, data_dir), bridges)
    return warehouse.table(counts.ZONE_TRAFFIC).read()


def stream_slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic series incrementally from log rows, including late and duplicate rows."""
    warehouse = Warehouse.scratch(spark)
    log = stream_input(spark, data_dir, "vessel_log")
    slot_features.keep_slot_features(
        warehouse, log, read_input(spark, data_dir, "bridges")
    )
    return warehouse.table(slot_features.SLOT_FEATURES).read()


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each forecast to the openings in its window with a stream-stream join."""
    warehouse = Warehouse.scratch(spark)
    predictions = stream_input(spark, data_dir, "bridge_predictions")
    state_changes = stream_input(spark, data_dir, "bridge_events")
    forecasts.stream_forecast_outcomes(warehouse, predictions, state_changes)
    return warehouse.table(forecasts.FORECAST_OUTCOMES).read()


def stream_score_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature rows with the saved model as they arrive, and return the forecasts."""
    warehouse = build_feature_warehouse(spark, data_dir)
    model = get_or_train_model(spark, data_dir, warehouse)
    forecasts.stream_slot_forecasts(warehouse, model)
    return warehouse.table(forecasts.SLOT_FORECASTS).read()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "ais_messages")
