"""Queries that read, validate and load historical positions, log rows and bridge events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, zeroifnull

from spanwatch.functions.times import LEGACY_BRIDGE_ZONE, feed_time
from spanwatch.jobs import events, history, validation
from spanwatch.jobs.cycle import Cycle
from spanwatch.operators import checks
from spanwatch.operators.resampling import MEASURES
from spanwatch.plans.prerequisites import STUDY_PERIOD
from spanwatch.schemas import POSITION, POSITION_KEY, SHIP_RECORD
from spanwatch.sources.bridge_states import EVENT_KEY, to_utc_events
from spanwatch.sources.history import parse_history
from spanwatch.sources.inputs import read_input, read_inputs
from spanwatch.storage import csv_log
from spanwatch.storage.warehouse import EVENTS, POSITIONS, Warehouse


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history line's parse status and record, quarantining malformed lines."""
    lines = read_input(spark, data_dir, "backfill_lines")
    parsed = history.parse_and_quarantine(Warehouse.scratch(spark), lines)
    return parsed.select("line_id", "status", *SHIP_RECORD)


def initial_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the CSV history and return the positions table."""
    lines = read_input(spark, data_dir, "backfill_lines")
    return history.load_history(Warehouse.scratch(spark), lines)


def backfill_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows already stored and the rows a backfill would insert, per history file."""
    lines, existing_positions = read_inputs(
        spark, data_dir, "backfill_lines", "vessel_positions"
    )
    return checks.summarize_history_overlap(parse_history(lines), existing_positions)


def backfill_missing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the history rows whose keys are missing from the positions table."""
    lines, existing_positions = read_inputs(
        spark, data_dir, "backfill_lines", "vessel_positions"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.table(POSITIONS, starting_as=existing_positions)
    return history.backfill(warehouse, lines)


def upsert_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the positions table and return every row with its merge action."""
    log, existing_positions = read_inputs(
        spark, data_dir, "vessel_log", "vessel_positions"
    )
    positions_table = Warehouse.scratch(spark).table(
        POSITIONS, starting_as=existing_positions
    )
    actions = positions_table.upsert_changes(checks.log_to_positions(log))
    merged = positions_table.read().join(actions, POSITION_KEY, "left")
    return merged.fillna({"action": "unchanged"}).select(*POSITION, "action")


def append_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a CSV directory in two batches, oldest first, and read it back."""
    log = read_input(spark, data_dir, "vessel_log")
    log_dir = Warehouse.scratch(spark).path("log")
    (median_log_id,) = log.agg(
        zeroifnull(percentile_approx("log_id", 0.5, 100))
    ).first()
    csv_log.append_to_log(log.filter(col("log_id") <= median_log_id), log_dir)
    csv_log.append_to_log(log.filter(col("log_id") > median_log_id), log_dir)
    return csv_log.read_log(spark, log_dir)


def reconcile_log_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the positions table by hour; failed writes appear as `log_only`."""
    log, positions = read_inputs(spark, data_dir, "vessel_log", "vessel_positions")
    return checks.reconcile_by_hour(log, positions)


def validate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept valid log rows, quarantine invalid ones, and return all rule violations."""
    log = read_input(spark, data_dir, "vessel_log")
    return validation.validate_log(Warehouse.scratch(spark), log)


def parse_position_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with raw time strings and UTC timestamps, omitting antenna offsets."""
    time = col("time")
    return read_input(spark, data_dir, "vessel_positions").select(
        "ship_id", time.alias("time_text"), feed_time(time).alias("time"), *MEASURES
    )


def bridge_events_to_utc(
    spark: SparkSession, data_dir: str, zone: str = LEGACY_BRIDGE_ZONE
) -> DataFrame:
    """Convert bridge state changes to UTC and deduplicate them, counting occurrences of each."""
    utc_events = to_utc_events(read_input(spark, data_dir, "bridge_events"), zone)
    return utc_events.groupBy(*EVENT_KEY).agg(count("*").alias("copies"))


def load_bridge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status service responses into the event table and return it with new rows flagged."""
    state_changes, feeds = read_inputs(spark, data_dir, "bridge_events", "bridge_feeds")
    warehouse = Warehouse.scratch(spark)
    inserted = events.merge_events(warehouse, state_changes, feeds, STUDY_PERIOD)
    inserted = inserted.withColumn("is_new", lit(True))
    return (
        warehouse.table(EVENTS)
        .read()
        .join(inserted, EVENT_KEY, "left")
        .fillna({"is_new": False})
    )


def run_scheduled_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, backfill, build features, train and score, then report rows added per table."""
    return Cycle(Warehouse.scratch(spark), data_dir, "first", scope=STUDY_PERIOD).run()
