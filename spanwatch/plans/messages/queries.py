"""Batch queries over the raw AIS messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, min_by, when

from spanwatch.operators import folding, pushes, ticks
from spanwatch.operators.rows import top_counts
from spanwatch.schemas import SHIP_RECORD
from spanwatch.session import materialize
from spanwatch.sources import messages
from spanwatch.sources.inputs import read_input
from spanwatch.storage.warehouse import UNREADABLE_MESSAGES, Warehouse


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid JSON message into a typed ship record and quarantine malformed ones."""
    parsed = materialize(messages.parse_messages(_read_raw_messages(spark, data_dir)))
    Warehouse.scratch(spark).table(UNREADABLE_MESSAGES).upsert(
        messages.filter_malformed_messages(parsed)
    )
    return messages.filter_valid_records(parsed)


def unreadable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed messages with their raw payloads, for debugging the feed."""
    return messages.filter_malformed_messages(
        messages.parse_messages(_read_raw_messages(spark, data_dir), with_bodies=False)
    )


def filter_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages matching each of the collector's named type filters."""
    filter_matches = [
        when(type_filter.passes(), name)
        for name, type_filter in pushes.TYPE_FILTERS.items()
    ]
    return (
        _read_message_headers(spark, data_dir)
        .withColumn("setting", explode(array(*filter_matches)))
        .filter("setting IS NOT NULL")
        .select("setting", "message_id", "message_type", "ship_id")
    )


def fold_ship_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one snapshot per ship; invalid names, types and sizes never overwrite valid ones."""
    return folding.fold(_read_flattened_messages(spark, data_dir))


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by ship and message type."""
    return pushes.type_counts(_read_message_headers(spark, data_dir))


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change to a ship's name, type or size, and whether it updated the snapshot."""
    return folding.detect_attribute_changes(_read_flattened_messages(spark, data_dir))


def positions_with_known_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each movement message with the ship's name, type and size as of its arrival."""
    message_cols = [
        "message_id",
        "ship_id",
        "time",
        "latitude",
        "longitude",
        "ship_heading",
        "ship_speed",
    ]
    attribute_cols = ["ship_name", "ship_type", "length", "width"]
    records = _read_flattened_messages(spark, data_dir).select(
        *message_cols, *attribute_cols
    )
    enriched = folding.with_known_values(records, attribute_cols)
    return enriched.filter("ship_heading IS NOT NULL OR ship_speed IS NOT NULL")


def push_completeness_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages, ships and ship records complete enough to store in each push."""
    return pushes.summarize_completeness(
        messages.parse_messages(_read_raw_messages(spark, data_dir))
    )


def top_ships_per_push(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top ships by update count per push, with the name from their first message."""
    ship_updates = (
        pushes.with_push_start(
            _read_message_headers(spark, data_dir).filter("ship_id IS NOT NULL")
        )
        .groupBy("push_start", "ship_id")
        .agg(
            F.count("*").alias("updates"),
            F.min("message_id").alias("first_message_id"),
            min_by("ship_name", "message_id").alias("ship_name"),
        )
    )
    top_ships = pushes.rank_ships_per_push(ship_updates, count)
    return top_ships.select("push_start", "place", "ship_id", "ship_name", "updates")


def busiest_ship_records(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return snapshots of the ships with the most updates in each push."""
    records = pushes.with_push_start(_read_flattened_messages(spark, data_dir))
    snapshots = folding.fold(
        records, ["push_start"], F.min("message_id").alias("first_message_id")
    )
    top_ships = pushes.rank_ships_per_push(snapshots, count)
    return top_ships.select("push_start", "place", "updates", *SHIP_RECORD)


def approx_top_senders(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top senders by raw message count, to detect shared or faulty transponders.

    An estimate would suffice, but the counts are exact: partial aggregation by sender scans a
    single column and, unlike merging sketches, has no single-task bottleneck.
    """
    return top_counts(
        read_input(spark, data_dir, "ais_messages"), "sender_id", "messages", count
    )


def replay_collector_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate push time drift for a collector that checks its timer only on message arrival."""
    return ticks.compute_drifting_pushes(_read_message_headers(spark, data_dir))


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ais_messages")


def _read_flattened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.flatten(_read_raw_messages(spark, data_dir))


def _read_message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_headers(_read_raw_messages(spark, data_dir))
