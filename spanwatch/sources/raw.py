"""Convert raw text files and Kafka records to input table rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    monotonically_increasing_id,
    regexp_substr,
)

from spanwatch.functions.times import from_zoned_timestamp
from spanwatch.operators.ordered import with_row_number

_MAX_TOPIC_PARTITIONS = 2**16


@dataclass(frozen=True)
class RawFormat:
    """A raw file format: its target input table and how to convert `assign_ids` output to rows."""

    table: str
    to_rows: Callable[[DataFrame], DataFrame]
    read_options: Mapping[str, str] = field(default_factory=dict)


def stream_text_files(
    spark: SparkSession, path: str, raw_format: RawFormat
) -> DataFrame:
    """Stream a directory's files as lines or whole texts, with source file metadata."""
    return spark.readStream.load(path, "text", **raw_format.read_options).select(
        col("value").alias("text"),
        from_zoned_timestamp(col("_metadata.file_modification_time")).alias(
            "written_at"
        ),
        "_metadata.file_name",
        "_metadata.file_block_start",
    )


def assign_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign each row an `id` above `last_id`, by file modification time and then read order."""
    indexed = df.withColumn("_place", monotonically_increasing_id())
    order_cols = ["written_at", "file_name", "file_block_start", "_place"]
    return with_row_number(indexed, "id", [], order_cols).withColumn(
        "id", col("id") + last_id
    )


def kafka_to_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the `ais_messages` schema.

    IDs preserve order only within a partition, so the topic must be keyed by ship.
    """
    text = col("value").cast("string")
    return records.select(
        (col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")).alias("message_id"),
        from_zoned_timestamp(col("timestamp")).alias("received_at"),
        _extract_sender_id(text).alias("sender_id"),
        text.alias("message_json"),
    )


def _extract_sender_id(message: Column) -> Column:
    return get_json_object(message, "$.MetaData.MMSI").try_cast("bigint")


def _to_messages(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sender_id", _extract_sender_id(col("text"))).selectExpr(
        "id AS message_id",
        "written_at AS received_at",
        "sender_id",
        "text AS message_json",
    )


def _to_backfill_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("id AS line_id", "file_name", "text AS line_text")


def _to_bridge_feeds(files: DataFrame) -> DataFrame:
    bridge_id = regexp_substr("file_name", lit(r"\d+")).cast("bigint")
    return files.withColumn("bridge_id", bridge_id).selectExpr(
        "id AS feed_id", "bridge_id", "written_at AS fetched_at", "text AS feed_json"
    )


RAW_FORMATS = {
    # One JSON message per line. The file's modification time is used as `received_at`.
    "messages": RawFormat("ais_messages", _to_messages),
    # CSV log files, with or without headers.
    "history": RawFormat("backfill_lines", _to_backfill_lines),
    # One status service response per file. The file name starts with the bridge ID.
    "answers": RawFormat(
        "bridge_feeds",
        _to_bridge_feeds,
        {"wholetext": "true", "pathGlobFilter": "[0-9]*"},
    ),
}
