"""Incrementally ingest raw files into the input tables with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanwatch.schemas import INPUT_SCHEMAS
from spanwatch.sources.inputs import input_path, read_input_or_empty
from spanwatch.sources.raw import RawFormat, assign_ids, stream_text_files
from spanwatch.storage.files import Journal
from spanwatch.storage.warehouse import Warehouse
from spanwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def ingest_files(
    warehouse: Warehouse,
    source_dir: str,
    raw_format: RawFormat,
    data_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append new files from `source_dir` to their input table in `data_dir`.

    New rows get IDs above the current maximum. Each batch journals its ID offset before writing,
    so a replay assigns the same IDs and appends only the missing rows. No other writer may append
    to the table concurrently.
    """
    spark = warehouse.spark
    stream_name = f"landing_{raw_format.table}"
    id_column = INPUT_SCHEMAS[raw_format.table].names[0]
    offset_journal = Journal(spark, warehouse.path("checkpoints", f"{stream_name}_ids"))

    def read_ids_above(last_id: int) -> DataFrame:
        existing_df = read_input_or_empty(spark, data_dir, raw_format.table)
        return existing_df.select(id_column).filter(col(id_column) > last_id)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if offset_journal.last_number() == batch_id:
            previous_offset = offset_journal.read(batch_id)["after"] if batch_id else 0
            (max_id,) = read_ids_above(previous_offset).agg(F.max(id_column)).first()
            offset_journal.write(batch_id + 1, {"after": max_id or previous_offset})
        id_offset = offset_journal.read(batch_id + 1)["after"]
        parsed_df = raw_format.to_rows(assign_ids(batch_df, id_offset))
        missing_df = parsed_df.join(
            read_ids_above(id_offset), id_column, "left_anti"
        ).hint("rebalance")
        missing_df.write.mode("append").parquet(input_path(data_dir, raw_format.table))

    run_stream(
        warehouse,
        stream_name,
        stream_text_files(spark, source_dir, raw_format),
        append_batch,
        trigger,
    )
