"""Load the collector's CSV log into a typed table for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanwatch.functions.times import PUSHES
from spanwatch.operators.checks import log_to_positions
from spanwatch.operators.ordered import with_row_number
from spanwatch.schemas import LONG, SHIP_RECORD, TIME, build_schema
from spanwatch.storage.table import Table, TableSpec
from spanwatch.storage.warehouse import Warehouse, partition_by_day
from spanwatch.streaming.collector import get_push_log

COLLECTED_LOG = TableSpec(
    "collected_log",
    build_schema(push_start=TIME, log_id=LONG, **SHIP_RECORD),
    ["push_start", "ship_id"],
    partition_by_day("push_start"),
)
_IDS_PER_PUSH = 2**32


def load_log(warehouse: Warehouse) -> DataFrame:
    """Upsert the CSV log into the table, and return the result of `read_collected_log`.

    Each ten-minute push window has its own id range, so revising one never renumbers another.
    """
    records = (
        get_push_log(warehouse)
        .read()
        .withColumn("push_no", PUSHES.floor(col("push_start")))
    )
    numbered = with_row_number(records, "place", ["push_no"], ["push_start", "ship_id"])
    log_id = col("push_no") * _IDS_PER_PUSH + col("place")
    warehouse.table(COLLECTED_LOG).upsert_changes(numbered.withColumn("log_id", log_id))
    return read_collected_log(warehouse)


def read_collected_log(warehouse: Warehouse) -> DataFrame:
    """Read the loaded log with the same columns as the `vessel_log` input."""
    return warehouse.table(COLLECTED_LOG).read().drop("push_start")


def backfill_from_log(positions: Table, log: DataFrame) -> DataFrame:
    """Insert the last log row for each key missing from the table; return the inserted rows."""
    return positions.insert_missing(log_to_positions(log))
