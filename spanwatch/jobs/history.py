"""Load historical CSV data into the positions table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spanwatch.operators import checks, profiles
from spanwatch.schemas import POSITION, SHIP_RECORD
from spanwatch.session import materialize
from spanwatch.sources.history import damaged_lines, history_to_positions, parse_history
from spanwatch.storage.warehouse import DAMAGED_LINES, POSITIONS, Warehouse

log = logging.getLogger(__name__)


def load_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Profile the history, upsert it into the positions table, and return that table's rows."""
    parsed = parse_and_quarantine(warehouse, lines)
    records = parsed.filter("status = 'ok'").select(*SHIP_RECORD)
    warehouse.write_reports(
        {
            "history_nulls": profiles.null_profile(records),
            "history_summary": profiles.describe(
                records.select(*POSITION), (25, 50, 90)
            ),
        }
    )
    positions = warehouse.table(POSITIONS)
    positions.upsert_changes(history_to_positions(parsed))
    return positions.read()


def backfill(
    warehouse: Warehouse, lines: DataFrame, yield_to_writers: bool = True
) -> DataFrame:
    """Insert the history rows whose keys are missing from the positions table, and return them.

    Missing keys can't be determined while another write to the table is uncommitted. In that case
    the backfill is skipped and returns no rows, unless `yield_to_writers` is False.
    """
    positions = warehouse.table(POSITIONS)
    if yield_to_writers and positions.is_being_written():
        log.warning(
            "Backfill skipped: an earlier write to %s is unfinished", positions.path
        )
        return positions.read(partitions=())
    parsed = parse_and_quarantine(warehouse, lines)
    overlap = checks.summarize_history_overlap(parsed, positions.read_near(parsed))
    warehouse.write_reports({"backfill_overlap": overlap})
    return positions.insert_missing(history_to_positions(parsed))


def parse_and_quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse the lines once, and quarantine malformed ones with their source file and raw text."""
    text_if_malformed = expr("if(status = 'ok', NULL, line_text)")
    parsed = materialize(
        parse_history(lines).withColumn("line_text", text_if_malformed)
    )
    warehouse.table(DAMAGED_LINES).insert_missing(damaged_lines(parsed))
    return parsed
