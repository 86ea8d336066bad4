"""Write the standard set of data-quality and track reports on the collector's log."""

from pyspark.sql import DataFrame

from spanwatch.operators import exploration, profiles
from spanwatch.operators.rows import top_counts
from spanwatch.storage.warehouse import Warehouse


def explore_log(warehouse: Warehouse, log: DataFrame, bridges: DataFrame) -> DataFrame:
    """Write all reports and return the per-ship summary."""
    records = log.drop("log_id")
    warehouse.write_reports(
        {
            "log_summary": profiles.describe(records),
            "log_nulls": profiles.null_profile(records),
            "ship_sizes": exploration.count_by_size_bin(log),
            "ship_counts": exploration.count_ships_by_day(log),
            "most_reported_ships": top_counts(log, "ship_id", "reports", 10),
            "inconsistent_types": exploration.inconsistent_types(log),
            "latest_positions": exploration.latest_positions(log),
            "tracks_near_bridges": exploration.tracks_near_bridges(log, bridges),
            "ship_summaries": exploration.ship_summaries(log, bridges),
        }
    )
    return warehouse.read_report("ship_summaries")
