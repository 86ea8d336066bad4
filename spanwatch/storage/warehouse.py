"""The warehouse directory and the tables shared between jobs."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, substring_index

from spanwatch import schemas
from spanwatch.functions.times import format_utc_date, monitor_time, written_date
from spanwatch.schemas import INT, LONG, TEXT, TIME, build_schema
from spanwatch.session import map_concurrently, get_shared_dir
from spanwatch.storage.files import Folder, Journal
from spanwatch.storage.table import Table, TableSpec


def partition_by_day(
    column: str, parse: Callable[[Column], Column] | None = None
) -> Callable[[], Column]:
    """Partition by the UTC date of a timestamp column, applying `parse` first if given."""

    def partition_expr() -> Column:
        timestamp = parse(col(column)) if parse else col(column)
        return coalesce(format_utc_date(timestamp), lit("undated"))

    return partition_expr


def partition_by_month(
    column: str, parse: Callable[[Column], Column] | None = None
) -> Callable[[], Column]:
    """Partition by UTC month, for tables with only a few rows per bridge and day."""
    return lambda: substring_index(partition_by_day(column, parse)(), "-", 2)


def partition_by_hash(column: str, num_buckets: int) -> Callable[[], Column]:
    """Partition by hash bucket, for tables whose key has no time column."""
    return lambda: pmod(F.hash(column), lit(num_buckets)).cast("string")


POSITIONS = TableSpec(
    "positions",
    build_schema(**schemas.POSITION),
    schemas.POSITION_KEY,
    partition_by_day("time", written_date),
    arrives_by="time",
)
EVENTS = TableSpec(
    "events",
    build_schema(bridge_id=LONG, time=TIME, state=INT),
    ["bridge_id", "time", "state"],
    partition_by_month("time"),
)
EVENTS_OUT_OF_RANGE = replace(EVENTS, name="events_out_of_range")
FEATURES = TableSpec(
    "features",
    build_schema(**schemas.FEATURE_ROW),
    schemas.SLOT_KEY,
    partition_by_day("time"),
)
CAUSAL_FEATURES = replace(FEATURES, version=2)
MONITOR = TableSpec(
    "monitor",
    build_schema(**schemas.MONITOR_ENTRY),
    schemas.MONITOR_KEY,
    partition_by_month("datetime_from", monitor_time),
)
UNREADABLE_MESSAGES = TableSpec(
    "unreadable_messages",
    build_schema(message_id=LONG, received_at=TIME, message_json=TEXT),
    ["message_id", "received_at"],
    partition_by_day("received_at"),
)
DAMAGED_LINES = TableSpec(
    "damaged_lines",
    build_schema(file_name=TEXT, line_id=LONG, status=TEXT, line_text=TEXT),
    ["file_name", "line_id"],
)
FAILED_ANSWERS = TableSpec(
    "failed_answers",
    schemas.INPUT_SCHEMAS["bridge_feeds"],
    ["feed_id", "fetched_at"],
    partition_by_month("fetched_at"),
)


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage for tables, reports, models and stream checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the application's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def table(self, spec: TableSpec, starting_as: DataFrame | None = None) -> Table:
        """Return the table for `spec`, initializing it from `starting_as` if it does not exist."""
        table = Table(self.spark, self.path("tables"), spec)
        if starting_as is not None and not table.exists():
            table.upsert(starting_as)
        return table

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write a new version of each named report, retaining earlier versions."""

        def write_report(name: str) -> None:
            dir_name = uuid.uuid4().hex
            reports[name].write.parquet(self.path("reports", name, dir_name))
            journal = self._editions(name)
            journal.write(journal.last_number() + 1, {"folder": dir_name})

        map_concurrently(self.spark, write_report, reports)

    def report_names(self) -> list[str]:
        """Return the names of reports with at least one committed version."""
        names = Folder(self.spark, self.path("reports")).names()
        return [name for name in names if self._editions(name).last_number()]

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        journal = self._editions(name)
        latest_version = journal.last_number()
        if not latest_version:
            raise LookupError(f"No report {name!r} in {self.root}")
        return self.spark.read.parquet(
            self.path("reports", name, journal.read(latest_version)["folder"])
        )

    def _editions(self, name: str) -> Journal:
        return Journal(self.spark, self.path("reports", name, "editions"))
