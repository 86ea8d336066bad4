"""Validate log rows and split them into accepted and quarantine tables before downstream use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode
from pyspark.sql.types import ArrayType

from spanwatch.functions.times import written_date
from spanwatch.operators.checks import with_rule_violations
from spanwatch.schemas import LONG, SHIP_RECORD, TEXT, build_schema
from spanwatch.session import materialize
from spanwatch.storage.table import TableSpec
from spanwatch.storage.warehouse import Warehouse, partition_by_day

ACCEPTED = TableSpec(
    "accepted_log",
    build_schema(log_id=LONG, **SHIP_RECORD),
    partition=partition_by_day("time", written_date),
)
QUARANTINE = TableSpec(
    "quarantined_log",
    build_schema(log_id=LONG, **SHIP_RECORD, broken_rules=ArrayType(TEXT)),
)


def validate_log(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    """Validate the full log, overwrite both tables and return one row per rule violation."""
    validated = materialize(with_rule_violations(log_df))
    warehouse.table(ACCEPTED).replace_all(validated.filter("size(broken_rules) = 0"))
    quarantined = warehouse.table(QUARANTINE).replace_all(
        validated.filter("size(broken_rules) > 0")
    )
    violations = quarantined.select(
        "log_id", explode("broken_rules").alias("rule_name"), "ship_id"
    )
    violation_counts = violations.groupBy("rule_name").agg(count("*").alias("failures"))
    warehouse.write_reports({"rule_failures": violation_counts})
    return violations
