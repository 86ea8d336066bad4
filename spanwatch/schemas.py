"""Declared schemas and column groups. No reader in the library infers a schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# A ship's full state at a point in time; also the columns of the CSV log.
SHIP_RECORD = {
    "ship_id": LONG,
    "ship_name": TEXT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "time": TEXT,
    "dim_a": INT,
    "dim_b": INT,
    "dim_c": INT,
    "dim_d": INT,
    "length": INT,
    "width": INT,
    "eta_day": INT,
    "eta_hour": INT,
    "eta_minute": INT,
    "eta_month": INT,
    "destination": TEXT,
    "ship_type": INT,
    "ship_heading": DOUBLE,
    "ship_speed": DOUBLE,
}
ETA_COLUMNS = ["eta_day", "eta_hour", "eta_minute", "eta_month"]
VOYAGE_COLUMNS = ["ship_name", "destination", *ETA_COLUMNS]

POSITION = {
    name: dtype for name, dtype in SHIP_RECORD.items() if name not in VOYAGE_COLUMNS
}
POSITION_KEY = ["ship_id", "time"]

# The seven traffic metrics computed per bridge zone and time slot.
TRAFFIC_METRICS = {
    "moving_boats_count": LONG,
    "unique_boats_count": LONG,
    "boats_moving_towards_bridge_count": LONG,
    "average_width": DOUBLE,
    "average_length": DOUBLE,
    "boats_closer_than_1km": LONG,
    "larger_ship_count": LONG,
}
LAG_COUNT = 5
LABEL = "bridge_status"
SLOT_KEY = ["bridge_id", "time"]


def lag_name(metric: str, lag: int) -> str:
    """Return the column name for `metric` lagged by `lag` slots."""
    return f"{metric}_lag{lag}"


def parse_lag_name(column: str) -> tuple[str, int]:
    """Split a column name into its metric and lag. The lag is 0 for the current slot."""
    metric, _, lag = column.rpartition("_lag")
    return (metric, int(lag)) if metric and lag.isdigit() else (column, 0)


LAGGED_TRAFFIC = {
    lag_name(metric, lag): dtype
    for metric, dtype in TRAFFIC_METRICS.items()
    for lag in range(1, LAG_COUNT + 1)
}
MODEL_INPUTS = {**TRAFFIC_METRICS, **LAGGED_TRAFFIC}
FEATURE_ROW = {
    "bridge_id": LONG,
    "time": TIME,
    **TRAFFIC_METRICS,
    LABEL: INT,
    **LAGGED_TRAFFIC,
}

MONITOR_ENTRY = {
    "bridge_id": LONG,
    "datetime_from": TEXT,
    "datetime_to": TEXT,
    "prediction": TEXT,
    "outcome": TEXT,
}
MONITOR_KEY = ["bridge_id", "datetime_from", "datetime_to"]

INPUT_SCHEMAS = {
    "ais_messages": build_schema(
        message_id=LONG, received_at=TIME, sender_id=LONG, message_json=TEXT
    ),
    "vessel_positions": build_schema(**POSITION),
    "vessel_log": build_schema(log_id=LONG, **SHIP_RECORD),
    "backfill_lines": build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "bridges": build_schema(
        bridge_id=LONG,
        bridge_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        min_latitude=DOUBLE,
        max_latitude=DOUBLE,
        min_longitude=DOUBLE,
        max_longitude=DOUBLE,
        vertices=ArrayType(build_schema(lon=DOUBLE, lat=DOUBLE)),
    ),
    "bridge_events": build_schema(bridge_id=LONG, formatted_time=TEXT, state=INT),
    "bridge_feeds": build_schema(
        feed_id=LONG, bridge_id=LONG, fetched_at=TIME, feed_json=TEXT
    ),
    "bridge_predictions": build_schema(**MONITOR_ENTRY),
}
