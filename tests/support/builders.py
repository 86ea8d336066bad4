"""Build small input rows and tables. All ships, names and locations are synthetic test data."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spanwatch.schemas import INPUT_SCHEMAS

# Central European DST starts on this date (02:00 to 03:00), which exposes any use of local time.
START = datetime(2024, 3, 31)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `START`."""
    return START + timedelta(minutes=minutes)


def format_feed_time(minutes: float) -> str:
    """Return the timestamp `minutes` after `START` in the AIS feed format."""
    return f"{at(minutes):%Y-%m-%d %H:%M:%S.%f} +0000 UTC"


def format_monitor_time(minutes: float) -> str:
    """Return the timestamp `minutes` after `START` in the monitor table format."""
    return f"{at(minutes):%Y-%m-%d %H:%M:%S.%f} +0000"


def position(ship_id: int, minutes: float, **overrides) -> dict:
    """Build a fully populated position row at the centre of the default `make_bridge()` zone."""
    return {
        "ship_id": ship_id,
        "latitude": 60.125,
        "longitude": 10.125,
        "time": format_feed_time(minutes),
        "length": 40,
        "width": 8,
        "ship_type": 70,
        "ship_heading": 90.0,
        "ship_speed": 5.0,
    } | overrides


def make_bridge(
    bridge_id: int,
    polygon=((10, 60), (10.25, 60), (10.25, 60.25), (10, 60.25)),
    **overrides,
):
    """Build a bridge row whose zone has the `(longitude, latitude)` vertices in `polygon`."""
    return {
        "bridge_id": bridge_id,
        "latitude": 60.125,
        "longitude": 10.13,
        "min_latitude": 60.1,
        "max_latitude": 60.15,
        "min_longitude": 10.1,
        "max_longitude": 10.15,
        "vertices": [
            vertex and {"lon": vertex[0], "lat": vertex[1]} for vertex in polygon
        ],
    } | overrides


def make_state_change(bridge_id: int, minutes: float, state: int | None = 1) -> dict:
    """Build a state change at `minutes` after `START` (UTC), converted to bridge clock time."""
    formatted_time = f"{at(minutes - 60):%Y-%m-%d %H:%M:%S}"
    return {"bridge_id": bridge_id, "formatted_time": formatted_time, "state": state}


def make_monitor_entry(
    bridge_id: int, minutes: float, duration_minutes: float = 30, **overrides
) -> dict:
    """Build a monitor entry whose window starts `minutes` after `START`."""
    return {
        "bridge_id": bridge_id,
        "datetime_from": format_monitor_time(minutes),
        "datetime_to": format_monitor_time(minutes + duration_minutes),
        "prediction": "closed",
        "outcome": "closed",
    } | overrides


def message_json(
    ship_id, minutes: float, bodies, message_type="PositionReport", **overrides
) -> str:
    """Serialize an AIS message to JSON, with `bodies` keyed by message type."""
    metadata = {
        "MMSI": ship_id,
        "ShipName": "TERN",
        "latitude": 60.125,
        "longitude": 10.125,
        "time_utc": format_feed_time(minutes),
    } | overrides
    return json.dumps(
        {"MessageType": message_type, "MetaData": metadata, "Message": bodies}
    )


def make_position_report(speed=5.0, heading=90) -> dict:
    """Build a position report body, keyed by message type."""
    return {"PositionReport": {"Sog": speed, "TrueHeading": heading}}


def make_static_report(ship_type=70, dimensions=(30, 10, 4, 4), **extra_fields) -> dict:
    """Build a static data report body with ship type and dimensions, keyed by message type."""
    return {
        "ShipStaticData": {
            "Type": ship_type,
            "Dimension": dict(zip("ABCD", dimensions)),
            **extra_fields,
        }
    }


def received(
    message_id: int, minutes: float, payload: str | None, sender_id: int | None = 1
) -> dict:
    """Build a row of the raw message table."""
    row = {"message_id": message_id, "received_at": at(minutes), "sender_id": sender_id}
    return row | {"message_json": payload}


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema; missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def land(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to the input table, with a later mtime than all existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), path)
    os.utime(path, (path.stat().st_mtime + part_index,) * 2)
