"""Parse AIS messages from nested JSON into flat, typed ship records.

Parsing with a typed schema is by far the fastest option, but it can't distinguish a missing key
from a null or a string from a number, and one non-object entry invalidates the map of bodies. The
few messages that may be affected are validated for JSON syntax and reparsed with variant types.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    get,
    inline,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    struct,
    transform,
    try_add,
    try_element_at,
    when,
)

from spanwatch.functions import json_values
from spanwatch.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    parse_json,
)
from spanwatch.schemas import SHIP_RECORD

# Message body types in order of precedence, and the fields read from each.
BODY_FIELDS = {
    "ShipStaticData": ["Eta", "Destination", "Type", "Dimension"],
    "AidsToNavigationReport": ["Type", "Dimension"],
    "PositionReport": ["TrueHeading", "Sog"],
    "StandardClassBPositionReport": ["TrueHeading", "Sog"],
    "ExtendedClassBPositionReport": ["Type", "Dimension", "TrueHeading"],
    "StaticDataReport": ["ReportB"],
    "LongRangeAisBroadcastMessage": ["ShipType"],
}
METADATA_TYPES = {
    "MMSI": "bigint",
    "ShipName": "string",
    "latitude": "double",
    "longitude": "double",
    "time_utc": "string",
}

_DIMENSION = "struct<A: int, B: int, C: int, D: int>"
_BODY = f"""struct<
    Sog: double, TrueHeading: double, Type: int, ShipType: int, Destination: variant,
    Dimension: {_DIMENSION}, Eta: struct<Day: int, Hour: int, Minute: int, Month: int>,
    ReportB: struct<ShipType: int, Dimension: {_DIMENSION}>>"""
_TYPED_HEADER = f"""
    MessageType: string,
    MetaData: struct<{", ".join(f"{key}: {dtype}" for key, dtype in METADATA_TYPES.items())}>"""
_UNTYPED_HEADER = f"""
    MessageType: variant,
    MetaData: struct<{", ".join(f"{key}: variant" for key in METADATA_TYPES)}>"""


def parse_messages(raw: DataFrame, with_bodies: bool = True) -> DataFrame:
    """Parse each raw message into its `message_type` and ship record.

    A message is malformed unless it is a valid JSON object with a string `MessageType`. Malformed
    messages have a null `message_type`, and only they retain `message_json`. Setting `with_bodies`
    to False skips the expensive body parsing, leaving only the ship ID, name, position and time.
    """
    typed = _parse_json(_TYPED_HEADER, _BODY if with_bodies else None)
    resolved = transform(
        typed, lambda parsed: _reparse_if_ambiguous(parsed, with_bodies)
    )
    parts = transform(resolved, lambda message: _parts(message, with_bodies))
    record_cols = _header_columns() | (_body_columns() if with_bodies else {})
    return raw.select("*", inline(parts)).select(
        "message_id",
        "received_at",
        "message_type",
        *[record_cols[name].alias(name) for name in SHIP_RECORD if name in record_cols],
        when(col("message_type").isNull(), col("message_json")).alias("message_json"),
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the ship records of successfully parsed messages."""
    return parsed.filter("message_type IS NOT NULL").drop("message_json")


def filter_malformed_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed to parse, with their raw text."""
    return parsed.filter("message_type IS NULL").select(
        "message_id", "received_at", "message_json"
    )


def flatten(raw: DataFrame) -> DataFrame:
    """Flatten each valid message into one ship record."""
    return filter_valid_records(parse_messages(raw))


def parse_headers(raw: DataFrame) -> DataFrame:
    """Parse headers only. Faster than `flatten` for jobs that don't need message bodies."""
    return filter_valid_records(parse_messages(raw, with_bodies=False))


def _parse_json(fields: str, body_schema: str | None = None) -> Column:
    """Parse the message into a one-element array, so each `transform` on it is evaluated once."""
    fields = f"{fields}, Message: map<string, {body_schema}>" if body_schema else fields
    return array(parse_json(col("message_json"), f"struct<{fields}>"))


def _reparse_if_ambiguous(parsed: Column, with_bodies: bool) -> Column:
    message = json_values.get_parsed_document(parsed)
    checks = [json_values.is_flawless(parsed)]
    checks.append(json_values.is_unambiguous_string(message["MessageType"]))
    for key, dtype in METADATA_TYPES.items():
        value = message["MetaData"][key]
        is_string = dtype == "string"
        checks.append(
            json_values.is_unambiguous_string(value) if is_string else value.isNotNull()
        )
    untyped = _parse_json(_UNTYPED_HEADER, "string" if with_bodies else None)
    reparsed = transform(
        untyped, lambda variants: _cast_message(variants, with_bodies)
    )[0]
    is_valid_json = json_values.is_valid_json(col("message_json"))
    return when(reduce(and_, checks), message).when(is_valid_json, reparsed)


def _cast_message(untyped: Column, with_bodies: bool) -> Column:
    message = json_values.get_parsed_document(untyped)
    metadata = {key: message["MetaData"][key] for key in METADATA_TYPES}
    converters = {"bigint": json_integer, "double": json_number, "string": json_string}
    values = [
        converters[dtype](metadata[key]).alias(key)
        for key, dtype in METADATA_TYPES.items()
    ]
    has_all_keys = reduce(and_, [value.isNotNull() for value in metadata.values()])
    fields = [
        json_string(message["MessageType"]).alias("MessageType"),
        when(has_all_keys, struct(*values)).alias("MetaData"),
    ]
    if with_bodies:
        fields.append(_parse_typed_bodies(message["Message"]).alias("Message"))
    return struct(*fields)


def _parse_typed_bodies(raw_bodies: Column) -> Column:
    """Parse the body types present in `raw_bodies`, using a struct to isolate malformed bodies."""
    fields = ", ".join(f"{body_type}: {_BODY}" for body_type in BODY_FIELDS)

    def to_body_map(parsed: Column) -> Column:
        bodies = json_values.get_parsed_document(parsed)["Message"]
        by_type = create_map(*[arg for k in BODY_FIELDS for arg in (lit(k), bodies[k])])
        return map_filter(
            by_type, lambda body_type, _: map_contains_key(raw_bodies, body_type)
        )

    return transform(_parse_json(f"Message: struct<{fields}>"), to_body_map)[0]


def _parts(message: Column, with_bodies: bool) -> Column:
    """Return a message's type, metadata and highest-precedence body, or null if it is malformed."""
    parts = [
        message["MessageType"].alias("message_type"),
        message["MetaData"].alias("_meta"),
    ]
    if with_bodies:
        bodies = message["Message"]
        body_type = _first_body_type(bodies)
        parts += [
            body_type.alias("_kind"),
            try_element_at(bodies, body_type).alias("_body"),
        ]
    return when(message["MessageType"].isNotNull(), struct(*parts))


def _first_body_type(bodies: Column) -> Column:
    """Return the first body type in `BODY_FIELDS` that is a key of `bodies`, or null if none is.

    The keys are ranked because, inside a lambda, each `map_contains_key` hit incurs an exception.
    """
    map_args = [lit(arg) for rank, key in enumerate(BODY_FIELDS) for arg in (key, rank)]
    ranks = transform(map_keys(bodies), lambda key: create_map(*map_args)[key])
    return get(lit(list(BODY_FIELDS)), array_min(ranks))


def _header_columns() -> dict[str, Column]:
    return {
        "ship_id": col("_meta.MMSI"),
        "ship_name": col("_meta.ShipName"),
        "latitude": col("_meta.latitude"),
        "longitude": col("_meta.longitude"),
        "time": col("_meta.time_utc"),
    }


def _body_field(name: str) -> Column:
    body_types = [
        body_type for body_type, fields in BODY_FIELDS.items() if name in fields
    ]
    return when(col("_kind").isin(body_types), col(f"_body.{name}"))


def _body_columns() -> dict[str, Column]:
    eta = _body_field("Eta")
    report_b = _body_field("ReportB")
    dimension = coalesce(_body_field("Dimension"), report_b["Dimension"])
    bow, stern, port, starboard = (dimension[side] for side in "ABCD")
    return {
        "dim_a": bow,
        "dim_b": stern,
        "dim_c": port,
        "dim_d": starboard,
        "length": try_add(bow, stern),
        "width": try_add(port, starboard),
        "eta_day": eta["Day"],
        "eta_hour": eta["Hour"],
        "eta_minute": eta["Minute"],
        "eta_month": eta["Month"],
        "destination": json_string(_body_field("Destination")),
        "ship_type": coalesce(
            _body_field("Type"), _body_field("ShipType"), report_b["ShipType"]
        ),
        "ship_heading": _body_field("TrueHeading"),
        "ship_speed": _body_field("Sog"),
    }
