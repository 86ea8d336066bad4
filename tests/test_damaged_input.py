"""Fuzz the parsers with corrupted synthetic records and compare with pure-Python references."""

import json
import math
import random
import re
from decimal import Decimal

from pyspark.sql.functions import array_size

from spanwatch.schemas import DOUBLE, ETA_COLUMNS, INT, LONG, SHIP_RECORD, TEXT
from spanwatch.sources import messages
from spanwatch.sources.bridge_states import parse_responses
from spanwatch.sources.history import parse_history
from tests.support import awkward
from tests.support.builders import create_df, message_json, received

MAGNITUDE_BITS = {INT: 31, LONG: 63}
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    2**70,
    2.5,
    70.0,
    "",
    "7",
    "NaN",
    "[A",
    [],
    [1],
    {},
]
EDGE_CASE_VALUES += ['{"Sog": 1, "Type": 2}']
DIMENSIONS = {"A": 5, "B": 6, "C": 1, "D": 2}
FULL_BODY = {
    "Sog": 1.5,
    "TrueHeading": 2,
    "Type": 3,
    "ShipType": 4,
    "Destination": "QUAY",
    "Dimension": DIMENSIONS,
    "Eta": {"Day": 1, "Hour": 2, "Minute": 3, "Month": 4},
    "ReportB": {"ShipType": 5, "Dimension": DIMENSIONS | {"A": 9}},
}


def inject_edge_case_values(rng: random.Random, value):
    if rng.random() < 0.04:
        return rng.choice([*EDGE_CASE_VALUES, DIMENSIONS])
    if not isinstance(value, dict):
        return value
    keys = [key for key in rng.sample(list(value), len(value)) if rng.random() > 0.02]
    return {key: inject_edge_case_values(rng, value[key]) for key in keys}


def inject_typos(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        index = rng.randint(0, len(text))
        typo = rng.choice([*'",.e-+0 \n{}[]\\Å', "", '""', ".0", "9" * 20])
        text = text[:index] + typo + text[index + rng.randint(0, 1) :]
    return text


def get_value_at_path(document, data_type, *path: str):
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    if data_type in MAGNITUDE_BITS:
        is_valid_int = (
            type(document) is int
            and -(2 ** MAGNITUDE_BITS[data_type])
            <= document
            < 2 ** MAGNITUDE_BITS[data_type]
        )
        return document if is_valid_int else None
    if data_type == DOUBLE:
        return float(document) if type(document) in (int, float) else None
    return (
        document if isinstance(document, str if data_type == TEXT else dict) else None
    )


def message_by_hand(text: str) -> dict:
    try:
        message = json.loads(text)
    except ValueError:
        return {}
    if get_value_at_path(message, TEXT, "MessageType") is None:
        return {}
    record = {"message_type": message["MessageType"]}
    metadata = get_value_at_path(message, dict, "MetaData") or {}
    if metadata.keys() >= messages.METADATA_TYPES.keys():
        for (name, data_type), key in zip(SHIP_RECORD.items(), messages.METADATA_TYPES):
            record[name] = get_value_at_path(metadata, data_type, key)

    bodies = get_value_at_path(message, dict, "Message") or {}
    first_body_type = next(
        (body_type for body_type in messages.BODY_FIELDS if body_type in bodies), None
    )
    raw_body = get_value_at_path(bodies, dict, first_body_type) or {}
    body = {
        key: raw_body.get(key) for key in messages.BODY_FIELDS.get(first_body_type, [])
    }
    if first_body_type == "StaticDataReport":
        raw_body = get_value_at_path(body, dict, "ReportB") or {}
        body = {key: raw_body.get(key) for key in ("ShipType", "Dimension")}
    dimensions = [get_value_at_path(body, INT, "Dimension", side) for side in "ABCD"]
    record |= dict(zip(["dim_a", "dim_b", "dim_c", "dim_d"], dimensions))
    record |= {
        name: get_value_at_path(body, INT, "Eta", name[4:].title())
        for name in ETA_COLUMNS
    }
    return record | {
        "length": None if None in dimensions[:2] else sum(dimensions[:2]),
        "width": None if None in dimensions[2:] else sum(dimensions[2:]),
        "destination": get_value_at_path(body, TEXT, "Destination"),
        "ship_type": get_value_at_path(
            body, INT, "Type" if "Type" in body else "ShipType"
        ),
        "ship_heading": get_value_at_path(body, DOUBLE, "TrueHeading"),
        "ship_speed": get_value_at_path(body, DOUBLE, "Sog"),
    }


def reference_split_fields(line: str) -> list[str]:
    fields, is_quoted = [""], False
    for character in line:
        is_quoted ^= character == '"'
        if character == "," and not is_quoted:
            fields.append("")
        else:
            fields[-1] += character
    return fields


def reference_parse_field(field: str, data_type):
    if '"' in field:
        if not re.fullmatch('("[^"]*")+', field):
            raise ValueError(field)
        field = field[1:-1].replace('""', '"')
    if data_type == TEXT or not field:
        return field or None
    if set(field) - set("0123456789+-.eE") or not math.isfinite(float(field)):
        raise ValueError(field)
    if data_type == DOUBLE:
        return float(field)
    number = Decimal(field) if float(re.split("[eE]", field)[0]) else 0
    if (
        number != int(number)
        or not -(2 ** MAGNITUDE_BITS[data_type])
        <= number
        < 2 ** MAGNITUDE_BITS[data_type]
    ):
        raise ValueError(field)
    return int(number)


def line_by_hand(line: str) -> dict:
    fields = reference_split_fields(line)
    if not line or fields[0] in ("ship_id", '"ship_id"'):
        return {"status": "header" if line else "blank"}
    try:
        pairs = zip(fields, SHIP_RECORD.items(), strict=True)
        record = {
            name: reference_parse_field(field, data_type)
            for field, (name, data_type) in pairs
        }
    except (ValueError, ArithmeticError):
        return {"status": "malformed"}
    has_key = None not in (record["ship_id"], record["time"])
    return record | {"status": "ok"} if has_key else {"status": "no_key"}


def assert_matches_reference(
    parsed_df, id_column: str, texts: list[str], reference_parser
) -> None:
    rows = parsed_df.toArrow().sort_by(id_column).drop_columns(id_column).to_pylist()
    for row, text in zip(rows, texts, strict=True):
        expected = reference_parser(text)
        assert row == {name: expected.get(name) for name in row}, text


def test_parse_messages_matches_reference_on_corrupted_input(spark):
    rng, texts = random.Random(1), []
    for _ in range(5000):
        body_types = rng.sample(
            [*messages.BODY_FIELDS, "UnknownMessage"], rng.choice([1, 1, 2])
        )
        message = json.loads(message_json(1, 0, dict.fromkeys(body_types, FULL_BODY)))
        text = json.dumps(inject_edge_case_values(rng, message))
        texts.append(inject_typos(rng, text, rng.choice([0, 0, 1])))
    raw_df = create_df(
        spark, "ais_messages", [received(i, 0, text) for i, text in enumerate(texts)]
    )

    for with_bodies in (True, False):
        parsed_df = messages.parse_messages(raw_df, with_bodies).drop(
            "received_at", "message_json"
        )
        assert_matches_reference(parsed_df, "message_id", texts, message_by_hand)


def test_parse_responses_matches_reference_on_corrupted_input(spark):
    rng = random.Random(1)
    event = {"formatted_time": "2024-03-31 00:00:00", "state": 1}
    responses = [
        [inject_edge_case_values(rng, event) for _ in range(5)] for _ in range(2000)
    ]
    texts = [
        inject_typos(rng, json.dumps(response), rng.randint(0, 1))
        for response in responses
    ]
    rows = [{"bridge_id": i, "feed_json": text} for i, text in enumerate(texts)]

    def reference_count_elements(text: str) -> dict:
        try:
            return {"elements": len(json.loads(text))}
        except ValueError:
            return {}

    parsed_df = parse_responses(create_df(spark, "bridge_feeds", rows))
    sizes_df = parsed_df.select("bridge_id", array_size("elements").alias("elements"))
    assert_matches_reference(sizes_df, "bridge_id", texts, reference_count_elements)


def test_parse_history_matches_reference_on_corrupted_input(spark):
    rng = random.Random(1)
    original_lines = rng.choices(awkward.tables()["backfill_lines"], k=5000)
    texts = [
        inject_typos(rng, line["line_text"], rng.randint(0, 2))
        for line in original_lines
    ]
    lines = [{"line_id": i, "line_text": text} for i, text in enumerate(texts)]

    parsed_df = parse_history(create_df(spark, "backfill_lines", lines)).drop(
        "file_name", "line_text"
    )

    assert_matches_reference(parsed_df, "line_id", texts, line_by_hand)
