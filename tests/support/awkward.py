"""Small input tables covering edge cases. All data, including malformed records, is synthetic."""

import json
import random
from functools import cache
from math import inf, nan

from tests.support.builders import (
    at,
    make_bridge,
    make_monitor_entry,
    format_feed_time,
    message_json,
    make_position_report,
    position,
    received,
    make_state_change,
    make_static_report,
)

EDGE_CASE_TIMES = [
    "",
    "2024-03-31 02:30:00 +0000 UTC",
    "2024-03-31 02:30:00.0000009 +0000 UTC",
    "2024-03-31 02:30:00.000001 +0000 UTC",
    "2024-03-31 04:00:00 +0130 UTC",
    "2024-03-31 01:59:59.999999999 -0045 UTC",
    "2024-03-31 02:30:00.1234567890 +0000 UTC",
    "2024-03-31 02:30:00. +0000 UTC",
    "2024-03-31 02:30:00 +0000 UTC\n",
    " 2024-03-31 02:30:00 +0000 UTC",
    "2024-03-31T02:30:00Z",
    "2024-02-30 02:30:00 +0000 UTC",
    "2024-03-31 24:00:00 +0000 UTC",
    "2024-03-31 02:30:60 +0000 UTC",
    "2024-03-31 02:30:00 +0060 UTC",
    "0000-01-01 00:00:00 +0000 UTC",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "\t\N{NBSP}",
    "TERN@@",
    "TERN ",
    "tern",
    'Å "B", \\C',
    "TWO\nLINES",
]
EDGE_CASE_COORDINATES = [
    (None, 10.1),
    (nan, 10.1),
    (60.1, inf),
    (91.0, 181.0),
    (60.0, 10.125),
    (60.25, 10.25),
    (60.125, 10.0),
    (60.1, 10.15),
    (60.125, 10.13),
    (60.0625, 10.0625),
    (-33.001, -179.999),
    (-33.0, 179.998),
    (89.998, -100.0),
]
VALID_LINE_TEMPLATE = "7,TERN,60.1,10.1,{time},1,2,3,4,3,7,,,,,,70,90.0,1.5"


@cache
def tables() -> dict[str, list[dict]]:
    """Return the rows of each input table in random order, keyed by table name."""
    rng = random.Random(7)
    positions = _generate_positions(rng)
    rows_by_table = {
        "ais_messages": _generate_messages(rng),
        "vessel_positions": positions,
        "vessel_log": _generate_log_rows(rng, positions),
        "backfill_lines": _generate_backfill_lines(positions),
        "bridges": _bridges(),
        "bridge_events": _generate_state_changes(rng),
        "bridge_feeds": _generate_bridge_feeds(),
        "bridge_predictions": _generate_monitor_entries(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def _bridges() -> list[dict]:
    concave_zone = [
        (10, 60),
        (10, 60.25),
        (10.125, 60.125),
        (10.25, 60.25),
        (10.25, 60),
    ]
    self_intersecting_zone = [(10, 60), (10.25, 60.25), (10.25, 60), (10, 60.25)]
    small_zone = [(10.12, 60.12), (10.135, 60.12), (10.135, 60.13), (10.12, 60.13)]
    out_of_range_bounds = {
        "min_latitude": -inf,
        "max_latitude": 95.0,
        "min_longitude": -200.0,
    }
    return [
        make_bridge(1),
        make_bridge(2, concave_zone),
        make_bridge(3, self_intersecting_zone, min_latitude=61.0),
        make_bridge(4, small_zone),
        make_bridge(
            5, [(-185, -80), (185, -80), (185, 95), (-185, 95)], **out_of_range_bounds
        ),
        make_bridge(
            6, [(5, 55), (15, 55), (10, 65)], latitude=-33.0, longitude=179.999
        ),
        make_bridge(7, [(10, 60), (11, 61)], latitude=89.999, longitude=80.0),
        make_bridge(8, [(10, 60), (11, 60), (11, None), (10, 61)]),
        make_bridge(9, [(10, 60), (11, 60), None, (10, 61)]),
        make_bridge(10, []),
    ]


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _place(rng: random.Random) -> dict:
    max_offset = rng.choice([0.01, 0.2])
    default = (
        60.125 + rng.uniform(-max_offset, max_offset),
        10.125 + rng.uniform(-max_offset, max_offset),
    )
    return dict(
        zip(
            ("latitude", "longitude"),
            _maybe_edge_case(rng, default, EDGE_CASE_COORDINATES, 0.2),
        )
    )


def _generate_positions(rng: random.Random) -> list[dict]:
    rows = [
        position(
            ship_id,
            _maybe_edge_case(
                rng, rng.uniform(-120, 420), list(range(-120, 420, 15)), 0.3
            ),
            **_place(rng),
            length=_maybe_edge_case(rng, 10 * ship_id, [None, 0, -3]),
            width=_maybe_edge_case(rng, ship_id + 2, [None, 0]),
            ship_type=_maybe_edge_case(
                rng, 70, [None, 0, 36, 69, 88, 89], 0.3 if ship_id < 3 else 0
            ),
            ship_heading=_maybe_edge_case(
                rng, rng.uniform(0, 360), [None, nan, 511.0, 0.0, 360.0]
            ),
            ship_speed=_maybe_edge_case(rng, 4.5, [None, nan, 0.0, 102.3], 0.3),
        )
        for ship_id, n_reports in [(1, 150), (2, 50), (3, 40), (4, 6), (5, 1)]
        for _ in range(n_reports)
    ]
    rows += [
        position(6, 0, time=time, length=i) for i, time in enumerate(EDGE_CASE_TIMES)
    ]
    rows += [
        position(7, minutes, ship_type=None) for minutes in (600, 630, 660.001, 750)
    ]
    rows += [position(8, minutes, width=None) for minutes in (765, 780)]
    rows += [position(9, minutes) for minutes in (795, 1000)] + [
        position(10, 0, time="never")
    ]
    return list({(row["ship_id"], row["time"]): row for row in rows}.values())


def _generate_log_rows(rng: random.Random, positions: list[dict]) -> list[dict]:
    sampled_rows = rng.sample(positions, 30)
    duplicate_key_rows = [
        row | {"ship_speed": rng.choice([4.5, 9.0])} for row in sampled_rows
    ]
    new_rows = [position(1, minutes / 3) for minutes in range(1, 600, 3)]
    rows = (
        positions[20:] + duplicate_key_rows + new_rows + [position(2, 0, time=None)] * 2
    )
    return [
        row
        | {
            "log_id": 3 * i - 50,
            "ship_name": _maybe_edge_case(rng, "TERN", EDGE_CASE_NAMES),
            "destination": _maybe_edge_case(rng, "QUAY", EDGE_CASE_NAMES),
            "eta_day": _maybe_edge_case(rng, 3, [None]),
            "eta_hour": _maybe_edge_case(rng, 7, [24]),
            "eta_minute": 30,
            "eta_month": None if row["ship_id"] > 3 else 4,
        }
        for i, row in enumerate(rows)
    ]


def _generate_backfill_lines(positions: list[dict]) -> list[dict]:
    valid_line = VALID_LINE_TEMPLATE.format(time=format_feed_time(500))
    names = [
        '"A, ""B"""',
        '""',
        " A ",
        "A\\",
        '"A\nB"',
        '"A',
        '"A"B',
        'A"B',
        "#A",
        '""""',
    ]
    ship_types = [
        "70.0",
        "7e1",
        "700E-1",
        "+70",
        "70.",
        "-0",
        "0e9",
        "70.5",
        "7e-1",
        " 70",
        "?",
        "3e9",
    ]
    speeds = [
        "1e1",
        ".5",
        '"2.5"',
        "NaN",
        "Infinity",
        "1e999",
        "1.5 ",
        "1d",
        "0x10",
        ".",
        "",
    ]
    lines = [
        "",
        " ",
        "ship_id,ship_name",
        '"ship_id"',
        "ship_ids",
        valid_line[:30],
        valid_line + valid_line,
    ]
    lines += [
        valid_line + ",",
        valid_line[1:],
        VALID_LINE_TEMPLATE.format(time=""),
        "9007199254740993.0" + valid_line[1:],
    ]
    lines += [valid_line.replace("TERN", name) for name in names]
    lines += [valid_line.replace(",70,", f",{ship_type},") for ship_type in ship_types]
    lines += [valid_line.removesuffix("1.5") + speed for speed in speeds]
    lines += [
        VALID_LINE_TEMPLATE.format(time=time)
        for time in ("never", format_feed_time(-400), format_feed_time(600))
    ]
    lines += [f"9,TERN,1.0,1.0,{format_feed_time(900)},,,,,,,,,,,,,,"]
    lines += [
        f"1{VALID_LINE_TEMPLATE[1:]}".format(time=row["time"]) for row in positions[:5]
    ] * 2
    return [
        {"line_id": i, "file_name": f"history_{i // 20}.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    dimensions = {"A": 5, "B": 6, "C": 1, "D": 2}
    eta = {"Day": 1, "Hour": 2, "Minute": 3, "Month": 4}
    all_fields = {
        "Sog": 1,
        "TrueHeading": 2,
        "Type": 3,
        "ShipType": 4,
        "Dimension": dimensions,
    }
    all_fields |= {
        "Eta": eta,
        "Destination": "",
        "ReportB": {"ShipType": 5, "Dimension": {"A": 9}},
    }
    message_types = [
        "ShipStaticData",
        "AidsToNavigationReport",
        "StandardClassBPositionReport",
    ]
    message_types += [
        "ExtendedClassBPositionReport",
        "StaticDataReport",
        "LongRangeAisBroadcastMessage",
    ]
    edge_case_bodies = [
        {message_type: all_fields}
        for message_type in [*message_types, "UnknownMessage", "positionreport"]
    ]
    edge_case_bodies += [
        None,
        {},
        [make_position_report()],
        "text",
        make_position_report("n/a"),
        make_position_report("5", True),
    ]
    edge_case_bodies += [
        make_static_report(0, (0, 0, 0, 0)),
        make_static_report("70", (1, None, 2.5, [3])),
        make_static_report(2**40),
    ]
    edge_case_bodies += [
        make_static_report(Destination=5, Eta=[]),
        make_position_report() | make_static_report(80),
    ]
    edge_case_bodies += [
        make_position_report() | {"ShipStaticData": None},
        {"Other": 5} | make_position_report(7),
    ]
    edge_case_bodies += [
        {"ShipStaticData": 5} | make_position_report(),
        make_position_report(8) | {"StaticDataReport": [1]},
    ]

    rows = []
    for _ in range(400):
        ship_id, minutes = (
            rng.choice([1, 1, 1, 2, 3, 4]),
            rng.randrange(-300, 1500) / 10,
        )
        bodies = _maybe_edge_case(
            rng,
            rng.choice(
                [make_position_report(), make_position_report(0), make_static_report()]
            ),
            edge_case_bodies,
        )
        delay = _maybe_edge_case(rng, 0.1, [10, 10.001, 90, -5])
        metadata = {"ShipName": _maybe_edge_case(rng, "TERN", EDGE_CASE_NAMES, 0.3)}
        metadata["time_utc"] = _maybe_edge_case(
            rng, format_feed_time(minutes - delay), [None, *EDGE_CASE_TIMES]
        )
        metadata["latitude"] = 60.125 + rng.uniform(-0.2, 0.2)
        message_type = rng.choice(
            ["PositionReport", "ShipStaticData", "UnknownMessage"]
        )
        rows.append(
            (
                minutes,
                message_json(ship_id, 0, bodies, message_type, **metadata),
                ship_id,
            )
        )

    valid_json = message_json(5, 20, make_position_report())
    payloads = [
        message_json(5, 20, bodies, ShipName=" ") for bodies in edge_case_bodies
    ]
    payloads += [
        None,
        "",
        "not json",
        "[]",
        "5",
        "null",
        "{}",
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
    ]
    payloads += [
        f"[{valid_json}]",
        f" \n{valid_json}\n",
        valid_json.replace('"', "'"),
        valid_json.replace("MMSI", "mmsi"),
    ]
    edge_case_types = [None, 5, "5", ["A"], "", "positionreport"]
    payloads += [
        message_json(5, 20, make_position_report(), message_type)
        for message_type in edge_case_types
    ]
    payloads += [
        message_json(7, 20, make_position_report(), ShipName=name)
        for name in ("7", "[A", True, 1e30)
    ]
    payloads += [
        message_json(ship_id, 20, make_position_report())
        for ship_id in (None, "5", 5.5, True, 2**62)
    ]
    payloads += [
        message_json(
            6,
            20,
            make_position_report(),
            ShipName=7,
            latitude="60",
            longitude=10,
            time_utc=1,
        )
    ]
    rows += [(20, payload, None) for payload in payloads] + [(400, "{", 9)]
    rng.shuffle(rows)
    return [received(5 * i - 100, *row) for i, row in enumerate(rows)]


def _generate_state_changes(rng: random.Random) -> list[dict]:
    rows = [
        make_state_change(
            rng.choice([1, 1, 2, 4, 6, 7, 99]),
            _maybe_edge_case(rng, rng.uniform(-150, 400), list(range(0, 400, 15)), 0.3),
            rng.choice([1, 1, 0, 2, None]),
        )
        for _ in range(80)
    ]
    timestamps = [
        None,
        "",
        "2024-03-31 02:30:00",
        "2024-10-27 02:30:00",
        "2024-03-31 2:30:00",
    ]
    timestamps += ["2024-03-31 02:30:00 ", "0000-00-00 00:00:00", "2023-02-29 00:00:00"]
    return (
        rows
        + rows[:10]
        + [make_state_change(3, 0) | {"formatted_time": time} for time in timestamps]
    )


def _generate_bridge_feeds() -> list[dict]:
    valid_events = [
        {"formatted_time": "2024-03-31 02:30:00", "state": 1, "note": "extra"}
    ]
    boundary_times = ["2024-01-02 23:59:59", "2024-01-03 00:00:00"]
    boundary_times += ["2025-12-31 23:59:59", "2026-01-01 00:00:00"]
    edge_cases = [
        5,
        None,
        "text",
        valid_events,
        {"State": 1, "formatted_time": "2024-03-31 00:01:00"},
    ]
    edge_cases += [
        {"formatted_time": time, "state": 1} for time in [*boundary_times, None, "", 5]
    ]
    edge_cases += [
        {"formatted_time": "2024-03-31 00:40:00", "state": s}
        for s in (1, "0", 2.5, True)
    ]
    payloads = [
        json.dumps(valid_events),
        json.dumps(valid_events + edge_cases, indent=2),
        json.dumps(valid_events[0]),
        "[]",
    ]
    payloads += [
        None,
        "",
        "<h1>Unavailable</h1>",
        json.dumps(edge_cases)[:-1],
        json.dumps(edge_cases) + "]",
    ]
    return [
        {
            "feed_id": 10 * i + bridge_id,
            "bridge_id": bridge_id,
            "fetched_at": at(i),
            "feed_json": payload,
        }
        for i, payload in enumerate(payloads)
        for bridge_id in ([3, 5] if i < 2 else [8])
    ]


def _generate_monitor_entries(rng: random.Random) -> list[dict]:
    week_minutes = 7 * 24 * 60
    windows = [
        (minutes, 30)
        for minutes in [
            *range(-150, 450, 15),
            -week_minutes,
            15 - week_minutes,
            1 - week_minutes,
        ]
    ]
    windows += [(0, 0), (0, 45), (300, -200), (-50_000, 50_100), (100, 400_000)]
    rows = [
        make_monitor_entry(
            bridge_id,
            *window,
            prediction=_maybe_edge_case(
                rng, rng.choice(["open", "closed"]), ["Open", ""]
            ),
            outcome=_maybe_edge_case(rng, rng.choice(["open", "closed"]), ["unknown"]),
        )
        for bridge_id in (1, 3, 5)
        for window in windows
    ]
    rows += [
        make_monitor_entry(2, 0, datetime_from="2024-03-31 00:00:00 +0000"),
        make_monitor_entry(2, 0, datetime_to=""),
    ]
    return rows + [
        make_monitor_entry(2, 0, 200, datetime_from="2024-03-31 04:30:00.000000 +0200")
    ]
