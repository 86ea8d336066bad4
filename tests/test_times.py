"""Tests for timestamp parsing, formatting and rounding."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, convert_timezone, lit

from spanwatch.functions import times
from spanwatch.schemas import TEXT, TIME, build_schema
from spanwatch.session import create_local_df


def assert_column_mapping(spark, transform, expected: dict, data_type=TEXT) -> None:
    input_df = create_local_df(
        spark, [(value,) for value in expected], build_schema(value=data_type)
    )
    assert dict(input_df.select("value", transform(col("value"))).collect()) == expected


def test_feed_time_truncates_to_microseconds_applies_offset_and_rejects_invalid_input(
    spark,
):
    expected = {
        "2024-03-31 02:30:00.999999999 +0000 UTC": datetime(
            2024, 3, 31, 2, 30, 0, 999999
        ),
        "2024-03-31 02:30:00.5 -0130 UTC": datetime(2024, 3, 31, 4, 0, 0, 500000),
        "2024-03-01 00:00:00 +0045 UTC": datetime(2024, 2, 29, 23, 15),
        "2023-02-29 00:00:00 +0000 UTC": None,
        "2024-03-31 02:30:00 +0000 UTC\n": None,
        "2024-03-31 02:30:00 +0000": None,
        None: None,
    }
    assert_column_mapping(spark, times.feed_time, expected)


def test_legacy_bridge_zone_is_one_hour_behind_utc_all_year(spark):
    expected = {
        "2024-01-10 12:00:00": datetime(2024, 1, 10, 13),
        "2024-07-10 23:30:00": datetime(2024, 7, 11, 0, 30),
        "2024-07-10 23:30": None,
    }
    assert_column_mapping(
        spark,
        lambda text: times.parse_local_time(text, times.LEGACY_BRIDGE_ZONE),
        expected,
    )


def test_civil_time_shifts_forward_in_dst_gap_and_uses_earlier_instant_in_overlap(
    spark,
):
    expected = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 1, 30),
        "2024-10-27 02:30:00": datetime(2024, 10, 27, 0, 30),
    }
    assert_column_mapping(
        spark,
        lambda text: times.parse_local_time(text, times.CIVIL_BRIDGE_ZONE),
        expected,
    )


def test_monitor_time_format_round_trips(spark):
    formatted_times = {
        datetime(2024, 3, 31, 2, 30): "2024-03-31 02:30:00.000000 +0000",
        datetime(2024, 3, 31, 2, 30, 1, 120): "2024-03-31 02:30:01.000120 +0000",
    }
    assert_column_mapping(spark, times.monitor_text, formatted_times, TIME)
    assert_column_mapping(
        spark,
        times.monitor_time,
        {text: timestamp for timestamp, text in formatted_times.items()},
    )


def test_grid_rounds_down_and_up_including_pre_epoch_timestamps(spark):
    grid = times.QUARTER_HOURS
    expected = {
        datetime(2024, 3, 31, 2, 15): [datetime(2024, 3, 31, 2, 15)] * 2,
        datetime(2024, 3, 31, 2, 15, 0, 1): [
            datetime(2024, 3, 31, 2, m) for m in (15, 30)
        ],
        datetime(1969, 12, 31, 23, 59): [
            datetime(1969, 12, 31, 23, 45),
            datetime(1970, 1, 1),
        ],
    }

    def round_down_and_up(timestamp):
        return array(grid.round_down(timestamp), grid.start(grid.ceil(timestamp)))

    assert_column_mapping(spark, round_down_and_up, expected, TIME)


@pytest.mark.parametrize("zone", ["-01:00", "-00:30", "+00:00", "+05:45", "-17:59"])
def test_fixed_offset_skips_time_zone_lookup(spark, monkeypatch, zone):
    texts = ["2024-03-31 02:30:00", "2024-02-29 23:59:59", "1582-10-10 00:00:00"]
    input_df = create_local_df(
        spark, [(text,) for text in texts], build_schema(value=TEXT)
    )
    utc_time = convert_timezone(lit(zone), lit("UTC"), input_df.value.cast(TIME))
    expected = dict(input_df.select("value", utc_time).collect())
    monkeypatch.setattr(F, "convert_timezone", None)

    invalid_cases = {"2023-02-29 00:00:00": None, None: None}
    assert_column_mapping(
        spark, lambda text: times.parse_local_time(text, zone), expected | invalid_cases
    )
