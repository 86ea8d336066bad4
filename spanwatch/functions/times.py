"""Timestamp parsing, formatting and rounding.

An instant is always a TIMESTAMP_NTZ in UTC. Nothing here depends on the session or system
time zone.
"""

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    expr,
    lit,
    rpad,
    substring,
    substring_index,
    unix_micros,
    when,
)

# Stored features were labelled with bridge timestamps parsed at a fixed offset, not in civil time.
LEGACY_BRIDGE_ZONE = "-01:00"
CIVIL_BRIDGE_ZONE = "Europe/Stockholm"

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3])[0-5]\d"
_FIXED_ZONE_PATTERN = r"[+-](?:0[0-9]|1[0-7]):[0-5][0-9]"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_SHIFT = timedelta(days=10_000_000)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def feed_time(text: Column) -> Column:
    """Parse `2024-03-27 09:41:07.120456789 +0000 UTC`, truncated to microseconds; else null."""
    matches_format = text.rlike(
        rf"\A{_DATETIME_PATTERN}(?:\.\d{{1,9}})? {_OFFSET_PATTERN} UTC\z"
    )
    return when(matches_format, _to_utc(text, suffix=" UTC"))


def monitor_time(text: Column) -> Column:
    """Parse `2024-03-27 09:45:00.000000 +0000`; null for any other format."""
    matches_format = text.rlike(rf"\A{_DATETIME_PATTERN}\.\d{{6}} {_OFFSET_PATTERN}\z")
    return when(matches_format, _to_utc(text))


def parse_local_time(text: Column, zone: str) -> Column:
    """Parse `2024-03-27 08:41:07` as local time in `zone`; null for any other format.

    A time in a DST gap shifts forward by the gap. An ambiguous time resolves to the earlier one.
    """
    local_time = when(
        text.rlike(rf"\A{_DATETIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )
    # `convert_timezone` looks up both zones for every row, which a fixed offset doesn't need.
    if re.fullmatch(_FIXED_ZONE_PATTERN, zone):
        return local_time - expr(f"INTERVAL '{zone}' HOUR TO MINUTE")
    return convert_timezone(lit(zone), lit("UTC"), local_time)


def written_date(text: Column) -> Column:
    """Parse a timestamp string's date prefix; null if invalid. Far cheaper than a full parse."""
    return substring(text, 1, 10).try_cast("date")


def _to_utc(text: Column, suffix: str = "") -> Column:
    local_time = substring_index(text, " ", 2).try_cast("timestamp_ntz")
    offset_hhmm = substring(text, -5 - len(suffix), 5).try_cast("int")
    minutes = _integer_divide(offset_hhmm, lit(100)) * 60 + offset_hhmm % 100
    is_utc = text.endswith(f"+0000{suffix}")
    return when(is_utc, local_time).otherwise(
        local_time - expr("INTERVAL 1 MINUTE") * minutes
    )


def monitor_text(instant: Column) -> Column:
    """Format an instant as the string that `monitor_time` parses."""
    text = instant.cast("string")
    fraction = rpad(substring(text, 21, 6), 6, "0")
    return concat(substring(text, 1, 19), lit("."), fraction, lit(" +0000"))


def format_utc_date(instant: Column) -> Column:
    """Format the UTC date as `yyyy-MM-dd`."""
    return instant.cast("date").cast("string")


def epoch_micros(instant: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return _integer_divide(instant - expr(_EPOCH), expr(_MICROSECOND))


def from_zoned_timestamp(timestamp: Column) -> Column:
    """Convert a Spark TIMESTAMP_LTZ, such as a file's modification time, to a UTC instant."""
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return _integer_divide(end - start, expr(_MICROSECOND)) / 1e6


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


@dataclass(frozen=True)
class TimeGrid:
    """Fixed-length, epoch-aligned time slots with consecutive integer indices."""

    step: timedelta

    def floor(self, instant: Column) -> Column:
        """Return the index of the slot containing the instant."""
        return self._number(epoch_micros(instant))

    def ceil(self, instant: Column) -> Column:
        """Return the index of the first slot that starts at or after the instant."""
        return self._number(epoch_micros(instant) + (self._micros - 1))

    def start(self, slot_index: Column) -> Column:
        """Return the start time of the slot with the given index."""
        return expr(_EPOCH) + lit(self.step) * slot_index

    def round_down(self, instant: Column) -> Column:
        """Return the start time of the slot containing the instant."""
        return self.start(self.floor(instant))

    @property
    def _micros(self) -> int:
        return self.step // timedelta(microseconds=1)

    def _number(self, micros: Column) -> Column:
        # Integer division truncates towards zero, so shift by whole slots to keep values positive.
        offset = _EPOCH_SHIFT // self.step
        return (
            _integer_divide(micros + offset * self._micros, lit(self._micros)) - offset
        )


MINUTES = TimeGrid(timedelta(minutes=1))
PUSHES = TimeGrid(timedelta(minutes=10))
QUARTER_HOURS = TimeGrid(timedelta(minutes=15))
HOURS = TimeGrid(timedelta(hours=1))
