"""Parse bridge state changes from stored rows and the status service's JSON responses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, regexp_replace, substring, when

from spanwatch.functions import json_values
from spanwatch.functions.times import LEGACY_BRIDGE_ZONE, parse_local_time
from spanwatch.operators.rows import with_column_evaluated_once

CLOSED = 0
OPENED = 1
EVENT_KEY = ["bridge_id", "time", "state"]


@dataclass(frozen=True)
class EventScope:
    """An inclusive range of event dates, as written in the source, and the bridges' time zone."""

    first_day: date = date.min
    last_day: date = date.max
    zone: str = LEGACY_BRIDGE_ZONE

    def covers(self) -> Column:
        """Return a predicate for state changes whose date is within the range."""
        event_date = substring("formatted_time", 1, 10)
        return event_date.between(self.first_day.isoformat(), self.last_day.isoformat())


ALL_EVENTS = EventScope()


def to_utc_events(state_changes: DataFrame, tz: str = LEGACY_BRIDGE_ZONE) -> DataFrame:
    """Return `(bridge_id, time, state)` for rows with a state and valid time; keep duplicates."""
    with_state = state_changes.filter("state IS NOT NULL")
    parsed = with_column_evaluated_once(
        with_state, "time", parse_local_time(col("formatted_time"), tz)
    )
    return parsed.filter("time IS NOT NULL").select(*EVENT_KEY)


def openings(events: DataFrame) -> DataFrame:
    """Return `(bridge_id, opened_at)` for each bridge opening to ships; keep duplicates."""
    return events.filter(col("state") == OPENED).selectExpr(
        "bridge_id", "time AS opened_at"
    )


def get_last_event_times(events: DataFrame) -> DataFrame:
    """Return `(bridge_id, last_event)`, the latest time at which each bridge's state is known."""
    return events.groupBy("bridge_id").agg(F.max("time").alias("last_event"))


def parse_responses(feeds: DataFrame) -> DataFrame:
    """Parse each response into `elements`, which is null unless it is a valid JSON array."""
    text = col("feed_json")
    # Keep elements as strings so a malformed one can't affect the others. Masking escaped quotes
    # stops a string element from parsing as an object, and is safe as no key or time contains one.
    sanitized = regexp_replace(text, r'\\(?:["\\]|u0022)', "?")
    elements = json_values.get_parsed_document(
        json_values.parse_json(sanitized, "array<string>")
    )
    return with_column_evaluated_once(
        feeds, "elements", when(json_values.is_valid_json(text), elements)
    )


def failed_answers(responses: DataFrame) -> DataFrame:
    """Return the responses that were missing, truncated or error pages."""
    return responses.filter("elements IS NULL").drop("elements")


def extract_state_changes(responses: DataFrame) -> DataFrame:
    """Explode responses into rows with the stored state change schema; keep duplicates."""
    schema = "struct<formatted_time: variant, state: variant>"
    change = json_values.get_parsed_document(
        json_values.parse_json(col("element"), schema)
    )
    elements = responses.select("bridge_id", explode("elements").alias("element"))
    return with_column_evaluated_once(elements, "change", change).select(
        "bridge_id",
        json_values.json_string(col("change.formatted_time")).alias("formatted_time"),
        json_values.json_integer(col("change.state"), "int").alias("state"),
    )
