"""Monitor entries: the prediction and actual outcome for a bridge and time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from spanwatch.functions.geometry import is_true
from spanwatch.functions.times import QUARTER_HOURS, monitor_text, monitor_time
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.labels import HORIZON
from spanwatch.operators.ordered import with_running_totals
from spanwatch.operators.rows import last_per_key, top_n_per_group
from spanwatch.schemas import LABEL, MONITOR_KEY, parse_lag_name
from spanwatch.sources.bridge_states import get_last_event_times, openings

STATES = ["closed", "open"]
RECENT_COUNT = 4
ROLLING_WINDOW = timedelta(days=7)


def state_label(is_open: Column) -> Column:
    """Return 'open' when `is_open` is true, otherwise 'closed'."""
    return when(is_open, "open").otherwise("closed")


def filter_evaluable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose prediction and outcome are each 'open' or 'closed'."""
    return entries.filter(col("prediction").isin(STATES) & col("outcome").isin(STATES))


def get_latest_feature_rows(features: DataFrame) -> DataFrame:
    """Return each bridge's latest feature row with its lookback range and forecast window."""
    lag_count = max(parse_lag_name(name)[1] for name in features.columns)
    time = col("time")
    return last_per_key(features, ["bridge_id"], "time").withColumns(
        {
            "lag_count": lit(lag_count),
            "history_from": time - lit(QUARTER_HOURS.step * lag_count),
            "datetime_from": monitor_text(time),
            "datetime_to": monitor_text(time + lit(HORIZON)),
            "outcome": state_label(col(LABEL) == 1),
        }
    )


def get_recent_entries(entries: DataFrame, count: int = RECENT_COUNT) -> DataFrame:
    """Return the latest `count` entries per bridge, ranked by `place` (1 is the latest)."""
    newest_first = [desc("datetime_from"), desc("datetime_to")]
    return top_n_per_group(entries, ["bridge_id"], newest_first, count).select(
        "bridge_id", "place", "datetime_from", "datetime_to", "prediction", "outcome"
    )


def rolling_accuracy(
    entries: DataFrame, lookback: timedelta = ROLLING_WINDOW
) -> DataFrame:
    """For each entry, compute its bridge's entry count and accuracy over the trailing `lookback`.

    Each entry adds a positive delta at its start time and a negative one `lookback` later. The
    metrics are running sums of these deltas, read after all deltas at the entry's timestamp.
    """
    timestamped = (
        filter_evaluable_entries(entries)
        .withColumn("start", monitor_time(col("datetime_from")))
        .filter("start IS NOT NULL")
        .withColumn("expiry", col("start") + lit(lookback))
        .withColumn("hit", expr("int(prediction = outcome)"))
    )
    timeline = timestamped.selectExpr(
        *MONITOR_KEY,
        """stack(3,
            start, false, 1, hit,
            expiry, false, -1, -hit,
            start, true, 0, 0) AS (instant, is_reading, entries, hits)""",
    )
    order = ["instant", "is_reading", "datetime_from", "datetime_to"]
    totals = with_running_totals(
        timeline, ["bridge_id"], order, {"entries": F.sum, "hits": F.sum}
    )
    return totals.filter("is_reading").selectExpr(
        *MONITOR_KEY,
        "entries_before AS entries",
        "hits_before / entries_before AS accuracy",
    )


def with_window(entries: DataFrame) -> DataFrame:
    """Add `window_start`, `window_end` and `has_window`, which is true if both bounds parse."""
    bounds = {
        "window_start": monitor_time(col("datetime_from")),
        "window_end": monitor_time(col("datetime_to")),
    }
    has_window = expr("window_start IS NOT NULL AND window_end IS NOT NULL")
    return entries.withColumns(bounds).withColumn("has_window", has_window)


def with_openings(windows: DataFrame, opening_events: DataFrame) -> DataFrame:
    """Add each window's count of distinct `openings` (bounds inclusive) and its `first_opening`.

    Sweeps each bridge's timeline in reverse. A window's count is the difference between the running
    counts at its bounds, so each window needs only two rows regardless of length or overlap.
    """
    payload = struct(*[name for name in windows.columns if name not in MONITOR_KEY])
    boundary_rows = windows.withColumn("payload", payload).selectExpr(
        *MONITOR_KEY,
        "payload",
        "stack(2, window_end, -1, window_start, 1) AS (instant, side)",
    )
    opening_rows = opening_events.distinct().selectExpr(
        "bridge_id", "opened_at", "opened_at AS instant", "0 AS side", "1 AS seen"
    )
    running_totals = with_running_totals(
        boundary_rows.unionByName(opening_rows, allowMissingColumns=True),
        ["bridge_id"],
        [desc("instant"), "side", "datetime_from", "datetime_to"],
        {"seen": F.sum, "opened_at": F.min},
    )
    window_counts = (
        running_totals.filter("side != 0")
        .groupBy(*MONITOR_KEY, "payload")
        .agg(
            expr("greatest(sum(side * seen_before), 0) AS openings"),
            expr("min(opened_at_before) FILTER (WHERE side = 1) AS next_opening"),
        )
    )
    return window_counts.selectExpr(
        *MONITOR_KEY,
        "payload.*",
        "openings",
        "if(openings > 0, next_opening, NULL) AS first_opening",
    )


def resolve_outcomes(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Update outcomes from events where the bridge's last event is at or after the window end."""
    enriched = lookup_join(
        entries, get_last_event_times(events), ["bridge_id"], MONITOR_KEY, how="left"
    )
    opening_counts = with_openings(with_window(enriched), openings(events))
    is_settled = is_true(col("has_window") & (col("last_event") >= col("window_end")))
    outcome = when(is_settled, state_label(col("openings") > 0)).otherwise(
        col("outcome")
    )
    return opening_counts.select(
        *MONITOR_KEY,
        "prediction",
        outcome.alias("outcome"),
        is_settled.alias("is_settled"),
        (outcome != col("outcome")).alias("was_changed"),
    )
