"""Fold (merge) each ship's messages into one record, never overwriting valid with invalid values.

Each column takes its last valid value, falling back to its first non-null value. The fold uses
plain aggregates over the message id, which are order-independent and idempotent. Partial results
can therefore be merged before a shuffle, across micro-batches and after a replay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, max_by, when

from spanwatch.functions.ships import GUARDED_COLUMNS, is_valid
from spanwatch.operators.ordered import with_running_totals
from spanwatch.schemas import SHIP_RECORD
from spanwatch.session import cached

FOLDED_COLUMNS = [name for name in SHIP_RECORD if name != "ship_id"]
# Incremental updates need the id of the message that supplied each value.
SOURCE_COLUMNS = {name: f"{name}_source" for name in FOLDED_COLUMNS}


def fold(
    messages: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Merge messages into one record per ship and `group_cols`, with their count in `updates`."""
    value_aggs = [_fold_value_agg(name, "message_id") for name in FOLDED_COLUMNS]
    grouped = messages.filter("ship_id IS NOT NULL").groupBy(*group_cols, "ship_id")
    return grouped.agg(*value_aggs, count("*").alias("updates"), *extra_aggs)


def update_folds(
    state: DataFrame, messages: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge new messages into `state`. Both `state` and the result include `SOURCE_COLUMNS`."""
    source_ids = dict.fromkeys(SOURCE_COLUMNS.values(), col("message_id"))
    updates = messages.filter("ship_id IS NOT NULL").withColumns(source_ids)
    value_aggs = [
        _fold_value_agg(name, source) for name, source in SOURCE_COLUMNS.items()
    ]
    source_aggs = [
        _fold_source_agg(name, source) for name, source in SOURCE_COLUMNS.items()
    ]
    combined = updates.unionByName(state, allowMissingColumns=True)
    return combined.groupBy(*key_cols).agg(*value_aggs, *source_aggs, *extra_aggs)


def with_known_values(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill `columns` with the ship's folded values up to and including each message."""
    filled = {name: greatest(name, f"{name}_before")["value"] for name in columns}
    return (
        _with_running_fold(messages, columns)
        .withColumns(filled)
        .select(*messages.columns)
    )


def detect_attribute_changes(messages: DataFrame) -> DataFrame:
    """Return each reported change to a ship's current name, type or size, flagged if accepted."""
    attributes = messages.select("message_id", "ship_id", *GUARDED_COLUMNS)
    comparisons = ", ".join(
        f"""if({name}_before.value != {name}.value,
            struct('{name}' AS attribute, string({name}_before.value) AS old_value,
                string({name}.value) AS new_value, {name}.valid AS accepted), NULL)"""
        for name in GUARDED_COLUMNS
    )
    return (
        _with_running_fold(attributes, GUARDED_COLUMNS)
        .selectExpr("message_id", "ship_id", f"inline(array({comparisons}))")
        .filter("attribute IS NOT NULL")
        .select(
            "message_id", "attribute", "ship_id", "old_value", "new_value", "accepted"
        )
    )


def _fold_value_agg(name: str, order_col: str) -> Column:
    """Aggregate `name` to its last valid value; guarded columns fall back to the first non-null."""
    last_valid = max_by(name, when(is_valid(name), col(order_col)))
    if name not in GUARDED_COLUMNS:
        return last_valid.alias(name)
    first_non_null = expr(f"min_by({name}, if({name} IS NULL, NULL, {order_col}))")
    return coalesce(last_valid, first_non_null).alias(name)


def _fold_source_agg(name: str, order_col: str) -> Column:
    """Return an aggregate for the `order_col` value of the row that `_fold_value_agg` selects."""
    last_valid = F.max(when(is_valid(name), col(order_col)))
    if name not in GUARDED_COLUMNS:
        return last_valid.alias(order_col)
    return coalesce(
        last_valid, expr(f"min(if({name} IS NULL, NULL, {order_col}))")
    ).alias(order_col)


def _with_running_fold(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wrap each value in a ranking struct and add its running maximum over earlier messages."""
    # Cache to avoid parsing the JSON again in the extra pass that chooses the segments.
    with cached(messages.filter("ship_id IS NOT NULL")) as ship_messages:
        ranked = ship_messages.withColumns(
            {name: _rank_by_validity(name) for name in columns}
        )
        return with_running_totals(
            ranked, ["ship_id"], ["message_id"], dict.fromkeys(columns, F.max)
        )


def _rank_by_validity(name: str) -> Column:
    """Build a struct whose maximum is the latest valid value, or else the earliest invalid one."""
    valid = expr(f"struct(true AS valid, message_id AS rank, {name} AS value)")
    invalid = expr(f"struct(false AS valid, ~message_id AS rank, {name} AS value)")
    return when(is_valid(name), valid).when(col(name).isNotNull(), invalid)
