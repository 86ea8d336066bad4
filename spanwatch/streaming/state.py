"""Table-backed state for aggregations that span micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanwatch.operators import folding
from spanwatch.operators.joins import lookup_join
from spanwatch.schemas import LONG, SHIP_RECORD, TEXT, TIME, build_schema
from spanwatch.storage.table import KeyBounds, Table, TableSpec
from spanwatch.storage.warehouse import partition_by_day


def make_state_spec(name: str, window_column: str) -> TableSpec:
    """Build a table spec for `merge_ship_state`, keyed by the timestamp `window_column` and ship ID."""
    source_fields = dict.fromkeys(folding.SOURCE_COLUMNS.values(), LONG)
    schema = build_schema(
        **{window_column: TIME}, **SHIP_RECORD, **source_fields, previous_time=TEXT
    )
    return TableSpec(
        name,
        schema,
        [window_column, "ship_id"],
        partition_by_day(window_column),
        arrives_by=window_column,
    )


def merge_ship_state(
    state_table: Table,
    messages_df: DataFrame,
    batch_id: int,
    key_bounds: KeyBounds | None = None,
) -> DataFrame:
    """Merge a batch of messages into the state table and return the upserted records.

    `previous_time` is the record's `time` string before this batch, or null for a new record.
    """
    if not state_table.has_batch(batch_id):
        key_bounds = key_bounds or state_table.reach_of(messages_df)
        batch_keys_df = messages_df.select(*state_table.key).distinct()
        existing_df = state_table.read_within(key_bounds).join(
            batch_keys_df, state_table.key, "left_semi"
        )
        existing_df = existing_df.withColumn("previous_time", col("time"))
        previous_time = F.max("previous_time").alias("previous_time")
        merged_df = folding.update_folds(
            existing_df, messages_df, state_table.key, previous_time
        )
        state_table.upsert(merged_df, batch_id=batch_id, reach=key_bounds)
    return state_table.read_last_write().drop(*folding.SOURCE_COLUMNS.values())


def merge_partial_counts(
    counts_table: Table,
    summary_table: Table,
    batch_counts_df: DataFrame,
    batch_id: int,
    group_columns: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch's partial counts, then recompute the summary for each affected group.

    Per-ship partial counts give exact distinct counts without collecting a set into a single row.
    """
    if not counts_table.has_batch(batch_id):
        counts_table.append(batch_counts_df, batch_id)
    group_keys_df = counts_table.read_last_write().select(*group_columns).distinct()
    counts_df = lookup_join(
        counts_table.read_near(group_keys_df),
        group_keys_df,
        group_columns,
        ["ship_id"],
        "left_semi",
    )
    summary_table.upsert(aggregate(counts_df))
