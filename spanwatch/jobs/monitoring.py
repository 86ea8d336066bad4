"""Predict bridge openings and track the predictions against actual outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spanwatch.models.registry import SavedModel
from spanwatch.operators import monitor
from spanwatch.operators.joins import lookup_join
from spanwatch.schemas import DOUBLE, INT, MONITOR_ENTRY, SLOT_KEY, build_schema
from spanwatch.session import materialize, create_local_df
from spanwatch.storage.table import Table
from spanwatch.storage.warehouse import FEATURES, MONITOR, Warehouse

_ACTIVE_MODEL_SCHEMA = build_schema(model_version=INT, saved_accuracy=DOUBLE)


def score_latest(warehouse: Warehouse, model: SavedModel) -> DataFrame:
    """Score each bridge's latest feature row and upsert the results into the monitor table.

    Returns the monitor entries with an additional `probability` column.
    """
    latest_features = materialize(
        monitor.get_latest_feature_rows(_get_latest_features(warehouse.table(FEATURES)))
    )
    predicted_state = monitor.state_label(col("prediction") == 1)
    scored = model.score(latest_features).withColumn("prediction", predicted_state)
    entries = scored.select(*MONITOR_ENTRY, "probability")
    active_model_row = (model.card.version, model.card.metrics.accuracy)
    monitor_table = warehouse.table(MONITOR)
    monitor_table.upsert_changes(entries)
    window_columns = [
        "bridge_id",
        "history_from",
        "time",
        "datetime_from",
        "datetime_to",
    ]
    warehouse.write_reports(
        {
            "forecast_frames": latest_features.select(*window_columns),
            "model_in_use": create_local_df(
                warehouse.spark, [active_model_row], _ACTIVE_MODEL_SCHEMA
            ),
            "recent_forecasts": monitor.get_recent_entries(monitor_table.read()),
        }
    )
    return entries


def reconcile_outcomes(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Update the outcomes of elapsed forecast windows and return all monitor entries."""
    monitor_table = warehouse.table(MONITOR)
    entries = materialize(monitor.resolve_outcomes(monitor_table.read(), events))
    monitor_table.upsert(entries.filter("was_changed"))
    return entries


def _get_latest_features(feature_table: Table) -> DataFrame:
    """Return the latest row for each bridge, looked up by key to avoid sorting wide rows.

    Partition pruning alone is not enough: an inactive bridge pulls in every row of its last day.
    """
    latest_keys = materialize(
        feature_table.read().groupBy("bridge_id").agg(F.max("time").alias("time"))
    )
    join_key = struct(*SLOT_KEY).alias("_key")
    candidates = feature_table.read_near(latest_keys).select("*", join_key)
    return lookup_join(
        candidates, latest_keys.select(join_key), ["_key"], SLOT_KEY, "left_semi"
    ).drop("_key")
