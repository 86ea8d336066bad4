"""Queries over the monitor table of forecasts and actual outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spanwatch.jobs.monitoring import reconcile_outcomes
from spanwatch.operators import metrics, monitor
from spanwatch.sources.bridge_states import to_utc_events
from spanwatch.sources.inputs import read_input
from spanwatch.storage.warehouse import MONITOR, Warehouse


def monitor_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each bridge's forecasts."""
    entries = monitor.filter_evaluable_entries(_read_monitor_entries(spark, data_dir))
    return metrics.confusion_matrix(
        entries, "outcome", "prediction", monitor.STATES, ["bridge_id"]
    )


def monitor_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 over all forecasts, per class and averaged."""
    entries = monitor.filter_evaluable_entries(_read_monitor_entries(spark, data_dir))
    return metrics.classification_report(
        entries, "outcome", "prediction", monitor.STATES
    )


def monitor_accuracy_by_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy, error count and error rate per bridge."""
    entries = monitor.filter_evaluable_entries(_read_monitor_entries(spark, data_dir))
    return entries.groupBy("bridge_id").agg(
        *metrics.accuracy_aggs("outcome", "prediction")
    )


def monitor_rolling_accuracy(
    spark: SparkSession,
    data_dir: str,
    window_duration: timedelta = monitor.ROLLING_WINDOW,
) -> DataFrame:
    """Compute rolling accuracy at each forecast to detect model degradation."""
    return monitor.rolling_accuracy(
        _read_monitor_entries(spark, data_dir), window_duration
    )


def monitor_recent_entries(
    spark: SparkSession, data_dir: str, count: int = monitor.RECENT_COUNT
) -> DataFrame:
    """Return each bridge's latest forecasts and outcomes for display."""
    return monitor.get_recent_entries(_read_monitor_entries(spark, data_dir), count)


def settle_monitor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct outcomes written before their forecast window ended and return the monitor table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(MONITOR, starting_as=_read_monitor_entries(spark, data_dir))
    return reconcile_outcomes(
        warehouse, to_utc_events(read_input(spark, data_dir, "bridge_events"))
    )


def _read_monitor_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bridge_predictions")
