"""Shared query prerequisites: the feature table and the saved model."""

import hashlib
import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spanwatch.jobs import training
from spanwatch.jobs.features import build_features
from spanwatch.models.registry import Registry, SavedModel
from spanwatch.session import get_shared_dir
from spanwatch.sources.bridge_states import EventScope, to_utc_events
from spanwatch.sources.inputs import get_input_fingerprint, read_inputs
from spanwatch.storage.warehouse import Warehouse

# Date range the named queries load from the status service. Jobs load all dates by default.
STUDY_PERIOD = EventScope(date(2024, 1, 3), date(2025, 12, 31))
_FEATURE_SOURCES = ["vessel_positions", "bridges", "bridge_events"]
_initial_training_lock = threading.Lock()


def read_feature_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the positions, bridges and bridge events, converting event times to UTC."""
    positions, bridges, state_changes = read_inputs(spark, data_dir, *_FEATURE_SOURCES)
    return positions, bridges, to_utc_events(state_changes)


def build_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and build the feature table in it."""
    warehouse = Warehouse.scratch(spark)
    build_features(warehouse, *read_feature_inputs(spark, data_dir))
    return warehouse


def get_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Return this application's model registry for these inputs; changed inputs get a new one."""
    input_fingerprints = [
        get_input_fingerprint(spark, data_dir, name) for name in _FEATURE_SOURCES
    ]
    fingerprint = hashlib.sha256(repr(input_fingerprints).encode()).hexdigest()
    return Registry(Warehouse(spark, f"{get_shared_dir(spark)}/registry-{fingerprint}"))


def get_or_train_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> SavedModel:
    """Load the latest saved model for these inputs, training one first if none exists.

    Pass a `warehouse` that already contains the feature table to avoid rebuilding it.
    """
    registry = get_registry(spark, data_dir)
    with _initial_training_lock:
        if not registry.latest_version():
            training.train(
                warehouse or build_feature_warehouse(spark, data_dir), registry
            )
    return registry.load()
