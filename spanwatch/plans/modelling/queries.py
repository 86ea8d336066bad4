"""Queries that train, tune, evaluate and apply the bridge opening classifier."""

from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from spanwatch.jobs import monitoring, training, tuning
from spanwatch.models import classifier, evaluation
from spanwatch.models.random_rows import generate_random_features
from spanwatch.models.registry import Registry
from spanwatch.models.splits import DEFAULT_SEED, with_random_split
from spanwatch.operators import metrics
from spanwatch.operators.features import feature_rows
from spanwatch.plans.features.queries import (
    build_feature_table,
    features_from_raw_feeds,
)
from spanwatch.plans.prerequisites import (
    read_feature_inputs,
    get_registry,
    get_or_train_model,
    build_feature_warehouse,
)
from spanwatch.schemas import (
    DOUBLE,
    INT,
    LABEL,
    LONG,
    MONITOR_KEY,
    SLOT_KEY,
    TEXT,
    build_schema,
)
from spanwatch.session import create_local_df
from spanwatch.sources.bridge_states import to_utc_events
from spanwatch.sources.inputs import read_input, read_inputs
from spanwatch.storage.warehouse import FEATURES, MONITOR, Warehouse

_SCORE_COLUMNS = [LABEL, "probability", "prediction"]
_VERSION_SCHEMA = build_schema(
    version=INT,
    input_columns=ArrayType(TEXT),
    label_column=TEXT,
    feature_rows=LONG,
    test_rows=LONG,
    accuracy=DOUBLE,
    weighted_f1=DOUBLE,
    reload_mismatches=LONG,
)
_RUN_SCHEMA = build_schema(
    run_no=INT,
    bridge_id=LONG,
    model_version=INT,
    datetime_from=TEXT,
    datetime_to=TEXT,
    probability=DOUBLE,
    prediction=TEXT,
    outcome=TEXT,
)


def split_train_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the feature rows to a reproducible random 80/20 train/test split."""
    dataset = with_random_split(
        feature_rows(*read_feature_inputs(spark, data_dir)), seed
    )
    return dataset.select(*SLOT_KEY, LABEL, "subset")


def train_opening_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save one model for all bridges, and return all scored feature rows."""
    warehouse = build_feature_warehouse(spark, data_dir)
    return training.train(warehouse, get_registry(spark, data_dir)).scored


def train_models_per_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per bridge, and score each feature row with its bridge's model."""
    return training.train_per_bridge(build_feature_warehouse(spark, data_dir))


def tune_opening_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 48 hyperparameter sets by F1 on vessel log features and test the best."""
    log, bridges, state_changes = read_inputs(
        spark, data_dir, "vessel_log", "bridges", "bridge_events"
    )
    return tuning.tune(
        Warehouse.scratch(spark),
        feature_rows(log, bridges, to_utc_events(state_changes)),
    )


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two model versions and report their metrics and prediction mismatches on reload."""
    warehouse = build_feature_warehouse(spark, data_dir)
    registry = Registry(warehouse)
    dataset = training.read_training_view(warehouse)
    version_rows = []
    for saved_model, scored in training.train_versions(
        warehouse, registry, seeds=[1, 2]
    ):
        reloaded_model = registry.load(saved_model.card.version)
        rescored = reloaded_model.score(dataset).selectExpr(
            *SLOT_KEY, "prediction AS reloaded"
        )
        mismatch_count = (
            scored.join(rescored, SLOT_KEY).filter("prediction != reloaded").count()
        )
        card, (label,) = reloaded_model.card, reloaded_model.card.output_schema
        version_rows.append(
            (
                card.version,
                list(card.input_schema),
                label,
                *astuple(card.metrics),
                mismatch_count,
            )
        )
    return create_local_df(spark, version_rows, _VERSION_SCHEMA)


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test loss per boosting round to assess convergence and overfitting."""
    warehouse = build_feature_warehouse(spark, data_dir)
    saved_model = get_or_train_model(spark, data_dir, warehouse)
    dataset = with_random_split(
        training.read_training_view(warehouse), saved_model.card.split_seed
    )
    train_losses, test_losses = (
        classifier.compute_round_losses(
            saved_model.model, dataset.filter(condition), saved_model.card.settings
        )
        for condition in ("subset = 'train'", "subset = 'test'")
    )
    loss_rows = [
        (round_no, *losses)
        for round_no, losses in enumerate(
            zip(train_losses, test_losses, strict=True), 1
        )
    ]
    return create_local_df(
        spark,
        loss_rows,
        build_schema(round_no=INT, train_loss=DOUBLE, test_loss=DOUBLE),
    )


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's test metrics per threshold to trade off precision and recall."""
    warehouse = build_feature_warehouse(spark, data_dir)
    saved_model = get_or_train_model(spark, data_dir, warehouse)
    dataset = with_random_split(
        training.read_training_view(warehouse), saved_model.card.split_seed
    )
    test_predictions = saved_model.score(dataset.filter("subset = 'test'"))
    return metrics.threshold_scores(test_predictions, LABEL, "probability")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trained model's 42 input features by importance."""
    saved_model = get_or_train_model(spark, data_dir)
    return classifier.get_feature_importances(
        spark, saved_model.model, list(saved_model.card.input_schema)
    )


def evaluate_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on the last 20% of the time range to avoid leakage from adjacent slots."""
    scored = evaluation.time_holdout(build_feature_table(spark, data_dir))
    return scored.select(*SLOT_KEY, "subset", *_SCORE_COLUMNS)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each slot with the model available at that time, retraining every 12 hours."""
    scored = evaluation.walk_forward(build_feature_table(spark, data_dir))
    return scored.select(*SLOT_KEY, "trained_at", "train_rows", *_SCORE_COLUMNS)


def score_latest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bridge's latest row and return the monitor table with new entries flagged."""
    warehouse = build_feature_warehouse(spark, data_dir)
    monitor_table = warehouse.table(
        MONITOR, starting_as=read_input(spark, data_dir, "bridge_predictions")
    )
    entries = monitoring.score_latest(
        warehouse, get_or_train_model(spark, data_dir, warehouse)
    )
    new_keys = entries.select(*MONITOR_KEY, lit(True).alias("is_new"))
    return (
        monitor_table.read()
        .join(new_keys, MONITOR_KEY, "left")
        .fillna({"is_new": False})
    )


def roll_back_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with model versions 1, 2 and 1 again, and return each run's new monitor entries."""
    warehouse = build_feature_warehouse(spark, data_dir)
    if warehouse.table(FEATURES).is_empty():
        return create_local_df(spark, [], _RUN_SCHEMA)
    monitor_table = warehouse.table(
        MONITOR, starting_as=read_input(spark, data_dir, "bridge_predictions")
    )
    registry = _registry_with_saved_model(warehouse, data_dir)
    runs = []
    for run_no, version in enumerate([1, 2, 1], 1):
        if version > registry.latest_version():
            training.train(warehouse, registry, seed=DEFAULT_SEED + 1)
        entries = monitoring.score_latest(warehouse, registry.load(version))
        stored_entries = monitor_table.read().join(
            entries.select(*MONITOR_KEY, "probability"), MONITOR_KEY
        )
        runs.append(
            stored_entries.withColumns(
                {"run_no": lit(run_no), "model_version": lit(version)}
            )
        )
    return reduce(DataFrame.union, runs).select(*_RUN_SCHEMA.names)


def retrain_with_accuracy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new rows with the saved model and a candidate, which is promoted only if better."""
    warehouse = build_feature_warehouse(spark, data_dir)
    feature_table = warehouse.table(FEATURES)
    registry = _registry_with_saved_model(warehouse, data_dir)
    new_features = (
        feature_table.read()
        if feature_table.is_empty()
        else features_from_raw_feeds(spark, data_dir)
    )
    scored = training.retrain_if_better(warehouse, registry, new_features)
    return scored.withColumn("newest_version", lit(registry.latest_version()))


def score_unseen_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature rows from the newly collected raw feeds with the saved model."""
    scored = get_or_train_model(spark, data_dir).score(
        features_from_raw_feeds(spark, data_dir)
    )
    return scored.select(*SLOT_KEY, *_SCORE_COLUMNS)


def score_random_feature_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Smoke-test the saved model by scoring one random but plausible feature row per bridge."""
    random_features = generate_random_features(
        read_input(spark, data_dir, "bridges"), seed
    )
    return (
        get_or_train_model(spark, data_dir).score(random_features).drop("probability")
    )


def _registry_with_saved_model(warehouse: Warehouse, data_dir: str) -> Registry:
    """Create a registry in `warehouse` with the saved model for these inputs as version 1."""
    registry = Registry(warehouse)
    saved_model = get_or_train_model(warehouse.spark, data_dir, warehouse)
    registry.register(
        saved_model.model,
        saved_model.card.settings,
        saved_model.card.split_seed,
        saved_model.card.metrics,
    )
    return registry
