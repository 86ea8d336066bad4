"""Train, evaluate and register bridge opening classifiers using the warehouse's feature table."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from spanwatch.models import classifier, per_bridge
from spanwatch.models.classifier import DEFAULT_SETTINGS, ClassifierSettings
from spanwatch.models.registry import Metrics, Registry, SavedModel
from spanwatch.models.small_fits import MAX_FIT_ROWS
from spanwatch.models.splits import DEFAULT_SEED, with_random_split
from spanwatch.operators import metrics
from spanwatch.schemas import BOOLEAN, DOUBLE, LABEL, LONG, SLOT_KEY, build_schema
from spanwatch.session import map_concurrently, materialize, create_local_df
from spanwatch.storage.files import Folder
from spanwatch.storage.table import TableSpec
from spanwatch.storage.warehouse import FEATURES, Warehouse

LABELS = [0, 1]
BRIDGE_MODELS = TableSpec(
    "bridge_models", per_bridge.BRIDGE_MODEL_SCHEMA, ["bridge_id"], version=2
)
BRIDGE_MODEL_METRICS = TableSpec(
    "bridge_model_metrics",
    build_schema(bridge_id=LONG, test_rows=LONG, accuracy=DOUBLE, weighted_f1=DOUBLE),
    ["bridge_id"],
)
_RETRAIN_RESULT_SCHEMA = build_schema(
    current_accuracy=DOUBLE,
    candidate_accuracy=DOUBLE,
    threshold=DOUBLE,
    is_saved=BOOLEAN,
)
_ROW_COLUMNS = [*SLOT_KEY, "subset", LABEL]


class TrainingResult(NamedTuple):
    """A newly registered model version and all feature rows, scored by the model before saving."""

    saved: SavedModel
    scored: DataFrame


def read_training_view(
    warehouse: Warehouse, name: str = "opening_inputs", version: int = 1
) -> DataFrame:
    """Read the feature table's key, input and label columns through a view created on first use."""
    views = Folder(warehouse.spark, warehouse.path("views"))
    file_name = f"{name}_v{version}.json"
    if not views.has(file_name):
        views.publish(
            file_name, {"key": SLOT_KEY, "inputs": classifier.INPUTS, "label": LABEL}
        )
    view = views.read(file_name)
    return (
        warehouse.table(FEATURES)
        .read()
        .select(*view["key"], *view["inputs"], view["label"])
    )


def train(
    warehouse: Warehouse,
    registry: Registry,
    seed: int = DEFAULT_SEED,
    settings: ClassifierSettings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Fit, evaluate and register one model for all bridges on a random 80/20 train/test split."""
    return train_versions(warehouse, registry, [seed], settings)[0]


def train_versions(
    warehouse: Warehouse,
    registry: Registry,
    seeds: Sequence[int],
    settings: ClassifierSettings = DEFAULT_SETTINGS,
) -> list[TrainingResult]:
    """Fit one model per split seed concurrently, then register them in the order of `seeds`."""
    feature_rows = read_training_view(warehouse)
    models = map_concurrently(
        warehouse.spark, lambda seed: _fit(feature_rows, seed, settings), seeds
    )
    results = []
    for seed, model in zip(seeds, models, strict=True):
        scored = _score_all(model, feature_rows, seed)
        _write_training_reports(warehouse, scored.filter("subset = 'test'"))
        saved_model = registry.register(model, settings, seed, _compute_metrics(scored))
        results.append(TrainingResult(saved_model, scored))
    return results


def retrain_if_better(
    warehouse: Warehouse,
    registry: Registry,
    collected_rows: DataFrame,
    threshold: float | None = None,
    version: int | None = None,
) -> DataFrame:
    """Fit a candidate on the feature table plus new rows and register it if it beats `threshold`.

    Of the `collected_rows` not already in the table, 20% are held out to measure the candidate's
    accuracy. `threshold` defaults to the holdout accuracy of the current `version`. Returns the new
    rows with their `current_probability` and `candidate_probability`.
    """
    current = registry.load(version)
    existing_rows = read_training_view(warehouse)
    settings = current.card.settings
    seed = current.card.split_seed
    new_rows = materialize(
        collected_rows.join(existing_rows, SLOT_KEY, "left_anti").select(
            existing_rows.columns
        )
    )
    new_train_rows = (
        with_random_split(new_rows, seed).filter("subset = 'train'").drop("subset")
    )
    candidate = classifier.fit(existing_rows.unionByName(new_train_rows), settings)

    current_scored = _score_all(current.model, new_rows, seed)
    candidate_scored = _score_all(candidate, new_rows, seed)
    current_metrics = _compute_metrics(current_scored)
    candidate_metrics = _compute_metrics(candidate_scored)
    threshold = current_metrics.accuracy if threshold is None else threshold
    should_save = (
        candidate_metrics.test_rows > 0 and candidate_metrics.accuracy > threshold
    )
    if should_save:
        row_count = candidate_metrics.feature_rows + existing_rows.count()
        registry.register(
            candidate,
            settings,
            seed,
            replace(candidate_metrics, feature_rows=row_count),
        )
    decision = (
        current_metrics.accuracy,
        candidate_metrics.accuracy,
        threshold,
        should_save,
    )
    warehouse.write_reports(
        {
            "retraining_gate": create_local_df(
                warehouse.spark, [decision], _RETRAIN_RESULT_SCHEMA
            )
        }
    )
    return current_scored.select(
        *_ROW_COLUMNS, col("probability").alias("current_probability")
    ).join(
        candidate_scored.select(
            *SLOT_KEY, col("probability").alias("candidate_probability")
        ),
        SLOT_KEY,
    )


def train_per_bridge(
    warehouse: Warehouse,
    seed: int = DEFAULT_SEED,
    settings: ClassifierSettings = DEFAULT_SETTINGS,
    fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit, save and evaluate one model per bridge, and return all scored feature rows.

    Models are stored as rows of `BRIDGE_MODELS`. Each uses at most `fit_rows` training rows.
    """
    split_rows = with_random_split(read_training_view(warehouse), seed)
    fitted_models = per_bridge.fit_each_bridge(
        split_rows.filter("subset = 'train'"), settings, fit_rows
    )
    saved_models = warehouse.table(BRIDGE_MODELS).replace_all(fitted_models)
    scored = materialize(
        per_bridge.score_each_bridge(split_rows, saved_models, _ROW_COLUMNS)
    )
    trained_bridges = scored.filter("subset = 'train'").select("bridge_id").distinct()
    test_metrics = (
        scored.filter("subset = 'test'")
        .groupBy("bridge_id")
        .agg(*_test_metric_columns())
    )
    model_metrics = trained_bridges.join(test_metrics, "bridge_id", "left").fillna(
        {"test_rows": 0}
    )
    warehouse.table(BRIDGE_MODEL_METRICS).replace_all(model_metrics)
    return scored


def _fit(
    feature_rows: DataFrame, seed: int, settings: ClassifierSettings
) -> GBTClassificationModel | None:
    return classifier.fit(
        with_random_split(feature_rows, seed).filter("subset = 'train'"), settings
    )


def _score_all(
    model: GBTClassificationModel | None, feature_rows: DataFrame, seed: int
) -> DataFrame:
    """Score all rows. Test rows are materialized for reuse in reports; training rows stay lazy."""
    scored = classifier.score(model, with_random_split(feature_rows, seed))
    scored = scored.select(*_ROW_COLUMNS, "probability", "prediction")
    return materialize(scored.filter("subset = 'test'")).union(
        scored.filter("subset = 'train'")
    )


def _test_metric_columns() -> list[Column]:
    return [
        count("*").alias("test_rows"),
        metrics.accuracy(LABEL, "prediction").alias("accuracy"),
        metrics.weighted_f1(LABEL, "prediction", LABELS).alias("weighted_f1"),
    ]


def _compute_metrics(scored: DataFrame) -> Metrics:
    test_metrics = scored.filter("subset = 'test'").agg(*_test_metric_columns()).first()
    return Metrics(feature_rows=scored.count(), **test_metrics.asDict())


def _write_training_reports(warehouse: Warehouse, test_predictions: DataFrame) -> None:
    warehouse.write_reports(
        {
            "training_scores": metrics.classification_report(
                test_predictions, LABEL, "prediction", LABELS
            ),
            "training_confusion": metrics.confusion_matrix(
                test_predictions, LABEL, "prediction", LABELS
            ),
            "training_errors": test_predictions.agg(
                *metrics.accuracy_aggs(LABEL, "prediction")
            ),
        }
    )
