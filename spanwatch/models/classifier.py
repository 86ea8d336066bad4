"""Bridge opening classifier: MLlib gradient-boosted trees with an upweighted positive class."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from spanwatch.models import large_fits
from spanwatch.models.mllib_models import to_mllib_model
from spanwatch.schemas import (
    DOUBLE,
    INT,
    LABEL,
    MODEL_INPUTS,
    SLOT_KEY,
    TEXT,
    build_schema,
    parse_lag_name,
)
from spanwatch.session import map_concurrently, materialize, create_local_df

INPUTS = list(MODEL_INPUTS)
# Each tree level takes a pass that merges one histogram per partition. To limit that overhead,
# small tables use only a few small partitions, and large tables use large partitions.
_THIN_PARTITION_ROWS = 10_000
_THIN_PARTITIONS = 8
_FULL_PARTITION_ROWS = 250_000
_CONCURRENT_FITS = 8
# Row count at which packing the rows becomes worthwhile. Both code paths use all rows and grow the
# same trees, except that rounding may break ties between equally good splits differently.
LARGE_TABLE_ROWS = 100_000
_FITS_PER_PASS = 16


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the gradient-boosted trees."""

    learning_rate: float = 0.1
    max_depth: int = 5
    positive_weight: int = 8
    rounds: int = 100


DEFAULT_SETTINGS = ClassifierSettings()


def input_array(inputs: Sequence[str] = INPUTS) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({name})' for name in inputs)})")


def predicted_label() -> Column:
    """Return 1 where `probability` exceeds 0.5, null where it is null, and 0 otherwise."""
    return (col("probability") > 0.5).cast("int")


def fit(
    rows: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS
) -> GBTClassificationModel | None:
    """Fit the classifier on labelled feature rows. Return None if the input is empty."""
    return fit_each(rows, [lit(True)], settings)[0]


def fit_each(
    rows: DataFrame,
    conditions: Sequence[Column],
    settings: ClassifierSettings = DEFAULT_SETTINGS,
) -> list[GBTClassificationModel | None]:
    """Fit one classifier per condition on the key columns, in parallel, on one copy of the data.

    The rows are partitioned and sorted by key first to make training deterministic.
    """
    spark, row_count = rows.sparkSession, rows.count()
    min_partitions = min(math.ceil(row_count / _THIN_PARTITION_ROWS), _THIN_PARTITIONS)
    num_partitions = max(math.ceil(row_count / _FULL_PARTITION_ROWS), min_partitions, 2)
    sorted_df = rows.repartition(num_partitions, *SLOT_KEY).sortWithinPartitions(
        *SLOT_KEY
    )
    if row_count >= LARGE_TABLE_ROWS and settings.max_depth <= large_fits.MAX_DEPTH:
        arrays_df = materialize(
            sorted_df.select(*SLOT_KEY, input_array().alias("_inputs"), LABEL)
        )
        starts = range(0, len(conditions), _FITS_PER_PASS)
        batches = [conditions[start : start + _FITS_PER_PASS] for start in starts]
        return [
            model
            for batch in batches
            for model in _fit_gbts_batched(arrays_df, batch, settings)
        ]
    examples_df = materialize(_to_training_examples(sorted_df))

    def fit_subset(condition: Column) -> GBTClassificationModel | None:
        subset_df = examples_df.filter(condition)
        return None if subset_df.isEmpty() else _fit_gbt(subset_df, settings)

    return map_concurrently(spark, fit_subset, conditions, _CONCURRENT_FITS)


def score(
    model: GBTClassificationModel | None,
    rows: DataFrame,
    inputs: Sequence[str] = INPUTS,
) -> DataFrame:
    """Add the opening `probability` and binary `prediction`, or 0.5 and 0 if `model` is None."""
    if model is None:
        return rows.withColumns({"probability": lit(0.5), "prediction": lit(0)})
    scored_df = model.transform(
        rows.withColumn("_inputs", array_to_vector(input_array(inputs)))
    )
    return (
        scored_df.withColumn("probability", vector_to_array(col("_probabilities"))[1])
        .withColumn("prediction", predicted_label())
        .drop("_inputs", "_probabilities")
    )


def compute_round_losses(
    model: GBTClassificationModel | None,
    rows: DataFrame,
    settings: ClassifierSettings = DEFAULT_SETTINGS,
) -> list[float | None]:
    """Compute the weighted mean log loss after each round in one pass; all None for empty input."""
    if rows.isEmpty():
        return [None] * settings.rounds
    if model is None:
        return [math.log(2)] * settings.rounds
    # MLlib reports the deviance, which is twice the log loss.
    deviances = model.evaluateEachIteration(
        _with_class_weights(_to_training_examples(rows), settings)
    )
    return [deviance / 2 for deviance in deviances]


def get_feature_importances(
    spark: SparkSession,
    model: GBTClassificationModel | None,
    inputs: Sequence[str] = INPUTS,
) -> DataFrame:
    """Return the model's features ranked by gain-based importance."""
    importances = (
        model.featureImportances.toArray().tolist() if model else [0.0] * len(inputs)
    )
    return rank_feature_importances(spark, importances, inputs)


def rank_feature_importances(
    spark: SparkSession, importances: Sequence[float], inputs: Sequence[str] = INPUTS
) -> DataFrame:
    """Build a DataFrame of features ranked by descending `importance`."""
    importance_by_name = dict(zip(inputs, importances, strict=True))
    ranking = sorted(inputs, key=lambda name: (-importance_by_name[name], name))
    return create_local_df(
        spark,
        [
            (name, *parse_lag_name(name), importance_by_name[name], rank)
            for rank, name in enumerate(ranking, 1)
        ],
        build_schema(
            feature=TEXT, base_feature=TEXT, lag_slots=INT, importance=DOUBLE, place=INT
        ),
    )


def _fit_gbt(
    examples_df: DataFrame, settings: ClassifierSettings
) -> GBTClassificationModel:
    return _configure_output_columns(
        _build_estimator(settings).fit(_with_class_weights(examples_df, settings))
    )


def _fit_gbts_batched(
    examples_df: DataFrame, conditions: Sequence[Column], settings: ClassifierSettings
) -> list[GBTClassificationModel | None]:
    spark = examples_df.sparkSession

    def to_model(
        ensemble: large_fits.BoostedEnsemble | None,
    ) -> GBTClassificationModel | None:
        return ensemble and _configure_output_columns(
            to_mllib_model(spark, ensemble, _build_estimator(settings))
        )

    ensembles = large_fits.fit_boosted_ensembles(
        _with_class_weights(examples_df, settings), conditions, **asdict(settings)
    )
    return map_concurrently(spark, to_model, ensembles)


def _build_estimator(settings: ClassifierSettings) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="_inputs",
        labelCol=LABEL,
        weightCol="_weight",
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        seed=0,
    )


def _configure_output_columns(model: GBTClassificationModel) -> GBTClassificationModel:
    return (
        model.setProbabilityCol("_probabilities")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def _to_training_examples(rows: DataFrame) -> DataFrame:
    return rows.select(
        *SLOT_KEY, array_to_vector(input_array()).alias("_inputs"), LABEL
    )


def _with_class_weights(
    examples_df: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    weight = when(col(LABEL) == 1, float(settings.positive_weight)).otherwise(1.0)
    return examples_df.withColumn("_weight", weight)
