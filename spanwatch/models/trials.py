"""Train many classifiers in parallel on a bounded sample and evaluate them on the full dataset."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from spanwatch.models.classifier import (
    INPUTS,
    ClassifierSettings,
    input_array,
    predicted_label,
)
from spanwatch.models.small_fits import MAX_FIT_ROWS, FOREST_COLUMNS, Forest, fit_forest
from spanwatch.models.splits import uniform_draw
from spanwatch.schemas import LABEL, LONG, SLOT_KEY, build_schema
from spanwatch.session import distribute_package


class Trial(NamedTuple):
    """Hyperparameters and the held-out `fold` for one fit; None trains on every fold."""

    settings: ClassifierSettings
    fold: int | None = None


def fit_trials(
    df: DataFrame, trials: Sequence[Trial], max_rows: int = MAX_FIT_ROWS
) -> list[Forest]:
    """Fit one forest per trial, all using the same random sample of at most `max_rows` rows."""
    spark = df.sparkSession
    distribute_package(spark)
    draw = uniform_draw("fit", *SLOT_KEY)
    # Pre-filter with a generous margin to avoid shuffling rows far above the sampling cutoff.
    candidates = df.filter(draw * df.count() < max_rows + 10 * max_rows**0.5)
    sample = candidates.orderBy(draw, *SLOT_KEY).limit(max_rows)
    sample_bc = spark.sparkContext.broadcast(
        _to_training_examples(sample).toArrow().combine_chunks()
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels, folds = _to_numpy_arrays(sample_bc.value)
        for trial_id in (
            trial_id for batch in batches for trial_id in batch["id"].to_pylist()
        ):
            settings, fold = trials[trial_id]
            forest = fit_forest(
                features[folds != fold], labels[folds != fold], **asdict(settings)
            )
            yield pa.record_batch({"id": [trial_id], **forest.as_columns()})

    num_partitions = min(len(trials), 4 * spark.sparkContext.defaultParallelism)
    trial_ids = spark.range(len(trials), numPartitions=num_partitions)
    fitted = (
        trial_ids.mapInArrow(fit_partition, build_schema(id=LONG, **FOREST_COLUMNS))
        .toArrow()
        .sort_by("id")
    )
    return [Forest.of_row(fitted, row_idx) for row_idx in range(len(trials))]


def validation_f1(
    df: DataFrame, trials: Sequence[Trial], forests: Sequence[Forest]
) -> list[float]:
    """Return each trial's positive-class F1 on its entire held-out fold, or 0 if undefined."""
    forests_bc = df.sparkSession.sparkContext.broadcast(forests)

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true_pos, f1_denom = np.zeros((2, len(trials)), np.int64)
        for features, labels, folds in map(_to_numpy_arrays, batches):
            for i, ((_, fold), forest) in enumerate(
                zip(trials, forests_bc.value, strict=True)
            ):
                y_true = labels[folds == fold] == 1
                y_pred = forest.probabilities(features[folds == fold]) > 0.5
                true_pos[i] += (y_true & y_pred).sum()
                f1_denom[i] += y_true.sum() + y_pred.sum()
        yield pa.record_batch(
            {"id": np.arange(len(trials)), "hits": true_pos, "claims": f1_denom}
        )

    counts = _to_training_examples(df).mapInArrow(
        count_outcomes, "id long, hits long, claims long"
    )
    f1 = expr("zeroifnull(try_divide(2 * sum(hits), sum(claims)))")
    scores = dict(counts.groupBy("id").agg(f1).collect())
    return [scores.get(trial_id, 0.0) for trial_id in range(len(trials))]


def score(forest: Forest, df: DataFrame) -> DataFrame:
    """Add the `probability` of an opening and the binary `prediction`."""

    @arrow_udf("double")
    def probability(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.probabilities(features.flatten().to_numpy().reshape(-1, len(INPUTS)))
        )

    scored = df.withColumn("probability", probability(input_array()))
    return scored.withColumn("prediction", predicted_label())


def _to_training_examples(df: DataFrame) -> DataFrame:
    return df.select(*[col(name).cast("double") for name in INPUTS], LABEL, "fold")


def _to_numpy_arrays(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    *features, labels, folds = (column.to_numpy() for column in examples.columns)
    return np.column_stack(features), labels, folds
