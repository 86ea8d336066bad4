"""Discretize features into the same bins as MLlib's trees, using one byte per value."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from spanwatch.models.small_fits import BINS
from spanwatch.schemas import LABEL
from spanwatch.session import distribute_package

# Sample size and sampling seed that MLlib uses to compute bin borders when its own seed is 0.
_BORDER_SAMPLE_ROWS = 10_000
_BORDER_SAMPLE_SEED = 520_798_028


def compute_bin_borders(
    examples_df: DataFrame, row_count: int, total_weight: float
) -> list[np.ndarray]:
    """Compute upper bin borders for each feature in `_inputs`, given the sum of `_weight`."""
    spark = examples_df.sparkSession
    fraction = min(_BORDER_SAMPLE_ROWS / row_count, 1.0)
    # Only the JVM's RDD sampler picks the same rows as MLlib.
    jdf = examples_df.select("_inputs", "_weight")._jdf
    sampled = jdf.javaRDD().sample(False, fraction, _BORDER_SAMPLE_SEED)
    sampled = DataFrame(
        jdf.sparkSession().createDataFrame(sampled, jdf.schema()), spark
    )
    table = sampled.toArrow()
    features = _to_matrix(table["_inputs"].combine_chunks())
    weights = table["_weight"].to_numpy()
    return [
        _compute_feature_borders(values, weights, fraction * total_weight)
        for values in features.T
    ]


def pack_binned_rows(
    examples_df: DataFrame,
    conditions: Sequence[Column],
    row_counts: Sequence[int],
    borders: Sequence[list[np.ndarray]],
    num_partitions: int,
) -> DataFrame:
    """Bin each fit's rows and serialize them to `packed` chunks: each row's bins, then its label.

    The fits are concatenated and split into `num_partitions` equal ranges, so each partition
    holds only a few fits.
    """
    distribute_package(examples_df.sparkSession)
    fit_offsets = np.cumsum([0, *row_counts]) / sum(row_counts) * num_partitions

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _to_matrix(batch["_inputs"])
            labels = batch[LABEL].to_numpy(zero_copy_only=False)
            for fit_no, mask in enumerate(_to_matrix(batch["fits"]).T):
                if mask.any():
                    rows = _bin_rows(features[mask], labels[mask], borders[fit_no])
                    positions = np.linspace(
                        fit_offsets[fit_no], fit_offsets[fit_no + 1], len(rows), False
                    )
                    partition_ids, starts = np.unique(
                        positions.astype(np.int32), return_index=True
                    )
                    chunks = [chunk.tobytes() for chunk in np.split(rows, starts[1:])]
                    fit_nos = [fit_no] * len(chunks)
                    yield pa.record_batch(
                        {"task": partition_ids, "fit_no": fit_nos, "packed": chunks}
                    )

    fit_flags = array(*[condition.eqNullSafe(True) for condition in conditions]).alias(
        "fits"
    )
    flagged_df = examples_df.select("_inputs", LABEL, fit_flags)
    packed_df = flagged_df.mapInArrow(
        pack_batches, "task int, fit_no long, packed binary"
    )
    return packed_df.repartitionById(num_partitions, "task").drop("task")


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _bin_rows(
    features: np.ndarray, labels: np.ndarray, borders: list[np.ndarray]
) -> np.ndarray:
    if not (np.isfinite(features).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError("Model inputs must be finite, and labels 0 or 1")
    return np.array([*map(np.searchsorted, borders, features.T), labels], np.uint8).T


def _compute_feature_borders(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Choose borders at midpoints between values. Zero gets any remaining expected weight."""
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[values != 0])
    if (zero_weight := expected_weight - value_weights.sum()) > 100 * len(
        inverse
    ) * np.finfo(float).eps:
        index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, index, 0)
        value_weights = np.insert(value_weights, index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    borders = []
    target_weight = expected_weight / BINS
    cum_weights = value_weights.cumsum().tolist()
    for border, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            borders.append(border)
            target_weight += expected_weight / BINS
    return np.array(borders)
