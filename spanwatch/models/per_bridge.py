"""Train and apply one classifier per bridge, with each model stored as a table row.

A bridge has at most one feature row per 15 minutes (about 35,000 a year), regardless of traffic.
Each model is therefore fitted in a single task, with bridges distributed across the cluster.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from spanwatch.models.classifier import (
    DEFAULT_SETTINGS,
    INPUTS,
    ClassifierSettings,
    predicted_label,
)
from spanwatch.models.small_fits import MAX_FIT_ROWS, FOREST_COLUMNS, Forest, fit_forest
from spanwatch.models.splits import uniform_draw
from spanwatch.operators.rows import top_n_per_group
from spanwatch.schemas import DOUBLE, INT, LABEL, LONG, SLOT_KEY, build_schema
from spanwatch.session import distribute_package, get_shuffle_partitions

# If all training rows share one label, it is stored in `only_label` and the forest has no trees.
BRIDGE_MODEL_SCHEMA = build_schema(
    bridge_id=LONG, train_rows=LONG, only_label=INT, **FOREST_COLUMNS
)


def fit_each_bridge(
    df: DataFrame,
    settings: ClassifierSettings = DEFAULT_SETTINGS,
    fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit one model per bridge on up to `fit_rows` random rows, as `BRIDGE_MODEL_SCHEMA` rows."""
    distribute_package(df.sparkSession)

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("time")
        labels = group[LABEL].to_numpy()
        only_label = labels[0] if labels.min() == labels.max() else None
        params = (
            asdict(settings) if only_label is None else asdict(settings) | {"rounds": 0}
        )
        return pa.table(
            {
                "bridge_id": group["bridge_id"][:1],
                "train_rows": [len(group)],
                "only_label": pa.array([only_label], pa.int32()),
                **fit_forest(_to_feature_matrix(group), labels, **params).as_columns(),
            }
        )

    examples_df = _repartition_by_bridge(df.select(*SLOT_KEY, LABEL, *INPUTS))
    order_by = [uniform_draw("fit", *SLOT_KEY), col("time")]
    sample_df = top_n_per_group(examples_df, ["bridge_id"], order_by, fit_rows)
    return sample_df.groupBy("bridge_id").applyInArrow(fit_group, BRIDGE_MODEL_SCHEMA)


def score_each_bridge(
    df: DataFrame, models_df: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Score rows with their bridge's model, returning `keep_cols`, `probability` and `prediction`.

    A bridge without a model gets probability 0. A task scores at most one bridge-year at a time.
    """
    distribute_package(df.sparkSession)

    def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
        only_label = model["only_label"][0].as_py() if len(model) else 0
        if only_label is None:
            probability = Forest.of_row(model, 0).probabilities(
                _to_feature_matrix(group)
            )
        else:
            probability = np.full(len(group), float(only_label))
        return group.select(keep_cols).append_column(
            "probability", pa.array(probability)
        )

    group_keys = ["bridge_id", "_year"]
    year_col = year("time").alias("_year")
    examples_df = df.select(
        *dict.fromkeys(["bridge_id", *keep_cols, *INPUTS]), year_col
    )
    bridge_years_df = df.select("bridge_id", year("time")).toDF(*group_keys).distinct()
    yearly_models_df = models_df.join(bridge_years_df, "bridge_id")
    output_schema = build_schema(
        **{name: df.schema[name].dataType for name in keep_cols}, probability=DOUBLE
    )
    cogrouped = examples_df.groupBy(*group_keys).cogroup(
        yearly_models_df.groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(score_group, output_schema).withColumn(
        "prediction", predicted_label()
    )


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in INPUTS]).astype(
        float, copy=False
    )


def _repartition_by_bridge(df: DataFrame) -> DataFrame:
    """Repartition with an explicit count, since coalescing would slow the CPU-heavy fitting."""
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, "bridge_id")
