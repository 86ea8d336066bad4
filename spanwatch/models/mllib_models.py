"""Convert trained ensembles to native MLlib models for scoring, saving and loading."""

import json
import math
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spanwatch.models.large_fits import BoostedEnsemble, Tree
from spanwatch.session import get_shared_dir, create_local_df

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""
_TREE_SCHEMA = "treeID int, metadata string, weights double"


def to_mllib_model(
    spark: SparkSession, ensemble: BoostedEnsemble, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Write the ensemble and estimator params in MLlib's format, then load them as a model."""
    model_dir = f"{get_shared_dir(spark)}/trees-{uuid.uuid4().hex}"

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {"timestamp": 0, "sparkVersion": spark.version, "uid": estimator.uid}
        param_maps = {"paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **header,
                **param_maps,
                **extra,
            }
        )

    def write_rows(
        subdir: str, file_format: str, rows: list[tuple], schema: str
    ) -> None:
        df = create_local_df(spark, rows, StructType.fromDDL(schema))
        df.coalesce(1).write.save(f"{model_dir}/{subdir}", file_format)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": len(ensemble.borders), "numTrees": len(ensemble.trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    trees = list(enumerate(ensemble.trees))
    nodes = [
        (tree_id, node)
        for tree_id, tree in trees
        for node in _iter_node_rows(tree, ensemble.borders)
    ]
    write_rows("metadata", "text", [(model_metadata,)], "value string")
    write_rows(
        "treesMetadata",
        "parquet",
        [(tree_id, tree_metadata, tree.step) for tree_id, tree in trees],
        _TREE_SCHEMA,
    )
    write_rows("data", "parquet", nodes, _NODE_SCHEMA)
    return GBTClassificationModel.load(model_dir)


def _iter_node_rows(tree: Tree, borders: list[np.ndarray]) -> Iterator[tuple]:
    """Yield an MLlib node record for each non-empty node.

    Variance and row count are placeholders, as neither scoring nor feature importance uses them.
    """
    queue, means = [0], tree.means
    for node_id, heap_index in enumerate(queue):
        stats = tree.loads[heap_index]
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if heap_index < len(tree.gains) and tree.gains[heap_index] > 0:
            feature_index = int(tree.inputs[heap_index])
            split = (
                feature_index,
                [borders[feature_index][tree.last_bins[heap_index]]],
                -1,
            )
            split_fields = (tree.gains[heap_index], len(queue), len(queue) + 1, split)
            queue += [2 * heap_index + 1, 2 * heap_index + 2]
        yield node_id, means[heap_index], math.nan, [
            stats.imag,
            stats.real,
            math.nan,
        ], 0, *split_fields
