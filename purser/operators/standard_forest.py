"""Convert trained trees to a standard MLlib forest that plain Spark can score, save and load."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import struct

from purser.sources.files import Folder
from purser.sources.tables import create_literal_table
from purser.workspace import scratch_folder

_TREE_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}
_NODE_SCHEMA = {
    "id": "int",
    "prediction": "double",
    "impurity": "double",
    "impurityStats": "array<double>",
    "rawCount": "bigint",
    "gain": "double",
    "leftChild": "int",
    "rightChild": "int",
}
_SPLIT_SCHEMA = {
    "featureIndex": "int",
    "leftCategoriesOrThreshold": "array<double>",
    "numCategories": "int",
}


class Node(NamedTuple):
    """A tree node with per-class sample counts and, unless it is a leaf, a split.

    ``sides`` holds the left and right children. A vector goes left if the feature at index
    ``entry`` is at most ``threshold``. One-hot features have no threshold and go left when 0.
    """

    died: float
    survived: float
    sides: tuple["Node", ...] = ()
    entry: int = -1
    threshold: float | None = None
    gain: float = -1.0

    @property
    def label(self) -> float:
        """The majority class, or 0 (died) on a tie."""
        return float(self.survived > self.died)


def to_mllib_forest(
    spark: SparkSession,
    roots: Sequence[Node],
    num_features: int,
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's persistence format and load them as a random forest model."""
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(model_type: str, uid: str, params: dict) -> str:
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        header = {
            "class": class_name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        dimensions = {
            "numFeatures": num_features,
            "numClasses": 2,
            "numTrees": len(roots),
        }
        return json.dumps(
            header | dimensions | {"paramMap": params, "defaultParamMap": {}}
        )

    tree_rows, node_rows = [], []
    for tree_id, root in enumerate(roots):
        tree_rows.append(
            (
                tree_id,
                build_metadata("DecisionTree", f"{estimator.uid}_{tree_id}", {}),
                1.0,
            )
        )
        node_rows += [(tree_id, *row) for row in _rows(root, 0)]
    node_data = create_literal_table(
        spark, node_rows, {"treeID": "int"} | _NODE_SCHEMA | _SPLIT_SCHEMA
    ).select(
        "treeID",
        struct(*_NODE_SCHEMA, struct(*_SPLIT_SCHEMA).alias("split")).alias("nodeData"),
    )
    with scratch_folder(spark) as folder:
        metadata = build_metadata("RandomForest", estimator.uid, estimator_params)
        Folder(spark, folder).write_text("metadata/part-00000", metadata)
        create_literal_table(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/treesMetadata"
        )
        node_data.write.parquet(f"{folder}/data")
        return RandomForestClassificationModel.load(folder)


def _rows(node: Node, node_id: int) -> list[tuple]:
    """Flatten a subtree into MLlib node rows, assigning ids in pre-order from ``node_id``."""
    died = node.died
    survived = node.survived
    sample_count = node.died + node.survived
    impurity = 2 * died * survived / sample_count**2 if sample_count else 0.0
    node_fields = (
        node_id,
        node.label,
        impurity,
        [died, survived],
        round(sample_count),
        node.gain,
    )
    if not node.sides:
        return [(*node_fields, -1, -1, -1, [], -1)]
    left_rows = _rows(node.sides[0], node_id + 1)
    right_rows = _rows(node.sides[1], node_id + 1 + len(left_rows))
    split = ([0.0], 2) if node.threshold is None else ([node.threshold], -1)
    return [
        (*node_fields, node_id + 1, node_id + 1 + len(left_rows), node.entry, *split),
        *left_rows,
        *right_rows,
    ]
