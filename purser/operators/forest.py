"""Random forest settings, tree export, feature importances and prediction explanations."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from statistics import fmean
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from purser.operators.classifier import Classifier
from purser.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from purser.operators.tree_paths import Tree, average_leaf_values
from purser.sources.tables import create_literal_table
from purser.workspace import scratch_folder

FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

_NODE_COLUMNS = {
    "tree_no": "int",
    "node_id": "int",
    "feature": "string",
    "category": "string",
    "threshold": "double",
    "survival_share": "double",
}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and seed.

    With more than ``counted_above`` examples, the forest is trained on aggregated counts. This uses
    every example and the same rules, but different random draws. Use ``math.inf`` to always train
    with MLlib.
    """

    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    seed: int = 42
    counted_above: float = 250_000

    scales_numbers: ClassVar[bool] = False

    def estimator(self) -> RandomForestClassifier:
        """Create the MLlib estimator, which bins numeric features and bootstraps row by row."""
        return RandomForestClassifier(
            labelCol="survived",
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
            cacheNodeIds=True,
        )


DEFAULT_FOREST = ForestSettings()


class _Node(NamedTuple):
    """A row of ``build_node_table``, plus the feature contributions accumulated from the root."""

    tree_no: int
    node_id: int
    feature: str | None
    category: str | None
    threshold: float | None
    survival_share: float
    credits: dict[str, float]


def get_feature_importances(forest: Classifier) -> dict[str, float]:
    """Return impurity-based feature importances in descending order, breaking ties by name."""
    values_by_feature = {feature: [] for feature in FEATURES}
    for (feature, _), importance in zip(
        forest.entries(), forest.predictor.featureImportances.toArray()
    ):
        values_by_feature[feature].append(importance)
    importances = {
        feature: math.fsum(values) for feature, values in values_by_feature.items()
    }
    return dict(sorted(importances.items(), key=lambda item: (-item[1], item[0])))


def build_node_table(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Build a table of all tree nodes, using the original feature names and units.

    Trees and roots are numbered from 1. Node n routes rows whose feature equals its category, or
    is at most its threshold, to node 2n and all others to 2n + 1; a leaf has no split. The forest's
    probability is the mean ``survival_share`` of the leaves that a row reaches.
    """
    return create_literal_table(spark, _nodes(spark, forest), _NODE_COLUMNS)


def explain(forest: Classifier, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each scorable row's probability into ``base_rate`` and ``{feature}_effect`` terms.

    Each split on a decision path attributes the change in survival rate to the split feature.
    Contributions are computed once per leaf and aggregated over the leaves reached by each cell,
    or by each row if the forest has no cells. ``keys`` must uniquely identify a row.
    """
    return forest.per_cell(partial(_explain_rows, forest), features, keys)


def _explain_rows(
    forest: Classifier, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    category_codes = {}
    for feature, category in forest.entries():
        feature_codes = category_codes.setdefault(feature, {})
        feature_codes[category] = len(feature_codes)
    base_rates, trees = [], []
    for _, nodes in groupby(
        _nodes(features.sparkSession, forest), lambda node: node.tree_no
    ):
        nodes = list(nodes)
        base_rates.append(nodes[0].survival_share)
        trees.append(_build_contribution_tree(nodes, category_codes))
    input_cols = [
        name if name in NUMERIC_FEATURES else f"{name}_index" for name in category_codes
    ]
    effect_cols = [f"{feature}_effect" for feature in FEATURES]
    return (
        forest.score(features, list(dict.fromkeys([*keys, *input_cols])))
        .withColumn("_credits", average_leaf_values(trees, input_cols, effect_cols))
        .groupBy(*keys, "probability")
        .agg(*[avg(f"_credits.{name}").alias(name) for name in effect_cols])
        .select(
            *keys,
            "probability",
            lit(fmean(base_rates)).alias("base_rate"),
            *effect_cols,
        )
    )


def _build_contribution_tree(
    nodes: Sequence[_Node], category_codes: dict[str, dict[str | None, int]]
) -> Tree:
    """Encode one tree's splits and feature contributions as arrays.

    The tree expects one input column per feature, holding its numeric value or category code.
    """
    features = list(category_codes)
    index_by_id = {node.node_id: index for index, node in enumerate(nodes)}
    node_records = []
    for index, node in enumerate(nodes):
        feature_index = 0
        bounds = (0.0, 0.0)
        children = (index, index)
        if node.feature:
            feature_index = features.index(node.feature)
            code = category_codes[node.feature][node.category]
            bounds = (
                (-math.inf, node.threshold)
                if node.feature in NUMERIC_FEATURES
                else (code, code)
            )
            children = index_by_id[2 * node.node_id], index_by_id[2 * node.node_id + 1]
        node_records.append(
            (feature_index, *bounds, children, list(node.credits.values()))
        )
    return Tree(max(index_by_id).bit_length() - 1, *map(np.array, zip(*node_records)))


def _nodes(spark: SparkSession, forest: Classifier) -> Iterator[_Node]:
    """Yield nodes from the serialized model in MLlib's order: tree by tree, depth first."""
    with scratch_folder(spark) as temp_dir:
        forest.predictor.save(f"{temp_dir}/trees")
        node_data = spark.read.parquet(f"{temp_dir}/trees/data").select(
            "treeID", "nodeData.id", "nodeData.impurityStats", "nodeData.split.*"
        )
        node_data = (
            node_data.withColumn("is_leaf", col("featureIndex") < 0)
            .toArrow()
            .to_pylist()
        )
    vector_entries, stack = forest.entries(), []
    for row in sorted(node_data, key=itemgetter("treeID", "id")):
        died, survived = row["impurityStats"]
        survival_rate = survived / (died + survived) if survived else 0.0
        node_id, parent = stack.pop() if stack else (1, None)
        contributions = dict(parent.credits) if parent else dict.fromkeys(FEATURES, 0.0)
        if parent:
            contributions[parent.feature] += survival_rate - parent.survival_share
        feature, category = (
            (None, None) if row["is_leaf"] else vector_entries[row["featureIndex"]]
        )
        split = row["leftCategoriesOrThreshold"]
        threshold = split[0] if feature in NUMERIC_FEATURES else None
        node = _Node(
            row["treeID"] + 1,
            node_id,
            feature,
            category,
            threshold,
            survival_rate,
            contributions,
        )
        if feature:
            left_matches = feature in NUMERIC_FEATURES or split == [1.0]
            stack += [
                (2 * node_id + left_matches, node),
                (2 * node_id + (not left_matches), node),
            ]
        yield node
