"""Tests for count-based forest training against MLlib and expected bootstrap statistics."""

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import replace
from statistics import fmean, variance

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, pmod, when

from purser.operators.cells import Cells
from purser.operators.classifier import Classifier, TrainingSet
from purser.operators.features import NUMERIC_FEATURES
from purser.operators.forest import (
    ForestSettings,
    get_feature_importances,
    build_node_table,
)
from tests.support import get_physical_plan, to_sorted_tuples

COUNT_BASED_SETTINGS = ForestSettings(num_trees=10, max_depth=4, counted_above=0)


class NoBootstrapSettings(ForestSettings):
    def estimator(self):
        return super().estimator().setBootstrap(False)


def make_features_df(spark, count, **overrides):
    """Generate synthetic features with a label that depends on sex, class, fare and noise."""

    def choose_by_hash(salt, *values):
        return get(lit(list(values)), pmod(F.hash("id", lit(salt)), lit(len(values))))

    features = {
        "sex": choose_by_hash(1, "male", "male", "female", ""),
        "embarked": choose_by_hash(2, "S", "S", "C", "Q", None),
        "title": choose_by_hash(3, "Mr", "Mrs", "Miss"),
        "age_group": lit("Adult"),
        "fare_group": lit(None).cast("string"),
        "deck": choose_by_hash(4, "A", "B", "C"),
        "pclass": choose_by_hash(5, 1, 2, 3),
        "age": choose_by_hash(6, *map(float, range(-1, 60, 2))),
        "sibsp": choose_by_hash(7, 0, 0, 1, 4),
        "parch": lit(0),
        "fare": choose_by_hash(8, 0.0, 8.0, 13.0, 13.0, 26.0, 512.0),
        "family_size": choose_by_hash(9, 1, 2, 5),
        "is_alone": choose_by_hash(10, 0, 1),
    }
    survival_boost = 4 * (col("sex") == "female").cast("int") + 2 * (
        col("fare") > 10
    ).cast("int")
    survived = (
        choose_by_hash(11, *range(11)) < 4 + survival_boost - col("pclass")
    ).cast("int")
    df = spark.range(count).withColumns(features).withColumn("survived", survived)
    return df.withColumns(overrides)


@pytest.fixture(scope="module")
def features(spark):
    return make_features_df(spark, 6_000)


@pytest.fixture(scope="module")
def training(features):
    return TrainingSet.of(features)


@pytest.fixture(scope="module")
def forest(training):
    return training.fit(COUNT_BASED_SETTINGS)


def test_large_training_set_bootstraps_all_examples_from_counts(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("single examples")
    )
    num_rows = 300_000
    large_df = make_features_df(
        spark, num_rows, **dict.fromkeys(NUMERIC_FEATURES, lit(1))
    )
    forest = TrainingSet.of(large_df).fit(ForestSettings(num_trees=200, max_depth=0))
    tree_rates = [
        node.survival_share for node in build_node_table(spark, forest).collect()
    ]
    (survival_rate,) = large_df.agg(avg("survived")).first()
    # Sampling a cell's examples as one block would inflate this variance a thousandfold.
    expected_variance = survival_rate * (1 - survival_rate) / num_rows
    assert len(tree_rates) == 200 and variance(tree_rates) == pytest.approx(
        expected_variance, rel=0.3
    )
    assert fmean(tree_rates) == pytest.approx(
        survival_rate, abs=4 * math.sqrt(expected_variance / 200)
    )


def test_tree_matches_mllib_without_bootstrap(spark, features, training):
    settings = NoBootstrapSettings(num_trees=1, max_depth=7)
    mllib_model, count_based_model = (
        training.fit(replace(settings, counted_above=n)) for n in (math.inf, 0)
    )
    assert count_based_model.entries() == mllib_model.entries()
    nodes = to_sorted_tuples(build_node_table(spark, count_based_model))
    assert len(nodes) > 50 and nodes == to_sorted_tuples(
        build_node_table(spark, mllib_model)
    )
    assert to_sorted_tuples(
        count_based_model.score(features, ["id"])
    ) == to_sorted_tuples(mllib_model.score(features, ["id"]))
    assert get_feature_importances(count_based_model) == pytest.approx(
        get_feature_importances(mllib_model)
    )


def test_forest_is_deterministic_across_query_plans(
    spark, features, forest, large_data_plans
):
    refitted = TrainingSet.of(features.repartition(5)).fit(COUNT_BASED_SETTINGS)
    assert to_sorted_tuples(build_node_table(spark, refitted)) == to_sorted_tuples(
        build_node_table(spark, forest)
    )


def test_saved_forest_loads_and_scores_as_standard_pipeline_model(
    features, forest, tmp_path
):
    forest.pipeline.save(f"{tmp_path}/pipeline")
    scored_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(features)
    probabilities = {
        row_id: vector[1]
        for row_id, vector in scored_df.select("id", "probability").collect()
    }
    expected_df = forest.score(features, ["id"]).select("id", "probability")
    assert probabilities == pytest.approx(dict(expected_df.collect()))


@pytest.mark.parametrize("rows, outcome", [(1, 1), (50, 0)])
def test_single_class_produces_root_only_trees(spark, rows, outcome):
    forest = TrainingSet.of(make_features_df(spark, rows, survived=lit(outcome))).fit(
        COUNT_BASED_SETTINGS
    )
    assert forest.predictor.totalNumNodes == COUNT_BASED_SETTINGS.num_trees
    assert set(get_feature_importances(forest).values()) == {0}


def test_bin_counts_match_thresholds(spark):
    row_id = col("id")
    edge_values = [
        -math.inf,
        -1.0,
        -0.0,
        0.0,
        5e-324,
        1.0,
        math.nextafter(1, 2),
        1e308,
        1.7e308,
        math.inf,
    ]
    age = get(lit(edge_values), (row_id % len(edge_values)).cast("int"))
    fare = when(row_id < 100, 8.0).when(row_id < 5_000, 13.0).otherwise(row_id / 7)
    features = make_features_df(spark, 20_000, age=age, fare=fare)
    cells = Cells.of(TrainingSet.of(features).counted, 32)
    assert len(cells.thresholds["age"]) == len(set(edge_values)) - 1
    assert len(cells.thresholds["fare"]) == 31 and cells.thresholds["fare"][0] == 10.5
    for name in ("age", "fare", "parch"):
        values = features.select(name).toArrow()[name].to_pylist()
        expected = Counter(
            bisect_left(cells.thresholds[name], value) for value in values
        )
        assert dict(cells.table.groupBy(name).sum("examples").collect()) == expected


def test_dropping_features_reuses_cell_counts(training, forest, monkeypatch):
    monkeypatch.setattr(Cells, "__init__", lambda *_: pytest.fail("counted again"))
    ablated_forest = training.without("sex").without("fare").fit(COUNT_BASED_SETTINGS)
    expected_entries = [
        entry for entry in forest.entries() if entry[0] not in ("sex", "fare")
    ]
    assert ablated_forest.entries() == expected_entries
    assert [
        next(iter(get_feature_importances(model))) for model in (forest, ablated_forest)
    ] == ["sex", "pclass"]


def test_holdout_rows_are_scored_once_per_cell_with_exact_metrics(
    spark, forest, monkeypatch
):
    row_id = col("id")
    fare = when(row_id < 10, math.nan).when(row_id >= 20, row_id % 400 / 4)
    constant_features = {
        name: lit(1) for name in NUMERIC_FEATURES if name not in ("pclass", "fare")
    }
    holdout_df = make_features_df(spark, 20_000, fare=fare, **constant_features)
    row_counts, original_score = [], Classifier.score

    def score_spy(self, df, keep):
        row_counts.append(df.count())
        return original_score(self, df, keep)

    monkeypatch.setattr(Classifier, "score", score_spy)
    metrics = forest.evaluate(holdout_df)
    assert metrics == Classifier(forest.pipeline).evaluate(holdout_df)
    assert metrics.evaluated_rows == 19_980 and row_counts[0] < row_counts[1] / 4


def test_scoring_sorts_by_features_without_a_shuffle(features, forest):
    plan = get_physical_plan(forest.score(features, ["id"]))
    assert "Sort [sex" in plan and "Exchange" not in plan
