"""Tests for forest training, persistence and scoring on passengers labelled by a known rule."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, greatest, lit, nullif, spark_partition_id
from purser.operators.classifier import TrainingSet
from purser.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_features,
    filter_valid_examples,
)
from purser.operators.fills import FillValues
from purser.operators.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    get_feature_importances,
)
from purser.plans import models
from purser.plans.features_sql import UNSCORABLE_PASSENGERS_SQL
from purser.plans.models_sql import GROUP_MAJORITY_BASELINE_SQL
from tests import made_up
from tests.support import read_submission_rows, to_sorted_tuples, run_sql

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=10, max_depth=5)

TRUE_LABELS = {
    passenger["passenger_id"]: made_up.is_likely_survivor(passenger)
    for passenger in made_up.learnable_tables()["passengers_test"]
}


@pytest.fixture(scope="module")
def unscorable(learnable_tables):
    return {
        row[0]
        for row in to_sorted_tuples(
            run_sql(UNSCORABLE_PASSENGERS_SQL, learnable_tables)
        )
    }


def assert_rule_was_learned(labels):
    assert sum(
        label == TRUE_LABELS[passenger_id] for passenger_id, label in labels
    ) >= 0.95 * len(labels)


def test_submission_includes_every_scorable_passenger(
    spark, learnable_tables, unscorable, tmp_path, capsys
):
    labels = to_sorted_tuples(
        models.score_and_write_submission(spark, learnable_tables, str(tmp_path))
    )
    assert len(unscorable) >= 2
    assert [passenger_id for passenger_id, _ in labels] == sorted(
        TRUE_LABELS.keys() - unscorable
    )
    assert read_submission_rows(tmp_path / "submission") == labels
    assert_rule_was_learned(labels)
    assert "predicted_survived | predicted_died | total" in capsys.readouterr().out


def test_complete_submission_falls_back_to_baseline(
    spark, learnable_tables, unscorable
):
    labels = to_sorted_tuples(models.write_complete_submission(spark, learnable_tables))
    baseline = to_sorted_tuples(run_sql(GROUP_MAJORITY_BASELINE_SQL, learnable_tables))
    assert [passenger_id for passenger_id, _ in labels] == sorted(TRUE_LABELS)
    assert {
        (passenger_id, label)
        for passenger_id, _, label in baseline
        if passenger_id in unscorable
    } <= set(labels)
    assert_rule_was_learned(labels)


def test_saved_forest_votes_sum_to_tree_count(spark, learnable_tables, unscorable):
    rows = models.score_with_saved_forest(spark, learnable_tables).collect()
    assert sorted(row.passenger_id for row in rows) == sorted(
        TRUE_LABELS.keys() - unscorable
    )
    for _, died_votes, survived_votes, probability, prediction in rows:
        assert min(
            died_votes, survived_votes
        ) >= 0 and died_votes + survived_votes == pytest.approx(100)
        assert (probability, prediction) == (
            survived_votes / 100,
            survived_votes > died_votes,
        )
    assert_rule_was_learned([(row.passenger_id, row.prediction) for row in rows])


def test_importances_rank_predictive_features_highest(spark, learnable_tables):
    names, importances, ranks = zip(
        *models.forest_feature_importance(spark, learnable_tables).collect()
    )
    assert sorted(names) == sorted(CATEGORICAL_FEATURES + NUMERIC_FEATURES)
    assert set(names[:3]) == {"sex", "title", "pclass"}
    assert ranks == tuple(range(1, 14)) and list(importances) == sorted(
        importances, reverse=True
    )
    assert sum(importances) == pytest.approx(1)


def make_similar_passengers(spark, count, **overrides):
    """Generate passengers that differ only in the overridden columns, which may reference ``id``."""
    defaults = {
        "survived": 0,
        "pclass": 3,
        "full_name": "Ash, Mr. Bo",
        "sex": "male",
        "age": 30.0,
    }
    defaults |= {
        "sibsp": 0,
        "parch": 0,
        "ticket": "1",
        "fare": 8.0,
        "cabin": "",
        "embarked": "S",
    }
    columns = {name: lit(value) for name, value in defaults.items()} | overrides
    return (
        spark.range(count).withColumns(columns).withColumnRenamed("id", "passenger_id")
    )


def test_each_valid_row_is_one_example_and_duplicates_spread_across_partitions(spark):
    row_id = col("id")
    fare = greatest(row_id, lit(20_000.0))
    survived = nullif(row_id % 3, lit(2)).cast("int")
    passengers_df = make_similar_passengers(spark, 45_000, fare=fare, survived=survived)
    features_df = build_features(passengers_df, FillValues.learn(passengers_df))
    examples_df = TrainingSet.of(features_df).examples
    assert examples_df.count() == 30_000
    assert examples_df.exceptAll(
        filter_valid_examples(features_df).select(examples_df.columns)
    ).isEmpty()
    partition_sizes = examples_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 8_000
    assert not DEFAULT_FOREST.estimator().isSet("weightCol")


def test_duplicate_examples_are_encoded_once_and_all_passed_to_estimator(
    spark, monkeypatch
):
    passengers_df = make_similar_passengers(
        spark, 3_000, survived=(col("id") < 500).cast("int")
    )
    training_set = TrainingSet.of(
        build_features(passengers_df, FillValues.learn(passengers_df))
    )
    row_counts = {}

    def record_row_count(stage_class, method_name):
        original_method = getattr(stage_class, method_name)

        def spy(self, df):
            row_counts[method_name] = df.count()
            return original_method(self, df)

        monkeypatch.setattr(stage_class, method_name, spy)

    record_row_count(VectorAssembler, "transform")
    record_row_count(type(SMALL_FOREST_SETTINGS.estimator()), "fit")
    training_set.fit(SMALL_FOREST_SETTINGS)
    assert row_counts == {"transform": 4, "fit": 3_000}
