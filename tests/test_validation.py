"""Test random forest validation on held-out passengers whose labels follow a known rule 95% of the time."""

import pytest
from pyspark.sql.functions import lit
from purser.operators.evaluation import METRICS
from purser.operators.features import NUMERIC_FEATURES
from purser.operators.forest import ForestSettings
from purser.plans import models
from purser.plans.features_sql import PASSENGER_FEATURES_SQL
from purser.plans.scores_sql import CONFUSION_MATRIX_SQL, EVALUATION_REPORT_SQL
from purser.sources.tables import read_train
from tests.support import assert_documented_columns, to_sorted_tuples, run_sql

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=10, max_depth=4)


@pytest.fixture(scope="module")
def labelled(spark, learnable_tables):
    return read_train(spark, learnable_tables)


@pytest.fixture(scope="module")
def usable_ids(learnable_tables):
    rows = run_sql(PASSENGER_FEATURES_SQL, learnable_tables).to_pylist()
    return [
        row["passenger_id"]
        for row in rows
        if None not in map(row.get, ("survived", *NUMERIC_FEATURES))
    ]


@pytest.fixture(scope="module")
def holdout(spark, learnable_tables):
    return models.forest_holdout_predictions(spark, learnable_tables).checkpoint()


@pytest.fixture(scope="module")
def holdout_quality(holdout, learnable_tables):
    """Return the evaluated row count and the five metrics for the holdout predictions, computed in SQL."""
    scored_history_df = holdout.withColumn("model_name", lit("forest"))
    return to_sorted_tuples(
        run_sql(
            EVALUATION_REPORT_SQL, learnable_tables, scored_history=scored_history_df
        )
    )[0][1:]


def test_cross_validation_holds_out_each_labelled_row_once(
    spark, learnable_tables, labelled
):
    folds = models.forest_cross_validation(spark, learnable_tables).collect()
    labelled_count = labelled.dropna(subset="survived").count()
    assert [row[:2] for row in folds] == [(fold, labelled_count) for fold in (1, 2, 3)]
    assert sum(row.held_out_rows for row in folds) == labelled_count
    for row in folds:
        assert 0.9 * row.held_out_rows < row.evaluated_rows <= row.held_out_rows
        assert min(row[metric] for metric in METRICS) > 0.88


def test_parameter_search_selects_smallest_model_with_best_accuracy(
    spark, learnable_tables, holdout_quality
):
    rows = models.forest_parameter_search(spark, learnable_tables).collect()
    assert [row[:2] for row in rows] == [(20, 5), (20, 10), (100, 5), (100, 10)]
    assert {row.evaluated_rows for row in rows} == {holdout_quality[0]}
    assert rows[-1][2:-1] == pytest.approx(holdout_quality)
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.accuracy)
    ]


def test_feature_elimination_baseline_matches_holdout_metrics(
    spark, learnable_tables, holdout_quality
):
    steps_df = models.backward_feature_elimination(spark, learnable_tables)
    assert_documented_columns("backward_feature_elimination", steps_df)
    first, *_, last = steps_df.collect()
    assert (first.step, first.dropped_feature, first.feature_count) == (0, None, 13)
    assert tuple(first[metric] for metric in METRICS) == pytest.approx(
        holdout_quality[1:]
    )
    assert not last.is_selected
