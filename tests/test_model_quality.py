"""Test that model jobs meet minimum quality thresholds on the sample tables."""

from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, count
from purser.plans import models
from purser.sources.tables import read_table, read_test, read_train
from purser.streaming.jobs import stream_score_updates
from tests.support import (
    assert_documented_columns,
    assert_labels_follow_groups,
    to_sorted_tuples,
)

BOTH_MANIFESTS = """(SELECT 'train' AS dataset, * FROM passengers_train
                     UNION ALL BY NAME SELECT 'test' AS dataset, * FROM passengers_test)"""

JOBS_WITHOUT_OUTPUT_DIR = [
    models.forest_cross_validation,
    models.forest_parameter_search,
    models.train_and_evaluate_forest,
    models.forest_holdout_predictions,
    models.forest_feature_importance,
    models.score_and_write_submission,
    models.score_with_saved_forest,
    stream_score_updates,
]


@pytest.fixture(scope="module")
def run(spark, supplied_tables):
    """Return a job runner. Jobs needing no output directory run concurrently to use all cores."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(job, spark, supplied_tables)
            for job in JOBS_WITHOUT_OUTPUT_DIR
        }

    def run_job(job, output_dir=None):
        result_df = (
            job(spark, supplied_tables, str(output_dir))
            if output_dir
            else futures[job].result()
        )
        assert_documented_columns(job.__name__, result_df)
        return result_df

    return run_job


def test_forest_evaluation_meets_quality_thresholds(run):
    (summary,) = run(models.train_and_evaluate_forest).collect()
    assert summary.accuracy >= 0.7 and summary.auc >= 0.8


def test_holdout_predictions_meet_quality_thresholds(run):
    rows = run(models.forest_holdout_predictions).collect()
    negative_scores, positive_scores = (
        [row.probability for row in rows if row.survived == label] for label in (0, 1)
    )
    assert fmean(row.prediction == row.survived for row in rows) >= 0.7
    assert fmean(pos > neg for pos in positive_scores for neg in negative_scores) >= 0.8


def test_cross_validation_folds_meet_size_and_quality_thresholds(run):
    for fold in run(models.forest_cross_validation).collect():
        assert 0.28 <= fold.held_out_rows / fold.labelled_rows <= 0.39
        assert fold.accuracy >= 0.7 and fold.auc >= 0.8


def test_parameter_search_meets_quality_thresholds(run):
    rows = run(models.forest_parameter_search).collect()
    assert (
        min(row.accuracy for row in rows) >= 0.7 and max(row.auc for row in rows) >= 0.8
    )


def test_sex_and_title_have_high_feature_importance(run):
    importances = dict(
        run(models.forest_feature_importance).select("feature", "importance").collect()
    )
    assert max(importances, key=importances.get) in ("sex", "title")
    assert importances["sex"] + importances["title"] > 0.25


def test_submission_labels_follow_group_survival_rates(run, supplied_tables):
    predictions = to_sorted_tuples(run(models.score_and_write_submission))
    assert_labels_follow_groups(predictions, BOTH_MANIFESTS, supplied_tables)


def test_saved_forest_scores_approximate_group_survival_rates(
    spark, run, supplied_tables
):
    passengers_df = read_test(spark, supplied_tables)
    scored_df = run(models.score_with_saved_forest).join(passengers_df, "passenger_id")
    mean_scores_df = scored_df.groupBy("pclass", "sex").agg(
        avg("probability"), count("*").alias("rows")
    )
    survival_rates_df = (
        read_train(spark, supplied_tables).groupBy("pclass", "sex").avg("survived")
    )
    large_groups = (
        mean_scores_df.filter("rows >= 200")
        .join(survival_rates_df, ["pclass", "sex"])
        .collect()
    )
    assert large_groups and all(
        abs(mean - rate) <= 0.15 for *_, mean, _, rate in large_groups
    )


def test_streaming_scores_are_higher_for_female_passengers(spark, run, supplied_tables):
    updates_df = read_table(spark, supplied_tables, "passenger_updates").select(
        "update_id", "sex"
    )
    scored_df = run(stream_score_updates).join(updates_df.distinct(), "update_id")
    mean_scores = dict(scored_df.groupBy("sex").avg("probability").collect())
    assert mean_scores["female"] >= mean_scores["male"] + 0.25
