"""End-to-end job tests that force the count-based forest training used for large tables."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from purser.operators.forest import DEFAULT_FOREST
from purser.plans import batch, models
from purser.streaming.jobs import stream_score_updates
from tests.support import (
    assert_documented_columns,
    read_submission_rows,
    to_sorted_tuples,
)
from tests.test_forest import TRUE_LABELS, assert_rule_was_learned


@pytest.fixture
def run(spark, learnable_tables, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("single examples")
    )
    for settings in (DEFAULT_FOREST, *models.SEARCH_GRID):
        monkeypatch.setitem(vars(settings), "counted_above", 0)

    def run_job(job, *output_dirs, tables=learnable_tables):
        result_df = job(spark, tables, *map(str, output_dirs))
        assert_documented_columns(job.__name__, result_df)
        return result_df

    return run_job


def test_importances_rank_predictive_features_highest(run):
    names, importances, _ = zip(*run(models.forest_feature_importance).collect())
    assert set(names[:3]) == {"sex", "title", "pclass"} and sum(
        importances
    ) == pytest.approx(1)


def test_holdout_predictions_are_accurate(run):
    rows = run(models.forest_holdout_predictions).collect()
    assert sum(row.prediction == row.survived for row in rows) > 0.88 * len(rows)


def test_complete_submission_includes_every_passenger(run):
    labels = to_sorted_tuples(run(models.write_complete_submission))
    assert [passenger_id for passenger_id, _ in labels] == sorted(TRUE_LABELS)
    assert_rule_was_learned(labels)


def test_streamed_updates_get_one_prediction_per_passenger(run, odd_tables):
    rows = run(stream_score_updates, tables=odd_tables).collect()
    assert len({row.passenger_id for row in rows}) == len(rows) > 0
    assert all(row.scorable == (row.probability is not None) for row in rows)


def test_evaluated_forest_is_accurate(run):
    (row,) = run(models.train_and_evaluate_forest).collect()
    assert row.accuracy == pytest.approx(
        (row.tn + row.tp) / (row.tn + row.fp + row.fn + row.tp)
    )
    assert min(row.accuracy, row.auc) > 0.88


def test_every_cross_validation_fold_is_accurate(run):
    folds = run(models.forest_cross_validation).collect()
    assert sum(row.held_out_rows for row in folds) == folds[0].labelled_rows
    for row in folds:
        assert row.evaluated_rows > 0.9 * row.held_out_rows and row.accuracy > 0.88


def test_parameter_search_evaluates_all_settings_on_same_rows(run):
    rows = run(models.forest_parameter_search).collect()
    assert len(rows) == 4 and len({row.evaluated_rows for row in rows}) == 1
    assert min(row.accuracy for row in rows) > 0.88


def test_submission_files_match_returned_rows(run, tmp_path):
    labels = to_sorted_tuples(run(models.score_and_write_submission, tmp_path))
    assert read_submission_rows(tmp_path / "submission") == labels
    assert_rule_was_learned(labels)


def test_feature_contributions_sum_to_probability(run):
    rows = run(models.explain_forest_predictions).collect()
    assert rows and all(
        sum(row[2:]) == pytest.approx(row.probability, abs=1e-9) for row in rows
    )


def test_baseline_comparison_group_counts_sum_to_total(run):
    rows = run(models.forest_against_baseline).collect()
    (overall,) = [row for row in rows if row.grouped_by == "all"]
    assert sum(row.evaluated_rows for row in rows) == 2 * overall.evaluated_rows
    assert overall.forest_accuracy > 0.88


def test_batch_job_writes_both_labels(run, supplied_tables, tmp_path):
    labels = to_sorted_tuples(
        run(batch.end_to_end_batch_job, tmp_path, tables=supplied_tables)
    )
    assert read_submission_rows(tmp_path / "submission") == labels and {
        label for _, label in labels
    } == {0, 1}
