"""Test streaming jobs with restarts, failures, late data and redelivered records."""

import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from purser.plans.ingest import merge_passenger_updates
from purser.sources.incremental import IncrementalTable
from purser.sources.tables import read_table
from purser.sources.versions import read_published
from purser.streaming import jobs, jobs_sql
from tests import made_up
from tests.support import assert_matches_sql, append_table_file, write_input_tables

STREAMING_JOBS = {
    jobs.stream_manifest_ingest: (
        "manifest_lines",
        jobs_sql.STREAM_MANIFEST_INGEST_SQL,
    ),
    jobs.stream_update_features: (
        "passenger_updates",
        jobs_sql.STREAM_UPDATE_FEATURES_SQL,
    ),
    jobs.stream_survival_rates: (
        "passengers_train",
        jobs_sql.STREAM_SURVIVAL_RATES_SQL,
    ),
    jobs.stream_daily_missing_audit: (
        "passenger_updates",
        jobs_sql.STREAM_DAILY_MISSING_AUDIT_SQL,
    ),
    jobs.stream_daily_model_accuracy: (
        "scored_history",
        jobs_sql.STREAM_DAILY_MODEL_ACCURACY_SQL,
    ),
}


def prepare_stream_inputs(data_dir, source_table):
    """Write all edge-case tables except `source_table`; return its rows as two shuffled batches."""
    tables = made_up.odd_tables()
    rows = tables.pop(source_table)
    write_input_tables(data_dir, tables)
    random.Random(5).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_restart_processes_only_new_data(spark, tmp_path, job):
    source_table, expected_sql = STREAMING_JOBS[job]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for batch in prepare_stream_inputs(data_dir, source_table):
        append_table_file(data_dir, source_table, batch)
        assert_matches_sql(
            job(spark, str(data_dir), output_dir), expected_sql, data_dir
        )
    assert_matches_sql(job(spark, str(data_dir), output_dir), expected_sql, data_dir)


@pytest.mark.parametrize(
    "job", [*STREAMING_JOBS, jobs.stream_score_updates, merge_passenger_updates]
)
def test_job_prints_resume_dir_before_reading_input(
    spark, tmp_path, capsys, monkeypatch, job
):
    # Unlike a streaming read, a batch read fails if the source table does not exist yet.
    monkeypatch.setattr(jobs, "stream_table", read_table)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path))
    assert capsys.readouterr().out.startswith("To resume ")


def test_default_run_resumes_from_printed_dir(spark, odd_tables, capsys):
    first_run_df = jobs.stream_survival_rates(spark, odd_tables)
    resume_dir = capsys.readouterr().out.split()[-1]
    assert (
        jobs.stream_survival_rates(spark, odd_tables, resume_dir).inputFiles()
        == first_run_df.inputFiles()
    )


def test_daily_metrics_are_published_as_single_table(
    spark, odd_tables, large_data_plans, tmp_path
):
    jobs.stream_daily_model_accuracy(spark, odd_tables, str(tmp_path))
    published_df = read_published(spark, f"{tmp_path}/daily_accuracy")
    assert_matches_sql(
        published_df, jobs_sql.STREAM_DAILY_MODEL_ACCURACY_SQL, odd_tables
    )


@pytest.mark.parametrize("was_stored", [False, True])
@pytest.mark.parametrize(
    "job", [jobs.stream_update_features, jobs.stream_daily_model_accuracy]
)
def test_failed_batch_applies_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, job, was_stored
):
    source_table, expected_sql = STREAMING_JOBS[job]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    first_batch, second_batch = prepare_stream_inputs(data_dir, source_table)
    append_table_file(data_dir, source_table, first_batch)
    job(spark, str(data_dir), output_dir)
    append_table_file(data_dir, source_table, second_batch)
    original_add = IncrementalTable.add

    def failing_add(*args):
        if was_stored:
            original_add(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(IncrementalTable, "add", failing_add)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(spark, str(data_dir), output_dir)
    append_table_file(data_dir, source_table, second_batch[:20])
    assert_matches_sql(job(spark, str(data_dir), output_dir), expected_sql, data_dir)


def test_stream_preserves_session_conf_and_leaves_no_active_queries(spark, odd_tables):
    conf_before = dict(spark.conf.getAll)
    jobs.stream_survival_rates(spark, odd_tables)
    assert dict(spark.conf.getAll) == conf_before
    assert not spark.streams.active
