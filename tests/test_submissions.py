"""Test that reruns, even after an interruption, leave one CSV submission at the same path."""

import pytest

from purser.plans.batch import end_to_end_batch_job
from purser.plans.models import score_and_write_submission, write_complete_submission
from purser.plans.scores import export_submission_files
from purser.schemas import MANIFEST_SCHEMAS
from purser.settings import LINES_PER_FILE
from tests import made_up
from tests.support import (
    read_submission_rows,
    write_input_tables,
    parse_printed_table,
    to_sorted_tuples,
)

WRITERS = {
    end_to_end_batch_job: "submission",
    score_and_write_submission: "submission",
    write_complete_submission: "complete_submission",
    export_submission_files: "submissions",
}


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory):
    tables = made_up.odd_tables()
    tables["passengers_train"] = tables["passengers_train"][:30]
    files = {}
    for dataset, header in {
        "train": made_up.TRAIN_HEADER,
        "test": made_up.TEST_HEADER,
    }.items():
        rows = [
            map(row.get, MANIFEST_SCHEMAS[dataset])
            for row in tables[f"passengers_{dataset}"]
        ]
        lines = [",".join(str(value).replace(",", "") for value in row) for row in rows]
        files[dataset, dataset] = [header, *lines]
    tables["manifest_lines"] = made_up.manifest_lines(files)
    return write_input_tables(tmp_path_factory.mktemp("small"), tables)


def read_all_csv_rows(root_dir):
    csv_dirs = {path.parent for path in root_dir.rglob("*.csv")}
    return sorted(row for csv_dir in csv_dirs for row in read_submission_rows(csv_dir))


def test_prints_twenty_lowest_ids_and_prediction_counts(spark, small_tables, capsys):
    predictions = to_sorted_tuples(score_and_write_submission(spark, small_tables))
    output = capsys.readouterr().out
    survivor_count = sum(label for _, label in predictions)
    assert [
        tuple(map(int, row)) for row in parse_printed_table(output, "Submission")
    ] == predictions[:20]
    expected_counts = [
        survivor_count,
        len(predictions) - survivor_count,
        len(predictions),
    ]
    assert parse_printed_table(output, "Predictions") == [
        list(map(str, expected_counts))
    ]
