"""Tests for job file I/O: manifests, quarantined lines, fill values and submissions."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from purser.operators.features import build_features
from purser.operators.fills import FillValues
from purser.operators.line_checks import get_valid_rows
from purser.plans import ingest
from purser.plans.features_sql import features_sql
from purser.plans.fills import fit_fill_statistics
from purser.plans.scores import export_submission_files
from purser.settings import PIECE_BYTES
from purser.sources.tables import read_test
from purser.sources.versions import read_published
from purser.streaming.jobs import stream_manifest_ingest
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_input_tables,
    to_sorted_tuples,
)


@pytest.mark.parametrize("delivered", ["train", "test"])
def test_load_fails_when_either_manifest_is_missing(spark, tmp_path, delivered):
    lines = [
        row
        for row in made_up.odd_tables()["manifest_lines"]
        if row["dataset"] == delivered
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.load_manifest_files(
            spark, write_input_tables(tmp_path, {"manifest_lines": lines})
        )


def test_stored_valid_lines_match_loaded_rows(spark, odd_tables, tmp_path):
    quarantine_df = ingest.validate_manifest_lines(spark, odd_tables, str(tmp_path))
    invalid_ids = {row.line_id for row in quarantine_df.collect()}
    valid_lines = [
        row
        for row in made_up.odd_tables()["manifest_lines"]
        if row["line_id"] not in invalid_ids
    ]
    loaded_df = ingest.load_manifest_files(
        spark, write_input_tables(tmp_path, {"manifest_lines": valid_lines})
    )
    for dataset in ("train", "test"):
        stored_df = get_valid_rows(read_published(spark, f"{tmp_path}/lines"), dataset)
        assert not stored_df.isEmpty()
        assert_rows_equal(
            stored_df,
            to_sorted_tuples(
                loaded_df.filter(loaded_df.dataset == dataset).select(stored_df.columns)
            ),
        )


def test_load_validation_and_streaming_parse_irregular_quotes_consistently(
    spark, tmp_path
):
    # Generate lines ending in every short combination of quotes, commas, spaces and a letter.
    suffixes = [
        "".join(chars)
        for length in range(7)
        for chars in product('a" ,', repeat=length)
    ]
    lines = [
        f"{passenger_id},1,3,N,male,1,0,0,T,1,{suffix}"
        for passenger_id, suffix in enumerate(suffixes)
    ]
    files = {
        ("train", "a"): [made_up.TRAIN_HEADER, *lines],
        ("test", "b"): [made_up.TEST_HEADER],
    }
    data_dir = write_input_tables(
        tmp_path, {"manifest_lines": made_up.manifest_lines(files)}
    )
    loaded_by_id = {
        row[1]: row[1:]
        for row in to_sorted_tuples(ingest.load_manifest_files(spark, data_dir))
    }
    invalid_rows = ingest.validate_manifest_lines(
        spark, data_dir, str(tmp_path)
    ).collect()
    stream_manifest_ingest(spark, data_dir, str(tmp_path))

    valid_ids = sorted(loaded_by_id.keys() - {row.line_no - 2 for row in invalid_rows})
    streamed_df = spark.read.parquet(f"{tmp_path}/manifest_ingest")
    for output_df in (read_published(spark, f"{tmp_path}/lines"), streamed_df):
        assert to_sorted_tuples(get_valid_rows(output_df, "train")) == [
            loaded_by_id[passenger_id] for passenger_id in valid_ids
        ]
    assert loaded_by_id[suffixes.index('a""a,a')][-2:] == ('a""a', "a")
    assert (
        loaded_by_id[suffixes.index('"a,a')][-2:] == ("a,a", None)
        and suffixes.index('"a,a') not in valid_ids
    )


def test_stored_fill_values_apply_without_reading_training_data(
    spark, odd_tables, tmp_path
):
    fit_fill_statistics(spark, odd_tables, str(tmp_path))
    fill_values = FillValues.load(spark, f"{tmp_path}/fills")
    features_df = build_features(read_test(spark, odd_tables), fill_values)
    assert not any("passengers_train" in path for path in features_df.inputFiles())
    assert_matches_sql(
        features_df, features_sql("passengers_test", "passenger_id"), odd_tables
    )
