"""Test job output: sort order, column types, and printed counts, previews and paths."""

import pytest

from purser.catalog import get_all_jobs
from purser.plans import features, profiles
from purser.sources.versions import read_published
from tests import made_up
from tests.support import (
    assert_documented_columns,
    write_input_tables,
    parse_printed_table,
)

EXPECTED_SORT_KEYS = {
    "age_decade_profile": ["age_band"],
    "confusion_matrix": ["model_name", "survived", "prediction"],
    "fare_stats_by_class": ["pclass"],
    "survival_by_class": ["pclass"],
    "survival_by_class_and_sex": ["pclass", "sex"],
    "survival_by_family_size": ["family_size"],
}

# Jobs whose output schemas are not covered by the SQL comparisons or the model tests.
APPROXIMATE_JOBS = [
    "approx_column_cardinality",
    "approx_age_median_by_group",
    "approx_fare_quartiles",
    "approx_roc_auc",
    "fill_age_by_group_median",
    "fill_fare_with_median",
    "prepare_feature_tables",
    "holdout_split",
    "survival_rule_tree",
]

COHORT_IDS = {
    "cohort_first_class_with_parent": [0, 0, 1],
    "cohort_third_class_alone": range(10, 70),
}


@pytest.fixture(scope="module")
def cohort_tables(tmp_path_factory):
    first_class_female = {"age": 17.0, "sex": "female", "pclass": 1, "parch": 1}
    third_class_male = {"age": 19.0, "sex": "male", "pclass": 3, "sibsp": 0, "parch": 0}
    groups = [
        *zip([first_class_female, third_class_male], COHORT_IDS.values()),
        (third_class_male | {"age": 19.5}, [99]),
    ]
    rows = [
        {"passenger_id": passenger_id, **fields}
        for fields, ids in groups
        for passenger_id in ids
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("cohorts"), {"passengers_train": rows}, files=2
    )


@pytest.mark.parametrize("job", EXPECTED_SORT_KEYS)
def test_rows_are_sorted_by_expected_keys(spark, odd_tables, job):
    rows = get_all_jobs()[job](spark, odd_tables).collect()
    keys = [tuple(row[name] for name in EXPECTED_SORT_KEYS[job]) for row in rows]
    assert len(keys) > 4
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )


@pytest.mark.parametrize("job", APPROXIMATE_JOBS)
def test_schema_matches_documentation(spark, odd_tables, job):
    assert_documented_columns(job, get_all_jobs()[job](spark, odd_tables))


@pytest.mark.parametrize("job", COHORT_IDS)
def test_cohort_job_prints_match_count(spark, cohort_tables, capsys, job):
    get_all_jobs()[job](spark, cohort_tables)
    assert capsys.readouterr().out.strip() == f"{job}: {len(COHORT_IDS[job])} matches"


def test_report_lists_cohort_members_and_prints_path_when_truncated(
    spark, cohort_tables, tmp_path, capsys
):
    profiles.exploration_report(spark, cohort_tables, str(tmp_path))
    output = capsys.readouterr().out
    for cohort, ids in COHORT_IDS.items():
        published_rows = read_published(spark, f"{tmp_path}/{cohort}").collect()
        assert sorted(row.passenger_id for row in published_rows) == list(ids)
        assert len(parse_printed_table(output, f"Members of {cohort}")) == min(
            len(ids), 50
        )
        assert (f"(first 50 rows; all are in {tmp_path}/{cohort})" in output) == (
            len(ids) > 50
        )


@pytest.mark.parametrize(
    "job, title",
    [
        (profiles.table_overview, "First training rows"),
        (features.prepare_feature_tables, "Sample of the training table"),
    ],
)
def test_preview_shows_five_untruncated_rows(spark, tmp_path, capsys, job, title):
    tables = made_up.learnable_tables()
    for passenger in tables["passengers_train"]:
        passenger["embarked"] = "Q" * 300
    job(spark, write_input_tables(tmp_path, tables))
    assert [
        "Q" * 300 in row for row in parse_printed_table(capsys.readouterr().out, title)
    ] == [True] * 5
