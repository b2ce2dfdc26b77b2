"""Tests that approximate jobs stay within their error bounds of exact, brute-force results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from purser.operators.fills import AGE_RANK_ERROR, FARE_RANK_ERROR
from purser.plans import features, fills, profiles, scores
from purser.plans.features_sql import PASSENGER_FEATURES_SQL
from purser.plans.scores_sql import ROC_AUC_SQL
from purser.schemas import FEATURE_COLUMNS, MANIFEST_SCHEMAS
from purser.sources.versions import read_published
from tests import made_up
from tests.support import (
    assert_rows_equal,
    write_input_tables,
    to_sorted_tuples,
    run_sql,
)


def varied_tables() -> dict[str, list[dict]]:
    """Extend the edge-case tables with enough distinct values to force sketch compression."""
    rng = random.Random(4)
    tables = made_up.odd_tables()
    for i in range(60_000):
        tables["passengers_train"].append(
            {
                "passenger_id": i,
                "pclass": 3,
                "sex": "male",
                "age": rng.uniform(0, 80),
                "fare": rng.lognormvariate(3, 1),
                "ticket": f"T{i // 3}",
            }
        )
    for i in range(1000, 9000):
        score = rng.random()
        is_clustered = i % 2
        tables["scored_history"].append(
            {
                "score_id": i,
                "model_name": "crowded" if is_clustered else "spread",
                "survived": int(rng.random() < score),
                "probability": 0.5 + score * 1e-9 if is_clustered else score,
            }
        )
    return tables


def no_rows() -> dict[str, list[dict]]:
    return dict.fromkeys(made_up.odd_tables(), [])


@pytest.fixture(scope="module", params=[made_up.odd_tables, varied_tables, no_rows])
def tables(request):
    return request.param()


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("estimates"), tables, files=4)


def known(tables, column, **group):
    """Return the sorted non-null training values of a column within a group."""
    rows = [row for row in tables["passengers_train"] if group.items() <= row.items()]
    return sorted(row[column] for row in rows if row.get(column) is not None)


def assert_quantile(estimate, values, quantile, rank_error):
    if not values:
        assert estimate is None
        return
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = rank_error * len(values) + 1
    assert min_rank <= max_rank, f"{estimate} is none of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_age_medians(spark, tables, data_dir):
    medians = fills.approx_age_median_by_group(spark, data_dir).collect()
    groups = {(row["pclass"], row["sex"]) for row in tables["passengers_train"]}
    assert len(medians) == len(groups)
    for pclass, sex, count, median in medians:
        ages = known(tables, "age", pclass=pclass, sex=sex)
        assert count == len(ages)
        assert_quantile(median, ages, 0.5, AGE_RANK_ERROR)


def test_fare_quartiles(spark, tables, data_dir):
    quartiles = to_sorted_tuples(fills.approx_fare_quartiles(spark, data_dir))
    fares = known(tables, "fare")
    assert [row[:2] for row in quartiles] == [
        (quartile, len(fares)) for quartile in (1, 2, 3)
    ]
    for quartile, _, fare in quartiles:
        assert_quantile(fare, fares, quartile / 4, FARE_RANK_ERROR)


def test_age_imputation(spark, tables, data_dir):
    rows = fills.fill_age_by_group_median(spark, data_dir).collect()
    assert len(rows) == len(tables["passengers_test"])
    fill_value_by_group = {}
    for row in rows:
        assert row.was_filled == (row.age != row.filled_age)
        if row.age is None:
            assert (
                fill_value_by_group.setdefault((row.pclass, row.sex), row.filled_age)
                == row.filled_age
            )
        else:
            assert row.filled_age == row.age
    for (pclass, sex), fill_value in fill_value_by_group.items():
        ages = (
            []
            if None in (pclass, sex)
            else known(tables, "age", pclass=pclass, sex=sex)
        )
        assert_quantile(fill_value, ages, 0.5, AGE_RANK_ERROR)


def test_fare_imputation(spark, tables, data_dir):
    rows = fills.fill_fare_with_median(spark, data_dir).collect()
    assert len(rows) == len(tables["passengers_test"])
    for row in rows:
        assert row.was_filled == (row.fare is None) == (row.fare != row.filled_fare)
    fill_values = {row.filled_fare for row in rows if row.was_filled}
    assert len(fill_values) == bool(rows)
    assert_quantile(
        next(iter(fill_values), None), known(tables, "fare"), 0.5, FARE_RANK_ERROR
    )


def test_cardinalities(spark, tables, data_dir):
    estimates = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(MANIFEST_SCHEMAS["train"])
    for name, count, estimate in estimates:
        values = known(tables, name)
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_roc_auc_is_within_tolerance_even_for_clustered_scores(spark, data_dir):
    exact_rows = to_sorted_tuples(run_sql(ROC_AUC_SQL, data_dir))
    expected = [(*counts, pytest.approx(auc, abs=0.002)) for *counts, auc in exact_rows]
    assert to_sorted_tuples(scores.approx_roc_auc(spark, data_dir)) == expected


def test_feature_tables_match_exact_results_when_medians_are_unambiguous(
    spark, tmp_path, capsys
):
    tables = made_up.odd_tables()
    # Add enough identical values to each group to make the approximate medians exact.
    tables["passengers_train"] += [
        {"passenger_id": -i, "pclass": row["pclass"], "sex": row["sex"], "fare": 9.0}
        | {"age": 10.0 * (row["pclass"] or 0) + len(row["sex"] or "")}
        for i, row in enumerate(tables["passengers_train"] * 5)
    ]
    data_dir = write_input_tables(tmp_path / "data", tables, files=2)
    prepared_df = features.prepare_feature_tables(spark, data_dir, str(tmp_path))

    exact_rows = to_sorted_tuples(run_sql(PASSENGER_FEATURES_SQL, data_dir))
    expected = [
        (dataset, passenger_id if dataset == "test" else None, *row)
        for dataset, passenger_id, *row in exact_rows
    ]
    assert_rows_equal(prepared_df, expected)
    for name, first_column in {
        "training": "survived",
        "scoring": "passenger_id",
    }.items():
        stored_df = read_published(spark, f"{tmp_path}/{name}_features")
        assert stored_df.columns == [first_column, *FEATURE_COLUMNS]
    assert "Final columns: survived, pclass" in capsys.readouterr().out
