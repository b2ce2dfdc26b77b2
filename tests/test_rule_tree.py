"""Test the rule tree against a reference decision tree built by exhaustive split search."""

from fractions import Fraction

from purser.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from purser.plans.features_sql import PASSENGER_FEATURES_SQL
from purser.plans.models import survival_rule_tree
from tests.support import assert_rows_equal, write_input_tables, run_sql


def impurity(rows):
    survivor_count = sum(row["survived"] for row in rows)
    return Fraction(survivor_count * (len(rows) - survivor_count), len(rows) or 1)


def enumerate_splits(rows):
    """Yield (rule, matching rows, non-matching rows) for each split, in tie-breaking order."""
    for feature in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES):
        for value in sorted({row[feature] for row in rows} - {None}):
            branches = {True: [], False: []}
            for row in rows:
                branches[
                    (
                        row[feature] == value
                        if feature in CATEGORICAL_FEATURES
                        else row[feature] <= value
                    )
                ].append(row)
            rule = (
                (feature, value, None)
                if feature in CATEGORICAL_FEATURES
                else (feature, None, float(value))
            )
            yield rule, branches[True], branches[False]


def brute_force_nodes(rows, node_id=1, depth=0):
    node_stats = (node_id, depth, len(rows), sum(row["survived"] for row in rows))
    rule, left_rows, right_rows = min(
        enumerate_splits(rows), key=lambda split: sum(map(impurity, split[1:]))
    )
    if depth == 5 or impurity(left_rows) + impurity(right_rows) == impurity(rows):
        yield (*node_stats, None, None, None)
    else:
        yield (*node_stats, *rule)
        yield from brute_force_nodes(left_rows, 2 * node_id, depth + 1)
        yield from brute_force_nodes(right_rows, 2 * node_id + 1, depth + 1)


def test_tree_matches_brute_force(spark, odd_tables, either_plans):
    rows = run_sql(PASSENGER_FEATURES_SQL, odd_tables).to_pylist()
    training_rows = [
        row for row in rows if None not in map(row.get, ("survived", *NUMERIC_FEATURES))
    ]
    expected = list(brute_force_nodes(training_rows))
    assert max(depth for _, depth, *_ in expected) == 5
    assert_rows_equal(survival_rule_tree(spark, odd_tables), expected)


def test_node_is_leaf_when_no_split_reduces_impurity(spark, tmp_path):
    xor_rows = [
        {
            "passenger_id": 2 * sibsp + pclass,
            "survived": sibsp ^ pclass,
            "pclass": pclass,
        }
        | {"sibsp": sibsp, "parch": 0, "age": 30.0, "fare": 9.0}
        for sibsp in (0, 1)
        for pclass in (0, 1)
    ]
    tree_df = survival_rule_tree(
        spark, write_input_tables(tmp_path, {"passengers_train": xor_rows})
    )
    assert_rows_equal(tree_df, [(1, 0, 4, 2, None, None, None)])


def test_tree_is_empty_for_empty_input(spark, empty_tables):
    assert_rows_equal(survival_rule_tree(spark, empty_tables), [])
