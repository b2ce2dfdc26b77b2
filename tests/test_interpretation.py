"""Test tree export, explanations, odds ratios and calibration against Python reference code."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from purser.operators import isotonic
from purser.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from purser.plans import features, models, scores
from purser.sources.versions import VersionedFolder, read_published
from tests import made_up
from tests.support import (
    assert_documented_columns,
    assert_rows_equal,
    write_input_tables,
    make_df,
)


@pytest.fixture(scope="module")
def feature_table(spark, supplied_tables):
    return features.passenger_features(spark, supplied_tables).dropna(
        subset=NUMERIC_FEATURES
    )


@pytest.fixture(scope="module")
def exported(spark, supplied_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("portable")
    nodes_df = models.export_portable_forest(spark, supplied_tables, str(output_dir))
    assert_documented_columns("export_portable_forest", nodes_df)
    nodes = {
        (row["tree_no"], row["node_id"]): row for row in nodes_df.toArrow().to_pylist()
    }
    return nodes, VersionedFolder(spark, f"{output_dir}/model").current_path()


def reference_explanation(nodes, passenger):
    """Return a passenger's survival probability and feature contributions, averaged over trees."""
    leaf_probabilities, contributions = [], Counter()
    for tree_no in range(1, 101):
        node = nodes[tree_no, 1]
        while feature := node["feature"]:
            value = passenger[feature]
            go_left = (
                value <= node["threshold"]
                if feature in NUMERIC_FEATURES
                else value == node["category"]
            )
            child = nodes[tree_no, 2 * node["node_id"] + (not go_left)]
            contributions[feature] += (
                child["survival_share"] - node["survival_share"]
            ) / 100
            node = child
        leaf_probabilities.append(node["survival_share"])
    return fmean(leaf_probabilities), contributions


def test_exported_nodes_match_pipeline_predictions(exported, feature_table):
    nodes, model_path = exported
    labelled_df = feature_table.where("survived IN (0, 1)").limit(2_000)
    rows = PipelineModel.load(f"{model_path}/pipeline").transform(labelled_df).collect()
    probabilities = [reference_explanation(nodes, row.asDict())[0] for row in rows]
    assert probabilities == pytest.approx([row.probability[1] for row in rows])
    assert (
        fmean((p > 0.5) == row.survived for p, row in zip(probabilities, rows)) >= 0.78
    )
    assert max(node_id for _, node_id in nodes) <= 2047
    thresholds = {(node["feature"], node["threshold"]) for node in nodes.values()}
    # MLlib sizes its 32 bins from the expected sample size; a larger sample adds one extra split.
    assert max(Counter(feature for feature, _ in thresholds).values()) <= 31 + 1


def test_effects_match_decision_path_contributions(
    spark, supplied_tables, exported, feature_table
):
    result_df = models.explain_forest_predictions(spark, supplied_tables)
    assert_documented_columns("explain_forest_predictions", result_df)
    scorable_rows = feature_table.where("dataset = 'test'").collect()
    passengers = {row.passenger_id: row for row in scorable_rows}
    rows = result_df.collect()
    assert sorted(row.passenger_id for row in rows) == sorted(passengers)
    assert all(sum(row[2:]) == pytest.approx(row.probability, abs=1e-9) for row in rows)
    for row in rows[:200]:
        _, contributions = reference_explanation(
            exported[0], passengers[row.passenger_id].asDict()
        )
        assert row[3:] == pytest.approx(
            [contributions[name] for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES],
            abs=1e-9,
        )
    (survival_rate,) = feature_table.groupBy().avg("survived").first()
    assert rows[0].base_rate == pytest.approx(survival_rate, abs=0.02)
    female_effect, male_effect = (
        fmean(
            r.sex_effect + r.title_effect
            for r in rows
            if passengers[r.passenger_id].sex == sex
        )
        for sex in ("female", "male")
    )
    assert female_effect > 0.1 and male_effect < -0.05


@pytest.mark.parametrize("tables", ["odd_tables", "supplied_tables"])
def test_odds_ratios_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_pdf = (
        features.passenger_features(spark, data_dir)
        .where("dataset = 'train'")
        .toPandas()
    )
    terms = [
        (name, category)
        for name in CATEGORICAL_FEATURES
        for category in train_pdf[name].dropna().unique()
    ]
    train_pdf = train_pdf.dropna(subset=["survived", *NUMERIC_FEATURES])
    numeric_pdf = train_pdf[list(NUMERIC_FEATURES)]
    indicators = [train_pdf[name] == category for name, category in terms]
    scaled_pdf = (numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std()
    design = np.column_stack([*indicators, scaled_pdf, np.ones(len(train_pdf))])
    terms += [(name, None) for name in (*NUMERIC_FEATURES, "intercept")]
    penalty = np.diag([0.01] * (len(terms) - 1) + [0])
    coefficients = np.zeros(len(terms))
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (probabilities - train_pdf.survived.values) / len(train_pdf)
            + penalty @ coefficients
        )
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            train_pdf
        ) + penalty
        coefficients -= np.linalg.solve(hessian, gradient)

    result_df = models.logistic_odds_ratios(spark, data_dir)
    assert_documented_columns("logistic_odds_ratios", result_df)
    actual = {
        (row.feature, row.category): row.odds_ratio for row in result_df.collect()
    }
    assert actual == pytest.approx(dict(zip(terms, np.exp(coefficients))), rel=0.002)


def test_odds_ratios_are_empty_for_empty_input(spark, empty_tables):
    assert models.logistic_odds_ratios(spark, empty_tables).collect() == []


def reference_isotonic_value(history, model_name, probability):
    """Compute the calibrated probability using the max-min formula for isotonic regression."""
    observations = [
        (row["probability"], row["survived"])
        for row in history
        if row["model_name"] == model_name and row["survived"] in (0, 1)
        if row["probability"] is not None
    ]
    if probability is None or not observations:
        return None
    points = sorted({point for point, _ in observations})
    floor_point = max(
        [point for point in points if point <= probability], default=points[0]
    )
    return max(
        min(
            fmean([y for x, y in observations if low <= x <= high])
            for high in points
            if high >= floor_point
        )
        for low in points
        if low <= floor_point
    )


def test_calibration_matches_isotonic_fit_and_applies_to_new_scores(
    spark, either_plans, tmp_path
):
    rng = random.Random(4)
    history = made_up.odd_tables()["scored_history"]
    for score_id in range(1_000, 1_200):
        probability = rng.randrange(1, 25) / 25
        outcome = {
            "probability": probability,
            "survived": int(rng.random() < probability),
        }
        history.append(
            history[0] | {"score_id": score_id, "model_name": "informative"} | outcome
        )
    data_dir = write_input_tables(tmp_path, {"scored_history": history}, files=3)
    result_df = scores.calibrate_model_probabilities(spark, data_dir, str(tmp_path))
    assert_documented_columns("calibrate_model_probabilities", result_df)
    distinct_rows = {tuple(map(row.get, result_df.columns[:-1])) for row in history}
    assert_rows_equal(
        result_df,
        [
            (*row, reference_isotonic_value(history, row[1], row[3]))
            for row in distinct_rows
        ],
    )

    new_scores = [
        (model, point)
        for model in ("informative", "new")
        for point in (-1.0, 0.0, 0.5, 1.0)
    ]
    new_scores_df = make_df(
        spark,
        "scored_history",
        [{"model_name": m, "probability": p} for m, p in new_scores],
    )
    calibrated_df = isotonic.apply_isotonic_calibration(
        new_scores_df.select("model_name", "probability"),
        read_published(spark, f"{tmp_path}/corrections"),
    )
    assert_rows_equal(
        calibrated_df,
        [(*row, reference_isotonic_value(history, *row)) for row in new_scores],
    )


def test_calibration_is_empty_for_empty_history(spark, empty_tables):
    assert scores.calibrate_model_probabilities(spark, empty_tables).collect() == []
