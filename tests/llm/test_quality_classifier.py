"""Test the factorization machine against an explicit pairwise sum, and check its held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from purser.llm import jobs
from purser.llm.corpus import read_corpus_table
from purser.llm.quality_classifier import ClassifierSettings, QualityClassifier, predict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_tuples

SMALL_CLASSIFIER_SETTINGS = ClassifierSettings(word_buckets=2**12)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(9, 5))
    values = rng.normal(size=9)
    pairs = combinations(range(9), 2)
    interactions = sum(
        weights[a, 1:] @ weights[b, 1:] * values[a] * values[b] for a, b in pairs
    )
    assert predict(weights, values)[0] == pytest.approx(
        weights[:, 0] @ values + interactions
    )


def test_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["left", "rite"]), None, rng.choice("ab")) for n in range(9_000)
    ]
    true_labels = {
        n: int((text == "left") == (source == "a")) for n, text, _, source in rows
    }
    docs = documents(spark, rows)
    labels = make_labels_df(spark, true_labels.items()).filter("doc_id >= 500")
    model = QualityClassifier.fit(docs, labels, ["source"], SMALL_CLASSIFIER_SETTINGS)
    scores = model.score(docs.filter("doc_id < 500")).collect()
    assert all(abs(score - true_labels[doc_id]) < 0.2 for doc_id, score in scores)


def test_edge_case_scores_are_stable_across_save_load_and_repartitioning(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(3), 50_000)]),
        (3, "one"),
        (None, "one"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "quality", "label", "score", "metadata"
    )
    ignored_labels = [(6, None), (None, 1), (7, 9), (99, 1)]
    labels = make_labels_df(spark, [(0, 0), (3, 1), (3, 0), (5, 1), *ignored_labels])
    model = QualityClassifier.fit(docs, labels, ["lang"], SMALL_CLASSIFIER_SETTINGS)
    scored_rows = to_sorted_tuples(model.score(docs))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] < scores[5] and scores[None] == scores[3]
    QualityClassifier.fit(
        docs.repartition(7), labels, ["lang"], SMALL_CLASSIFIER_SETTINGS
    ).save(spark, str(tmp_path))
    assert_rows_equal(
        QualityClassifier.load(spark, str(tmp_path)).score(docs), scored_rows
    )


def test_scores_are_one_half_with_empty_training_set(spark):
    model = QualityClassifier.fit(
        documents(spark, []),
        make_labels_df(spark, []),
        settings=SMALL_CLASSIFIER_SETTINGS,
    )
    assert model.score(documents(spark, [])).collect() == []
    assert_rows_equal(model.score(documents(spark, [(1, "some text")])), [(1, 0.5)])


def test_job_accuracy_on_held_out_labels(spark, supplied_tables):
    labels = read_corpus_table(spark, supplied_tables, "labels")
    held_out_df = (
        jobs.quality_scores(spark, supplied_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        np.mean([row.predicted == row.quality for row in held_out_df.collect()]) >= 0.97
    )
