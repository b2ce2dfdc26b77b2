"""Parity tests between DataFrame-based operators and their MLlib counterparts."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, concat, lit
from purser.operators.classifier import TrainingSet
from purser.operators.encoding import Encoder
from purser.operators.evaluation import METRICS, evaluate, filter_evaluable_rows
from purser.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_features,
    filter_valid_examples,
)
from purser.operators.fills import FillValues
from purser.operators.forest import ForestSettings
from purser.sources.tables import read_table, read_test, read_train
from tests.support import assert_rows_equal, to_sorted_tuples


def build_encoding_stages():
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "vec")
    )
    return [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*vector_cols, *NUMERIC_FEATURES],
            outputCol="features",
            handleInvalid="skip",
        ),
    ]


def test_feature_vectors_match_mllib(spark, odd_tables):
    fill_values = FillValues.learn(read_train(spark, odd_tables))
    train_df = build_features(read_train(spark, odd_tables), fill_values)
    test_df = build_features(read_test(spark, odd_tables), fill_values)

    def prefix_categories(df):
        # MLlib rejects empty category names; a common prefix preserves the tie-breaking order.
        return df.withColumns(
            {name: concat(lit("_"), name) for name in CATEGORICAL_FEATURES}
        )

    expected_df = (
        Pipeline(stages=build_encoding_stages())
        .fit(prefix_categories(train_df))
        .transform(prefix_categories(test_df))
    )
    assembled_df = Encoder.learn(
        train_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES
    ).assemble(test_df)
    assert_rows_equal(
        assembled_df.select("passenger_id", "features"),
        to_sorted_tuples(
            expected_df.select("passenger_id", vector_to_array(col("features")))
        ),
    )


def test_pipeline_sparse_vectors_match_dense_arrays(spark, odd_tables):
    fill_values = FillValues.learn(read_train(spark, odd_tables))
    train_df = filter_valid_examples(
        build_features(read_train(spark, odd_tables), fill_values)
    )
    test_df = build_features(read_test(spark, odd_tables), fill_values)
    encoded_df = (
        TrainingSet.of(train_df)
        .fit(ForestSettings(num_trees=1))
        .pipeline.transform(test_df)
    )
    assembled_df = Encoder.learn(
        train_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES
    ).assemble(test_df)
    assert_rows_equal(
        encoded_df.select("passenger_id", vector_to_array(col("features"))),
        to_sorted_tuples(assembled_df.select("passenger_id", "features")),
    )


def test_metrics_match_mllib(spark, odd_tables):
    scored_df = filter_evaluable_rows(
        read_table(spark, odd_tables, "scored_history")
    ).dropna(subset="probability")
    evaluators = [
        *[
            MulticlassClassificationEvaluator(labelCol="survived", metricName=name)
            for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
        ],
        BinaryClassificationEvaluator(labelCol="survived"),
    ]
    raw_prediction = array_to_vector(array(1 - col("probability"), "probability"))
    predictions_df = scored_df.select(
        "survived", "prediction", raw_prediction.alias("rawPrediction")
    )
    expected = [evaluator.evaluate(predictions_df) for evaluator in evaluators]
    assert_rows_equal(evaluate(scored_df, []).select(*METRICS), [expected])
