"""Jobs that derive, compare, encode and scale features for the train and test manifests."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators import categories, numeric
from purser.operators.encoding import Encoder
from purser.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_features,
    derive_features,
    find_incomplete_rows,
    add_age_and_fare_groups,
    add_title_columns,
)
from purser.operators.fills import FillValues
from purser.plans import stages
from purser.schemas import FEATURE_COLUMNS
from purser.sources.manifests import Manifests
from purser.sources.tables import read_test, read_train
from purser.workspace import get_default_output_dir


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reproducible train and test features with exact imputation values, keeping ids."""
    return _features(spark, data_dir).stacked()


def prepare_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return model-ready train and test tables, imputed with approximate medians."""
    manifests = Manifests(read_train(spark, data_dir), read_test(spark, data_dir))
    fill_values = FillValues.estimate(manifests.train)
    target_dir = output_dir or get_default_output_dir(spark, "features", data_dir)
    feature_tables = stages.publish_feature_tables(manifests, fill_values, target_dir)
    return feature_tables.stacked().select(
        "dataset", "passenger_id", "survived", *FEATURE_COLUMNS
    )


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each training passenger's title, both raw and with rare and variant titles merged."""
    return add_title_columns(read_train(spark, data_dir)).select(
        "passenger_id", "raw_title", "title"
    )


def family_and_deck_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training passenger's family size, ``is_alone`` flag and deck."""
    derived = derive_features(read_train(spark, data_dir))
    return derived.select("passenger_id", "family_size", "is_alone", "deck")


def age_and_fare_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each training passenger's age and fare into named bands, without imputation."""
    return add_age_and_fare_groups(
        read_train(spark, data_dir).select("passenger_id", "age", "fare")
    )


def survival_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival metrics for every value of the six categorical features."""
    return categories.compute_survival_by_category(
        _build_training_features(spark, data_dir), CATEGORICAL_FEATURES
    )


def survival_by_numeric_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the seven numeric features by label, with each one's association with survival."""
    return numeric.summarize_numeric_by_survival(
        _build_training_features(spark, data_dir), NUMERIC_FEATURES
    )


def train_test_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test category proportions, including categories unseen in training."""
    return categories.compute_category_shift(
        passenger_features(spark, data_dir), CATEGORICAL_FEATURES
    )


def train_test_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution drift between the train and test sets."""
    return numeric.compute_numeric_drift(
        passenger_features(spark, data_dir), NUMERIC_FEATURES
    )


def fit_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by their frequency in the training set."""
    return categories.rank_categories(
        _build_training_features(spark, data_dir), CATEGORICAL_FEATURES
    )


def one_hot_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test set categories as indexes and one-hot arrays, using the training set indexes."""
    train, test = _features(spark, data_dir)
    encoded_columns = [
        f"{feature}_{suffix}"
        for suffix in ("index", "vec")
        for feature in CATEGORICAL_FEATURES
    ]
    return (
        Encoder.learn(train, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
        .encode(test)
        .select("passenger_id", *encoded_columns)
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble train and test feature vectors, dropping rows still missing a numeric feature."""
    features = _features(spark, data_dir)
    vectors = Encoder.learn(
        features.train, CATEGORICAL_FEATURES, NUMERIC_FEATURES
    ).assemble(features.stacked())
    return vectors.select("dataset", "passenger_id", "survived", "features")


def unscorable_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers excluded from the submission, with their missing features."""
    return find_incomplete_rows(_features(spark, data_dir).test).select(
        "passenger_id", "null_features"
    )


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the test set's numeric features with the training mean and standard deviation."""
    train, test = _features(spark, data_dir)
    scaled_columns = [f"{feature}_scaled" for feature in NUMERIC_FEATURES]
    return numeric.standardize(test, train, NUMERIC_FEATURES).select(
        "passenger_id", *scaled_columns
    )


def _features(spark: SparkSession, data_dir: str) -> Manifests:
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    fill_values = FillValues.learn(train)
    return Manifests(
        build_features(train, fill_values), build_features(test, fill_values)
    )


def _build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_train(spark, data_dir)
    return build_features(train, FillValues.learn(train))
