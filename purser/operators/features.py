"""Feature engineering: build the thirteen model features from passenger records."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from purser.functions import passenger
from purser.operators.fills import FillValues
from purser.schemas import FEATURE_COLUMNS

CATEGORICAL_FEATURES = ("sex", "embarked", "title", "age_group", "fare_group", "deck")
NUMERIC_FEATURES = (
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
    "family_size",
    "is_alone",
)
CONTINUOUS_FEATURES = ("age", "fare")


def build_features(passengers: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace the raw passenger columns with features. Other columns, such as IDs, come first."""
    return complete_features(derive_features(passengers), fill_values)


def derive_features(passengers: DataFrame) -> DataFrame:
    """Derive the features that need no imputation and drop the large text columns.

    This is the first step of ``build_features``.
    """
    family_size = passenger.family_size(col("sibsp"), col("parch"))
    derived_cols = {
        "family_size": family_size,
        "is_alone": passenger.is_alone(family_size),
        "deck": passenger.deck(col("cabin")),
    }
    with_titles = add_title_columns(passengers)
    return with_titles.withColumns(derived_cols).drop(
        "raw_title", "full_name", "ticket", "cabin"
    )


def complete_features(derived: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing values, then bin age and fare.

    This is the second step of ``build_features``.
    """
    passthrough_cols = [name for name in derived.columns if name not in FEATURE_COLUMNS]
    return add_age_and_fare_groups(fill_values.apply(derived)).select(
        *passthrough_cols, *FEATURE_COLUMNS
    )


def add_title_columns(passengers: DataFrame) -> DataFrame:
    """Add ``raw_title``, extracted from the name, and the normalized ``title``."""
    return passengers.withColumn(
        "raw_title", passenger.raw_title(col("full_name"))
    ).withColumn("title", passenger.normalize_title(col("raw_title")))


def add_age_and_fare_groups(passengers: DataFrame) -> DataFrame:
    """Add ``age_group`` and ``fare_group``."""
    return passengers.withColumns(
        {
            "age_group": passenger.band(col("age"), passenger.AGE_BANDS),
            "fare_group": passenger.band(col("fare"), passenger.FARE_BANDS),
        }
    )


def has_label() -> Column:
    """Return a predicate for rows whose ``survived`` label is 0 or 1."""
    return col("survived").isin(0, 1)


def is_valid_example() -> Column:
    """Return a predicate for labelled rows with no null numeric features."""
    return reduce(and_, map(isnotnull, NUMERIC_FEATURES), has_label())


def filter_valid_examples(features: DataFrame) -> DataFrame:
    """Return the rows usable for training or evaluation, as defined by ``is_valid_example``."""
    return features.filter(is_valid_example())


def find_incomplete_rows(
    features: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return unscorable rows, with ``null_features`` listing their null numeric features."""
    null_features = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in numeric_cols]
    )
    return features.withColumn("null_features", null_features).filter(
        col("null_features") != ""
    )
