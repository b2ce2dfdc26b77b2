"""Numeric feature scaling, correlation with survival and drift between datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from purser.operators.columns import aggregate_to_rows
from purser.operators.features import has_label
from purser.operators.running_totals import running_totals
from purser.schemas import MANIFEST_SCHEMAS


def standardize(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``{feature}_scaled``: the z-score based on the training mean and standard deviation.

    Nulls are preserved, and a feature that is constant in the training data scales to 0.
    """
    moments = [struct(avg(name), _stddev_or_null(col(name))) for name in feature_cols]
    scaled_cols = {}
    for name, (mean, stddev) in zip(feature_cols, train_df.agg(*moments).first()):
        value = col(name)
        scaled_cols[f"{name}_scaled"] = (
            (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)
        )
    return df.withColumns(scaled_cols)


def summarize_numeric_by_survival(
    df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean per label and its correlation with survival.

    With a binary label, Pearson's correlation can be derived from the two means (point-biserial
    correlation). It is null if the feature or the label is constant.
    """
    summaries = []
    for name in feature_cols:
        value = col(name).cast("double")
        died_value, survived_value = (
            when(col("survived") == label, value) for label in (0, 1)
        )
        count = F.count(value)
        survivor_count = F.count(survived_value)
        label_variance = try_divide(survivor_count, count) * try_divide(
            count - survivor_count, count - 1
        )
        standardized_diff = try_divide(
            avg(survived_value) - avg(died_value), _stddev_or_null(value)
        )
        summaries.append(
            struct(
                lit(name).alias("feature"),
                count.alias("value_count"),
                avg(died_value).alias("mean_died"),
                avg(survived_value).alias("mean_survived"),
                (standardized_diff * sqrt(label_variance)).alias("correlation"),
            )
        )
    return aggregate_to_rows(df.filter(has_label()), summaries)


def compute_numeric_drift(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's count and mean per ``dataset``, and its drift from 'train' to 'test'.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference
    between the empirical CDFs of the two datasets. It is null if either has no values.
    """
    value_counts = (
        df.unpivot("dataset", list(feature_cols), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            *[count_if(col("dataset") == name).alias(name) for name in MANIFEST_SCHEMAS]
        )
    )
    train_cdf, test_cdf = (
        try_divide(f"{name}_so_far", f"{name}_in_group") for name in MANIFEST_SCHEMAS
    )
    return (
        running_totals(value_counts, ["feature"], ["value"], list(MANIFEST_SCHEMAS))
        .groupBy("feature")
        .agg(
            *[F.sum(name).alias(f"{name}_values") for name in MANIFEST_SCHEMAS],
            *[
                try_divide(F.sum(col("value") * col(name)), F.sum(name)).alias(
                    f"{name}_mean"
                )
                for name in MANIFEST_SCHEMAS
            ],
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )


def _stddev_or_null(value: Column) -> Column:
    """Return an aggregate for the sample standard deviation, or null for a constant column.

    Rounding error from merging partial aggregates can give a constant column a result just above 0.
    """
    return when(F.min(value) < F.max(value), stddev_samp(value))
