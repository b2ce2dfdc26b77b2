"""Jobs that fit imputation statistics on the training set and use them to fill missing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
)

from purser.functions.passenger import is_null_or_empty
from purser.operators.bookings import fill_fares_by_ticket
from purser.operators.columns import aggregate_to_rows
from purser.operators.fills import (
    AGE_GROUP_KEYS,
    AGE_RANK_ERROR,
    FARE_RANK_ERROR,
    FillValues,
    impute_embarked,
    impute_age,
)
from purser.operators.statistics import (
    approx_medians,
    approx_quantiles,
    exact_medians,
    compute_mode,
)
from purser.sources.tables import read_test, read_train
from purser.workspace import get_default_output_dir


def fit_fill_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save all exact fill values; later runs can read them with ``FillValues.load``."""
    base_dir = output_dir or get_default_output_dir(spark, "fills", data_dir)
    fill_values = FillValues.learn(read_train(spark, data_dir))
    fill_values.save(f"{base_dir}/fills")
    return fill_values.statistics


def approx_age_median_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median age by class and sex."""
    return _estimate_age_medians(spark, data_dir).withColumnsRenamed(
        {"value_count": "age_count", "median": "median_age"}
    )


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three approximate fare quartiles, for comparison with the fare band bounds."""
    train_df = read_train(spark, data_dir)
    return (
        approx_quantiles(train_df, [], "fare", [0.25, 0.5, 0.75], FARE_RANK_ERROR)
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "quartile",
            col("value_count").alias("fare_count"),
            element_at("quantiles", col("quartile")).alias("fare"),
        )
    )


def fill_age_by_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test set ages with the approximate training median by class and sex."""
    imputed_df = impute_age(
        read_test(spark, data_dir), _estimate_age_medians(spark, data_dir)
    )
    return imputed_df.select(
        "passenger_id", *AGE_GROUP_KEYS, "age", "filled_age", _was_filled("age")
    )


def fill_port_with_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test set embarkation ports with the training mode."""
    port_mode = (
        compute_mode(read_train(spark, data_dir), "embarked").select("mode").scalar()
    )
    return read_test(spark, data_dir).select(
        "passenger_id",
        impute_embarked(port_mode).alias("embarked"),
        is_null_or_empty(col("embarked")).alias("was_missing"),
    )


def fill_fare_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test set fares with the approximate training median."""
    median = (
        approx_medians(read_train(spark, data_dir), [], "fare", FARE_RANK_ERROR)
        .first()
        .median
    )
    return (
        read_test(spark, data_dir)
        .withColumn("filled_fare", coalesce("fare", lit(median)))
        .select("passenger_id", "fare", "filled_fare", _was_filled("fare"))
    )


def fill_fare_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test set fares with the training median for the same ticket.

    Fares are paid per booking, so this is a better estimate than the fallback, the overall median.
    """
    imputed_df = fill_fares_by_ticket(
        read_test(spark, data_dir), read_train(spark, data_dir)
    )
    return imputed_df.select("passenger_id", "fare", "fare_source")


def age_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize age before and after imputation to show how much the distribution changes."""
    train_df = read_train(spark, data_dir)
    summaries = [
        struct(
            lit(stage).alias("stage"),
            count(age_col).alias("value_count"),
            count_if(isnull(age_col)).alias("missing"),
            avg(age_col).alias("mean_age"),
            stddev_samp(age_col).alias("stddev_age"),
            F.min(age_col).alias("min_age"),
            F.max(age_col).alias("max_age"),
        )
        for stage, age_col in (("raw", "age"), ("filled", "filled_age"))
    ]
    imputed_df = impute_age(train_df, exact_medians(train_df, AGE_GROUP_KEYS, "age"))
    return aggregate_to_rows(imputed_df, summaries)


def _estimate_age_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_medians(
        read_train(spark, data_dir), AGE_GROUP_KEYS, "age", AGE_RANK_ERROR
    )


def _was_filled(column: str) -> Column:
    return (isnull(column) & isnotnull(f"filled_{column}")).alias("was_filled")
