"""Jobs that profile the training set: column statistics, survival by group, cohorts and bookings."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators import audits, bookings, cohorts, columns, survival
from purser.operators.travel_groups import build_travel_groups
from purser.plans import stages
from purser.reporting import print_report
from purser.sources.manifests import Manifests
from purser.sources.tables import read_table, read_test, read_train, table_path
from purser.workspace import get_default_output_dir


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full exploratory report, with one row per section, item and measure.

    Each section is named after the equivalent standalone job. Also prints the sections as
    tables and saves the members of both cohorts.
    """
    base_dir = output_dir or get_default_output_dir(spark, "exploration", data_dir)
    return stages.report_exploration(read_train(spark, data_dir), base_dir)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and schema of both manifests as stored in Parquet."""
    train_df = spark.read.parquet(table_path(data_dir, "passengers_train"))
    test_df = spark.read.parquet(table_path(data_dir, "passengers_test"))
    return stages.inspect(Manifests(train_df, test_df))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or empty values in each column."""
    return columns.summarize_missing_values(read_train(spark, data_dir))


def implausible_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range ages and fares, missing titles, unexpected casing and untrimmed values."""
    return audits.count_implausible_values(read_train(spark, data_dir))


def repeated_passenger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by number of occurrences, since duplicates are overcounted in aggregates."""
    duplicate_counts_df = audits.count_duplicate_keys(
        read_train(spark, data_dir), "passenger_id"
    )
    return duplicate_counts_df.withColumnRenamed("keys", "passengers")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of each column."""
    return columns.describe(read_train(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish categorical columns from identifiers."""
    return columns.estimate_cardinalities(read_train(spark, data_dir))


def fare_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum, maximum and standard deviation of fares by class."""
    return survival.fare_statistics(read_train(spark, data_dir), "pclass").orderBy(
        "pclass"
    )


def survival_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count, survivor count and survival percentage by class.

    The denominator includes all rows in the class, so null labels lower the percentage.
    """
    return survival.summarize_by_class(
        _aggregate_passengers(spark, data_dir, "pclass")
    ).orderBy("pclass")


def best_survival_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class with the highest survival percentage, breaking ties by lowest ``pclass``."""
    return survival.get_top_survival_class(
        _aggregate_passengers(spark, data_dir, "pclass")
    )


def age_decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average fare and survival rate by ten-year age band.

    Bands are labelled by year of life: '11-20' covers ages in the range [10, 20).
    """
    return survival.summarize_by_decade(
        _aggregate_passengers(spark, data_dir, "decade")
    ).orderBy("age_band")


def best_survival_age_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-year age band with the top survival rate, breaking ties lexicographically."""
    return survival.get_top_survival_decade(
        _aggregate_passengers(spark, data_dir, "decade")
    )


def overall_survival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall passenger, survivor and death counts and the survival percentage."""
    return survival.overall(_aggregate_passengers(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label to show class balance and missing labels."""
    return survival.label_counts(_aggregate_passengers(spark, data_dir, "survived"))


def survival_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count, survivor count and survival rate by recorded sex."""
    return survival.survival_counts_and_rates(
        _aggregate_passengers(spark, data_dir, "sex"), "sex"
    )


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count and survival rate by family size."""
    aggregates_df = _aggregate_passengers(spark, data_dir, "family_size")
    return survival.survival_rates(aggregates_df, "family_size").orderBy("family_size")


def survival_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count and survival rate by embarkation port, including missing ports."""
    return survival.survival_rates(
        _aggregate_passengers(spark, data_dir, "embarked"), "embarked"
    )


def survival_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count, survivor count and survival rate by class and sex."""
    keys = ("pclass", "sex")
    return survival.survival_counts_and_rates(
        _aggregate_passengers(spark, data_dir, *keys), *keys
    ).orderBy(*keys)


def survival_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival statistics and average fare by class, sex and port, with all subtotals."""
    return survival.subtotals(
        read_train(spark, data_dir), ["pclass", "sex", "embarked"]
    )


def cohort_first_class_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return female first-class passengers aged 17 with one parent or child aboard."""
    return _find_cohort_members(
        cohorts.FIRST_CLASS_WITH_PARENT, read_train(spark, data_dir)
    )


def cohort_third_class_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return male third-class passengers aged 19 or 20 without relatives aboard."""
    return _find_cohort_members(cohorts.THIRD_CLASS_ALONE, read_train(spark, data_dir))


def cohort_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and survival statistics for each saved cohort filter.

    A null filter field matches any value; a null passenger value never matches a non-null field.
    """
    filters_df = read_table(spark, data_dir, "cohort_filters")
    return cohorts.run_searches(filters_df, read_train(spark, data_dir))


def survival_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count, survival statistics and median fare for each booking.

    A booking is a ticket that is neither null nor empty. Passengers are deduplicated first.
    """
    return bookings.build_booking_profiles(read_train(spark, data_dir))


def attach_ticket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking size and companion survival rate for each test set passenger."""
    enriched_df = bookings.with_booking_statistics(
        read_test(spark, data_dir), read_train(spark, data_dir)
    )
    return enriched_df.select(
        "passenger_id",
        "ticket",
        "booking_size",
        "train_companions",
        "companion_survival_rate",
    )


def link_travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers linked by booking or family and compute their companions' survival rate."""
    manifests = Manifests(read_train(spark, data_dir), read_test(spark, data_dir))
    return build_travel_groups(manifests.stacked())


def _aggregate_passengers(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Return all aggregates per group; Spark prunes unused aggregates and their input columns."""
    passengers_df = survival.add_grouping_columns(read_train(spark, data_dir))
    return survival.tally(passengers_df, keys, survival.fare_aggregates())


def _find_cohort_members(cohort: cohorts.Cohort, passengers_df: DataFrame) -> DataFrame:
    members_df = cohort.members(passengers_df)
    print_report(f"{cohort.name}: {members_df.count()} matches")
    return members_df
