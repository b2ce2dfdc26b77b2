"""Imputation of missing ages, fares and ports: fitted on one table, applied to any other."""

from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, isnotnull, lit, when

from purser.functions.passenger import is_null_or_empty
from purser.operators.lookup import LookupTable
from purser.operators.running_totals import running_totals
from purser.operators.statistics import (
    approx_medians,
    median_from_counts,
    mode_from_counts,
    compute_mode,
)
from purser.sources.tables import create_literal_table
from purser.sources.versions import publish_table, read_published
from purser.workspace import materialize

AGE_GROUP_KEYS = ("pclass", "sex")
_STATISTIC_KEYS = ("statistic", *AGE_GROUP_KEYS)

# Maximum rank error of an approximate median, as a fraction of the row count.
AGE_RANK_ERROR = 0.0001
FARE_RANK_ERROR = 0.01


class FillValues:
    """Imputation values: median age per class and sex, median fare and most frequent port.

    ``statistics`` is the stored or materialized result of ``compute_exact_statistics`` or
    ``compute_approx_statistics``.
    """

    def __init__(self, statistics: DataFrame):
        self.statistics = statistics

    @classmethod
    def learn(cls, passengers: DataFrame) -> "FillValues":
        """Compute exact fill values, which are independent of row order and partitioning."""
        return cls(materialize(compute_exact_statistics(passengers)))

    @classmethod
    def estimate(cls, passengers: DataFrame) -> "FillValues":
        """Compute fill values using approximate medians from quantile sketches."""
        return cls(materialize(compute_approx_statistics(passengers)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillValues":
        """Load the fill values most recently saved to ``path``."""
        return cls(read_published(spark, path))

    def save(self, path: str) -> None:
        """Save the fill values so that a later run can impute without the training data."""
        publish_table(self.statistics, path)

    def apply(self, passengers: DataFrame) -> DataFrame:
        """Impute null ages and fares, and null or empty ports. A missing statistic yields null."""
        fare, port = self._fare_and_port
        imputed_cols = {
            "age": coalesce("age", "fill_number"),
            "fare": coalesce("fare", lit(fare)),
            "embarked": impute_embarked(lit(port)),
        }
        return (
            self._ages.join(passengers)
            .withColumns(imputed_cols)
            .select(*passengers.columns)
        )

    @cached_property
    def _ages(self) -> LookupTable:
        age_stats = self.statistics.filter(col("statistic") == "age")
        return LookupTable(
            age_stats.select(*AGE_GROUP_KEYS, "fill_number"), AGE_GROUP_KEYS
        )

    @cached_property
    def _fare_and_port(self) -> tuple[float | None, str | None]:
        rows = self.statistics.filter(
            col("statistic").isin("fare", "embarked")
        ).collect()
        rows_by_statistic = {row.statistic: row for row in rows}
        return (
            rows_by_statistic["fare"].fill_number,
            rows_by_statistic["embarked"].fill_text,
        )


def impute_embarked(fill_value: Column) -> Column:
    """Return ``embarked`` with null or empty values replaced by ``fill_value``."""
    return when(is_null_or_empty(col("embarked")), fill_value).otherwise(
        col("embarked")
    )


def impute_age(passengers: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``filled_age``: ``age`` with nulls replaced by the ``median`` for the class and sex."""
    lookup = LookupTable(
        materialize(medians.select(*AGE_GROUP_KEYS, "median")), AGE_GROUP_KEYS
    )
    filled_age = coalesce("age", "median").alias("filled_age")
    return lookup.join(passengers).select(*passengers.columns, filled_age)


def compute_exact_statistics(passengers: DataFrame) -> DataFrame:
    """Compute exact imputation statistics with one scan and one shuffle of value counts.

    The result has one 'age' row per class and sex, one 'fare' row and one 'embarked' row.
    """
    grouping_sets = {
        "age": [*AGE_GROUP_KEYS, "age"],
        "fare": ["fare"],
        "embarked": ["embarked"],
    }
    statistic = coalesce(*[when(grouping(name) == 0, name) for name in grouping_sets])
    has_value = col("number").isNotNull() | col("text").isNotNull()
    # An all-null row affects no statistic, but ensures empty input still yields the global rows.
    null_row = create_literal_table(
        passengers.sparkSession, [[None]], {"fare": "double"}
    )
    value_counts = (
        passengers.unionByName(null_row, allowMissingColumns=True)
        .groupingSets(list(grouping_sets.values()), *AGE_GROUP_KEYS, *grouping_sets)
        .agg(statistic.alias("statistic"), count("*").alias("rows"))
        .withColumns({"number": coalesce("age", "fare"), "text": col("embarked")})
        .withColumn("value_count", when(has_value, col("rows")).otherwise(0))
        .filter(_is_applicable_statistic())
        .select(*_STATISTIC_KEYS, "number", "text", "value_count")
    )
    return (
        running_totals(
            value_counts, _STATISTIC_KEYS, ["number", "text"], ["value_count"]
        )
        .groupBy(*_STATISTIC_KEYS)
        .agg(
            F.sum("value_count").alias("value_count"),
            median_from_counts("number").alias("fill_number"),
            mode_from_counts("text").alias("fill_text"),
        )
    )


def compute_approx_statistics(passengers: DataFrame) -> DataFrame:
    """Compute the same rows as ``compute_exact_statistics``, using approximate medians."""
    stats_by_name = {
        "age": approx_medians(passengers, AGE_GROUP_KEYS, "age", AGE_RANK_ERROR),
        "fare": approx_medians(passengers, [], "fare", FARE_RANK_ERROR),
        "embarked": compute_mode(passengers, "embarked"),
    }
    tagged_stats = [
        df.withColumn("statistic", lit(name)) for name, df in stats_by_name.items()
    ]
    statistics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_stats
    )
    fill_cols = [col("median").alias("fill_number"), col("mode").alias("fill_text")]
    return statistics.filter(_is_applicable_statistic()).select(
        *_STATISTIC_KEYS, "value_count", *fill_cols
    )


def _is_applicable_statistic() -> Column:
    """Return a predicate excluding age statistics with a null class or sex, which never join."""
    has_group_keys = reduce(and_, map(isnotnull, AGE_GROUP_KEYS))
    return has_group_keys | (col("statistic") != "age")
