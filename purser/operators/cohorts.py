"""Passenger searches: list the matches of one search, or count matches for many in a batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    explode_outer,
    lit,
    struct,
    transform,
    when,
)

from purser.functions.arithmetic import sum_or_zero
from purser.operators.survival import survival_rate, tally

SEARCHABLE_COLUMNS = ("sex", "pclass", "age", "sibsp", "parch")
_COLUMN_BITS = [
    (name, 1 << position) for position, name in enumerate(SEARCHABLE_COLUMNS)
]
_COUNT_COLUMNS = ("total", "survivors", "label_count", "label_sum")


@dataclass(frozen=True)
class Cohort:
    """A named search, defined by the accepted values for each filter column."""

    name: str
    accepted: Mapping[str, Sequence]

    def condition(self) -> Column:
        """Build the cohort's filter predicate. Null values never match."""
        return reduce(
            and_, [col(name).isin(*values) for name, values in self.accepted.items()]
        )

    def members(self, passengers: DataFrame) -> DataFrame:
        """Return the matching passengers with the filter columns and their survival outcome."""
        matched_df = passengers.filter(self.condition())
        return matched_df.select(
            "passenger_id", "full_name", *self.accepted, "survived"
        )


FIRST_CLASS_WITH_PARENT = Cohort(
    "cohort_first_class_with_parent",
    {"age": [17], "sex": ["female"], "pclass": [1], "parch": [1]},
)
THIRD_CLASS_ALONE = Cohort(
    "cohort_third_class_alone",
    {"age": [19, 20], "sex": ["male"], "pclass": [3], "sibsp": [0], "parch": [0]},
)


def run_searches(searches: DataFrame, passengers: DataFrame) -> DataFrame:
    """Compute the match count, survivor count and survival rate for each saved search.

    To avoid a cross join, passengers are aggregated once per grouping set, meaning each set of
    columns that some search filters on. Each search then looks up its counts with an equi-join,
    using one join key per accepted age.
    """
    terms_df = _explode_search_terms(searches)
    # Safe to collect: five searchable columns give at most 32 grouping sets.
    bitmasks = [
        bits for (bits,) in terms_df.select(_non_null_bitmask()).distinct().collect()
    ]
    bitmask = col("shape")
    group_cols = [
        when(bitmask.bitwiseAND(bit) != 0, col(name)).alias(name)
        for name, bit in _COLUMN_BITS
    ]
    sum_exprs = [sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS]
    counts_df = (
        tally(passengers, SEARCHABLE_COLUMNS)
        .withColumn("shape", explode(lit(bitmasks).cast("array<int>")))
        .filter(bitmask.bitwiseAND(_non_null_bitmask()) == bitmask)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
        .select(struct(*SEARCHABLE_COLUMNS).alias("term"), *_COUNT_COLUMNS)
    )
    join_key = when(col("can_match"), struct(*SEARCHABLE_COLUMNS)).alias("term")
    return (
        terms_df.select("cohort_id", join_key)
        .join(counts_df, "term", "left")
        .groupBy("cohort_id")
        .agg(*sum_exprs)
        .select(
            "cohort_id", col("total").alias("matches"), "survivors", survival_rate()
        )
    )


def _explode_search_terms(searches: DataFrame) -> DataFrame:
    """Explode searches to one row per accepted age. A search that accepts no age keeps one row."""
    ages = array_distinct(transform(array_compact("ages"), lambda age: age + 0.0))
    return searches.withColumn("age", explode_outer(ages)).withColumn(
        "can_match", col("ages").isNull() | col("age").isNotNull()
    )


def _non_null_bitmask() -> Column:
    """Build a bitmask of the searchable columns that are non-null in a row."""
    return sum(
        when(col(name).isNotNull(), bit).otherwise(0) for name, bit in _COLUMN_BITS
    )
