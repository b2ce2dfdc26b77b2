"""Survival and fare metrics by group.

Passengers are pre-aggregated into counts and sums per group (``tallies``). These are additive, so
one scan can serve many groupings. The functions after ``aggregate_grouping_sets`` derive metrics
from them.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    grouping,
    stddev_samp,
    try_divide,
    when,
)

from purser.functions import passenger
from purser.functions.arithmetic import percent

GRAND_TOTAL_LABEL = "all"


def outcome_aggregates() -> dict[str, Column]:
    """Return aggregates that count passengers and their outcomes."""
    return {
        "total": count("*"),
        "survivors": count_if(col("survived") == 1),
        "deaths": count_if(col("survived") == 0),
        "label_count": count("survived"),
        "label_sum": F.sum("survived"),
    }


def fare_aggregates() -> dict[str, Column]:
    """Return the aggregates required by ``average_fare``."""
    return {"fare_count": count("fare"), "fare_sum": F.sum("fare")}


def survival_rate() -> Column:
    """Compute the mean of the non-null labels from the ``outcome_aggregates`` columns."""
    return try_divide("label_sum", "label_count").alias("survival_rate")


def survival_pct() -> Column:
    """Compute the survival percentage, to two decimals, from the ``outcome_aggregates`` columns."""
    return percent(col("label_sum"), col("label_count")).alias("survival_pct")


def average_fare() -> Column:
    """Compute the mean of the non-null fares from the ``fare_aggregates`` columns."""
    return try_divide("fare_sum", "fare_count").alias("avg_fare")


def add_grouping_columns(passengers: DataFrame) -> DataFrame:
    """Add the derived columns that profiles group by: ``family_size`` and ``decade``."""
    return passengers.withColumns(
        {
            "family_size": passenger.family_size(col("sibsp"), col("parch")),
            "decade": passenger.decade(col("age")),
        }
    )


def tally(
    passengers: DataFrame, keys: Sequence[str], more: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``outcome_aggregates`` and any extra counts or sums in ``more`` per group.

    Null is treated as a regular key.
    """
    aggregates = {**outcome_aggregates(), **(more or {})}
    return passengers.groupBy(*keys).agg(
        *[aggregates[name].alias(name) for name in aggregates]
    )


def aggregate_grouping_sets(
    tallies: DataFrame, keys: Sequence[str], grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Roll up counts and sums pre-aggregated by ``keys`` to each grouping set.

    ``grouped_by`` names a row's grouping set, such as 'pclass,sex' or 'all'; other keys are null.
    """
    key_names = concat_ws(",", *[when(grouping(key) == 0, key) for key in keys])
    sums = [F.sum(name).alias(name) for name in tallies.columns if name not in keys]
    grouped_by = (
        when(key_names == "", GRAND_TOTAL_LABEL)
        .otherwise(key_names)
        .alias("grouped_by")
    )
    return tallies.groupingSets(grouping_sets, *keys).agg(grouped_by, *sums)


def overall(tallies: DataFrame) -> DataFrame:
    """Return survivor and death counts, with survivors as a percentage of all passengers."""
    pct_of_total = percent(col("survivors"), col("total")).alias("survival_pct")
    return tallies.select("total", "survivors", "deaths", pct_of_total)


def label_counts(tallies: DataFrame) -> DataFrame:
    """Return the passenger count per label."""
    return tallies.select("survived", "total")


def survival_rates(tallies: DataFrame, *keys: str) -> DataFrame:
    """Return each group's passenger count and the survival rate of its labelled passengers."""
    return tallies.select(*keys, "total", survival_rate(), survival_pct())


def survival_counts_and_rates(tallies: DataFrame, *keys: str) -> DataFrame:
    """Return ``survival_rates`` plus the survivor count, which is null if a group has no labels."""
    survivors = col("label_sum").alias("survivors")
    return tallies.select(*keys, "total", survivors, survival_rate(), survival_pct())


def summarize_by_class(tallies: DataFrame) -> DataFrame:
    """Summarize survival per class. Unlabelled passengers count in the percentage's denominator."""
    pct_of_total = percent(col("label_sum"), col("total")).alias("survival_pct")
    return tallies.select(
        "pclass", "total", col("label_sum").alias("survivors"), pct_of_total
    )


def get_top_survival_class(tallies: DataFrame) -> DataFrame:
    """Return the class with the highest rounded survival percentage."""
    return _get_top_group(summarize_by_class(tallies), "pclass", "survival_pct")


def summarize_by_decade(tallies: DataFrame) -> DataFrame:
    """Summarize fare and survival per ten-year age band, excluding null ages."""
    age_band = passenger.format_decade_label(col("decade")).alias("age_band")
    return tallies.filter(col("decade").isNotNull()).select(
        age_band, "total", average_fare(), survival_rate(), survival_pct()
    )


def get_top_survival_decade(tallies: DataFrame) -> DataFrame:
    """Return the age band with the highest unrounded survival rate."""
    return _get_top_group(summarize_by_decade(tallies), "age_band", "survival_rate")


def _get_top_group(summary: DataFrame, key: str, metric: str) -> DataFrame:
    ranked = summary.orderBy(desc_nulls_last(metric), asc_nulls_last(key))
    return ranked.limit(1).select(key, "survival_pct")


def fare_statistics(passengers: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean, min, max and sample standard deviation of non-null fares per group."""
    agg_funcs = {"avg": avg, "min": F.min, "max": F.max, "stddev": stddev_samp}
    return passengers.groupBy(*keys).agg(
        *[
            agg_func("fare").alias(f"{name}_fare")
            for name, agg_func in agg_funcs.items()
        ]
    )


def subtotals(passengers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute survival metrics and the average fare for every subset of the keys (a cube)."""
    grouping_sets = [
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    ]
    return aggregate_grouping_sets(
        tally(passengers, keys, fare_aggregates()), keys, grouping_sets
    ).select("grouped_by", *keys, "total", "survivors", survival_rate(), average_fare())
