"""Medians, quantiles and modes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    min_by,
    percentile_approx,
    struct,
    when,
)

from purser.functions.arithmetic import sum_or_zero
from purser.operators.running_totals import running_totals, running_totals_by_window

# One task merges all of a group's quantile sketches, so cap the number of tasks that build them.
MAX_SKETCHES = 10_000


def median_from_counts(column: str) -> Column:
    """Return an aggregate for the lower median, given running totals of ``value_count``."""
    reaches_midpoint = col("value_count_so_far") * 2 >= col("value_count_in_group")
    return F.min(when(reaches_midpoint, col(column)))


def mode_from_counts(column: str) -> Column:
    """Return an aggregate for the value with the highest ``value_count``, the smallest on a tie."""
    return min_by(column, struct(-col("value_count"), column))


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    tallies: Mapping[str, Column] | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Compute the non-null ``value_count`` and the exact lower ``median`` per group.

    Only one row per distinct value is shuffled. ``tallies`` are extra count or sum aggregates to
    compute in the same pass. If hot keys are already excluded, pass ``may_be_hot=False`` to skip
    hot key detection.
    """
    tallies = {"value_count": count(column), **(tallies or {})}
    counts = rows.groupBy(*keys, column).agg(
        *[tallies[name].alias(name) for name in tallies]
    )
    add_running_totals = running_totals if may_be_hot else running_totals_by_window
    cumulative_counts = add_running_totals(counts, keys, [column], ["value_count"])
    sums = [sum_or_zero(name).alias(name) for name in tallies]
    return cumulative_counts.groupBy(*keys).agg(
        *sums, median_from_counts(column).alias("median")
    )


def approx_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute the exact ``value_count`` and an array of ``quantiles`` per group in one pass.

    Each quantile is a value from the column, with a relative rank error of at most ``rank_error``.
    """
    # Sketch at half the allowed error to leave room for rounding ranks to integers.
    quantiles = percentile_approx(column, list(probabilities), round(2 / rank_error))
    return (
        rows.coalesce(MAX_SKETCHES)
        .groupBy(*keys)
        .agg(count(column).alias("value_count"), quantiles.alias("quantiles"))
    )


def approx_medians(
    rows: DataFrame, keys: Sequence[str], column: str, rank_error: float
) -> DataFrame:
    """Compute approximate medians, with the same output columns as ``exact_medians``."""
    return approx_quantiles(rows, keys, column, [0.5], rank_error).select(
        *keys, "value_count", get("quantiles", 0).alias("median")
    )


def compute_mode(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the non-null ``value_count`` and the ``mode``, the smallest on a tie."""
    counts = rows.groupBy(column).agg(count(column).alias("value_count"))
    return counts.agg(
        sum_or_zero("value_count").alias("value_count"),
        mode_from_counts(column).alias("mode"),
    )
