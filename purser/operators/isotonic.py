"""Isotonic calibration: the best-fitting monotonic correction of predicted probabilities."""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from purser.operators.lookup import LookupTable
from purser.workspace import checkpoint

_NUM_BINS = 1_024


def fit_isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Fit a calibration step function per ``model_name``; ``start`` is each step's lower bound.

    Adjacent probabilities with non-increasing survival rates are pooled. Pooling order does not
    matter, so each range partition is pooled independently first. The remaining pools have distinct
    fractions as rates, leaving at most about n ** (2 / 3) for a partition of n rows. These are then
    pooled per model.
    """
    counts = checkpoint(
        scored.filter(col("survived").isin(0, 1) & col("probability").isNotNull())
        .groupBy("model_name", col("probability").alias("start"))
        .agg(F.sum("survived").alias("survivors"), count("*").alias("total"))
    )
    partial_pools = checkpoint(
        _pool_adjacent_violators(counts.repartitionByRange("model_name", "start"))
    )
    rate = (col("survivors") / col("total")).alias("calibrated_probability")
    return _pool_adjacent_violators(partial_pools.repartition("model_name")).select(
        "model_name", "start", rate
    )


def apply_isotonic_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``; null if the probability is null or the model has no steps.

    A probability below a model's first step uses that step. Each step is exploded into the narrow
    bins that it overlaps, which turns the range lookup into an equi-join.
    """
    window = Window.partitionBy("model_name").orderBy("start")
    infinity = float("inf")
    lower_bound = when(lag("start").over(window).isNull(), -infinity).otherwise(
        col("start")
    )
    upper_bound = lead("start", default=infinity).over(window)
    binned_steps = steps.select(
        "model_name",
        lower_bound.alias("_low"),
        upper_bound.alias("_high"),
        "calibrated_probability",
    ).withColumn("_bin", explode(sequence(_bin("_low"), _bin("_high"))))
    probability = col("probability")
    return (
        LookupTable(checkpoint(binned_steps), ["model_name", "_bin"])
        .join(
            scored.withColumn(
                "_bin", when(probability.isNotNull(), _bin("probability"))
            )
        )
        .filter(
            isnull("_low")
            | ((col("_low") <= probability) & (probability < col("_high")))
        )
        .select(*scored.columns, "calibrated_probability")
    )


def _pool_adjacent_violators(counts: DataFrame) -> DataFrame:
    """Pool adjacent violators within each partition in a single pass, using exact arithmetic."""
    columns = counts.columns

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, model_rows in groupby(rows, lambda row: row[0]):
            pools = []
            for model_name, start, survivors, total in model_rows:
                while pools and pools[-1][2] * total >= survivors * pools[-1][3]:
                    _, start, prev_survivors, prev_total = pools.pop()
                    survivors = survivors + prev_survivors
                    total = total + prev_total
                pools.append((model_name, start, survivors, total))
            yield pa.record_batch(list(zip(*pools)), columns)

    sorted_counts = counts.sortWithinPartitions("model_name", "start")
    return sorted_counts.mapInArrow(pool_partition, counts.schema)


def _bin(col_name: str) -> Column:
    return floor(least(greatest(col(col_name), lit(0.0)), lit(1.0)) * _NUM_BINS)
