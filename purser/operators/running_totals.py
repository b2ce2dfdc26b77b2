"""Exact running totals for groups of any size, used for medians, ranks and ROC curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from purser.operators.hot_keys import build_hot_key_predicate
from purser.workspace import is_single_partition, materialize

SortOrder = Sequence[Column | str]


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``{amount}_so_far`` and a group total ``{amount}_in_group``.

    ``order`` must be unique within a group; null is treated as a regular key. Most groups are
    summed with a window. Hot keys are range-partitioned instead, since a window would send all of
    a key's rows to one task.
    """
    if not keys:
        # Treat the whole table as one group, with the same skew handling as any other.
        grouped = rows.withColumn("_group", lit(0))
        return running_totals(grouped, ["_group"], order, amounts).drop("_group")
    rows = materialize(rows)
    is_hot_key = (
        None if is_single_partition(rows) else build_hot_key_predicate(rows, keys)
    )
    if is_hot_key is None:
        return running_totals_by_window(rows, keys, order, amounts)
    non_hot_totals = running_totals_by_window(
        rows.filter(~is_hot_key), keys, order, amounts
    )
    return non_hot_totals.unionByName(
        _running_totals_by_range(rows.filter(is_hot_key), keys, order, amounts)
    )


def running_totals_by_window(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with a window, for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "in_group": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{amount}_{suffix}": F.sum(amount).over(frame)
            for amount in amounts
            for suffix, frame in frames.items()
        }
    )


def _running_totals_by_range(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Compute running totals per range partition, offset by the group's preceding subtotals."""
    # Range boundaries are sampled; materializing keeps them stable across both uses and retries.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    range_id = struct(*range_keys).alias("_range_id")
    subtotals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    # At most one row per shuffle partition plus one per hot key, regardless of input size.
    offsets = running_totals_by_window(subtotals, keys, ["_range"], amounts).select(
        range_id,
        *[
            (col(f"{name}_so_far") - col(name)).alias(f"{name}_before")
            for name in amounts
        ],
        *[f"{name}_in_group" for name in amounts],
    )
    adjusted_totals = {
        f"{name}_so_far": col(f"{name}_before") + col(f"{name}_so_far")
        for name in amounts
    }
    # Keep one range per task; the window's default hash partitioning would put several in one.
    repartitioned = partitioned.repartitionById(
        partitioned.rdd.getNumPartitions(), col("_range")
    )
    return (
        running_totals_by_window(repartitioned, range_keys, order, amounts)
        .select(range_id, *rows.columns, *adjusted_totals)
        .join(broadcast(offsets), "_range_id")
        .withColumns(adjusted_totals)
        .drop("_range_id", *[f"{name}_before" for name in amounts])
    )
