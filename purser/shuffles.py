"""Shuffle partition sizing that keeps tasks small for narrow rows (mostly IDs)."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from purser.settings import NARROW_TASK_ROWS

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Compressed bytes per row, used to derive the target partition size and the skew split threshold.
_BYTES_PER_ROW = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16,
}

# Per session: the original config and the row count of each active context, across all threads.
_ACTIVE_OVERRIDES: dict[SparkSession, tuple[dict[str, str | None], list[int]]] = {}
_CONF_LOCK = Lock()


@contextmanager
def narrow_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size shuffle partitions for the given number of narrow rows.

    AQE coalesces and splits partitions by compressed size, but an ID pair is about 30 times larger
    once sorted and hashed. Unlike ``repartition``, config overrides preserve partial aggregation
    and skew join handling. Contexts may nest and overlap; the last to exit restores the config.
    """
    with _CONF_LOCK:
        keys = (_INITIAL_PARTITIONS_KEY, *_BYTES_PER_ROW)
        original_conf, row_counts = _ACTIVE_OVERRIDES.get(spark) or (
            {key: spark.conf.get(key, None) for key in keys},
            [],
        )
        _apply_conf(
            spark,
            _build_small_task_conf(spark, original_conf, max([rows, *row_counts])),
        )
        row_counts.append(rows)
        _ACTIVE_OVERRIDES[spark] = original_conf, row_counts
    try:
        yield
    finally:
        with _CONF_LOCK:
            row_counts.remove(rows)
            if not row_counts:
                del _ACTIVE_OVERRIDES[spark]
                _apply_conf(spark, original_conf)


def _build_small_task_conf(
    spark: SparkSession, original_conf: Mapping[str, str | None], rows: int
) -> dict[str, str]:
    """Build the config for small tasks, keeping any session values that give even smaller ones."""
    rows_per_task = NARROW_TASK_ROWS.of(spark)
    num_partitions = int(
        original_conf[_INITIAL_PARTITIONS_KEY]
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Double the row count to cover both sides of a join.
    conf = {
        _INITIAL_PARTITIONS_KEY: max(
            num_partitions, math.ceil(2 * rows / rows_per_task)
        )
    }
    for key, row_bytes in _BYTES_PER_ROW.items():
        conf[key] = min(
            row_bytes * rows_per_task,
            _parse_bytes(original_conf[key]) if original_conf[key] else math.inf,
        )
    return {key: str(value) for key, value in conf.items()}


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
