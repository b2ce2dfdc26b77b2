"""Strategies for merging new batches into stored rows. All are independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from purser.operators.lookup import LookupTable
from purser.workspace import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``; null counts as oldest.

    Partial aggregation shuffles only one row per key and task, regardless of skew.
    """
    record = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(record, struct(*version)).alias("record"))
    return latest.select(*keys, "record.*").select(*df.columns)


def upsert(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Insert new keys and replace the rows that have a newer version. Keys must not be null.

    If the set of changed keys is small enough to broadcast, unaffected rows are not shuffled.
    """
    changed_keys = LookupTable(materialize(changes.select(*keys).distinct()), keys)
    if not changed_keys.is_small:
        return get_latest_per_key(stored.unionByName(changes), keys, version)
    candidates = changes.unionByName(changed_keys.join(stored, "semi"))
    return get_latest_per_key(candidates, keys, version).unionByName(
        changed_keys.join(stored, "anti")
    )


def has_pending_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> bool:
    """Return whether ``upsert`` would change anything. Reads only the key and version columns."""
    stored_versions = stored.select(*keys, struct(*version).alias("known"))
    incoming_versions = changes.select(*keys, struct(*version).alias("offered"))
    return (
        not incoming_versions.join(stored_versions, keys, "left")
        .filter("known IS NULL OR known < offered")
        .isEmpty()
    )


def add_counts(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge stored and incoming counts by summing all non-key columns per key."""
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(changes).groupBy(*keys).agg(*sum_exprs)
