"""Lookup joins that handle any key cardinality and data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, octet_length, struct

from purser.functions.arithmetic import sum_or_zero
from purser.operators.hot_keys import build_hot_key_predicate
from purser.settings import BROADCAST_BYTES

_BYTES_PER_FIELD = 16


class LookupTable:
    """A lookup table with one or a few rows per key, whose size is estimated once for all joins.

    The table is read several times, so it should be stored or materialized.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        self.is_small = _estimate_size_bytes(table) <= BROADCAST_BYTES.of(
            table.sparkSession
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table ('left', 'inner', 'semi' or 'anti'); null keys never match.

        A small table is broadcast. For a large table, only the entries for hot keys (at most
        ``MAX_HOT_KEYS``) are broadcast, so that a hot key's rows are never shuffled to one task.
        """
        if self.is_small:
            return df.join(broadcast(self._table), self._keys, how)
        is_hot_key = build_hot_key_predicate(df, self._keys)
        if is_hot_key is None:
            return df.join(self._table.hint("merge"), self._keys, how)
        broadcast_joined = df.filter(is_hot_key).join(
            broadcast(self._table.filter(is_hot_key)), self._keys, how
        )
        merge_joined = df.filter(~is_hot_key).join(
            self._table.hint("merge"), self._keys, how
        )
        return merge_joined.unionByName(broadcast_joined)


def skew_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that lets adaptive query execution (AQE) split skewed partitions.

    AQE does so only if both sides come directly from a shuffle, which is not the case for a table
    just aggregated by the join keys. Joining on a struct of the keys forces that shuffle, and
    also makes the join null-safe (null matches null).
    """
    join_key = struct(*keys).alias("_join_key")
    table = table.select(
        join_key, *[name for name in table.columns if name not in keys]
    )
    return df.select(join_key, "*").join(table, "_join_key", how).drop("_join_key")


def _estimate_size_bytes(table: DataFrame) -> int:
    string_cols = [name for name, data_type in table.dtypes if data_type == "string"]
    fixed_bytes = count("*") * _BYTES_PER_FIELD * len(table.columns)
    return sum(
        table.agg(
            fixed_bytes, *[sum_or_zero(octet_length(name)) for name in string_cols]
        ).first()
    )
