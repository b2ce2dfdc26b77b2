"""Hot key detection: find skewed keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from purser.settings import HOT_KEY_ROWS

MAX_HOT_KEYS = 10_000

# Expected sample count for a key exactly at the hot key threshold. The probability of missing
# a key of twice that size is then below 1e-14.
_SAMPLES_PER_HOT_KEY = 100


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if no key is hot.

    Key frequencies are estimated from a small sample, and only the top ``MAX_HOT_KEYS`` are
    selected. This affects only the execution strategy: any other key, which holds less than a
    ten-thousandth of the rows, takes the regular path and produces the same result.
    """
    row_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, row_threshold)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(key_hash.alias("fingerprint"))
        .sample(sample_threshold / row_threshold, seed=0)
        .groupBy("fingerprint")
        .count()
        .filter(col("count") > sample_threshold)
        .orderBy(desc("count"), "fingerprint")
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None
