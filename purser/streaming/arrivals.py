"""Streaming deduplication of redelivered rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update output mode.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas
    partial aggregation combines them before the shuffle. ``current_timestamp`` is the batch's
    logged start time and is stable across replays, so a row is new exactly when its first-seen
    and last-seen timestamps are equal.
    """
    first_seen = F.min("_batch_time")
    last_seen = F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((first_seen == last_seen).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
