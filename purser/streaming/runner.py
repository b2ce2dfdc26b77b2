"""Run streaming queries over all available input, resuming from a checkpoint on the next run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from purser.session import session_defaults

# Deduplication state never expires because duplicates can arrive arbitrarily late. RocksDB keeps
# that state on disk and uploads only each batch's changelog. Session config takes precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_files(
    stream_df: DataFrame, path: str, checkpoint_dir: str, *partition_by: str
) -> DataFrame:
    """Append the stream to a Parquet table, exactly once, and return the whole table."""
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(spark, writer, checkpoint_dir)
    return spark.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    ``write_batch`` must be idempotent: a restart may replay the last batch with the same ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the full batch once so state is committed regardless of what ``write_batch`` reads.
        batch_df.persist().count()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_available_now(stream_df.sparkSession, writer, checkpoint_dir)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    # A query copies the session config at startup, so the defaults can be reverted right after.
    with session_defaults(spark, _STATE_STORE_DEFAULTS):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
