"""Tuning settings read from the Spark session. They affect execution plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows is split across tasks in joins and running totals.
HOT_KEY_ROWS = Setting("spark.purser.hotKeyRows", 500_000)

# Target rows per task when shuffling narrow rows (mostly IDs).
NARROW_TASK_ROWS = Setting("spark.purser.narrowTaskRows", 500_000)

# A lookup table is broadcast only if its measured size is at most this.
BROADCAST_BYTES = Setting("spark.purser.broadcastBytes", 32 * 2**20)

# A feature with more categories than this is indexed by a join instead of an expression.
INLINE_CATEGORIES = Setting("spark.purser.inlineCategories", 256)

# Above this many training examples per core, a model fit is assumed to use all cluster memory.
EXAMPLES_PER_CORE = Setting("spark.purser.examplesPerCore", 250_000)

# Target size of the chunks that a delivered file is split into.
PIECE_BYTES = Setting("spark.purser.pieceBytes", 2**30)

# A submission with more lines than this is written as several CSV files.
LINES_PER_FILE = Setting("spark.purser.linesPerFile", 250_000)

# Maximum input bytes per streaming micro-batch.
STREAM_BATCH_BYTES = Setting("spark.purser.streamBatchBytes", 256 * 2**30)
