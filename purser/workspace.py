"""Checkpoints and working directories on shared storage, where data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession

from purser.reporting import print_report
from purser.session import session_defaults
from purser.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="purser-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_default_output_dir(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Return a deterministic default output directory, so a rerun replaces the job's output."""
    return f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid5(NAMESPACE_URL, str(data_dir)).hex}"


def resolve_resumable_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return a resumable job's output directory: ``output_dir`` if given, otherwise a new path.

    The path is printed before any work starts, so an interrupted run can be resumed either way.
    """
    job_dir = output_dir or f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid4().hex}"
    print_report(f"To resume {job_name}, give it the output folder {job_dir}")
    return job_dir


@contextmanager
def scratch_folder(spark: SparkSession, beside: str | None = None) -> Iterator[str]:
    """Yield a temporary directory on shared storage or next to ``beside``, and delete it on exit."""
    prefix = beside.rstrip("/") if beside else f"{ensure_checkpoint_dir(spark)}/work"
    scratch_dir = f"{prefix}-scratch-{uuid4().hex}"
    try:
        yield scratch_dir
    finally:
        Folder(spark, scratch_dir).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection,
    so a multi-step job only needs enough local disk for its largest step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return with_shuffle_cleanup(df).checkpoint()


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle files are deleted as soon as an action ends."""
    # A DataFrame captures this setting when it is created.
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return df.select("*")


def release_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete the files backing ``checkpoint`` results. The DataFrames must not be read again."""
    for df in checkpointed_dfs:
        path = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        Folder(df.sparkSession, path).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a potentially small DataFrame, preserving its partitioning and ordering."""
    checkpointed_df = checkpoint(df)
    # This coalesce moves no data. It tells the planner that a tiny result needs no further shuffles.
    return (
        checkpointed_df.coalesce(1)
        if is_single_partition(checkpointed_df)
        else checkpointed_df
    )


def is_single_partition(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame has at most one partition after AQE coalescing."""
    return df.rdd.getNumPartitions() <= 1


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the partitions would use at most half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
