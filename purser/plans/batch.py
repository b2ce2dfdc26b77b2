"""End-to-end batch pipeline, from raw CSV manifests to a submission."""

from pyspark.sql import DataFrame, SparkSession

from purser.plans import stages
from purser.sources.tables import read_table
from purser.workspace import get_default_output_dir, scratch_folder


def end_to_end_batch_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, explore, train, evaluate, refit, score and write, then return the submission rows."""
    target_dir = output_dir or get_default_output_dir(spark, "batch", data_dir)
    with scratch_folder(spark) as scratch_dir:
        manifests = stages.load(
            read_table(spark, data_dir, "manifest_lines"), scratch_dir
        )
        return stages.run_batch(manifests, target_dir).submission
