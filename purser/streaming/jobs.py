"""Streaming jobs over a directory of input tables.

Each job processes all available files, stops, and returns its output table. When rerun with the
same ``output_dir``, on a schedule or after a failure, it resumes from its checkpoint. The output
directory is printed at startup, even if it was generated automatically.
No watermark is set, so late data is never dropped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from purser.functions.arithmetic import utc_date
from purser.functions.metrics import accuracy
from purser.operators.columns import count_missing, unpivot_missing_counts
from purser.operators.evaluation import confusion_counts, filter_evaluable_rows
from purser.operators.features import complete_features, derive_features
from purser.operators.fills import FillValues
from purser.operators.line_checks import count_lines_by_file, route_lines
from purser.operators.merging import add_counts, get_latest_per_key, upsert
from purser.operators.model import SurvivalModel
from purser.operators.survival import survival_rate, tally
from purser.schemas import (
    PASSENGER_ATTRIBUTES,
    FEATURE_COLUMNS,
    UPDATE_KEYS,
    UPDATE_ORDER,
    to_ddl,
)
from purser.sources.incremental import IncrementalTable
from purser.sources.tables import read_train, stream_table
from purser.sources.versions import VersionedFolder
from purser.streaming.arrivals import deduplicate_stream
from purser.streaming.runner import append_to_files, for_each_batch
from purser.workspace import resolve_resumable_dir

_PREDICTION = {"scorable": "boolean", "probability": "double", "prediction": "int"}


def stream_manifest_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming lines to the typed tables or quarantine, and return line counts per file."""
    table_path, checkpoint_dir = _resolve_output_paths(
        spark, "manifest_ingest", output_dir
    )
    routed_df = route_lines(stream_table(spark, data_dir, "manifest_lines"))
    return count_lines_by_file(
        append_to_files(routed_df, table_path, checkpoint_dir, "destination")
    )


def stream_update_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a feature row per distinct update, imputing with values fitted on the first run."""
    table_path, checkpoint_dir = _resolve_output_paths(
        spark, "update_features", output_dir
    )
    if VersionedFolder(spark, f"{table_path}_fills").latest():
        fill_values = FillValues.load(spark, f"{table_path}_fills")
    else:
        fill_values = FillValues.learn(read_train(spark, data_dir))
        fill_values.save(f"{table_path}_fills")
    table = IncrementalTable(spark, table_path, to_ddl(UPDATE_KEYS | FEATURE_COLUMNS))

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.add(complete_features(updates_df, fill_values), batch_id)

    # Derive features before deduplicating to keep names, tickets and cabins out of the state store.
    features_df = derive_features(stream_table(spark, data_dir, "passenger_updates"))
    for_each_batch(deduplicate_stream(features_df), write_batch, checkpoint_dir)
    return table.read()


def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest prediction per passenger, using the model fitted on the first run."""
    table_path, checkpoint_dir = _resolve_output_paths(
        spark, "update_predictions", output_dir
    )
    if VersionedFolder(spark, f"{table_path}_model").latest():
        model = SurvivalModel.load(spark, f"{table_path}_model")
    else:
        model = SurvivalModel.fit(read_train(spark, data_dir))
        model.save(f"{table_path}_model")
    merge = partial(upsert, keys=["passenger_id"], version=UPDATE_ORDER)
    table = IncrementalTable(
        spark, table_path, to_ddl(UPDATE_KEYS | _PREDICTION), merge
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_per_key(updates_df, ["passenger_id"], UPDATE_ORDER)
        table.add(model.score_all(latest_df, list(UPDATE_KEYS)), batch_id)

    for_each_batch(
        stream_table(spark, data_dir, "passenger_updates"), write_batch, checkpoint_dir
    )
    return table.read().select("passenger_id", "update_id", *_PREDICTION)


def stream_survival_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain survival metrics by class and sex, deduplicating redelivered passengers."""
    output_paths = _resolve_output_paths(spark, "survival_rates", output_dir)
    keys = ["pclass", "sex"]
    passengers_df = stream_table(spark, data_dir, "passengers_train")
    deduplicated_df = deduplicate_stream(
        passengers_df.select("passenger_id", *keys, "survived")
    )
    metrics_df = _upsert_running_metrics(
        deduplicated_df, keys, tally, survival_rate(), *output_paths
    )
    return metrics_df.select(
        *keys, col("total").alias("passengers"), "survivors", "survival_rate"
    )


def stream_daily_missing_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain missing-value counts for the update feed by column and UTC day."""
    table_path, checkpoint_dir = _resolve_output_paths(
        spark, "daily_missing_values", output_dir
    )
    updates_df = stream_table(spark, data_dir, "passenger_updates")
    counts_df = count_missing(
        updates_df,
        list(PASSENGER_ATTRIBUTES),
        utc_date("changed_at").alias("change_date"),
    )
    keys = ["change_date", "column_name"]
    metric_cols = ["total", "missing", "missing_pct"]
    daily_df = unpivot_missing_counts(counts_df, list(PASSENGER_ATTRIBUTES)).select(
        *keys, *metric_cols
    )
    # A day's total increases monotonically, so it can serve as the upsert's version column.
    merge = partial(upsert, keys=keys, version=["total"])
    table = IncrementalTable(spark, table_path, daily_df.schema, merge, compact_every=1)
    for_each_batch(daily_df, table.add, checkpoint_dir)
    return table.read()


def stream_daily_model_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain confusion counts and accuracy by model and UTC day, deduplicating scores."""
    output_paths = _resolve_output_paths(spark, "daily_accuracy", output_dir)
    keys = ["model_name", "score_date"]
    scores_df = filter_evaluable_rows(stream_table(spark, data_dir, "scored_history"))
    dated_scores_df = scores_df.withColumn("score_date", utc_date("scored_at"))
    deduplicated_df = deduplicate_stream(
        dated_scores_df.select("score_id", *keys, "survived", "prediction")
    )
    return _upsert_running_metrics(
        deduplicated_df, keys, confusion_counts, accuracy(), *output_paths
    )


def _resolve_output_paths(
    spark: SparkSession, name: str, output_dir: str | None
) -> tuple[str, str]:
    """Return a job's table path and checkpoint directory."""
    job_dir = resolve_resumable_dir(spark, name, output_dir)
    return f"{job_dir}/{name}", f"{job_dir}/{name}_checkpoint"


def _upsert_running_metrics(
    stream_df: DataFrame,
    keys: Sequence[str],
    count: Callable[[DataFrame, Sequence[str]], DataFrame],
    rate: Column,
    table_path: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Add each batch's per-key counts to the output table exactly once, and recompute the rate.

    The table is small, so every batch writes a full snapshot that can be read as plain Parquet.
    """
    counts_df = count(stream_df, keys)

    def merge_counts(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        totals_df = add_counts(
            snapshot_df.select(counts_df.columns),
            changes_df.select(counts_df.columns),
            keys,
        )
        return totals_df.select("*", rate)

    schema = counts_df.select("*", rate).schema
    table = IncrementalTable(
        stream_df.sparkSession, table_path, schema, merge_counts, compact_every=1
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(count(batch_df, keys).select("*", rate), batch_id)

    for_each_batch(stream_df, write_batch, checkpoint_dir)
    return table.read()
