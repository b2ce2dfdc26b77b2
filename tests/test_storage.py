"""Test atomic versioned writes, incremental tables and the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from purser.operators.merging import add_counts
from purser.plans.ingest import ScoringManifest, merge_passenger_updates
from purser.plans.ingest_sql import MERGE_PASSENGER_UPDATES_SQL
from purser.plans.scores import roc_curve
from purser.plans.scores_sql import ROC_CURVE_SQL
from purser.sources.incremental import IncrementalTable
from purser.sources.tables import create_literal_table, read_test
from purser.sources.versions import FULL, VersionedFolder, publish_table, read_published
from purser.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    release_checkpoints,
    materialize,
    get_default_output_dir,
    resolve_resumable_dir,
    ensure_checkpoint_dir,
)
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    simulate_executor_loss,
    get_physical_plan,
)


def inject_failure(df):
    return df.filter(raise_error(lit("made-up failure")).isNull())


def test_publish_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    publish_table(spark.range(5), str(tmp_path))
    publish_table(spark.range(2), str(tmp_path))
    assert_rows_equal(read_published(spark, str(tmp_path)), [(0,), (1,)])
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    publish_table(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(inject_failure(spark.range(5)), str(tmp_path))
    assert_rows_equal(read_published(spark, str(tmp_path)), [(0,)])


def test_uncommitted_version_is_not_read(spark, tmp_path):
    with pytest.raises(InterruptedError):
        with VersionedFolder(spark, str(tmp_path)).new_version() as version:
            spark.range(5).write.parquet(version.path)
            raise InterruptedError
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_batches_apply_exactly_once_across_compactions_and_restarts(spark, tmp_path):
    schema = {"key": "string", "total": "bigint"}
    batch_df = create_literal_table(spark, [("a", 1), (None, 2)], schema)
    merge = partial(add_counts, keys=["key"])

    def reopen_table():
        return IncrementalTable(
            spark, str(tmp_path), batch_df.schema, merge, compact_every=3
        )

    assert_rows_equal(reopen_table().read(), [])
    for batch_id in (0, 1, 1, 2, 3, 3, 0, 4):
        reopen_table().add(batch_df, batch_id)
    with pytest.raises(Exception, match="made-up failure"):
        reopen_table().add(inject_failure(batch_df), 5)
    assert_rows_equal(reopen_table().read(), [("a", 5), (None, 10)])
    versions = VersionedFolder(spark, str(tmp_path)).newest_first()
    assert [version.number for version in versions if version.kind == FULL] == [3, 0]
    with pytest.raises(ValueError, match="unmerged changes"):
        read_published(spark, str(tmp_path))


def test_manifest_handles_out_of_order_and_duplicate_updates(
    spark, odd_tables, tmp_path
):
    updates = sorted(
        made_up.odd_tables()["passenger_updates"], key=lambda row: row["changed_at"]
    )
    for batch in (updates[120:], updates[:60], updates[120:], [], updates[60:120]):
        manifest = ScoringManifest(spark, str(tmp_path))
        manifest.start_with(read_test(spark, odd_tables))
        manifest.apply(make_df(spark, "passenger_updates", batch))
    stored_df = ScoringManifest(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, MERGE_PASSENGER_UPDATES_SQL, odd_tables)


def test_merge_is_idempotent(spark, odd_tables, tmp_path):
    merge_passenger_updates(spark, odd_tables, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    rerun_df = merge_passenger_updates(spark, odd_tables, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before
    assert get_physical_plan(rerun_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(rerun_df)
    for stored_df in (rerun_df, read_published(spark, f"{tmp_path}/scoring_manifest")):
        assert_matches_sql(stored_df, MERGE_PASSENGER_UPDATES_SQL, odd_tables)


def test_appended_batches_are_compacted(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), "id bigint", compact_every=3)
    for row_id in range(4):
        table.add(spark.range(row_id, row_id + 1))
    assert_rows_equal(
        read_published(spark, str(tmp_path)), [(row_id,) for row_id in range(4)]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert urlparse(spark.sparkContext.getCheckpointDir()).path.startswith(
        checkpoint_dir
    )


def test_releasing_checkpoint_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    parent_df = checkpoint(spark.range(3))
    child_df = checkpoint(parent_df.filter("id > 0"))
    release_checkpoints(parent_df)
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    assert_rows_equal(child_df, [(1,), (2,)])


def test_result_survives_executor_loss(spark, odd_tables, large_data_plans):
    roc_df = roc_curve(spark, odd_tables)
    roc_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(roc_df, ROC_CURVE_SQL, odd_tables)


def test_default_output_dir_is_reused_only_for_same_job_and_input(spark):
    assert get_default_output_dir(spark, "job", "tables") == get_default_output_dir(
        spark, "job", "tables"
    )
    output_dirs = {
        get_default_output_dir(spark, "job", data_dir)
        for data_dir in ("tables", "others")
    }
    output_dirs |= {
        resolve_resumable_dir(spark, "job", None),
        resolve_resumable_dir(spark, "job", None),
    }
    assert len(output_dirs) == 4
    assert all(
        path.startswith(f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/job-")
        for path in output_dirs
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(cluster_spark)
