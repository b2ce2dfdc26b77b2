"""Jobs that ingest raw manifest files and passenger updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from purser.operators.line_checks import (
    infer_column_types,
    get_quarantined_lines,
    route_lines,
)
from purser.operators.merging import has_pending_changes, get_latest_per_key, upsert
from purser.plans import stages
from purser.schemas import MANIFEST_SCHEMAS, UPDATE_ORDER, to_ddl
from purser.sources.incremental import IncrementalTable
from purser.sources.tables import read_table, read_test
from purser.sources.versions import publish_table
from purser.workspace import (
    materialize,
    repartition_if_small,
    get_default_output_dir,
    resolve_resumable_dir,
)

_LAST_UPDATE = {"update_id": "bigint", "changed_at": "timestamp"}


class ScoringManifest:
    """The persisted scoring manifest, with one current record per passenger.

    Batches are merged on write, so the table is always plain Parquet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        merge_fn = partial(upsert, keys=["passenger_id"], version=UPDATE_ORDER)
        schema = to_ddl(MANIFEST_SCHEMAS["test"] | _LAST_UPDATE)
        self._table = IncrementalTable(spark, folder, schema, merge_fn, compact_every=1)

    def start_with(self, passengers_df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        null_update_columns = {
            name: lit(None).cast(data_type) for name, data_type in _LAST_UPDATE.items()
        }
        self._table.add(passengers_df.withColumns(null_update_columns), number=0)

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert a batch of updates, ignoring duplicates and any older than the stored record."""
        latest_updates_df = materialize(
            get_latest_per_key(updates_df, ["passenger_id"], UPDATE_ORDER)
        )
        if has_pending_changes(
            self.read(), latest_updates_df, ["passenger_id"], UPDATE_ORDER
        ):
            self._table.add(latest_updates_df)

    def read(self) -> DataFrame:
        """Return the current records, each with the ID and timestamp of its latest update."""
        return self._table.read()


def load_manifest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw lines to CSV files and parse both manifests into typed rows.

    Parsing is permissive: every non-blank line produces a row, with nulls for unparseable
    values. The load fails only if the train or test manifest is missing entirely.
    """
    base_dir = output_dir or get_default_output_dir(spark, "load", data_dir)
    return stages.load(
        read_table(spark, data_dir, "manifest_lines"), base_dir
    ).stacked()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file to reveal schema drift."""
    return infer_column_types(
        repartition_if_small(read_table(spark, data_dir, "manifest_lines"))
    )


def validate_manifest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines to typed train and test tables, and quarantine invalid lines.

    A line's ``reason`` is the first of 'field_count', 'missing_id' and 'bad_number' that applies.
    Returns the quarantined lines. Use ``line_checks.get_valid_rows`` to get the typed tables.
    """
    routed_df = route_lines(
        repartition_if_small(read_table(spark, data_dir, "manifest_lines"))
    )
    base_dir = output_dir or get_default_output_dir(spark, "validate", data_dir)
    return get_quarantined_lines(
        publish_table(routed_df, f"{base_dir}/lines", "destination")
    )


def merge_passenger_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert registrations and corrections into the persisted scoring manifest and return it.

    The latest update per passenger is kept regardless of arrival order, with ties broken by the
    highest ``update_id``. The merge is therefore idempotent and batches can be safely replayed.
    """
    base_dir = resolve_resumable_dir(spark, "merge", output_dir)
    manifest = ScoringManifest(spark, f"{base_dir}/scoring_manifest")
    manifest.start_with(read_test(spark, data_dir))
    manifest.apply(read_table(spark, data_dir, "passenger_updates"))
    return manifest.read()
