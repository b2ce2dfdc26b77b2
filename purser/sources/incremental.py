"""An incrementally updated table whose write cost scales with the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.sources.versions import CHANGES, FULL, Version, VersionedFolder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class IncrementalTable:
    """A merge-on-read Parquet table, stored as a full snapshot plus subsequent change batches.

    ``merge(snapshot_df, changes_df)`` defines how batches are applied, such as upserting rows or
    summing counts; the default is to append. It runs at read time, and every ``compact_every``
    batches the result is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction = DataFrame.unionByName,
        compact_every: int = 32,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._live: list[Version] = []
        for version in self._folder.newest_first():
            self._live.insert(0, version)
            if version.kind == FULL:
                break

    def add(self, batch_df: DataFrame, number: int | None = None) -> None:
        """Commit a batch atomically, skipping it if ``number`` or a later one is already committed.

        Each batch must be valid table content on its own, for example one row per key.
        """
        next_number = self._live[-1].number + 1 if self._live else 0
        number = next_number if number is None else number
        if number < next_number:
            return
        live_versions = self._live
        if len(live_versions) >= self._compact_every:
            changes_df = self._scan(live_versions[1:]).unionByName(batch_df)
            batch_df = self._merge(self._scan(live_versions[:1]), changes_df)
            live_versions = []
        with self._folder.new_version(
            number, CHANGES if live_versions else FULL
        ) as version:
            batch_df.write.parquet(version.path)
        self._live = [*live_versions, version]

    def read(self) -> DataFrame:
        """Read the table as of when it was opened, plus any batches added through this instance."""
        if len(self._live) > 1:
            return self._merge(self._scan(self._live[:1]), self._scan(self._live[1:]))
        return self._scan(self._live)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        return self._spark.read.schema(self._schema).parquet(*paths)
