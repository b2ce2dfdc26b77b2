"""Versioned output that is replaced atomically, without deletes or renames.

Each write goes to a new numbered subdirectory and is committed by writing a marker file.
Readers see either the previous version or the new one, never a partial write, even on object
stores or after an interrupted run. Each directory supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from purser.sources.files import Folder

FULL = "full"
CHANGES = "changes"

_COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(rf"v(\d+)-({FULL}|{CHANGES})-[0-9a-f]+")


@dataclass(frozen=True, order=True)
class Version:
    """A single write: either a full snapshot or changes on top of earlier versions."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A directory of numbered versions on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = path
        self._files = Folder(spark, path)

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        matches = map(_VERSION_NAME_PATTERN.fullmatch, self._files.names())
        versions = [
            Version(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
            if match
        ]
        for version in sorted(versions, reverse=True):
            if self._files.exists(self._marker(version)):
                yield version

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version, which must be a full snapshot."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no complete output in {self.folder}")
        if latest.kind != FULL:
            raise ValueError(
                f"{self.folder} has unmerged changes; read it as an IncrementalTable"
            )
        return latest.path

    @contextmanager
    def new_version(
        self, number: int | None = None, kind: str = FULL
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        version = Version(
            number, kind, f"{self.folder}/v{number:08d}-{kind}-{uuid4().hex[:8]}"
        )
        yield version
        self._files.write_text(self._marker(version), "")

    def _marker(self, version: Version) -> str:
        return f"{version.path.rpartition('/')[2]}/{_COMMIT_MARKER}"


def publish_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as the latest version of the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, path).new_version() as version:
        df.write.partitionBy(*partition_by).parquet(version.path)
    return spark.read.schema(df.schema).parquet(version.path).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``publish_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).current_path())
