"""Readers for input tables, each a ``NAME.parquet`` file or directory in the data directory."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from purser.schemas import TABLE_SCHEMAS, to_ddl
from purser.settings import STREAM_BATCH_BYTES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training manifest."""
    return read_table(spark, data_dir, "passengers_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled test manifest to be scored."""
    return read_table(spark, data_dir, "passengers_test")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    glob_pattern = table_path(escaped_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxBytesPerTrigger", STREAM_BATCH_BYTES.of(spark))
        .parquet(glob_pattern)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as the nodes of a tree."""
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(columns))
