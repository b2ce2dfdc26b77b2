"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from purser import settings
from purser.schemas import TABLE_SCHEMAS

# Low thresholds force small inputs through the code paths for large and skewed tables.
LARGE_DATA_SETTINGS = {
    settings.HOT_KEY_ROWS.key: 4,
    settings.BROADCAST_BYTES.key: 0,
    settings.INLINE_CATEGORIES.key: 5,
    settings.LINES_PER_FILE.key: 7,
    settings.PIECE_BYTES.key: 3_000,
    settings.STREAM_BATCH_BYTES.key: 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 3,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing fields are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_input_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write each table round-robin across ``files`` part files and return the data directory."""
    for table_name, rows in tables.items():
        for file_index in range(files):
            append_table_file(data_dir, table_name, rows[file_index::files])
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str | Path, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and any named DataFrames."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.register(table_name, pq.read_table(path))
        for table_name, df in dataframes.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=_sort_key
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns and rows match the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, to_sorted_tuples(expected))


def read_submission_rows(submission_dir: Path) -> list[tuple[int, ...]]:
    """Read passenger IDs and labels from the submission files in file name order."""
    rows = []
    for path in sorted(submission_dir.glob("*.csv")):
        header, *lines = path.read_text().splitlines()
        assert header == "PassengerId,Survived"
        rows += [tuple(map(int, line.split(","))) for line in lines]
    return rows


def assert_documented_columns(job_name: str, result_df: DataFrame) -> None:
    """Assert that a job's column names, order and types match ``docs/jobs.md``."""
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_schema = re.search(
        rf"^\| `{job_name}`.* \| (.*) \|$", docs, re.MULTILINE
    )[1]
    assert (
        ", ".join(f"{name} {data_type}" for name, data_type in result_df.dtypes)
        == documented_schema
    )


def assert_labels_follow_groups(
    labels: Sequence[tuple], manifests_sql: str, data_dir: str, min_rows: int = 100
) -> None:
    """Assert that predictions are consistent with the survival rate of each class and sex.

    Groups with a clear majority label must mostly get that label, and balanced groups must get
    both labels. Small groups are skipped. ``manifests_sql`` is a SQL relation of the train and
    test passengers with a ``dataset`` column.
    """
    label_by_id = dict(labels)
    groups_sql = f"""
    SELECT avg(survived), list(passenger_id) FILTER (dataset = 'test')
    FROM {manifests_sql} GROUP BY pclass, sex HAVING count(survived) > 0"""
    for survival_rate, ids in to_sorted_tuples(run_sql(groups_sql, data_dir)):
        group_labels = [label_by_id[key] for key in ids or [] if key in label_by_id]
        if len(group_labels) >= min_rows and abs(survival_rate - 0.5) > 0.3:
            assert group_labels.count(round(survival_rate)) > len(group_labels) / 2
        if len(group_labels) >= 100 and abs(survival_rate - 0.5) < 0.15:
            assert set(group_labels) == {0, 1}


def parse_printed_table(output: str, title: str) -> list[list[str]]:
    """Parse the report table with the given title into rows of cell values."""
    (table,) = [text for text in output.split("\n\n") if text.startswith(f"{title}\n")]
    lines = [line for line in table.splitlines()[3:] if not line.startswith("(first")]
    return [[cell.strip() for cell in line.split(" | ")] for line in lines]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, *map(_sort_key, value))
    if isinstance(value, datetime):
        return (1, value.timestamp())
    return (1, round(value, 7) if isinstance(value, float) else value)


def _values_match(found: object, wanted: object) -> bool:
    if found == wanted:
        return True
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False
