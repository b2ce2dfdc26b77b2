"""Human-readable reports on stdout. Only the few rows needed for display are collected."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from purser.concurrency import run_concurrently


def print_report(text: str) -> None:
    """Print one paragraph of a job's report."""
    print(text, end="\n\n", flush=True)


def print_table(title: str, table: DataFrame, max_rows: int = 20) -> None:
    """Print the first rows of a table."""
    print_report(format_table(title, table, max_rows))


def print_tables(
    tables: Mapping[str, DataFrame],
    max_rows: int = 20,
    table_paths: Mapping[str, str] | None = None,
) -> None:
    """Fetch several tables concurrently and print them in order under their titles.

    ``table_paths`` maps each title to the directory where the full table is stored.
    """
    spark = next(iter(tables.values())).sparkSession
    tasks = [
        partial(format_table, title, table, max_rows, (table_paths or {}).get(title))
        for title, table in tables.items()
    ]
    for text in run_concurrently(spark, *tasks):
        print_report(text)


def format_table(
    title: str, table: DataFrame, max_rows: int = 20, home: str | None = None
) -> str:
    """Format the first rows as aligned, untruncated text, quoting empty or padded strings."""
    rows = table.take(max_rows + 1)
    cell_rows = [table.columns] + [
        [_format_cell(value) for value in row] for row in rows[:max_rows]
    ]
    widths = [max(map(len, cells)) for cells in zip(*cell_rows)]
    lines = [" | ".join(map(str.ljust, cells, widths)).rstrip() for cells in cell_rows]
    lines.insert(1, "-+-".join("-" * width for width in widths))
    if len(rows) > max_rows:
        path_hint = f"; all are in {home}" if home else ""
        lines.append(f"(first {max_rows} rows{path_hint})")
    return "\n".join([title, *lines])


def _format_cell(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, float):
        return str(round(value, 4))
    if isinstance(value, str) and (not value or value != value.strip()):
        return repr(value)
    return str(value)
