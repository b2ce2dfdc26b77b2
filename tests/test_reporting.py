"""Test report formatting and concurrent execution of report queries."""

import pytest

from purser.concurrency import run_concurrently
from purser.reporting import format_table, print_tables
from purser.sources.tables import create_literal_table


def test_format_table_shows_nulls_whitespace_and_truncation_notice(spark):
    rows = [("male ", 1 / 3), ("", None), (None, 2.0), ("unseen", 0.0)]
    df = create_literal_table(spark, rows, {"sex": "string", "rate": "double"})
    assert format_table("Rates", df, max_rows=3).splitlines() == [
        "Rates",
        "sex     | rate",
        "--------+-------",
        "'male ' | 0.3333",
        "''      | null",
        "null    | 2.0",
        "(first 3 rows)",
    ]


def test_print_tables_preserves_input_order(spark, capsys):
    print_tables({f"Table {size}": spark.range(size) for size in (3, 0, 2, 1, 5)})
    titles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Table")
    ]
    assert titles == ["Table 3", "Table 0", "Table 2", "Table 1", "Table 5"]


def test_run_concurrently_propagates_job_tags_and_exceptions(spark):
    sc = spark.sparkContext
    sc.addJobTag("caller")
    try:
        results = run_concurrently(
            spark, lambda: set(sc.getJobTags()), spark.range(2).count
        )
    finally:
        sc.clearJobTags()
    assert results == [{"caller"}, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
