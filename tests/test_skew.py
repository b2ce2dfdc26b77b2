"""Test data skew handling: results stay exact and hot keys are spread across partitions."""

import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from purser.operators.hot_keys import build_hot_key_predicate
from purser.operators.lookup import LookupTable
from purser.operators.merging import upsert
from purser.operators.running_totals import running_totals
from purser.operators.statistics import exact_medians, compute_mode
from purser.settings import BROADCAST_BYTES, HOT_KEY_ROWS, LINES_PER_FILE
from purser.sources.tables import create_literal_table
from tests.support import assert_rows_equal, configured, get_physical_plan

HOT_ROWS = 1000

# The 'hot' key and the null key each hold a third of the rows; every other key has five rows.
SKEWED_ROWS = [
    (key, position, position % 7)
    for position in range(HOT_ROWS)
    for key in ("hot", None, f"cold {position // 5}")
]
ROWS_BY_KEY = {
    key: [row for row in SKEWED_ROWS if row[0] == key]
    for key in {row[0] for row in SKEWED_ROWS}
}


@pytest.fixture
def skewed(spark):
    conf = {
        HOT_KEY_ROWS.key: 200,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, conf):
        yield create_literal_table(
            spark, SKEWED_ROWS, {"key": "string", "position": "int", "amount": "int"}
        )


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_detects_hot_keys_including_null(skewed):
    hot_df = skewed.filter(build_hot_key_predicate(skewed, ["key"]))
    assert_rows_equal(
        hot_df.groupBy("key").count(), [("hot", HOT_ROWS), (None, HOT_ROWS)]
    )
    assert build_hot_key_predicate(skewed, ["position"]) is None


def test_running_totals_are_exact_and_avoid_partition_skew(skewed):
    totals_df = running_totals(
        skewed, ["key"], [desc("position")], ["amount"]
    ).checkpoint()
    expected = [
        (key, row[1], running_total, sum(amount for _, _, amount in rows))
        for key, rows in ROWS_BY_KEY.items()
        for row, running_total in zip(
            rows[::-1], accumulate(amount for _, _, amount in rows[::-1])
        )
    ]
    assert_rows_equal(
        totals_df.select("key", "position", "amount_so_far", "amount_in_group"),
        expected,
    )
    assert get_max_partition_size(totals_df) < HOT_ROWS / 2


def test_exact_medians_match_median_low(skewed):
    expected = [
        (key, len(rows), statistics.median_low(position for _, position, _ in rows))
        for key, rows in ROWS_BY_KEY.items()
    ]
    assert_rows_equal(exact_medians(skewed, ["key"], "position"), expected)
    assert_rows_equal(
        exact_medians(skewed, [], "position"), [(len(SKEWED_ROWS), HOT_ROWS // 2 - 1)]
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_literal_table(
        spark, zip([None, None, None, "b", "b", "", ""]), {"port": "string"}
    )
    assert_rows_equal(compute_mode(df, "port"), [(4, "")])


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_lookup_matches_standard_join_and_avoids_partition_skew(
    spark, skewed, broadcast_bytes
):
    entries = {"hot": 1, "cold 3": 2, "absent": 3}
    lookup_df = create_literal_table(
        spark, [*entries.items(), (None, 4)], {"key": "string", "entry": "int"}
    )
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        lookup = LookupTable(lookup_df, ["key"])
    joined_df = lookup.join(skewed)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    assert_rows_equal(joined_df, [(*row, entries.get(row[0])) for row in SKEWED_ROWS])
    assert_rows_equal(
        lookup.join(skewed, "semi"), [row for row in SKEWED_ROWS if row[0] in entries]
    )
    assert_rows_equal(
        lookup.join(skewed, "anti"),
        [row for row in SKEWED_ROWS if row[0] not in entries],
    )
    assert get_max_partition_size(joined_df.checkpoint()) < HOT_ROWS


def test_broadcast_size_estimate_includes_string_length(spark):
    with configured(spark, {BROADCAST_BYTES.key: 1000}):
        short_key_df, long_key_df = (
            create_literal_table(spark, [["x" * n]], {"key": "string"})
            for n in (10, 2000)
        )
        assert LookupTable(short_key_df, ["key"]).is_small
        assert not LookupTable(long_key_df, ["key"]).is_small


def test_upsert_keeps_latest_version_of_hot_key(spark, either_plans):
    schema = {"key": "int", "version": "int", "value": "string"}
    target_df = create_literal_table(
        spark, [(1, None, "old"), (2, 9, "newer"), (3, 1, "kept")], schema
    )
    updates = [
        (1, version, None if version == 499 else "passing") for version in range(500)
    ]
    updates += [(2, 8, "late"), (4, 1, "new"), (4, 1, "new")]
    merged_df = upsert(
        target_df, create_literal_table(spark, updates, schema), ["key"], ["version"]
    )
    assert_rows_equal(
        merged_df, [(1, 499, None), (2, 9, "newer"), (3, 1, "kept"), (4, 1, "new")]
    )
