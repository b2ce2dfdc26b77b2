"""Tests for connected components on long chains and large stars, and the skew join for hub nodes."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from purser.operators.components import find_component_roots
from purser.operators.lookup import skew_join
from purser.settings import NARROW_TASK_ROWS
from purser.shuffles import narrow_shuffles
from purser.sources.tables import create_literal_table
from tests.support import assert_rows_equal, configured, get_physical_plan


def test_component_root_is_smallest_node(spark):
    nodes = random.Random(1).sample(range(-500, 2**40), 900)
    chain = nodes[:500]
    star = nodes[500:850]
    ring = nodes[850:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise(ring + ring),
    ]
    edges_df = create_literal_table(
        spark, [*edges, (None, 1), (2, 2)], {"a": "bigint", "b": "bigint"}
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(find_component_roots(edges_df), expected)


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", greatest("id", lit(50_000))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
    }
    with configured(spark, skew_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_partition_size_stays_bounded_with_many_edges(spark):
    node_id = col("id")
    edges_df = (
        spark.range(60_000)
        .filter(node_id % 3 > 0)
        .select(node_id, (node_id - 1).alias("before"))
    )
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with configured(spark, {NARROW_TASK_ROWS.key: 2_000, min_size_key: 1}):
        roots_df = find_component_roots(edges_df)
    assert (
        roots_df.filter(col("root") == col("node") - col("node") % 3).count() == 40_000
    )
    assert (
        max(
            size for _, size in roots_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3_000
    )


def test_narrow_shuffles_keeps_lower_limits_and_restores_session_conf(spark):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with configured(spark, {advisory_size_key: "16k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(ZeroDivisionError), narrow_shuffles(spark, 10**8):
            with narrow_shuffles(spark, 1):
                assert spark.conf.get(advisory_size_key) == "16384"
            assert spark.conf.get(initial_partitions_key) == "400"
            raise ZeroDivisionError
        assert spark.conf.getAll == original_conf
