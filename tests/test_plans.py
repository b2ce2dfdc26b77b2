"""Test physical plan properties that only affect performance at scale."""

import re

import pytest

from purser.operators.line_checks import route_lines
from purser.plans import features, profiles, scores
from purser.sources.tables import read_table
from tests.support import configured, get_physical_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def test_cohort_filters_are_pushed_down(spark, odd_tables):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(profiles.cohort_third_class_alone(spark, odd_tables))
    for pushed_filter in (
        "In(age, [19.0,20.0])",
        "EqualTo(sex,male)",
        "EqualTo(pclass,3)",
    ):
        assert pushed_filter in plan


def test_profile_prunes_unused_columns(spark, odd_tables):
    plan = get_physical_plan(profiles.survival_by_sex(spark, odd_tables))
    assert "ReadSchema: struct<survived:int,sex:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        profiles.missing_value_audit,
        profiles.implausible_value_audit,
        profiles.describe_columns,
        profiles.approx_column_cardinality,
        profiles.survival_subtotals,
        scores.per_label_metrics,
        scores.threshold_sweep,
    ],
)
def test_single_scan_with_partial_aggregation_before_first_shuffle(
    spark, odd_tables, job
):
    plan = get_physical_plan(job(spark, odd_tables))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "job", [features.passenger_features, features.assemble_feature_vectors]
)
def test_features_are_built_without_shuffling_passengers(spark, odd_tables, job):
    assert not re.search(r"\bExchange", get_physical_plan(job(spark, odd_tables)))


def test_codegen_methods_stay_within_jit_limit(spark, odd_tables, capsys):
    codegen_heavy_dfs = [
        route_lines(read_table(spark, odd_tables, "manifest_lines")),
        features.assemble_feature_vectors(spark, odd_tables),
        profiles.describe_columns(spark, odd_tables),
    ]
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        for df in codegen_heavy_dfs:
            df.explain("codegen")
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
            )
            assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
