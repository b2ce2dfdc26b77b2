"""Exploratory data analysis report for a labelled manifest."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from purser.concurrency import run_concurrently
from purser.functions.arithmetic import sum_or_zero
from purser.operators import survival
from purser.operators.cohorts import FIRST_CLASS_WITH_PARENT, THIRD_CLASS_ALONE
from purser.operators.columns import unpivot_missing_counts, build_missing_count_exprs
from purser.workspace import materialize

COHORTS = (FIRST_CLASS_WITH_PARENT, THIRD_CLASS_ALONE)
_GROUPINGS = ("pclass", "decade", "survived", "sex", "family_size", "embarked")


@dataclass(frozen=True)
class ReportSection:
    """One table of the report. A table without a key has a single row."""

    name: str
    key: str | None
    table: DataFrame

    def ordered(self) -> DataFrame:
        """Return the table for display, sorted by its key if it has one."""
        return self.table.orderBy(self.key) if self.key else self.table

    def figures(self) -> DataFrame:
        """Unpivot the table to (section, item, measure, figure) rows."""
        item = (
            col(self.key).cast("string")
            if self.key
            else lit(survival.GRAND_TOTAL_LABEL)
        )
        measure_cols = [name for name in self.table.columns if name != self.key]
        return self.table.select(
            lit(self.name).alias("section"),
            item.alias("item"),
            *[col(name).cast("double") for name in measure_cols],
        ).unpivot(["section", "item"], measure_cols, "measure", "figure")


def build_report_sections(passengers: DataFrame) -> list[ReportSection]:
    """Build all report sections from one full scan and one scan of class and fare."""
    aggregates, fare_stats = run_concurrently(
        passengers.sparkSession,
        lambda: materialize(_aggregate_groupings(passengers)),
        lambda: materialize(survival.fare_statistics(passengers, "pclass")),
    )
    counts_by = {key: aggregates.filter(col("grouped_by") == key) for key in _GROUPINGS}
    count_cols = aggregates.drop("grouped_by", *_GROUPINGS).columns
    totals = counts_by["survived"].agg(
        *[sum_or_zero(name).alias(name) for name in count_cols]
    )
    missing_counts = unpivot_missing_counts(totals, passengers.columns).drop(
        *count_cols
    )
    family_size_rates = survival.survival_rates(counts_by["family_size"], "family_size")
    return [
        ReportSection("fare_stats_by_class", "pclass", fare_stats),
        ReportSection(
            "survival_by_class",
            "pclass",
            survival.summarize_by_class(counts_by["pclass"]),
        ),
        ReportSection(
            "best_survival_class",
            "pclass",
            survival.get_top_survival_class(counts_by["pclass"]),
        ),
        ReportSection(
            "age_decade_profile",
            "age_band",
            survival.summarize_by_decade(counts_by["decade"]),
        ),
        ReportSection(
            "best_survival_age_decade",
            "age_band",
            survival.get_top_survival_decade(counts_by["decade"]),
        ),
        ReportSection("overall_survival_rate", None, survival.overall(totals)),
        ReportSection(
            "label_distribution",
            "survived",
            survival.label_counts(counts_by["survived"]),
        ),
        ReportSection(
            "survival_by_sex",
            "sex",
            survival.survival_counts_and_rates(counts_by["sex"], "sex"),
        ),
        ReportSection("missing_value_audit", "column_name", missing_counts),
        ReportSection("survival_by_family_size", "family_size", family_size_rates),
        ReportSection(
            "survival_by_port",
            "embarked",
            survival.survival_rates(counts_by["embarked"], "embarked"),
        ),
        *[
            ReportSection(
                cohort.name, None, totals.select(col(cohort.name).alias("matches"))
            )
            for cohort in COHORTS
        ],
    ]


def union_report_sections(sections: list[ReportSection]) -> DataFrame:
    """Union all report sections into one long-format table."""
    return reduce(DataFrame.unionByName, [section.figures() for section in sections])


def _aggregate_groupings(passengers: DataFrame) -> DataFrame:
    agg_exprs = {
        **survival.fare_aggregates(),
        **build_missing_count_exprs(passengers, passengers.columns),
        **{cohort.name: count_if(cohort.condition()) for cohort in COHORTS},
    }
    pre_aggregated = survival.tally(
        survival.add_grouping_columns(passengers), _GROUPINGS, agg_exprs
    )
    return survival.aggregate_grouping_sets(
        pre_aggregated, _GROUPINGS, [[key] for key in _GROUPINGS]
    )
