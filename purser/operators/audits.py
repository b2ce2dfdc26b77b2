"""Data quality checks for values that load cleanly but distort metrics, imputation or categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, trim

from purser.functions.arithmetic import percent
from purser.functions.passenger import raw_title
from purser.operators.columns import aggregate_to_rows

MAX_PLAUSIBLE_AGE = 120


def count_implausible_values(passengers: DataFrame) -> DataFrame:
    """Compute the count and percentage of affected rows per column and ``finding`` in one pass."""
    findings = [
        struct(
            lit(name).alias("column_name"),
            lit(finding).alias("finding"),
            count_if(condition).alias("affected"),
            percent(count_if(condition), count("*")).alias("affected_pct"),
        )
        for name, finding, condition in _build_plausibility_checks()
    ]
    return aggregate_to_rows(passengers, findings)


def count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Count the ``keys`` and surplus duplicate rows for each key frequency (``copies``)."""
    key_counts_df = df.groupBy(key).agg(count("*").alias("copies"))
    return key_counts_df.groupBy("copies").agg(
        count("*").alias("keys"), F.sum(col("copies") - 1).alias("surplus_rows")
    )


def _build_plausibility_checks() -> list[tuple[str, str, Column]]:
    return [
        ("age", "not_positive", col("age") <= 0),
        ("age", "too_high", col("age") > MAX_PLAUSIBLE_AGE),
        ("fare", "negative", col("fare") < 0),
        ("fare", "zero", col("fare") == 0),
        ("full_name", "no_title", raw_title(col("full_name")) == ""),
        ("sex", "odd_case", col("sex").rlike("[A-Z]")),
        *[
            (name, "odd_case", col(name).rlike("[a-z]"))
            for name in ("cabin", "embarked")
        ],
        *[
            (name, "stray_spaces", trim(name) != col(name))
            for name in ("full_name", "sex", "ticket", "cabin", "embarked")
        ],
    ]
