"""Column profiling for any table, with each summary computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from purser.functions.arithmetic import percent
from purser.functions.passenger import is_null_or_empty
from purser.operators.statistics import MAX_SKETCHES

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_REGISTER_BITS = 14

_DESCRIPTION_FIELDS = (
    "mean_value",
    "stddev_value",
    "min_number",
    "max_number",
    "min_text",
    "max_text",
)


def summarize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table's name, row count, column count and schema."""
    schema_text = ",".join(f"{name}:{data_type}" for name, data_type in df.dtypes)
    return df.select(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(schema_text).alias("schema_text"),
    )


def build_missing_count_exprs(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Build aggregates that count nulls and empty strings, keyed by ``missing_{column}``."""
    dtypes = dict(df.dtypes)
    return {
        f"missing_{name}": count_if(
            is_null_or_empty(col(name))
            if dtypes[name] == "string"
            else col(name).isNull()
        )
        for name in columns
    }


def unpivot_missing_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``missing_{column}`` counts to one row per column, with a percentage of ``total``."""
    structs = [
        struct(lit(name).alias("column_name"), col(f"missing_{name}").alias("missing"))
        for name in columns
    ]
    return (
        counts_df.select("*", inline(array(*structs)))
        .drop(*[f"missing_{name}" for name in columns])
        .withColumn("missing_pct", percent(col("missing"), col("total")))
    )


def count_missing(
    df: DataFrame, columns: Sequence[str], *keys: Column | str
) -> DataFrame:
    """Return the ``total`` row count and the ``missing_{column}`` counts for each group."""
    count_exprs = {"total": count("*"), **build_missing_count_exprs(df, columns)}
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or empty-string values in each column."""
    return unpivot_missing_counts(count_missing(df, df.columns), df.columns).drop(
        "total"
    )


def describe(df: DataFrame) -> DataFrame:
    """Return each column's count, min and max, plus mean and sample stddev for numeric columns."""
    origins = df.first() or [None] * len(df.columns)
    return aggregate_to_rows(
        df, list(map(_build_description_struct, df.schema, origins))
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    summaries = []
    for name in df.columns:
        # Hash the values first, because the sketch rejects doubles and skips empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_REGISTER_BITS))
        summaries.append(
            _build_summary_struct(name, estimate.alias("distinct_estimate"))
        )
    return aggregate_to_rows(df.coalesce(MAX_SKETCHES), summaries)


def aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute aggregate structs of the same type in a single pass and return one row per struct."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _build_description_struct(field: StructField, origin: object) -> Column:
    name = field.name
    numeric_stats, text_stats = [lit(None).cast("double")] * 4, [
        lit(None).cast("string")
    ] * 2
    if isinstance(field.dataType, NumericType):
        value = col(name).cast("double")
        # Shift by a value from the column to avoid losing precision on large, close numbers.
        stddev = stddev_samp(value - float(origin or 0))
        numeric_stats = [avg(value), stddev, F.min(value), F.max(value)]
    else:
        text_stats = [F.min(name).cast("string"), F.max(name).cast("string")]
    return _build_summary_struct(
        name,
        *[
            stat.alias(alias)
            for stat, alias in zip(numeric_stats + text_stats, _DESCRIPTION_FIELDS)
        ],
    )


def _build_summary_struct(name: str, *stats: Column) -> Column:
    return struct(
        lit(name).alias("column_name"), count(name).alias("value_count"), *stats
    )
