"""Value counts for categorical features, computed for all features in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide

from purser.functions.arithmetic import sum_or_zero
from purser.operators.running_totals import running_totals
from purser.operators.survival import outcome_aggregates, survival_rate
from purser.workspace import materialize


def aggregate_by_category(
    df: DataFrame, features: Sequence[str], tallies: Mapping[str, Column]
) -> DataFrame:
    """Compute counts or sums per ``feature`` and ``category``, including the null category.

    Rows are pre-aggregated by all features together, so only the aggregates are unpivoted.
    """
    return (
        df.groupBy(*features)
        .agg(*[agg_expr.alias(name) for name, agg_expr in tallies.items()])
        .unpivot(list(tallies), list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(*[F.sum(name).alias(name) for name in tallies])
    )


def rank_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's non-null categories from 0, by descending frequency and then by name."""
    counts_df = (
        aggregate_by_category(df, features, {"frequency": count("*")})
        .filter(col("category").isNotNull())
        .withColumn("categories", lit(1))
    )
    ranked_df = running_totals(
        counts_df, ["feature"], [desc("frequency"), "category"], ["categories"]
    )
    index = (col("categories_so_far") - 1).cast("int")
    return ranked_df.select(
        "feature", "category", "frequency", index.alias("category_index")
    )


def compute_survival_by_category(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the passenger count, survivor count and survival rate per category."""
    return aggregate_by_category(df, features, outcome_aggregates()).select(
        "feature", "category", "total", "survivors", survival_rate()
    )


def compute_category_shift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each category's row count and share in the 'train' and 'test' ``dataset``.

    ``unseen`` flags non-null categories that are absent from the training data.
    """
    agg_exprs = {
        f"{name}_rows": count_if(col("dataset") == name) for name in ("train", "test")
    }
    counts_df = materialize(aggregate_by_category(df, features, agg_exprs))
    totals_df = counts_df.filter(col("feature") == features[0]).agg(
        *map(sum_or_zero, agg_exprs)
    )
    train_total, test_total = totals_df.first()
    return counts_df.withColumns(
        {
            "train_share": try_divide("train_rows", lit(train_total)),
            "test_share": try_divide("test_rows", lit(test_total)),
            "unseen": col("category").isNotNull() & (col("train_rows") == 0),
        }
    )
