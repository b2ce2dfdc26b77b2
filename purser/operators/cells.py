"""Aggregate tree training examples into cells: counts per label, categories and numeric bins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.ml.feature import Bucketizer, StringIndexerModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    isnan,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from purser.concurrency import run_concurrently
from purser.operators.categories import aggregate_by_category
from purser.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from purser.operators.running_totals import running_totals
from purser.workspace import checkpoint, release_checkpoints

_CELLS_PER_BLOCK = 40_000
_BLOCK_MULTIPLE = 8

# Maximum candidate ranges per bin. Features with more distinct values are reduced to quantiles.
_RANGES_PER_BIN = 256

NO_CELL = -1


@dataclass(frozen=True)
class Cells:
    """Training examples, aggregated so that those no tree split can separate share one row.

    ``table`` has a code per feature, ``survived``, the number of ``examples`` and their ``block``,
    which is also the partition id. A categorical code is the index in ``categories``, with null
    after the last category. A numeric code is the number of ``thresholds`` below the value. Block
    assignment and the order within each block depend only on the values.
    """

    categories: dict[str, list[str]]
    thresholds: dict[str, list[float]]
    table: DataFrame

    @classmethod
    def of(cls, counts_df: DataFrame, max_bins: int) -> "Cells":
        """Build cells from a DataFrame of features, ``survived`` and a row ``count``.

        The input is scanned twice. Only per-value and per-cell counts are shuffled and stored.
        """
        counts_df = counts_df.withColumns(
            {name: col(name).cast("double") for name in NUMERIC_FEATURES}
        )
        thresholds = _compute_bin_thresholds(
            counts_df.dropna(subset=NUMERIC_FEATURES), max_bins
        )
        columns = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "survived"]
        # The generator separates the generated code for feature derivation and aggregation.
        # In a single method, they leave the JVM little room to inline per-row calls.
        features_df = counts_df.select(inline(array(struct(*columns, "count"))))
        cells = checkpoint(
            _bin_numeric_features(features_df, thresholds)
            .groupBy(*columns)
            .agg(F.sum("count").alias("examples"))
        )
        complete_df = cells.filter(least(*NUMERIC_FEATURES) >= 0)
        categories, n_cells = run_concurrently(
            counts_df.sparkSession,
            partial(_collect_categories, cells),
            complete_df.count,
        )
        n_blocks = _BLOCK_MULTIPLE * (
            n_cells // (_CELLS_PER_BLOCK * _BLOCK_MULTIPLE) + 1
        )
        encoded_df = checkpoint(
            _index_categorical_features(complete_df, categories)
            .select(*[col(name).cast("int") for name in columns], "examples")
            .repartition(n_blocks, *columns)
            .sortWithinPartitions(*columns)
            .withColumn("block", spark_partition_id())
        )
        release_checkpoints(cells)
        return cls(categories, thresholds, encoded_df)


@dataclass(frozen=True)
class FeatureGrid:
    """Maps combinations of categories and bins to mixed-radix cell ids, one digit per feature.

    Null and unseen categories encode identically, so they share the digit after the known ones.
    """

    categories: dict[str, list[str]]
    thresholds: dict[str, list[float]]

    @property
    def size(self) -> int:
        """The number of possible cells."""
        return math.prod(map(len, self._values().values()))

    def locate(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and each row's ``cell``, or ``NO_CELL`` for missing numeric values."""
        numeric_cols = [
            col(name).cast("double").alias(name) for name in self.thresholds
        ]
        df = features_df.select(
            struct(*keep_cols).alias("kept"), *self.categories, *numeric_cols
        )
        cell_id, code_cols = lit(0).cast("long"), []
        for name, values in self._values().items():
            cell_id = cell_id * len(values) + col(name)
            code_cols.append(col(name).cast("int").alias(name))
        has_missing = least(lit(0), *self._values()) < 0
        return (
            _index_categorical_features(
                _bin_numeric_features(df, self.thresholds), self.categories
            )
            # The generator splits the generated code into two parts, each small enough to compile.
            .select("kept", inline(array(struct(*code_cols)))).select(
                "kept.*", when(has_missing, NO_CELL).otherwise(cell_id).alias("cell")
            )
        )

    def with_features(self, cells: DataFrame) -> DataFrame:
        """Add representative feature values for each ``cell``."""
        feature_cols, stride = {}, self.size
        for name, values in self._values().items():
            stride //= len(values)
            digit = expr(f"cell div {stride} % {len(values)}").cast("int")
            feature_cols[name] = get(lit(values), digit)
        return cells.withColumns(feature_cols)

    def _values(self) -> dict[str, list]:
        """Return a representative value per feature and code. Bins include their upper bound."""
        values = {name: [*labels, None] for name, labels in self.categories.items()}
        return values | {
            name: [*bounds, math.inf] for name, bounds in self.thresholds.items()
        }


def deduplicate_by_cell(
    features_df: DataFrame, thresholds: dict[str, list[float]]
) -> DataFrame:
    """Return one representative row per cell, with the original row count in ``copies``.

    Numeric features take the cell's minimum, so trees with these thresholds treat the row like
    every other row in the cell.
    """
    value_cols = {f"{name}_value": col(name) for name in NUMERIC_FEATURES}
    min_exprs = [F.min(name).alias(name) for name in value_cols]
    return (
        _bin_numeric_features(features_df.withColumns(value_cols), thresholds)
        .groupBy(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "survived")
        .agg(count("*").alias("copies"), *min_exprs)
        .drop(*NUMERIC_FEATURES)
        .withColumnsRenamed(dict(zip(value_cols, NUMERIC_FEATURES)))
    )


def _collect_categories(cells: DataFrame) -> dict[str, list[str]]:
    """Collect each feature's categories, sorted by descending frequency and then by name."""
    counts = (
        aggregate_by_category(cells, CATEGORICAL_FEATURES, {"rows": F.sum("examples")})
        .dropna()
        .collect()
    )
    counts.sort(key=lambda row: (-row.rows, row.category))
    return {
        name: [row.category for row in counts if row.feature == name]
        for name in CATEGORICAL_FEATURES
    }


def _compute_bin_thresholds(
    counts_df: DataFrame, max_bins: int
) -> dict[str, list[float]]:
    """Compute the bin thresholds of each numeric feature from its full value counts."""
    # Fare has high cardinality, but the other numeric features have few combinations to unpivot.
    grouping_sets = [["fare"], [name for name in NUMERIC_FEATURES if name != "fare"]]
    value_counts_df = (
        counts_df.groupingSets(grouping_sets, *NUMERIC_FEATURES)
        .agg(F.sum("count").alias("count"))
        .unpivot("count", list(NUMERIC_FEATURES), "feature", "value")
        .dropna()
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("rows"), lit(1).alias("values"))
    )
    max_ranges = max_bins * _RANGES_PER_BIN
    quantile = floor(
        (col("rows_so_far") - col("rows") / 2) / col("rows_in_group") * max_ranges
    )
    range_index = when(
        col("values_in_group") <= max_ranges, col("values_so_far")
    ).otherwise(quantile)
    ranges_df = (
        running_totals(value_counts_df, ["feature"], ["value"], ["rows", "values"])
        .groupBy("feature", range_index.alias("place"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("rows").alias("rows"),
        )
    )
    ranges_by_feature = {name: [] for name in NUMERIC_FEATURES}
    for row in sorted(ranges_df.collect()):
        ranges_by_feature[row.feature].append(row)
    return {
        name: _choose_split_points(ranges, max_bins)
        for name, ranges in ranges_by_feature.items()
    }


def _choose_split_points(ranges: Sequence[Row], max_bins: int) -> list[float]:
    """Return all gap midpoints if ``max_bins`` allows, otherwise those that best balance the bins."""
    target_bin_size = sum(row.rows for row in ranges) / max_bins
    cumulative_rows = 0
    thresholds = []
    for lower, upper in pairwise(ranges):
        cumulative_rows += lower.rows
        if len(
            ranges
        ) <= max_bins or cumulative_rows + upper.rows / 2 > target_bin_size * (
            len(thresholds) + 1
        ):
            midpoint = (lower.high + upper.low) / 2
            thresholds.append(
                midpoint if lower.high <= midpoint < upper.low else lower.high
            )
    return thresholds


def _bin_numeric_features(
    df: DataFrame, thresholds: dict[str, list[float]]
) -> DataFrame:
    for name, bounds in thresholds.items():
        # Bucketizer includes the lower bound but our bins include the upper, so flip the sign.
        # Subtract from 0.0 because negation can yield -0.0, which Bucketizer distinguishes from 0.0.
        inner_splits = [0.0 - bound for bound in reversed(bounds) if bound > -math.inf]
        bin_index = lit(len(bounds))
        if inner_splits:
            splits = [-math.inf, *inner_splits, math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="mirrored", outputCol="limits_above"
            )
            bucketizer.setHandleInvalid("keep")
            df = bucketizer.transform(df.withColumn("mirrored", 0.0 - col(name)))
            bin_index -= col("limits_above")
        is_missing = isnull(name) | isnan(name)
        bin_index = (
            when(is_missing, -1).when(col(name) == -math.inf, 0).otherwise(bin_index)
        )
        df = df.withColumn(name, bin_index.cast("int")).drop("mirrored", "limits_above")
    return df


def _index_categorical_features(
    df: DataFrame, categories: dict[str, list[str]]
) -> DataFrame:
    for name, labels in categories.items():
        indexer = StringIndexerModel.from_labels(
            labels, name, "code", handleInvalid="keep"
        )
        df = indexer.transform(df).drop(name).withColumnRenamed("code", name)
    return df
