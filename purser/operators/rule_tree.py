"""A shallow, interpretable decision tree with exact splits.

MLlib's trees choose splits from sampled bins and compare impurities as doubles. Here every value
is a candidate and impurities are compared as fractions, so the rules depend only on the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    dense_rank,
    expr,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from purser.functions.arithmetic import (
    WIDE_INTEGER_TYPE,
    fraction_sort_key,
    sum_or_zero,
)
from purser.operators.features import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    NUMERIC_FEATURES,
    filter_valid_examples,
)
from purser.operators.running_totals import running_totals
from purser.sources.tables import create_literal_table
from purser.workspace import materialize

# Products of three row counts must fit in a 38-digit decimal.
MAX_ROWS = 10**13

# Quantization steps: far coarser than impurity rounding error, yet able to separate most splits.
_IMPURITY_STEPS = 2**40

_FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
_COUNTS = ("total", "survivors")
_SPLIT_COUNT_COLUMNS = (
    "passing_total",
    "passing_survivors",
    "failing_total",
    "failing_survivors",
)
_RULE_COLUMNS = {"feature": "string", "category": "string", "threshold": "double"}
_NODE_COLUMNS = {
    "node_id": "int",
    "depth": "int",
    "total": "bigint",
    "survivors": "bigint",
}


def fit_rule_tree(features: DataFrame, max_depth: int = 5) -> DataFrame:
    """Fit a decision tree on the valid rows of a feature table and return its nodes.

    Node n routes rows matching its split, 'feature = category' or 'feature <= threshold', to node
    2n and all others to 2n + 1. Each level is aggregated from the distinct feature rows, and only
    the best split for each node is collected to the driver.
    """
    counts = [F.count("*").alias("total"), F.sum("survived").alias("survivors")]
    feature_counts = materialize(
        filter_valid_examples(features).groupBy(*_FEATURES).agg(*counts)
    )
    total, survivors = feature_counts.agg(*map(sum_or_zero, _COUNTS)).first()
    if total > MAX_ROWS:
        raise ValueError(
            f"impurities are exact for up to {MAX_ROWS} rows, not for {total}"
        )
    node_counts = {1: (total, survivors)} if total else {}
    splits = {}
    for depth in range(max_depth):
        routed = feature_counts.withColumn(
            "node_id", _route_to_node(splits, depth)
        ).dropna(subset="node_id")
        best_splits = _select_best_splits(
            _shortlist_splits(_generate_candidate_splits(_value_counts(routed)))
        ).collect()
        if not best_splits:
            break
        for split in best_splits:
            splits[split.node_id] = split
            node_counts[2 * split.node_id] = (
                split.passing_total,
                split.passing_survivors,
            )
            node_counts[2 * split.node_id + 1] = (
                split.failing_total,
                split.failing_survivors,
            )
    rules = {
        node_id: [split[name] for name in _RULE_COLUMNS]
        for node_id, split in splits.items()
    }
    nodes = [
        (
            node_id,
            node_id.bit_length() - 1,
            *node_counts[node_id],
            *rules.get(node_id, [None] * len(_RULE_COLUMNS)),
        )
        for node_id in sorted(node_counts)
    ]
    return create_literal_table(
        features.sparkSession, nodes, _NODE_COLUMNS | _RULE_COLUMNS
    )


def _route_to_node(splits: Mapping[int, Row], levels: int, node_id: int = 1) -> Column:
    """Return the node id a row reaches after ``levels`` splits, or null if it hits a leaf first."""
    if levels == 0:
        return lit(node_id)
    if node_id not in splits:
        return lit(None)
    split = splits[node_id]
    value = col(split.feature)
    condition = (
        value <= split.threshold if split.category is None else value == split.category
    )
    left, right = (
        _route_to_node(splits, levels - 1, child_id)
        for child_id in (2 * node_id, 2 * node_id + 1)
    )
    return when(condition, left).otherwise(right)


def _value_counts(routed: DataFrame) -> DataFrame:
    """Count rows and survivors per node, feature and value (a category or a threshold).

    Low-cardinality features are pre-aggregated together, so only their counts are unpivoted.
    """
    sums = [F.sum(name).alias(name) for name in _COUNTS]
    discrete_features = [name for name in _FEATURES if name not in CONTINUOUS_FEATURES]
    discrete_counts = routed.groupBy("node_id", *discrete_features).agg(*sums)
    unpivoted = _unpivot(discrete_counts, discrete_features).unionByName(
        _unpivot(routed, CONTINUOUS_FEATURES)
    )
    return unpivoted.groupBy("node_id", *_RULE_COLUMNS).agg(*sums)


def _unpivot(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    stack_args = [
        (
            f"'{name}', {name}, double(NULL)"
            if name in CATEGORICAL_FEATURES
            else f"'{name}', string(NULL), double({name})"
        )
        for name in features
    ]
    stack_expr = expr(f"stack({len(features)}, {', '.join(stack_args)})")
    return rows.select("node_id", *_COUNTS, stack_expr.alias(*_RULE_COLUMNS))


def _generate_candidate_splits(counts: DataFrame) -> DataFrame:
    """Return every split with two non-empty children, and each child's row and survivor counts."""
    cumulative_counts = running_totals(
        counts, ["node_id", "feature"], ["threshold", "category"], _COUNTS
    )
    is_numeric = col("threshold").isNotNull()
    left_counts = [
        when(is_numeric, col(f"{name}_so_far")).otherwise(col(name)) for name in _COUNTS
    ]
    right_counts = [
        col(f"{name}_in_group") - count for name, count in zip(_COUNTS, left_counts)
    ]
    return (
        cumulative_counts.withColumns(
            dict(zip(_SPLIT_COUNT_COLUMNS, left_counts + right_counts))
        )
        .filter((is_numeric | col("category").isNotNull()) & (col("failing_total") > 0))
        .select("node_id", *_RULE_COLUMNS, *_SPLIT_COUNT_COLUMNS)
    )


def _shortlist_splits(candidates: DataFrame) -> DataFrame:
    """Keep each node's near-best splits by floating-point impurity, to limit exact arithmetic.

    Rounding may move the best split up one bucket, so the two lowest buckets are kept. Spark
    applies the rank limit within each task before the shuffle, so no task gets all of a node's
    candidates.
    """
    numerator, denominator = _weighted_gini_impurity(
        *[col(name).cast("double") for name in _SPLIT_COUNT_COLUMNS]
    )
    row_count = col("passing_total") + col("failing_total")
    impurity_bucket = floor(
        try_divide(numerator, denominator * row_count) * _IMPURITY_STEPS
    )
    rank = dense_rank().over(Window.partitionBy("node_id").orderBy(impurity_bucket))
    return candidates.withColumn("rank", rank).filter(col("rank") <= 2)


def _select_best_splits(candidates: DataFrame) -> DataFrame:
    """Select each node's best split by exact comparison, provided it reduces impurity."""
    left_total, left_survivors, right_total, right_survivors = (
        col(name).cast(WIDE_INTEGER_TYPE) for name in _SPLIT_COUNT_COLUMNS
    )
    split = struct(
        fraction_sort_key(
            *_weighted_gini_impurity(
                left_total, left_survivors, right_total, right_survivors
            )
        ).alias("impurity"),
        array_position(lit(list(_FEATURES)), col("feature")).alias("precedence"),
        *_RULE_COLUMNS,
        *_SPLIT_COUNT_COLUMNS,
    )
    best_splits = (
        candidates.groupBy("node_id")
        .agg(F.min(split).alias("test"))
        .select("node_id", "test.*")
    )
    # Impurity decreases if and only if the two children have different survival rates.
    return best_splits.filter(
        left_survivors * right_total != right_survivors * left_total
    )


def _weighted_gini_impurity(
    left_total: Column,
    left_survivors: Column,
    right_total: Column,
    right_survivors: Column,
) -> tuple[Column, Column]:
    """Return row-weighted Gini impurity as (numerator, denominator), up to a per-node factor."""
    numerator = (
        left_survivors * (left_total - left_survivors) * right_total
        + right_survivors * (right_total - right_survivors) * left_total
    )
    return numerator, left_total * right_total
