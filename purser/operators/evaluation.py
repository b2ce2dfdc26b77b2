"""Evaluation metrics for binary classification.

Scored rows contain the true label ``survived``, the predicted label ``prediction`` and the
predicted ``probability``. Metrics are grouped by ``keys``, such as the model name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, when

from purser.functions.arithmetic import sum_or_zero
from purser.functions.metrics import (
    CONFUSION_MATRIX_CELLS,
    accuracy,
    evaluated_rows,
    compute_label_metrics,
    weighted,
)
from purser.operators.ranking import (
    area_under_curve,
    cumulative_counts_by_score,
    outcome_counts,
)

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc")


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are both 0 or 1."""
    return scored.filter(col("survived").isin(0, 1) & col("prediction").isin(0, 1))


def confusion_matrix(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``total`` row count for each observed (label, prediction) pair."""
    return (
        filter_evaluable_rows(scored)
        .groupBy(*keys, "survived", col("prediction").cast("int").alias("prediction"))
        .agg(count("*").alias("total"))
    )


def confusion_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the confusion matrix as columns ``tn``, ``fp``, ``fn`` and ``tp``."""
    return filter_evaluable_rows(scored).groupBy(*keys).agg(*_build_confusion_counts())


def count_predictions(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count predicted survivors, predicted deaths and total rows."""
    return scored.groupBy(*keys).agg(
        F.count_if(col("prediction") == 1).alias("predicted_survived"),
        F.count_if(col("prediction") == 0).alias("predicted_died"),
        count("*").alias("total"),
    )


def compute_metrics_per_label(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each of the two labels."""
    label_metrics = array(compute_label_metrics(0), compute_label_metrics(1))
    return confusion_counts(scored, keys).select(*keys, inline(label_metrics))


def evaluate(
    scored: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute confusion counts, ``evaluated_rows`` and all five exact ``METRICS`` in one scan.

    ``weight_col`` names an optional frequency weight column: how many rows each row represents.
    """

    def weighted_count_if(condition: Column) -> Column:
        if weight_col is None:
            return F.count_if(condition)
        return F.sum(when(condition, col(weight_col)).otherwise(0))

    counts_by_score = (
        scored.filter(col("survived").isin(0, 1))
        .groupBy(*keys, "probability")
        .agg(
            *outcome_counts(weighted_count_if),
            *_build_confusion_counts(weighted_count_if),
        )
    )
    return (
        cumulative_counts_by_score(counts_by_score, keys)
        .groupBy(*keys)
        .agg(
            *[sum_or_zero(cell).alias(cell) for cell in CONFUSION_MATRIX_CELLS],
            area_under_curve().alias("auc"),
        )
        .select(
            *keys,
            *CONFUSION_MATRIX_CELLS,
            evaluated_rows().alias("evaluated_rows"),
            accuracy(),
            *[weighted(metric) for metric in ("precision", "recall", "f1")],
            "auc",
        )
    )


def _build_confusion_counts(
    count_if: Callable[[Column], Column] = F.count_if,
) -> list[Column]:
    label = col("survived")
    prediction = col("prediction")
    return [
        count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]
