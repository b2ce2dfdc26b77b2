"""Classification metrics as expressions over the columns ``tn``, ``fp``, ``fn`` and ``tp``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, try_divide

from purser.functions.arithmetic import divide_or_zero

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_MATRIX_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def evaluated_rows() -> Column:
    """Return the total row count of the confusion matrix."""
    return col("tn") + col("fp") + col("fn") + col("tp")


def accuracy() -> Column:
    """Return the fraction of correctly predicted rows."""
    return try_divide(col("tn") + col("tp"), evaluated_rows()).alias("accuracy")


def compute_label_metrics(label: int) -> Column:
    """Return a struct of a label's counts, precision, recall and F1. Undefined metrics are 0."""
    true_pos, false_neg, false_pos = map(
        col, ("tp", "fn", "fp") if label else ("tn", "fp", "fn")
    )
    actual = true_pos + false_neg
    predicted = true_pos + false_pos
    return struct(
        lit(label).alias("label"),
        actual.alias("actual_rows"),
        predicted.alias("predicted_rows"),
        true_pos.alias("correct_rows"),
        divide_or_zero(true_pos, predicted).alias("label_precision"),
        divide_or_zero(true_pos, actual).alias("label_recall"),
        divide_or_zero(true_pos * 2, actual + predicted).alias("label_f1"),
    )


def weighted(metric: str) -> Column:
    """Return the support-weighted average of 'precision', 'recall' or 'f1' over both labels."""
    died_term, survived_term = (
        label_metrics["actual_rows"] * label_metrics[f"label_{metric}"]
        for label_metrics in (compute_label_metrics(0), compute_label_metrics(1))
    )
    return try_divide(died_term + survived_term, evaluated_rows()).alias(
        f"weighted_{metric}"
    )
