"""Evaluation metrics for predicted probabilities: ROC curves, thresholds and calibration.

Scored rows contain the label ``survived`` and the predicted ``probability``. Metrics are grouped
by ``keys``, such as a model name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from purser.functions.metrics import CONFUSION_MATRIX_CELLS, accuracy
from purser.operators.lookup import LookupTable
from purser.operators.running_totals import running_totals, running_totals_by_window
from purser.workspace import materialize

_SCORE_BINS = 4096
_NUM_THRESHOLD_STEPS = 100
_CALIBRATION_BINS = 10

# Lower bound on the true-label probability, so one confident error cannot make log loss infinite.
_PROBABILITY_EPSILON = 1e-15


def outcome_counts(count_if: Callable[[Column], Column] = F.count_if) -> list[Column]:
    """Return aggregates counting ``positives`` and ``negatives`` with a non-null probability."""
    has_score = col("probability").isNotNull()
    return [
        count_if(has_score & (col("survived") == 1)).alias("positives"),
        count_if(has_score & (col("survived") == 0)).alias("negatives"),
    ]


def cumulative_counts_by_score(
    score_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add running totals of the ``outcome_counts``, ordered by descending probability."""
    return running_totals(
        score_counts, keys, [desc("probability")], ["positives", "negatives"]
    )


def area_under_curve() -> Column:
    """Return an aggregate that computes ROC AUC from cumulative counts.

    AUC is the probability that a positive ranks above a negative, with ties counted as 0.5.
    The result is null unless both classes are present.
    """
    positives_above = col("positives_so_far") - col("positives") / 2
    return try_divide(F.sum(positives_above * col("negatives")), _pair_count())


def roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates with each distinct score as a threshold."""
    return _cumulative_outcome_counts(scored, keys).select(
        *keys,
        col("probability").alias("threshold"),
        col("positives_so_far").alias("tp"),
        col("negatives_so_far").alias("fp"),
        try_divide("positives_so_far", "positives_in_group").alias("tpr"),
        try_divide("negatives_so_far", "negatives_in_group").alias("fpr"),
    )


def exact_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and the ``positives`` and ``negatives`` counts per group."""
    return (
        _cumulative_outcome_counts(scored, keys).groupBy(*keys).agg(*_auc_aggregates())
    )


def approx_auc(
    scored: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Approximate ``exact_auc`` using a fixed number of score bins. Keys must not be null.

    The error is bounded: only pairs within a bin of unequal scores can be miscounted, each by at
    most 0.5. Groups whose error bound reaches ``max_error`` fall back to the exact computation.
    """
    score_bin = floor(_clamped_probability() * _SCORE_BINS).alias("bin")
    is_mixed = (F.min("probability") < F.max("probability")).alias("is_mixed")
    bins = (
        _filter_valid_scores(scored)
        .groupBy(*keys, score_bin)
        .agg(*outcome_counts(), is_mixed)
    )
    max_bin_error = when(col("is_mixed"), col("positives") / 2 * col("negatives"))
    error_bound = coalesce(try_divide(F.sum(max_bin_error), _pair_count()), lit(0.0))
    estimates = materialize(
        running_totals_by_window(bins, keys, [desc("bin")], ["positives"])
        .groupBy(*keys)
        .agg(*_auc_aggregates(), error_bound.alias("error"))
    )
    within_tolerance = estimates.filter(col("error") < max_error).drop("error")
    fallback_groups = estimates.filter(col("error") >= max_error).select(*keys)
    if fallback_groups.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        exact_auc(LookupTable(fallback_groups, keys).join(scored, "semi"), keys)
    )


def sweep_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and accuracy at thresholds from 0% to 100%.

    ``is_best`` flags the most accurate threshold, the lowest on a tie. Each row is counted once,
    at the lowest threshold its score does not exceed, and the counts are then accumulated. This
    limits the windows to about a hundred rows per group.
    """
    nearest_step = rint(_clamped_probability() * _NUM_THRESHOLD_STEPS)
    score_step = nearest_step.cast("int") + (
        col("probability") > nearest_step / _NUM_THRESHOLD_STEPS
    ).cast("int")
    steps = (
        _filter_valid_scores(scored)
        .groupBy(*keys, score_step.alias("step"))
        .agg(*outcome_counts())
    )
    map_entry = struct("step", struct("positives", "negatives"))
    thresholds = (
        steps.groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("steps"), *_outcome_sums())
        .withColumn(
            "threshold_pct", explode(sequence(lit(0), lit(_NUM_THRESHOLD_STEPS)))
        )
    )
    window = Window.partitionBy(*keys)
    step_counts = try_element_at("steps", "threshold_pct")
    tn, fn = (
        coalesce(
            F.sum(step_counts[outcome]).over(window.orderBy("threshold_pct")), lit(0)
        )
        for outcome in ("negatives", "positives")
    )
    counts = thresholds.withColumns({"tn": tn, "fn": fn}).withColumns(
        {"fp": col("negatives") - col("tn"), "tp": col("positives") - col("fn")}
    )
    rank = row_number().over(
        window.orderBy(desc(col("tn") + col("tp")), "threshold_pct")
    )
    return counts.select(
        *keys,
        "threshold_pct",
        *CONFUSION_MATRIX_CELLS,
        accuracy(),
        (rank == 1).alias("is_best"),
    )


def calibration_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the mean predicted probability with the observed survival rate in ten score bins."""
    score_bin = least(
        floor(col("probability") * _CALIBRATION_BINS), lit(_CALIBRATION_BINS - 1)
    ).cast("int")
    return (
        _filter_valid_scores(scored)
        .filter(col("probability").between(0, 1))
        .groupBy(*keys, score_bin.alias("band"))
        .agg(
            count("*").alias("total"),
            avg("probability").alias("avg_probability"),
            avg("survived").alias("survival_rate"),
        )
    )


def compute_probability_losses(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Brier score and log loss, which, unlike the ROC curve, penalize overconfidence.

    ``brier_skill`` is positive when the scores beat always predicting the overall survival rate.
    """
    label = col("survived")
    probability = col("probability")
    true_label_probability = when(label == 1, probability).otherwise(1 - probability)
    brier = avg((probability - label) * (probability - label))
    return (
        _filter_valid_scores(scored)
        .filter(probability.between(0, 1))
        .groupBy(*keys)
        .agg(
            count("*").alias("total"),
            brier.alias("brier_score"),
            (1 - try_divide(brier, avg(label) * (1 - avg(label)))).alias("brier_skill"),
            avg(
                -log(greatest(true_label_probability, lit(_PROBABILITY_EPSILON)))
            ).alias("log_loss"),
        )
    )


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(col("survived").isin(0, 1) & col("probability").isNotNull())


def _cumulative_outcome_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    score_counts = (
        _filter_valid_scores(scored)
        .groupBy(*keys, "probability")
        .agg(*outcome_counts())
    )
    return cumulative_counts_by_score(score_counts, keys)


def _clamped_probability() -> Column:
    return least(greatest("probability", lit(0.0)), lit(1.0))


def _outcome_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _auc_aggregates() -> list[Column]:
    return [*_outcome_sums(), area_under_curve().alias("auc")]


def _pair_count() -> Column:
    """Return an aggregate counting positive-negative pairs, as a double to avoid long overflow."""
    return F.sum("positives").cast("double") * F.sum("negatives")
