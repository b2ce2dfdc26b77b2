"""Per-model evaluation and export of historical predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from purser.functions.metrics import CONFUSION_MATRIX_CELLS, accuracy
from purser.operators import evaluation, isotonic, ranking
from purser.sources.submissions import write_submission
from purser.sources.tables import read_table
from purser.sources.versions import publish_table
from purser.workspace import get_default_output_dir

PER_MODEL = ("model_name",)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision, recall and F1, and ROC AUC for each model.

    Labels are weighted by their support. The AUC is exact and includes every row with a true
    label and a probability, even if it has no prediction.
    """
    metrics_df = evaluation.evaluate(_read_scored_history(spark, data_dir), PER_MODEL)
    return metrics_df.filter(col("evaluated_rows") > 0).drop(*CONFUSION_MATRIX_CELLS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by model, true label and predicted label."""
    matrix_df = evaluation.confusion_matrix(
        _read_scored_history(spark, data_dir), PER_MODEL
    )
    return matrix_df.orderBy(*PER_MODEL, "survived", "prediction")


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted survivals and deaths for each model."""
    return evaluation.count_predictions(
        _read_scored_history(spark, data_dir), PER_MODEL
    )


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model and label (died, survived)."""
    return evaluation.compute_metrics_per_label(
        _read_scored_history(spark, data_dir), PER_MODEL
    )


def accuracy_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and accuracy by class and sex to find where a model underperforms."""
    counts_df = evaluation.confusion_counts(
        _read_scored_history(spark, data_dir), [*PER_MODEL, "pclass", "sex"]
    )
    return counts_df.select("*", accuracy())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve, with one point per distinct score."""
    return ranking.roc_curve(_read_scored_history(spark, data_dir), PER_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.002 without ranking every score."""
    return ranking.approx_auc(_read_scored_history(spark, data_dir), PER_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and accuracy for thresholds in 1% steps, and flag the best one.

    A row is predicted to survive if its probability is strictly above the threshold.
    """
    return ranking.sweep_thresholds(_read_scored_history(spark, data_dir), PER_MODEL)


def probability_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed survival rate in ten bins."""
    return ranking.calibration_curve(_read_scored_history(spark, data_dir), PER_MODEL)


def probability_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier score and log loss to assess probability calibration."""
    return ranking.compute_probability_losses(
        _read_scored_history(spark, data_dir), PER_MODEL
    )


def calibrate_model_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each model's isotonic calibration, then apply it to its distinct scores.

    ``isotonic.apply_isotonic_calibration`` can calibrate later scores from the saved step
    function without reading the history.
    """
    output_path = output_dir or get_default_output_dir(spark, "calibrate", data_dir)
    history_df = _read_scored_history(spark, data_dir)
    calibration_df = publish_table(
        isotonic.fit_isotonic_calibration(history_df), f"{output_path}/corrections"
    )
    scores_df = history_df.select(
        "score_id", "model_name", "passenger_id", "probability"
    ).distinct()
    return isotonic.apply_isotonic_calibration(scores_df, calibration_df)


def export_submission_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions as CSV submissions, one directory per model, and return the written rows."""
    predictions_df = (
        _read_scored_history(spark, data_dir)
        .filter(col("prediction").isin(0, 1))
        .withColumn("survived", col("prediction").cast("int"))
    )
    output_path = output_dir or get_default_output_dir(spark, "export", data_dir)
    return write_submission(predictions_df, f"{output_path}/submissions", *PER_MODEL)


def _read_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_history")
