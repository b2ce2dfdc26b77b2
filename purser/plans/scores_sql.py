"""DuckDB reference queries for the exact results of ``purser.plans.scores``."""

EVALUATED_SQL = (
    "SELECT * FROM scored_history WHERE survived IN (0, 1) AND prediction IN (0, 1)"
)

CONFUSION_FIGURES_SQL = """
       count(*) FILTER (survived = 0 AND prediction = 0) AS tn,
       count(*) FILTER (survived = 0 AND prediction = 1) AS fp,
       count(*) FILTER (survived = 1 AND prediction = 0) AS fn,
       count(*) FILTER (survived = 1 AND prediction = 1) AS tp,
       count(*) FILTER (survived = prediction) / count(*) AS accuracy"""

_VALID_SCORES = "(SELECT * FROM scored_history WHERE survived IN (0, 1) AND probability IS NOT NULL)"

CONFUSION_MATRIX_SQL = f"""
SELECT model_name, survived, prediction::INTEGER AS prediction, count(*) AS total
FROM ({EVALUATED_SQL}) GROUP BY ALL"""

PREDICTION_DISTRIBUTION_SQL = """
SELECT model_name, count(*) FILTER (prediction = 1) AS predicted_survived,
       count(*) FILTER (prediction = 0) AS predicted_died, count(*) AS total
FROM scored_history GROUP BY model_name"""

PER_LABEL_METRICS_SQL = f"""
SELECT *, coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS label_precision,
       coalesce(correct_rows / nullif(actual_rows, 0), 0) AS label_recall,
       coalesce(2 * correct_rows / nullif(actual_rows + predicted_rows, 0), 0) AS label_f1
FROM (
    SELECT model_name, label, count(*) FILTER (survived = label) AS actual_rows,
           count(*) FILTER (prediction = label) AS predicted_rows,
           count(*) FILTER (survived = label AND prediction = label) AS correct_rows
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({EVALUATED_SQL})) GROUP BY model_name, label
)"""

# Compute AUC from the rank sum of the positives (Mann-Whitney U), using the mean rank for ties.
ROC_AUC_SQL = f"""
SELECT model_name, count(*) FILTER (survived = 1) AS positives,
       count(*) FILTER (survived = 0) AS negatives,
       (sum(mean_rank * survived) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model_name, survived, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM {_VALID_SCORES} WINDOW ascending AS (PARTITION BY model_name ORDER BY probability)
) GROUP BY model_name"""

EVALUATION_REPORT_SQL = f"""
SELECT model_name, sum(actual_rows)::BIGINT AS evaluated_rows,
       sum(correct_rows) / evaluated_rows AS accuracy,
       sum(label_precision * actual_rows) / evaluated_rows AS weighted_precision,
       sum(label_recall * actual_rows) / evaluated_rows AS weighted_recall,
       sum(label_f1 * actual_rows) / evaluated_rows AS weighted_f1, auc
FROM ({PER_LABEL_METRICS_SQL}) LEFT JOIN ({ROC_AUC_SQL}) USING (model_name)
GROUP BY model_name, auc"""

ACCURACY_BY_CLASS_AND_SEX_SQL = f"""
SELECT model_name, pclass, sex, {CONFUSION_FIGURES_SQL} FROM ({EVALUATED_SQL}) GROUP BY ALL"""

ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, probability AS threshold,
       (sum(survived) OVER above)::BIGINT AS tp, (sum(1 - survived) OVER above)::BIGINT AS fp,
       tp / nullif(sum(survived) OVER model, 0) AS tpr,
       fp / nullif(sum(1 - survived) OVER model, 0) AS fpr
FROM {_VALID_SCORES}
WINDOW model AS (PARTITION BY model_name),
       above AS (PARTITION BY model_name ORDER BY probability DESC)"""

THRESHOLD_SWEEP_SQL = f"""
SELECT *,
       row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, threshold_pct) = 1
           AS is_best
FROM (
    SELECT model_name, threshold_pct, {CONFUSION_FIGURES_SQL}
    FROM (
        SELECT * REPLACE ((probability > threshold_pct::DOUBLE / 100)::INTEGER AS prediction)
        FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM {_VALID_SCORES})
    ) GROUP BY model_name, threshold_pct
)"""

PROBABILITY_BAND_PROFILE_SQL = f"""
SELECT model_name, least(floor(probability * 10), 9)::INTEGER AS band, count(*) AS total,
       avg(probability) AS avg_probability, avg(survived) AS survival_rate
FROM {_VALID_SCORES} WHERE probability BETWEEN 0 AND 1 GROUP BY model_name, band"""

PROBABILITY_LOSS_REPORT_SQL = f"""
SELECT model_name, count(*) AS total, avg((probability - survived) ** 2) AS brier_score,
       1 - brier_score / nullif(var_pop(survived), 0) AS brier_skill,
       -avg(ln(greatest(abs(1 - survived - probability), 1e-15))) AS log_loss
FROM {_VALID_SCORES} WHERE probability BETWEEN 0 AND 1 GROUP BY model_name"""

EXPORT_SUBMISSION_FILES_SQL = """
SELECT model_name, passenger_id, prediction::INTEGER AS survived
FROM scored_history WHERE prediction IN (0, 1)"""
