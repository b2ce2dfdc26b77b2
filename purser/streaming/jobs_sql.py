"""DuckDB reference queries for ``purser.streaming.jobs`` output once all input is processed."""

from purser.plans.features_sql import features_sql
from purser.plans.ingest_sql import CHECKED_LINES_SQL
from purser.plans.profiles_sql import missing_sql, percent_sql
from purser.plans.scores_sql import CONFUSION_FIGURES_SQL, EVALUATED_SQL
from purser.schemas import PASSENGER_ATTRIBUTES

STREAM_MANIFEST_INGEST_SQL = f"""
SELECT dataset, file_name, count(*) FILTER (NOT is_skipped AND reason IS NULL) AS loaded_rows,
       count(reason) AS rejected_lines, count(*) FILTER (is_skipped) AS skipped_lines
FROM ({CHECKED_LINES_SQL}) GROUP BY dataset, file_name"""

STREAM_UPDATE_FEATURES_SQL = features_sql(
    "(SELECT DISTINCT * FROM passenger_updates)", "update_id, passenger_id, changed_at"
)

STREAM_SURVIVAL_RATES_SQL = """
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (survived = 1) AS survivors,
       avg(survived) AS survival_rate
FROM (SELECT DISTINCT * FROM passengers_train) GROUP BY pclass, sex"""

STREAM_DAILY_MISSING_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, '{name}' AS column_name,
       count(*) AS total, {missing_sql(name)} AS missing,
       {percent_sql(missing_sql(name), "count(*)")} AS missing_pct
FROM passenger_updates GROUP BY change_date""" for name in PASSENGER_ATTRIBUTES)

STREAM_DAILY_MODEL_ACCURACY_SQL = f"""
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {CONFUSION_FIGURES_SQL}
FROM (SELECT DISTINCT * FROM ({EVALUATED_SQL})) GROUP BY model_name, score_date"""
