"""DuckDB reference queries for the ``purser.plans.models`` results that SQL can express."""

GROUP_MAJORITY_BASELINE_SQL = """
SELECT passenger_id, survival_rate, CASE WHEN survival_rate > 0.5 THEN 1 ELSE 0 END AS survived
FROM (
    SELECT passenger_id,
           coalesce(rate, (SELECT avg(survived) FROM passengers_train)) AS survival_rate
    FROM passengers_test LEFT JOIN (
        SELECT pclass, sex, avg(survived) AS rate FROM passengers_train GROUP BY pclass, sex
    ) USING (pclass, sex)
)"""
