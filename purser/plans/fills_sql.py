"""DuckDB reference queries for the exact results of ``purser.plans.fills``."""

MEDIAN_FARE_SQL = "SELECT quantile_disc(fare, 0.5) FROM passengers_train"

COMMONEST_PORT_SQL = """
SELECT embarked FROM passengers_train WHERE embarked IS NOT NULL
GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1"""

MEDIAN_AGES_SQL = """
SELECT pclass, sex, count(age) AS age_count, quantile_disc(age, 0.5) AS median_age
FROM passengers_train WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY pclass, sex"""

FIT_FILL_STATISTICS_SQL = f"""
SELECT 'age' AS statistic, pclass, sex, age_count AS value_count, median_age AS fill_number,
       NULL::VARCHAR AS fill_text
FROM ({MEDIAN_AGES_SQL})
UNION ALL
SELECT 'fare', NULL, NULL, count(fare), ({MEDIAN_FARE_SQL}), NULL FROM passengers_train
UNION ALL
SELECT 'embarked', NULL, NULL, count(embarked), NULL, ({COMMONEST_PORT_SQL})
FROM passengers_train"""

FILL_PORT_WITH_MODE_SQL = f"""
SELECT passenger_id, coalesce(nullif(t.embarked, ''), ({COMMONEST_PORT_SQL})) AS embarked,
       nullif(t.embarked, '') IS NULL AS was_missing
FROM passengers_test t"""

FILL_FARE_BY_TICKET_SQL = f"""
SELECT passenger_id, coalesce(t.fare, ticket_fare, ({MEDIAN_FARE_SQL})) AS fare,
       CASE WHEN t.fare IS NOT NULL THEN 'given' WHEN ticket_fare IS NOT NULL THEN 'ticket'
            WHEN ({MEDIAN_FARE_SQL}) IS NOT NULL THEN 'overall' ELSE 'none' END AS fare_source
FROM passengers_test t LEFT JOIN (
    SELECT ticket, quantile_disc(fare, 0.5) AS ticket_fare
    FROM passengers_train WHERE ticket <> '' GROUP BY ticket
) USING (ticket)"""

AGE_FILL_IMPACT_SQL = " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, count({age}) AS value_count, count(*) - count({age}) AS missing,
       avg({age}) AS mean_age, stddev_samp({age}) AS stddev_age, min({age}) AS min_age,
       max({age}) AS max_age
FROM passengers_train LEFT JOIN ({MEDIAN_AGES_SQL}) USING (pclass, sex)"""
    for stage, age in (("raw", "age"), ("filled", "coalesce(age, median_age)"))
)
