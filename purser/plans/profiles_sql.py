"""DuckDB reference queries for the results of ``purser.plans.profiles``."""

from purser.schemas import MANIFEST_SCHEMAS

_COLUMNS = MANIFEST_SCHEMAS["train"]


def percent_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression for an exact percentage, rounded half up to two decimals."""
    return f"((({numerator})::HUGEINT * 100000 // nullif({denominator}, 0) + 5) // 10)::DOUBLE / 100"


def missing_sql(column: str) -> str:
    """Build a SQL expression that counts a column's null or empty values."""
    return f"count(*) FILTER (coalesce({column}::VARCHAR, '') = '')"


_SURVIVORS = "count(*) FILTER (survived = 1)"
_RATES = f"""avg(survived) AS survival_rate,
       {percent_sql("sum(survived)", "count(survived)")} AS survival_pct"""

TABLE_OVERVIEW_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
       count(*)::INTEGER AS column_count,
       string_agg(column_name || ':' || CASE column_type WHEN 'INTEGER' THEN 'int'
           WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END, ',') AS schema_text
FROM (DESCRIBE {table})""" for table in ("passengers_train", "passengers_test"))

MISSING_VALUE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {missing_sql(name)} AS missing,
       {percent_sql(missing_sql(name), "count(*)")} AS missing_pct
FROM passengers_train""" for name in _COLUMNS)

_PLAUSIBILITY_CHECKS = [
    ("age", "not_positive", "age <= 0"),
    ("age", "too_high", "age > 120"),
    ("fare", "negative", "fare < 0"),
    ("fare", "zero", "fare = 0"),
    ("full_name", "no_title", r"NOT regexp_matches(full_name, ' [A-Za-z]+\.')"),
    ("sex", "odd_case", "sex GLOB '*[A-Z]*'"),
    ("cabin", "odd_case", "cabin GLOB '*[a-z]*'"),
    ("embarked", "odd_case", "embarked GLOB '*[a-z]*'"),
    *[
        (name, "stray_spaces", f"{name} LIKE ' %' OR {name} LIKE '% '")
        for name, data_type in _COLUMNS.items()
        if data_type == "string"
    ],
]

IMPLAUSIBLE_VALUE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, '{finding}' AS finding, count(*) FILTER ({condition}) AS affected,
       {percent_sql("affected", "count(*)")} AS affected_pct
FROM passengers_train""" for name, finding, condition in _PLAUSIBILITY_CHECKS)

REPEATED_PASSENGER_AUDIT_SQL = """
SELECT copies, count(DISTINCT passenger_id) AS passengers, count(*) - passengers AS surplus_rows
FROM (SELECT *, count(*) OVER (PARTITION BY passenger_id) AS copies FROM passengers_train)
GROUP BY copies"""

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(number) + count(text) AS value_count,
       avg(number) AS mean_value, stddev_samp(excess) AS stddev_value, min(number) AS min_number,
       max(number) AS max_number, min(text) AS min_text, max(text) AS max_text
FROM (SELECT {"NULL" if data_type == "string" else name}::DOUBLE AS number,
             number - min(number) OVER () AS excess,
             {name if data_type == "string" else "NULL"}::VARCHAR AS text
      FROM passengers_train)""" for name, data_type in _COLUMNS.items())

FARE_STATS_BY_CLASS_SQL = """
SELECT pclass, avg(fare) AS avg_fare, min(fare) AS min_fare, max(fare) AS max_fare,
       stddev_samp(fare) AS stddev_fare
FROM passengers_train GROUP BY pclass"""

SURVIVAL_BY_CLASS_SQL = f"""
SELECT pclass, count(*) AS total, sum(survived)::BIGINT AS survivors,
       {percent_sql("sum(survived)", "count(*)")} AS survival_pct
FROM passengers_train GROUP BY pclass"""

BEST_SURVIVAL_CLASS_SQL = f"""
SELECT pclass, survival_pct FROM ({SURVIVAL_BY_CLASS_SQL})
ORDER BY survival_pct DESC NULLS LAST, pclass NULLS LAST LIMIT 1"""

AGE_DECADE_PROFILE_SQL = f"""
SELECT (start + 1) || '-' || (start + 10) AS age_band, count(*) AS total, avg(fare) AS avg_fare,
       {_RATES}
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS start FROM passengers_train WHERE age IS NOT NULL)
GROUP BY start"""

BEST_SURVIVAL_AGE_DECADE_SQL = f"""
SELECT age_band, survival_pct FROM ({AGE_DECADE_PROFILE_SQL})
ORDER BY survival_rate DESC NULLS LAST, age_band LIMIT 1"""

OVERALL_SURVIVAL_RATE_SQL = f"""
SELECT count(*) AS total, {_SURVIVORS} AS survivors, count(*) FILTER (survived = 0) AS deaths,
       {percent_sql(_SURVIVORS, "count(*)")} AS survival_pct
FROM passengers_train"""

LABEL_DISTRIBUTION_SQL = """
SELECT survived, count(*) AS total FROM passengers_train GROUP BY survived"""

SURVIVAL_BY_SEX_SQL = f"""
SELECT sex, count(*) AS total, sum(survived)::BIGINT AS survivors, {_RATES}
FROM passengers_train GROUP BY sex"""

SURVIVAL_BY_FAMILY_SIZE_SQL = f"""
SELECT sibsp + parch + 1 AS family_size, count(*) AS total, {_RATES}
FROM passengers_train GROUP BY family_size"""

SURVIVAL_BY_PORT_SQL = f"""
SELECT embarked, count(*) AS total, {_RATES} FROM passengers_train GROUP BY embarked"""

SURVIVAL_BY_CLASS_AND_SEX_SQL = f"""
SELECT pclass, sex, count(*) AS total, sum(survived)::BIGINT AS survivors, {_RATES}
FROM passengers_train GROUP BY pclass, sex"""

SURVIVAL_SUBTOTALS_SQL = f"""
SELECT ['pclass,sex,embarked', 'pclass,sex', 'pclass,embarked', 'pclass', 'sex,embarked', 'sex',
        'embarked', 'all'][grouping(pclass, sex, embarked) + 1] AS grouped_by,
       pclass, sex, embarked, count(*) AS total, {_SURVIVORS} AS survivors,
       avg(survived) AS survival_rate, avg(fare) AS avg_fare
FROM passengers_train GROUP BY CUBE (pclass, sex, embarked) HAVING count(*) > 0"""

COHORT_FIRST_CLASS_WITH_PARENT_SQL = """
SELECT passenger_id, full_name, age, sex, pclass, parch, survived FROM passengers_train
WHERE age = 17 AND sex = 'female' AND pclass = 1 AND parch = 1"""

COHORT_THIRD_CLASS_ALONE_SQL = """
SELECT passenger_id, full_name, age, sex, pclass, sibsp, parch, survived FROM passengers_train
WHERE age IN (19, 20) AND sex = 'male' AND pclass = 3 AND sibsp = 0 AND parch = 0"""

COHORT_BATCH_REPORT_SQL = f"""
SELECT cohort_id, count(passenger_id) AS matches, {_SURVIVORS} AS survivors,
       avg(survived) AS survival_rate
FROM cohort_filters f LEFT JOIN passengers_train p
  ON (f.sex IS NULL OR f.sex = p.sex) AND (f.pclass IS NULL OR f.pclass = p.pclass)
 AND (f.sibsp IS NULL OR f.sibsp = p.sibsp) AND (f.parch IS NULL OR f.parch = p.parch)
 AND (f.ages IS NULL OR list_contains(f.ages, p.age))
GROUP BY cohort_id"""

_DISTINCT_TICKETED_PASSENGERS = (
    "(SELECT DISTINCT * FROM passengers_train WHERE ticket <> '')"
)

SURVIVAL_BY_TICKET_SQL = f"""
SELECT ticket, count(*) AS passengers, {_SURVIVORS} AS survivors, avg(survived) AS survival_rate,
       quantile_disc(fare, 0.5) AS median_fare
FROM {_DISTINCT_TICKETED_PASSENGERS} GROUP BY ticket"""

ATTACH_TICKET_STATISTICS_SQL = f"""
SELECT passenger_id, ticket,
       CASE WHEN ticket <> '' THEN coalesce(companions, 0) + count(*) OVER (PARTITION BY ticket)
            ELSE 1 END AS booking_size,
       coalesce(companions, 0) AS train_companions, rate AS companion_survival_rate
FROM passengers_test LEFT JOIN (
    SELECT ticket, count(*) AS companions, avg(survived) AS rate FROM {_DISTINCT_TICKETED_PASSENGERS} GROUP BY ticket
) USING (ticket)"""

# Maps each report section to its item column and query.
_SECTIONS = {
    "fare_stats_by_class": ("pclass", FARE_STATS_BY_CLASS_SQL),
    "survival_by_class": ("pclass", SURVIVAL_BY_CLASS_SQL),
    "best_survival_class": ("pclass", BEST_SURVIVAL_CLASS_SQL),
    "age_decade_profile": ("age_band", AGE_DECADE_PROFILE_SQL),
    "best_survival_age_decade": ("age_band", BEST_SURVIVAL_AGE_DECADE_SQL),
    "label_distribution": ("survived", LABEL_DISTRIBUTION_SQL),
    "survival_by_sex": ("sex", SURVIVAL_BY_SEX_SQL),
    "missing_value_audit": ("column_name", MISSING_VALUE_AUDIT_SQL),
    "survival_by_family_size": ("family_size", SURVIVAL_BY_FAMILY_SIZE_SQL),
    "survival_by_port": ("embarked", SURVIVAL_BY_PORT_SQL),
    "overall_survival_rate": (
        "who",
        f"SELECT 'all' AS who, * FROM ({OVERALL_SURVIVAL_RATE_SQL})",
    ),
    "cohort_first_class_with_parent": (
        "who",
        f"SELECT 'all' AS who, count(*) AS matches FROM ({COHORT_FIRST_CLASS_WITH_PARENT_SQL})",
    ),
    "cohort_third_class_alone": (
        "who",
        f"SELECT 'all' AS who, count(*) AS matches FROM ({COHORT_THIRD_CLASS_ALONE_SQL})",
    ),
}

EXPLORATION_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{section}' AS section, item, measure, figure
FROM (SELECT {item_col}::VARCHAR AS item, COLUMNS(* EXCLUDE ({item_col}))::DOUBLE FROM ({query}))
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (item))))"""
    for section, (item_col, query) in _SECTIONS.items()
)

LINK_TRAVEL_GROUPS_SQL = """
WITH RECURSIVE everyone AS (FROM passengers_train UNION ALL BY NAME FROM passengers_test),
ties AS (
    SELECT passenger_id, [ticket] AS tie FROM everyone WHERE ticket <> ''
    UNION
    SELECT passenger_id, [split_part(full_name, ',', 1), pclass::VARCHAR, embarked] FROM everyone
    WHERE sibsp::BIGINT + parch > 0 AND strpos(full_name, ',') > 1
      AND pclass IS NOT NULL AND embarked <> ''
),
stars AS (SELECT passenger_id AS a, min(passenger_id) OVER (PARTITION BY tie) AS b FROM ties),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
labels(passenger_id, group_id) USING KEY (passenger_id) AS (
    SELECT DISTINCT passenger_id, passenger_id FROM everyone
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed JOIN links ON a = changed.passenger_id
    JOIN recurring.labels known ON known.passenger_id = b
    WHERE changed.group_id < known.group_id GROUP BY b
),
members AS (SELECT passenger_id, max(survived) FILTER (survived IN (0, 1)) AS outcome
            FROM everyone GROUP BY ALL)
SELECT passenger_id, group_id, count(*) OVER own AS group_size,
       count(outcome) OVER own - (outcome IS NOT NULL)::INT AS labelled_others,
       (sum(outcome) OVER own - coalesce(outcome, 0)) / nullif(labelled_others, 0)
           AS others_survival_rate
FROM members JOIN labels USING (passenger_id) WINDOW own AS (PARTITION BY group_id)"""
