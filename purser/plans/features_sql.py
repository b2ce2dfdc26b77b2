"""DuckDB reference queries for the exact results of ``purser.plans.features``."""

from purser.plans.fills_sql import COMMONEST_PORT_SQL, MEDIAN_AGES_SQL, MEDIAN_FARE_SQL

_CATEGORICAL = ("sex", "embarked", "title", "age_group", "fare_group", "deck")
_NUMERIC = ("pclass", "age", "sibsp", "parch", "fare", "family_size", "is_alone")

# Extract the title from the name, then group rare titles and normalize variants.
_RAW_TITLE = r"regexp_extract(full_name, ' ([A-Za-z]+)\.', 1)"
_TITLE = f"""CASE
    WHEN {_RAW_TITLE} IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                          'Jonkheer', 'Dona') THEN 'Rare'
    WHEN {_RAW_TITLE} IN ('Mlle', 'Ms') THEN 'Miss'
    WHEN {_RAW_TITLE} = 'Mme' THEN 'Mrs'
    ELSE {_RAW_TITLE} END AS title"""

_FAMILY_COLUMNS = """sibsp + parch + 1 AS family_size,
    CASE WHEN sibsp + parch = 0 THEN 1 ELSE 0 END AS is_alone"""

_DECK = "CASE WHEN cabin <> '' THEN chr(unicode(cabin)) ELSE 'Unknown' END AS deck"

# Bin age and fare into named bands. Upper bounds are inclusive.
_AGE_AND_FARE_GROUPS = """
    CASE WHEN age <= 12 THEN 'Child' WHEN age <= 18 THEN 'Teen' WHEN age <= 35 THEN 'Young_Adult'
         WHEN age <= 60 THEN 'Adult' ELSE 'Senior' END AS age_group,
    CASE WHEN fare <= 7.91 THEN 'Low' WHEN fare <= 14.454 THEN 'Medium'
         WHEN fare <= 31 THEN 'High' ELSE 'Very_High' END AS fare_group"""


def features_sql(table: str, passthrough_columns: str) -> str:
    """Build a query that selects ``passthrough_columns`` and features from a passenger table."""
    return f"""
SELECT {passthrough_columns}, pclass, sex, age, sibsp, parch, fare, embarked,
       {_TITLE}, {_FAMILY_COLUMNS}, {_AGE_AND_FARE_GROUPS}, {_DECK}
FROM (
    SELECT * REPLACE (coalesce(age, median_age) AS age,
                      coalesce(fare, ({MEDIAN_FARE_SQL})) AS fare,
                      coalesce(nullif(embarked, ''), ({COMMONEST_PORT_SQL})) AS embarked)
    FROM {table} LEFT JOIN ({MEDIAN_AGES_SQL}) USING (pclass, sex)
)"""


_TRAIN = features_sql("passengers_train", "'train' AS dataset, passenger_id, survived")
_TEST = features_sql(
    "passengers_test", "'test' AS dataset, passenger_id, NULL::INT AS survived"
)

PASSENGER_FEATURES_SQL = f"{_TRAIN} UNION ALL {_TEST}"

EXTRACT_TITLES_SQL = f"""
SELECT passenger_id, {_RAW_TITLE} AS raw_title, {_TITLE} FROM passengers_train"""

FAMILY_AND_DECK_FEATURES_SQL = (
    f"SELECT passenger_id, {_FAMILY_COLUMNS}, {_DECK} FROM passengers_train"
)

AGE_AND_FARE_BANDS_SQL = (
    f"SELECT passenger_id, age, fare, {_AGE_AND_FARE_GROUPS} FROM passengers_train"
)

_CATEGORY_ROWS = f"""(
    SELECT dataset, survived, feature, category FROM ({PASSENGER_FEATURES_SQL})
    UNPIVOT INCLUDE NULLS (category FOR feature IN ({", ".join(_CATEGORICAL)}))
)"""

SURVIVAL_BY_FEATURE_VALUE_SQL = f"""
SELECT feature, category, count(*) AS total, count(*) FILTER (survived = 1) AS survivors,
       avg(survived) AS survival_rate
FROM {_CATEGORY_ROWS} WHERE dataset = 'train' GROUP BY feature, category"""

TRAIN_TEST_CATEGORY_SHIFT_SQL = f"""
SELECT *, train_rows / nullif((SELECT count(*) FROM passengers_train), 0) AS train_share,
       test_rows / nullif((SELECT count(*) FROM passengers_test), 0) AS test_share,
       category IS NOT NULL AND train_rows = 0 AS unseen
FROM (
    SELECT feature, category, count(*) FILTER (dataset = 'train') AS train_rows,
           count(*) FILTER (dataset = 'test') AS test_rows
    FROM {_CATEGORY_ROWS} GROUP BY feature, category
)"""

_NUMERIC_ROWS = f"""(
    SELECT dataset, survived, feature, value FROM ({PASSENGER_FEATURES_SQL})
    UNPIVOT (value FOR feature IN ({", ".join(_NUMERIC)}))
)"""

SURVIVAL_BY_NUMERIC_FEATURE_SQL = f"WITH train AS MATERIALIZED ({_TRAIN})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count({name}) AS value_count,
       avg({name}) FILTER (survived = 0) AS mean_died,
       avg({name}) FILTER (survived = 1) AS mean_survived,
       nullif(corr({name}, survived), 'NaN') AS correlation
FROM train WHERE survived IN (0, 1)""" for name in _NUMERIC
)

TRAIN_TEST_NUMERIC_DRIFT_SQL = f"""
SELECT feature, count(train) AS train_values, count(test) AS test_values, avg(train) AS train_mean,
       avg(test) AS test_mean, max(abs(gap)) AS ks_distance
FROM (
    SELECT *, count(train) OVER below / nullif(count(train) OVER whole, 0)
              - count(test) OVER below / nullif(count(test) OVER whole, 0) AS gap
    FROM (SELECT *, if(dataset = 'train', value, NULL) AS train,
                 if(dataset = 'test', value, NULL) AS test FROM {_NUMERIC_ROWS})
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY value)
) GROUP BY feature"""

FIT_CATEGORY_INDEXES_SQL = f"""
SELECT feature, category, count(*) AS frequency,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INTEGER
           AS category_index
FROM {_CATEGORY_ROWS} WHERE dataset = 'train' AND category IS NOT NULL GROUP BY feature, category"""

_KNOWN_CATEGORIES = ", ".join(
    f"""(SELECT coalesce(list(category ORDER BY category_index), []) FROM indexes
         WHERE feature = '{name}') AS {name}_list""" for name in _CATEGORICAL
)
_WITH_KNOWN_CATEGORIES = f"""(
    WITH indexes AS MATERIALIZED ({FIT_CATEGORY_INDEXES_SQL})
    SELECT *, {_KNOWN_CATEGORIES} FROM ({PASSENGER_FEATURES_SQL})
)"""
_INDEXES = ", ".join(
    f"coalesce(list_position({name}_list, {name}) - 1, len({name}_list))::INTEGER AS {name}_index"
    for name in _CATEGORICAL
)
_ONE_HOT = {
    name: f"[(known IS NOT DISTINCT FROM {name})::INTEGER::DOUBLE FOR known IN {name}_list]"
    for name in _CATEGORICAL
}

ONE_HOT_ENCODE_CATEGORIES_SQL = f"""
SELECT passenger_id, {_INDEXES},
       {", ".join(f"{vector} AS {name}_vec" for name, vector in _ONE_HOT.items())}
FROM {_WITH_KNOWN_CATEGORIES} WHERE dataset = 'test'"""

ASSEMBLE_FEATURE_VECTORS_SQL = f"""
SELECT dataset, passenger_id, survived,
       {" || ".join(_ONE_HOT.values())} || [{", ".join(_NUMERIC)}] AS features
FROM {_WITH_KNOWN_CATEGORIES} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _NUMERIC)}"""

_NULL_FEATURE_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _NUMERIC
)

UNSCORABLE_PASSENGERS_SQL = f"""
SELECT passenger_id, concat_ws(',', {_NULL_FEATURE_NAMES}) AS null_features
FROM ({_TEST}) WHERE null_features <> ''"""

_SCALED = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN NULL
             WHEN (SELECT count(DISTINCT {name}) FROM train) < 2 THEN 0
             ELSE ({name} - (SELECT avg({name}) FROM train))
                  / (SELECT stddev_samp({name}) FROM train) END AS {name}_scaled"""
    for name in _NUMERIC
)

STANDARDIZE_NUMERIC_FEATURES_SQL = f"""
WITH train AS MATERIALIZED ({_TRAIN}) SELECT passenger_id, {_SCALED} FROM ({_TEST})"""
