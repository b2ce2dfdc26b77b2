"""DuckDB reference queries for the results of ``purser.plans.ingest``."""

from purser.schemas import PASSENGER_ATTRIBUTES, MANIFEST_SCHEMAS

_COLUMNS = MANIFEST_SCHEMAS["train"]


def _safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    cast_expr = f"try_cast({expr} AS {data_type})"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}::DOUBLE)
                    THEN {cast_expr} END"""


_UNQUOTED_FIELD = """replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')"""

_SPLIT_LINES = f"""(
    SELECT *, line_no = 1 OR replace(line_text, ' ', '') = '' AS is_skipped,
           [nullif(CASE WHEN field NOT LIKE '"_%' THEN field
                        WHEN regexp_full_match(field, '"([^"]|"")*(" *)?') THEN {_UNQUOTED_FIELD}
                        ELSE '"' || {_UNQUOTED_FIELD} || regexp_replace(field, '^"([^"]|"")*', '') END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)]
               AS fields
    FROM manifest_lines
)"""

_RAW_FIELDS = {
    "passenger_id": "fields[1]",
    "survived": "CASE WHEN dataset = 'train' THEN fields[2] END",
    **{
        name: f"fields[{position} + (dataset = 'train')::INTEGER]"
        for position, name in enumerate(PASSENGER_ATTRIBUTES, start=2)
    },
}

_TYPED_COLUMNS = ", ".join(
    f"{_safe_cast_sql(_RAW_FIELDS[name], _COLUMNS[name])} AS {name}"
    for name in _COLUMNS
)

LOAD_MANIFEST_FILES_SQL = f"""
SELECT dataset, {_TYPED_COLUMNS} FROM {_SPLIT_LINES} WHERE NOT is_skipped"""

INFER_CSV_SCHEMA_SQL = f"""
SELECT file_name, column_no::INTEGER AS column_no,
       coalesce(max(field) FILTER (line_no = 1), '') AS column_name,
       CASE count(cell) WHEN 0 THEN 'string'
            WHEN count({_safe_cast_sql("cell", "int")}) THEN 'int'
            WHEN count({_safe_cast_sql("cell", "bigint")}) THEN 'bigint'
            WHEN count({_safe_cast_sql("cell", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT *, CASE WHEN NOT is_skipped THEN field END AS cell
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no
          FROM {_SPLIT_LINES})
) GROUP BY file_name, column_no HAVING bool_or(line_no = 1)"""

_BAD_NUMBER = " ".join(
    f"WHEN {_RAW_FIELDS[name]} IS NOT NULL AND {_safe_cast_sql(_RAW_FIELDS[name], data_type)} IS NULL THEN '{name}'"
    for name, data_type in _COLUMNS.items()
)

CHECKED_LINES_SQL = f"""
SELECT *, CASE {_BAD_NUMBER} END AS bad_number,
       CASE WHEN is_skipped THEN NULL
            WHEN len(fields) <> CASE dataset WHEN 'train' THEN 12 ELSE 11 END THEN 'field_count'
            WHEN fields[1] IS NULL THEN 'missing_id'
            WHEN bad_number IS NOT NULL THEN 'bad_number' END AS reason
FROM {_SPLIT_LINES}"""

VALIDATE_MANIFEST_LINES_SQL = f"""
SELECT line_id, file_name, line_no, line_text, reason,
       CASE WHEN reason = 'bad_number' THEN bad_number END AS bad_column
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL"""

MERGE_PASSENGER_UPDATES_SQL = """
SELECT * FROM (FROM passengers_test UNION ALL BY NAME FROM passenger_updates)
QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1"""
