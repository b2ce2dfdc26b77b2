"""Type inference and validation for raw manifest lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    transform,
    trim,
    when,
)

from purser.functions.csv_fields import field_text, split_raw_fields, parse_typed_value
from purser.schemas import MANIFEST_SCHEMAS

QUARANTINE = "quarantine"
SKIPPED = "skipped"

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
_WIDENING_TYPES = ("int", "bigint", "double", "string")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header field."""
    is_header = col("line_no") == 1
    text = col("text")
    type_rank = (
        when(text.isNull(), None)
        .when(col("whole").between(-(2**31), 2**31 - 1), _WIDENING_TYPES.index("int"))
        .when(col("whole").isNotNull(), _WIDENING_TYPES.index("bigint"))
        .when(
            parse_typed_value(text, "double").isNotNull(),
            _WIDENING_TYPES.index("double"),
        )
        .otherwise(_WIDENING_TYPES.index("string"))
    )
    fields = (
        lines.filter(is_header | ~_is_blank_line())
        .select("file_name", "line_no", posexplode(split_raw_fields(col("line_text"))))
        .withColumn("text", field_text(col("col")))
        .withColumn("whole", parse_typed_value(text, "bigint"))
    )
    # Group by the header so the pass over all fields is numeric-only and can use hash aggregation.
    header_name = when(is_header, coalesce(text, lit(""))).alias("heading")
    max_type_ranks = fields.groupBy("file_name", "pos", header_name).agg(
        F.max(when(~is_header, type_rank)).alias("width")
    )
    inferred_type = coalesce(
        get(lit(list(_WIDENING_TYPES)), F.max("width")), lit("string")
    )
    return (
        max_type_ranks.groupBy("file_name", (col("pos") + 1).alias("column_no"))
        .agg(
            F.max("heading").alias("column_name"), inferred_type.alias("inferred_type")
        )
        .filter(col("column_name").isNotNull())
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``destination``: 'train', 'test', 'quarantine' or 'skipped'.

    Valid lines carry typed values; invalid lines carry their raw text, ``reason`` and ``bad_column``.
    Writing the result partitioned by destination produces all of these tables in one pass.
    """
    schema = MANIFEST_SCHEMAS["train"]
    fields = {name: get("fields", position) for position, name in enumerate(schema)}
    numeric_cols = [name for name in schema if schema[name] != "string"]
    parse_failures = [
        when(col(name).isNull() & fields[name].isNotNull(), name)
        for name in numeric_cols
    ]
    validation_result = (
        when((col("line_no") == 1) | _is_blank_line(), SKIPPED)
        .when(size("fields") != len(schema), "field_count")
        .when(fields["passenger_id"].isNull(), "missing_id")
        .when(col("bad_column").isNotNull(), "bad_number")
    )
    validated = (
        lines.withColumn("fields", transform(_align_to_train_schema(), field_text))
        .withColumns(
            {name: parse_typed_value(fields[name], schema[name]) for name in schema}
        )
        .withColumn("bad_column", coalesce(*parse_failures))
        .withColumn("finding", validation_result)
    )
    is_valid = col("finding").isNull()
    is_invalid = col("finding") != SKIPPED
    destination = (
        when(is_valid, col("dataset")).when(is_invalid, QUARANTINE).otherwise(SKIPPED)
    )
    return validated.select(
        "line_id",
        "dataset",
        "file_name",
        "line_no",
        *[when(is_valid, col(name)).alias(name) for name in schema],
        when(is_invalid, col("line_text")).alias("line_text"),
        when(is_invalid, col("finding")).alias("reason"),
        when(col("finding") == "bad_number", col("bad_column")).alias("bad_column"),
        destination.alias("destination"),
    )


def get_valid_rows(routed: DataFrame, dataset: str) -> DataFrame:
    """Return the typed 'train' or 'test' rows from the routed lines."""
    return routed.filter(col("destination") == dataset).select(
        *MANIFEST_SCHEMAS[dataset]
    )


def get_quarantined_lines(routed: DataFrame) -> DataFrame:
    """Return the quarantined lines with their rejection reasons."""
    return routed.filter(col("destination") == QUARANTINE).select(
        "line_id", "file_name", "line_no", "line_text", "reason", "bad_column"
    )


def count_lines_by_file(routed: DataFrame) -> DataFrame:
    """Count the loaded, rejected and skipped lines per file."""
    destination = col("destination")
    return routed.groupBy("dataset", "file_name").agg(
        count_if(~destination.isin(QUARANTINE, SKIPPED)).alias("loaded_rows"),
        count_if(destination == QUARANTINE).alias("rejected_lines"),
        count_if(destination == SKIPPED).alias("skipped_lines"),
    )


def _is_blank_line() -> Column:
    return trim("line_text") == ""


def _align_to_train_schema() -> Column:
    """Split a line into fields matching the train schema, adding an empty label to test lines."""
    fields = split_raw_fields(col("line_text"))
    label_position = list(MANIFEST_SCHEMAS["train"]).index("survived") + 1
    return when(col("dataset") == "train", fields).otherwise(
        array_insert(fields, label_position, lit(""))
    )
