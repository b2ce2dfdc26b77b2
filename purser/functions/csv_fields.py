"""Strict CSV parsing that catches malformed input accepted by Spark's lenient reader and casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    substr,
    transform,
    when,
)

# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_WELL_FORMED_FIELD = f'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
_WELL_FORMED_LINE = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into any number of raw fields. An unclosed quote extends to the end of the line.

    Avoids ``from_csv``, which treats U+FFFF as a line break and then misparses later lines too.
    """
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))


def field_text(raw_field: Column) -> Column:
    """Unquote a raw field the way Spark's CSV reader does, returning null if it is empty.

    Quotes are special only if the field starts with one, and are kept if text follows the
    closing quote.
    """
    inner = regexp_extract(raw_field, f'"({_QUOTED_TEXT})', 1)
    text = replace(inner, lit('""'), lit('"'))
    rest = substr(raw_field, length(inner) + 2)
    return (
        when(raw_field == "", None)
        .when(~raw_field.startswith('"') | (raw_field == '"'), raw_field)
        .when(rtrim(rest).isin("", '"'), nullif(text, lit("")))
        .otherwise(concat(lit('"'), text, rest))
    )


def normalize_quotes(line: Column) -> Column:
    """Requote the fields of a line with stray or unclosed quotes; leave other lines unchanged."""
    quote, escaped = lit('"'), lit('""')
    fields = transform(
        split_raw_fields(line), lambda raw: replace(field_text(raw), quote, escaped)
    )
    requoted = concat(lit('"'), array_join(fields, '","', ""), lit('"'))
    return when(line.rlike(_WELL_FORMED_LINE), line).otherwise(requoted)


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Strictly parse text as an int, bigint, double or string, returning null if it is invalid.

    Whitespace padding, NaN, infinities, overflow and '1.0' for an integer all return null.
    """
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type == "double":
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return when(text.rlike(_INTEGER_PATTERN), value)
