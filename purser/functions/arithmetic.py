"""Count, ratio and date expressions whose results are independent of the session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    signum,
    try_divide,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

WIDE_INTEGER_TYPE = "decimal(38,0)"
_DIGIT_BASE = 10**12
_NUM_DIGITS = 5


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient without casting to double, or null if the divisor is zero."""
    return when(divisor != 0, call_function("div", dividend, divisor))


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole, exactly rounded half up to 2 decimals, or null if whole is 0.

    Rounding a double instead would give the wrong result for ties such as 201 / 20000.
    """
    basis_points = integer_divide(F.abs(part) * 20_000 + whole, whole * 2)
    return signum(part) * basis_points / 100


def divide_or_zero(part: Column, whole: Column) -> Column:
    """Return part / whole, or 0 if the result is undefined."""
    return coalesce(try_divide(part, whole), lit(0.0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an array sort key that orders non-negative fractions exactly.

    The key holds the integer part and 60 decimal places, computed by long division. Distinct
    fractions get distinct keys as long as their denominators are between 1 and 10**26.
    """
    numerator = numerator.cast(WIDE_INTEGER_TYPE)
    denominator = denominator.cast(WIDE_INTEGER_TYPE)
    digits = [call_function("div", numerator, denominator)]
    for _ in range(_NUM_DIGITS):
        numerator = numerator % denominator * _DIGIT_BASE
        digits.append(call_function("div", numerator, denominator))
    return array(*digits)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
