"""Row-level features derived from a single passenger record."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract,
    try_add,
    when,
)

# A title is a word between a space and a period, as in "Surname, Mrs. Given".
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Titles that are too rare to learn from, or variants of a common one, keyed by normalized title.
TITLE_GROUPS = {
    "Rare": (
        "Lady",
        "Countess",
        "Capt",
        "Col",
        "Don",
        "Dr",
        "Major",
        "Rev",
        "Sir",
        "Jonkheer",
        "Dona",
    ),
    "Miss": ("Mlle", "Ms"),
    "Mrs": ("Mme",),
}

# Band names with their inclusive upper bounds; the last band is unbounded.
AGE_BANDS = {"Child": 12, "Teen": 18, "Young_Adult": 35, "Adult": 60, "Senior": None}
FARE_BANDS = {"Low": 7.91, "Medium": 14.454, "High": 31, "Very_High": None}

UNKNOWN_DECK = "Unknown"

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2**52


def is_null_or_empty(text: Column) -> Column:
    """Return whether text is null or empty. Whitespace-only text is not considered empty."""
    return text.isNull() | (text == "")


def raw_title(full_name: Column) -> Column:
    """Extract the first title from a name, or an empty string if there is none."""
    return regexp_extract(full_name, TITLE_PATTERN, 1)


def normalize_title(title: Column) -> Column:
    """Map a title to its group in ``TITLE_GROUPS``, leaving unlisted titles unchanged."""
    cases = [
        when(title.isin(*variants), name) for name, variants in TITLE_GROUPS.items()
    ]
    return coalesce(*cases, title)


def family_size(sibsp: Column, parch: Column) -> Column:
    """Count the passenger plus their relatives aboard; return null on null input or overflow."""
    return try_add(try_add(sibsp, parch), lit(1))


def is_alone(size: Column) -> Column:
    """Return 1 if the family size is 1, and 0 otherwise (including null)."""
    return size.eqNullSafe(1).cast("int")


def deck(cabin: Column) -> Column:
    """Return the first character of the cabin, or 'Unknown' if the cabin is null or empty."""
    return when(is_null_or_empty(cabin), UNKNOWN_DECK).otherwise(cabin.substr(1, 1))


def band(value: Column, bands: Mapping[str, float | None]) -> Column:
    """Return the first band whose upper bound is at least ``value``. Nulls map to the last band."""
    *bounded, unbounded = bands
    return coalesce(
        *[when(value <= bands[name], name) for name in bounded], lit(unbounded)
    )


def decade(age: Column) -> Column:
    """Return the number of whole decades in an age, as a double to avoid overflow."""
    decades = age / 10
    return when(F.abs(decades) < _DOUBLE_INTEGER_THRESHOLD, floor(decades)).otherwise(
        decades
    )


def format_decade_label(decades: Column) -> Column:
    """Format a decade as a 1-based range of years: ages in [10, 20) are labelled '11-20'.

    A mistyped age that overflows the decimal type is labelled with its own value, e.g. '1.0E40'.
    """
    start = decades.try_cast("decimal(34,0)") * 10
    range_label = concat(
        (start + 1).cast("string"), lit("-"), (start + 10).cast("string")
    )
    return coalesce(range_label, (decades * 10).cast("string"))
