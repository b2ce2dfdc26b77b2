"""Test column expressions against hand-computed values and standard library results."""

import csv
import io
import random
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform

from purser.functions import arithmetic, csv_fields, metrics, passenger
from purser.sources.tables import create_literal_table
from tests.support import configured


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on values or tuples of the given types."""

    def evaluate(column_func, inputs, *data_types):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        schema = {
            f"argument_{index}": data_type for index, data_type in enumerate(data_types)
        }
        result_df = create_literal_table(spark, rows, schema).select(
            column_func(*map(col, schema))
        )
        return dict(zip(inputs, [row[0] for row in result_df.collect()]))

    return evaluate


def test_percent_rounds_half_up(apply):
    expected = {
        (201, 20_000): 1.01,
        (57, 20_000): 0.29,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (1, 0): None,
    }
    assert apply(arithmetic.percent, expected, "bigint", "bigint") == expected


def test_percent_rounds_correctly_for_large_counts(apply):
    expected = {(201 * 10**9, 2 * 10**13): 1.01, (201 * 10**9 - 1, 2 * 10**13): 1.0}
    assert apply(arithmetic.percent, expected, "bigint", "bigint") == expected


def test_fraction_sort_key_is_exact_beyond_double_precision(apply):
    big = 10**18
    fractions = [
        (big - 2, big - 1),
        (big - 1, big),
        (1, 3),
        (big // 3, big),
        (7, 2),
        (0, 9),
    ]
    keys = apply(arithmetic.fraction_sort_key, [*fractions, (2, 6)], "bigint", "bigint")
    assert sorted(fractions, key=keys.get) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
    assert keys[2, 6] == keys[1, 3]


def test_utc_date_ignores_session_time_zone(spark, apply):
    expected = {
        datetime(2031, 3, 1, 23, 59, 59, 999_999, timezone.utc): date(2031, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc): date(1969, 12, 31),
    }
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert apply(arithmetic.utc_date, expected, "timestamp") == expected


def test_extracts_and_normalizes_titles(apply):
    expected = {
        "Ash, Mr. Bo": "Mr",
        "Oak, Mlle. Ev": "Miss",
        "Yew, Ms. Jo": "Miss",
        "Fig, Mme. Lu": "Mrs",
        "Bay, the Countess. of": "Rare",
        "Box, Prof. Dr. Ty": "Prof",
        "Gum, dr. Ed": "dr",
        "Rue,\u00a0Mr. Ny": "",
        "Mr. First": "",
        None: None,
    }

    def extract_title(full_name):
        return passenger.normalize_title(passenger.raw_title(full_name))

    assert apply(extract_title, expected, "string") == expected


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            passenger.AGE_BANDS,
            {-1.0: "Child", 12.0: "Child", 12.5: "Teen", None: "Senior"},
        ),
        (
            passenger.AGE_BANDS,
            {18.0: "Teen", 35.0: "Young_Adult", 60.0: "Adult", 60.5: "Senior"},
        ),
        (
            passenger.FARE_BANDS,
            {7.91: "Low", 14.454: "Medium", 14.4542: "High", None: "Very_High"},
        ),
    ],
)
def test_band_upper_bounds_are_inclusive_and_nulls_map_to_last_band(
    apply, bands, expected
):
    assert (
        apply(lambda value: passenger.band(value, bands), expected, "double")
        == expected
    )


def test_decade_labels(apply):
    expected = {0.5: "1-10", 10.0: "11-20", -1.0: "-9-0", 104.0: "101-110", None: None}
    expected |= {1e20: f"{10**20 + 1}-{10**20 + 10}", -1e300: "-1.0E300"}
    labels = apply(
        lambda age: passenger.format_decade_label(passenger.decade(age)),
        expected,
        "double",
    )
    assert labels == expected


def test_deck_is_the_first_code_point(apply):
    expected = {"C1 D2": "C", " B7": " ", "\U0001d400 9": "\U0001d400", "": "Unknown"}
    assert apply(passenger.deck, expected, "string") == expected


def test_family_size_is_null_on_null_input_or_overflow(apply):
    expected = {(0, 0): 1, (2, 1): 4, (None, 1): None, (2**31 - 1, 0): None}
    assert apply(passenger.family_size, expected, "int", "int") == expected


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", " 1", "٣"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3", "-", "1\n"]),
        (
            "double",
            {"1": 1.0, ".5": 0.5, "5.": 5.0, "-1E2": -100.0},
            ["NaN", "1e999", "1d", "."],
        ),
    ],
)
def test_parses_only_valid_numeric_strings(
    spark, apply, ansi, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply(
            lambda text: csv_fields.parse_typed_value(text, data_type),
            expected,
            "string",
        )
    assert actual == expected


def split(line):
    return transform(csv_fields.split_raw_fields(line), csv_fields.field_text)


def test_split_round_trips_csv_writer_output(apply):
    rng = random.Random(3)
    # Generate random fields from characters that CSV parsers treat specially.
    characters = 'a"", \\\t#\x00\uffff'
    expected = {}
    for _ in range(1000):
        fields = [
            "".join(rng.choices(characters, k=rng.randrange(4))) for _ in range(3)
        ]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(line, lineterminator="", quoting=quoting).writerow(fields)
        expected[line.getvalue()] = [field or None for field in fields]
    assert apply(split, expected, "string") == expected


def test_split_handles_long_lines_and_unclosed_quotes(apply):
    expected = {
        "," * 50_000: [None] * 50_001,
        '"' + 'a""' * 50_000 + '"': ['a"' * 50_000],
        '1,"never closed,2': ["1", "never closed,2"],
    }
    assert apply(split, expected, "string") == expected


def test_metrics_for_known_confusion_matrix(spark):
    matrix_df = create_literal_table(
        spark,
        [(81, 9, 12, 43)],
        dict.fromkeys(metrics.CONFUSION_MATRIX_CELLS, "bigint"),
    )
    weighted_metrics = map(metrics.weighted, ("precision", "recall", "f1"))
    metrics_df = matrix_df.select(metrics.accuracy(), *weighted_metrics)
    assert [round(value, 4) for value in metrics_df.first()] == [
        0.8552,
        0.8543,
        0.8552,
        0.8543,
    ]
