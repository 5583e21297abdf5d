"""Tests for column functions. Personal names are fictional and deliberately malformed."""

from functools import partial

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from starloom.functions import dates, numbers, text
from tests.support import create_df, arrow_to_tuples

ALPHABET = "abzABZéÉñÖдД19 \t\r\n.,'-$\\@中\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}\N{EM SPACE}"


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], value=data_type)
    return [
        row[0] for row in arrow_to_tuples(df.select(function(col("value"))).toArrow())
    ]


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (text.strip, str.strip),
        (text.title_case, str.title),
        (text.capitalise, str.capitalize),
        (text.clean_text, lambda value: " ".join(value.title().split())),
        (text.is_padded, lambda value: value != value.strip()),
        (text.fold_lower, lambda value: value.strip().lower()),
        (
            lambda value: text.normalise_upper(value, ["A"]),
            lambda value: value.strip().upper(),
        ),
    ],
)
@settings(max_examples=5, deadline=None, database=None)
@given(values=st.lists(st.text(ALPHABET, max_size=12), min_size=40, max_size=60))
def test_text_functions_match_python(spark, function, in_python, values):
    assert apply_column_function(spark, function, [*values, None]) == [
        *map(in_python, values),
        None,
    ]


def test_whitespace_character_set_is_complete():
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_clean_text_handles_long_strings(spark):
    value = "kata  " * 20_000 + " " * 50_000 + "akhir\n"
    assert apply_column_function(spark, text.clean_text, [value]) == [
        "Kata " * 20_000 + "Akhir"
    ]


def test_compact_degrees(spark):
    cases = {
        "ani, s.t., m.t.": "Ani, ST., MT.",
        " d'vora,  PH.D": "D'Vora,  PhD",
        None: None,
    }
    assert apply_column_function(spark, text.compact_degrees, cases) == list(
        cases.values()
    )


def test_punctuate_degrees(spark):
    cases = {
        "dr. budi, s.kom": "Dr. Budi, S. Kom",
        "ani phd.": "Ani Ph.D",
        "ani ph.d": "Ani Ph. D",
        "eko st mkom": "Eko St. M.Kom",
        "eko st": "Eko St",
        "eko    spt": "Eko  S.Pt",
        None: None,
    }
    assert apply_column_function(spark, text.punctuate_degrees, cases) == list(
        cases.values()
    )


def test_lenient_date_parsing(spark):
    cases = {
        "2024-02-29": "2024-02-29",
        " 2024-03-10 02:30:00 ": "2024-03-10",
        "3025-01-01": "3025-01-01",
        **dict.fromkeys(
            ["2023-02-29", "0000-00-00", "2024", "2024-01-01 x", "nope", "", None]
        ),
    }
    assert apply_column_function(spark, dates.parse_day, cases) == list(cases.values())


def test_strict_date_parsing_rejects_invalid_text_but_allows_null(spark):
    def parse_strict(value):
        return dates.parse_day(value, strict=True)

    assert apply_column_function(spark, parse_strict, ["2024-02-29", None]) == [
        "2024-02-29",
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="not a date: nope"):
        apply_column_function(spark, parse_strict, ["nope"])


def test_timestamp_parsing_preserves_wall_clock_time(spark):
    cases = {
        "2024-02-29": "2024-02-29 00:00:00.000000",
        "\u00a02024-03-10T02:30:00.25\n": "2024-03-10 02:30:00.250000",
        **dict.fromkeys([" ", None]),
    }
    for strict in (False, True):
        assert apply_column_function(
            spark, partial(dates.parse_moment, strict=strict), cases
        ) == [*cases.values()]


@pytest.mark.parametrize("parse", [dates.parse_day, dates.parse_moment])
def test_parsing_rejects_valid_date_with_invalid_time(spark, parse):
    invalid_timestamps = [
        f"2024-08-20 {time}" for time in ("99:99:99", "24:00:00", "23:59:60")
    ]
    assert apply_column_function(spark, parse, invalid_timestamps) == [None] * 3
    with pytest.raises(SparkRuntimeException, match="not a date: 2024-08-20 99:99:99"):
        apply_column_function(
            spark, partial(parse, strict=True), invalid_timestamps[:1]
        )


def test_calendar_range_is_inclusive(spark):
    days = ["1899-12-31", "1900-01-01", "2262-04-11", "2262-04-12", None]
    assert apply_column_function(spark, dates.in_calendar_range, days, "date") == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_half_year_changes_on_july_first(spark):
    days = ["2024-06-30", "2024-07-01", None]
    assert apply_column_function(spark, dates.half_year, days, "date") == [
        "Genap",
        "Ganjil",
        None,
    ]


def test_whole_days_are_floored(spark):
    def days_since_noon(timestamp):
        return dates.whole_days_between(lit("2024-03-09 12:00:00"), timestamp)

    timestamps = [
        "2024-03-08 22:00:00",
        "2024-03-10 11:59:59.999999",
        "2024-03-10 12:00:00",
        None,
    ]
    assert apply_column_function(
        spark, days_since_noon, timestamps, "timestamp_ntz"
    ) == [-1, 0, 1, None]


def test_start_of_hour_ignores_session_timezone_dst_gap(spark):
    hours = apply_column_function(
        spark, dates.start_of_hour, ["2024-03-10 02:30:00"], "timestamp_ntz"
    )
    assert hours == ["2024-03-10 02:00:00.000000"]


def test_ties_round_to_even_after_scaling(spark):
    values = [3.125, 3.135, 1.015, -0.125, None]
    results = apply_column_function(spark, numbers.round_half_even, values, "double")
    assert results == [3.12, 3.14, 1.01, -0.12, None]


def test_is_finite(spark):
    values = [0.0, float("nan"), float("inf"), float("-inf"), None]
    assert apply_column_function(spark, numbers.is_finite, values, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]
