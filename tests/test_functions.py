"""Test column expressions against Python's exact arithmetic, datetime and csv modules."""

import csv
import io
import itertools
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartwheel.functions import csv_fields, dates, parsing
from cartwheel.functions.ratios import percent
from cartwheel.sources.tables import small_table


def evaluate_column_functions(spark, texts, *column_funcs):
    """Apply each column function to each text and return one tuple of results per text."""
    columns = [func(col("text")).alias(f"c{n}") for n, func in enumerate(column_funcs)]
    table = small_table(spark, zip(texts), "text string").select(*columns).toArrow()
    return list(zip(*table.to_pydict().values()))


def between(low, high):
    return lambda text: parsing.is_number_between(text, low, high)


def compute_expected_numeric_results(text):
    """Return the ID, the amount and whether the value is in [10, 1000], using exact arithmetic."""
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None, None, False
    number = Fraction(Decimal(text))
    cents = int(abs(number) * 100 + Fraction(1, 2)) * (-1 if number < 0 else 1)
    return (
        int(number) if number.denominator == 1 and -(2**63) <= number < 2**63 else None,
        Decimal(cents) / 100 if abs(cents) < 10**18 else None,
        10 <= number <= 1000,
    )


def evaluate_numeric_functions(spark, texts):
    return evaluate_column_functions(
        spark, texts, parsing.to_id, parsing.to_amount, between(10, 1000)
    )


def test_numeric_parsing_is_exact_at_boundary_values(spark):
    integer_parts = [
        "",
        "0",
        "9",
        "10",
        "00102",
        "999",
        "1000",
        "9" * 16,
        str(2**53 + 1),
        "1" + "0" * 45,
    ]
    integer_parts += [str(2**63 - 1), str(2**63), str(2**63 + 1), "0" * 45 + "7"]
    fractional_parts = [
        "",
        ".",
        ".0",
        ".5",
        ".005",
        ".995",
        ".00499999999999999999999999999999999999999",
    ]
    fractional_parts += [
        "." + "0" * 45,
        "." + "0" * 45 + "1",
        "." + "9" * 19,
        "." + "9" * 45,
    ]
    exponents = ["", "e0", "E+2", "e-2", "e19", "e-45", "e46", "e-400", "e+0000001"]
    texts = list(
        map(
            "".join,
            itertools.product(
                ["", "-", " +"], integer_parts, fractional_parts, exponents
            ),
        )
    )
    assert evaluate_numeric_functions(spark, texts) == [
        compute_expected_numeric_results(text) for text in texts
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0019.eE+- d,\n\t１", max_size=6), min_size=100, max_size=200))
def test_only_well_formed_numeric_strings_are_parsed(spark, texts):
    assert evaluate_numeric_functions(spark, texts) == [
        compute_expected_numeric_results(text) for text in texts
    ]


def test_extreme_exponents_are_handled_without_expansion(spark):
    texts = ["1e-999999999999", "1e999999999999", "0e999999999999"]
    assert evaluate_numeric_functions(spark, texts) == [
        (None, 0, False),
        (None, None, False),
        (0, 0, False),
    ]


@pytest.mark.parametrize(
    "low, high, inside, outside",
    [
        (
            -5,
            0,
            ["-5", "-0", "-1e-400", "-4." + "9" * 30],
            ["1e-400", "-5." + "0" * 30 + "1"],
        ),
        (
            0,
            10.5,
            ["-0", "1e-400", "1.05e1", "10.4" + "9" * 30],
            ["-1e-400", f"10.5{1:030}"],
        ),
        (
            0.1,
            99,
            [".1", "99.0", "98." + "9" * 30],
            ["0.0" + "9" * 30, "99." + "0" * 30 + "1"],
        ),
    ],
)
def test_range_checks_are_exact_for_arbitrary_bounds(spark, low, high, inside, outside):
    actual = evaluate_column_functions(spark, inside + outside, between(low, high))
    assert actual == [(True,)] * len(inside) + [(False,)] * len(outside)


def test_only_nulls_and_null_tokens_are_treated_as_missing(spark):
    missing = [None, *parsing.NULL_TOKENS]
    present = [" ", "na", "NA ", "NONE", "0"]
    actual = evaluate_column_functions(
        spark, missing + present, parsing.is_missing, parsing.to_text
    )
    assert actual == [(True, None)] * len(missing) + [(False, text) for text in present]


def test_strict_and_lenient_timestamp_parsing(spark):
    strict_cases = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    lenient_cases = {
        "2024-03-01T10:08:00.25": datetime(2024, 3, 1, 10, 8, 0, 250000),
        " 2024-3-1 7:5 ": datetime(2024, 3, 1, 7, 5),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_texts = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024",
        "now",
    ]
    invalid_texts += [
        "0000-01-01 00:00:00",
        "2024-03-01 10:00:00+01:00",
        "2024-03-01 10",
        None,
    ]
    texts = [*strict_cases, *lenient_cases, *invalid_texts]
    actual = evaluate_column_functions(
        spark, texts, parsing.to_exact_time, parsing.to_readable_time
    )
    assert actual == [
        (strict_cases.get(text), (strict_cases | lenient_cases).get(text))
        for text in texts
    ]


def test_calendar_labels_match_strftime_for_forty_years(spark):
    days = [date(1995, 1, 1) + timedelta(offset) for offset in range(15000)]
    label_funcs = [dates.year_month_label, dates.week_label, dates.weekday_name]
    actual = evaluate_column_functions(spark, map(str, days), *label_funcs)
    assert actual == [tuple(f"{day:%Y-%m %W %A}".split()) for day in days]


def test_epoch_micros_ignores_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 31, 2, 30, 0, 1),
        datetime(2024, 10, 27, 2, 30),
        datetime.min,
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime.max]
    actual = evaluate_column_functions(
        spark,
        map(str, timestamps),
        lambda text: dates.epoch_micros(text.cast("timestamp_ntz")),
    )
    assert actual == [
        (dates.to_micros(timestamp - datetime(1970, 1, 1)),) for timestamp in timestamps
    ]


def test_percent_rounds_exact_quotient_half_up(spark):
    cases = [
        (23, 160, 14.38),
        (29, 20000, 0.15),
        (1, 3, 33.33),
        (5, 2, 250.0),
        (7, 0, None),
    ]
    cases_df = small_table(spark, cases, "part bigint, whole bigint, expected double")
    result_df = cases_df.select(percent(col("part"), col("whole")), "expected")
    assert all(actual == expected for actual, expected in result_df.collect())


def test_field_splitting_round_trips_csv_writer_output(spark):
    values = ["", " a ", '"', '""', "a,b", '","', "\\", "x\ny", 'say "hi"' * 5000]
    records = [list(fields) for fields in itertools.product(values, repeat=2)]

    def format_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    column_funcs = (
        csv_fields.split_fields,
        csv_fields.count_fields,
        csv_fields.ends_inside_quotes,
    )
    actual = evaluate_column_functions(
        spark, map(format_csv_record, records), *column_funcs
    )
    assert actual == [(fields, 2, False) for fields in records]
