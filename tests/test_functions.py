"""Unit tests for column functions. The malformed values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from porchlight.errors import ConfigurationError
from porchlight.functions import (
    addresses,
    csv_text,
    dates,
    numeric,
    parsing,
    prices,
    text,
)
from porchlight.functions.columns import each_column
from porchlight.operators.frames import constant_table
from porchlight.scope import Period
from porchlight.session import temporary_settings


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = constant_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_decimal_notation(spark, ansi):
    valid = {
        "12": 12,
        " 12 ": 12,
        "12.": 12,
        ".5": 0.5,
        "+1.5": 1.5,
        "-3": -3,
        "1e3": 1000,
        "1E-2": 0.01,
        "-0": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1,200",
        "$5",
        "12d",
        "3f",
        "0x1p3",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
    ]
    invalid += [
        "-1e999",
        "1e",
        "e5",
        "1 2",
        "2-3",
        "1.2.3",
        "--1",
        "\t12",
        "12\n",
        "１２",
    ]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parses_us_and_iso_dates_regardless_of_session_time_zone(spark):
    valid = {
        "1/5/2024": datetime(2024, 1, 5),
        " 01/05/2024 9:3 ": datetime(2024, 1, 5, 9, 3),
        "3/9/2025 2:30:15": datetime(2025, 3, 9, 2, 30, 15),
        "2024-2-29": datetime(2024, 2, 29),
        "2024-02-03 10:00:00": datetime(2024, 2, 3, 10),
        "2024-02-03T10:00:00.25": datetime(2024, 2, 3, 10, 0, 0, 250_000),
        "1677-09-22": datetime(1677, 9, 22),
        "2262-04-11 23:59:59.999999": datetime(2262, 4, 11, 23, 59, 59, 999_999),
    }
    invalid = [
        None,
        "",
        "13/1/2024",
        "2/30/2024",
        "1/5/24",
        "2025-06",
        "45413",
        "2024/1/5",
        "1/5/2024T9:30",
    ]
    invalid += [
        "2024-02-03 10:00",
        "2024-02-03 24:00:00",
        "2024-02-03 10:00:60",
        "2024-02-03T10:00:00Z",
    ]
    invalid += [
        "2024-02-03 10:00:00.1234567",
        "2024-02-03\n",
        "1677-09-21 23:59:59",
        "2262-04-12",
        "1/1/9999",
    ]
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        assert_maps(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_key_requires_one_to_eighteen_digits(spark):
    cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["1" * 19, "12.0", " 12", "-1", ""]
    )
    assert_maps(spark, parsing.parse_key, cases)


def test_rounding_matches_numpy_on_ties(spark):
    values = (np.arange(-2000, 2000) / 1000 + 0.0005).round(3).tolist() + [
        0.125,
        2.675,
        1e300,
    ]
    assert (
        evaluate(
            spark, lambda value: numeric.round_half_even(value, 2), values, "double"
        )
        == np.round(values, 2).tolist()
    )


def test_array_median_handles_short_arrays(spark):
    arrays = [[], [3.0], [4.0, 1.0], [9.0, 1.0, 2.0]]
    assert evaluate(spark, numeric.array_median, arrays, "array<double>") == [
        None,
        3.0,
        2.5,
        2.0,
    ]


def test_elapsed_days_round_down(spark):
    start = datetime(2025, 3, 8, 12)
    offsets = [timedelta(hours=hours) for hours in (-48, -25, -6, 0, 6, 23, 24, 47)]
    start_col = expr(f"TIMESTAMP_NTZ '{start}'")
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        cases = {start + offset: offset.days for offset in offsets} | {None: None}
        assert_maps(
            spark,
            lambda end_col: dates.elapsed_days(start_col, end_col),
            cases,
            "timestamp_ntz",
        )


def test_period_ends_with_last_complete_month():
    period = Period(as_of=date(2025, 2, 1), start=date(2024, 11, 15))
    assert period.months == [date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1)]
    assert period.last_day == date(2025, 1, 31)
    with pytest.raises(ConfigurationError, match="no month"):
        Period(as_of=date(2024, 11, 30), start=date(2024, 11, 1))


def test_monthly_payment_requires_positive_rate(spark):
    payments = evaluate(
        spark,
        lambda rate: prices.monthly_payment(lit(200_000), rate, 360),
        [6.0, 0.0, None],
        "double",
    )
    assert payments == [pytest.approx(1199.10, abs=0.005), None, None]


def test_normalizes_only_ascii_letters_and_spaces(spark):
    assert_maps(
        spark,
        text.tidy,
        {"  ana   vel ": "ANA VEL", "straße\té": "STRAßE\té", None: None},
    )


def test_converts_field_names_to_snake_case(spark):
    cases = {
        "ClosePrice": "close_price",
        "MLSAreaMajor": "mls_area_major",
        "FireplaceYN": "fireplace_yn",
        "city": "city",
    }
    assert_maps(spark, text.snake_case, cases)


def test_standardizes_addresses(spark):
    cases = {
        "12  North Quillon Road, Unit 4": "12 N QUILLON RD #4",
        "12 n. quillon rd.#4": "12 N QUILLON RD #4",
        "9 Unity Street Apt # 2": "9 UNITY ST #2",
    }
    assert_maps(spark, addresses.standard_address, cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\n\\ é'), min_size=1, max_size=6), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv(spark, records, quoting):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, csv_text.split_fields, map(to_csv_record, records)) == records
    )


def test_split_fields_handles_unbalanced_quotes_and_long_fields(spark):
    records = ['12" tiles,"a,b"', '"' + 'x""' * 50_000 + '",end', 'a,"never closed,b']
    expected = [['12" tiles', "a,b"], ['x"' * 50_000, "end"], ["a", "never closed,b"]]
    assert evaluate(spark, csv_text.split_fields, records) == expected


def test_duplicate_column_names_get_numeric_suffixes(spark):
    assert evaluate(
        spark, csv_text.number_repeats, [["a", "b", "a", "a"]], "array<string>"
    ) == [["a", "b", "a.1", "a.2"]]


def test_escapes_special_characters_in_column_names(spark):
    names = ["city.1", "it's", "back`tick", "back\\slash", "{}"]
    df = spark.range(1).select(*(lit(i).alias(name) for i, name in enumerate(names)))
    assert [
        tuple(row) for row in df.select(each_column(names, "{} + 1")).collect()
    ] == list(zip(names, range(1, 6)))
    assert df.select(each_column([], "string({})")).collect() == []
