from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import when

from skyledger.functions.dates import (
    as_compact_date,
    as_iso_day,
    has_iso_day,
    hour_start,
    is_compact_date,
    iso_hour,
)
from skyledger.functions.measures import decimal_mean
from skyledger.functions.text import is_blank, number_or_null, strip
from skyledger.model import DECIMAL
from tests.builders import make_df


def compact_date(column: str) -> Column:
    return when(is_compact_date(column), as_compact_date(column))


def iso_day(column: str) -> Column:
    return when(has_iso_day(column), as_iso_day(column))


def assert_column_mapping(spark, column_fn, expected: dict) -> None:
    input_df = make_df(spark, ([text] for text in expected), text="string")
    assert dict(input_df.select("text", column_fn("text")).collect()) == expected


def test_is_blank_matches_null_empty_and_whitespace(spark):
    assert_column_mapping(
        spark,
        is_blank,
        {None: True, "": True, " \t\r\n": True, " x": False, " ": False},
    )


def test_strip_removes_tabs_and_spaces(spark):
    assert_column_mapping(spark, strip, {"\t a  b \r": "a  b", " ": "", None: None})


def test_number_or_null_parses_only_in_range_decimals(spark):
    valid_cases = {
        "12": "12",
        " -0.5 ": "-0.5",
        "1e-05": "0.00001",
        "+.5": "0.5",
        "0.00000000005": "1e-10",
    }
    valid_cases["9" * 18] = "9" * 18
    invalid_inputs = [
        None,
        "",
        "NaN",
        "Infinity",
        "None",
        "12,5",
        "1e18",
        "1e-999999999",
        "0x10",
        "1d",
        "٣",
        "1\n",
    ]
    decimals = {text: Decimal(value) for text, value in valid_cases.items()}
    assert_column_mapping(
        spark, number_or_null, decimals | dict.fromkeys(invalid_inputs)
    )


def test_compact_date_requires_valid_eight_digit_date(spark):
    invalid_inputs = [
        None,
        "20230229",
        "2024011",
        "202401100",
        "00000101",
        "2024-1-1",
        "20240101\n",
    ]
    valid_cases = {"20240229": date(2024, 2, 29), "17630101": date(1763, 1, 1)}
    assert_column_mapping(
        spark, compact_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_iso_day_parses_first_ten_characters(spark):
    valid_cases = dict.fromkeys(
        ["2023-12-28", "2023-12-28T23:00:00-08:00", "2023-12-28junk"],
        date(2023, 12, 28),
    )
    assert_column_mapping(
        spark,
        iso_day,
        valid_cases
        | dict.fromkeys([None, "2023", "2023-1-5T0", "2023-02-29T10", "27/12/2023"]),
    )


def test_iso_hour_ignores_utc_offset(spark):
    invalid_inputs = [
        None,
        "2023-12-28",
        "2023-12-28T24:00",
        "2023-12-28 08:00",
        "2023-12-28T8:00",
    ]
    assert_column_mapping(
        spark,
        iso_hour,
        {"2023-12-28T00": 0, "2023-12-28T23:59:00+05:30": 23}
        | dict.fromkeys(invalid_inputs),
    )


def test_hour_start_is_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert (
        session.range(25, 26).select(hour_start("id").cast("long")).first()[0]
        == 25 * 3600
    )


def test_decimal_mean_keeps_ten_decimal_places(spark):
    values_df = make_df(spark, [[1], [1], [0], [None]], value=DECIMAL)
    assert values_df.agg(decimal_mean("value")).first()[0] == Decimal("0.6666666667")
