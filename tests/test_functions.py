"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.errors import InputError
from tallyhouse.functions.numbers import (
    parse_number,
    parse_whole_number,
    strip_currency,
)
from tallyhouse.functions.phones import format_phone
from tallyhouse.functions.times import completed_years, parse_time, whole_days_between
from tests.support import collect_rows


@pytest.fixture
def assert_maps(table):
    """Return a helper that checks a string column function against ``{input: expected}`` cases."""

    def check(column_fn, cases):
        df = table("text string", [(text,) for text in cases])
        assert dict(collect_rows(df.select("text", column_fn(col("text"))))) == cases

    return check


def test_parses_day_first_and_iso_timestamps_to_utc(assert_maps):
    invalid = [
        "31/02/2024",
        "11/25/2024",
        "1/1/24",
        "01/01/2024 24:00",
        "01/01/0000",
        "2024",
    ]
    invalid += ["2024-1-1", "2024-01-01T10:00", "2024-01-01Z", "\t01/01/2024", "", None]
    assert_maps(
        parse_time,
        {
            "03/04/2024": datetime(2024, 4, 3),
            " 3/4/2024 7:05 ": datetime(2024, 4, 3, 7, 5),
            "10/03/2024 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
            "2024-02-29": datetime(2024, 2, 29),
            "2024-01-01 10:00:00.9999999Z": datetime(2024, 1, 1, 10, 0, 0, 999999),
            "2024-12-31T23:30:00-00:45": datetime(2025, 1, 1, 0, 15),
            "2024-01-01T00:00:00.5+05:30": datetime(2023, 12, 31, 18, 30, 0, 500000),
            **dict.fromkeys(invalid),
        },
    )


def test_parses_month_first_timestamps(assert_maps):
    assert_maps(
        lambda text: parse_time(text, dayfirst=False),
        {"03/04/2024": datetime(2024, 3, 4)},
    )


def test_parse_number_accepts_only_finite_decimal_literals(assert_maps):
    invalid = ["1,5", "R$ 10", "NaN", "inf", "12d", "1f", "0x1p3", "1e999", "9" * 400]
    invalid += ["1\n", "."]
    valid = {" 1.5 ": 1.5, "-2": -2.0, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    valid |= {"0.123456789": 0.123456789}
    assert_maps(parse_number, valid | dict.fromkeys(invalid))


def test_parses_integers_without_precision_loss(assert_maps):
    cases = {
        "9007199254740993": 2**53 + 1,
        " 2.0": 2,
        "2e1": 20,
        "2.5": None,
        "1e19": None,
    }
    assert_maps(lambda text: parse_whole_number(text, "bigint"), cases)


def test_strip_currency_respects_decimal_separator(assert_maps):
    point_cases = {
        "R$ 1,200.50": 1200.5,
        "R$\xa01.234,56": 1.23456,
        "r$ 1": None,
        "n/a": None,
    }
    comma_cases = {"R$ 1.234,56": 1234.56, "57,90": 57.9, "1,2,3": None}
    assert_maps(lambda text: parse_number(strip_currency(text)), point_cases)
    assert_maps(lambda text: parse_number(strip_currency(text, ",")), comma_cases)
    with pytest.raises(InputError, match="decimal mark"):
        strip_currency(lit("1"), ";")


def test_formats_phone_numbers_for_display(assert_maps):
    # These phone numbers are synthetic.
    assert_maps(
        format_phone,
        {
            "+55 (21) 99876-0001": "+55 (21) 99876-0001",
            "552133330001": "+55 (21) 3333-0001",
            "55998760001": "+55 (55) 99876-0001",
            "55 55 21 99876 0001": "+55 (21) 99876-0001",
            "0021998760001": "+55 (21) 99876-0001",
            "998760001": "+55 99876-0001",
            "33330001": "+55 3333-0001",
            "1-2-3": "123",
            "none": "",
            None: "",
        },
    )


def test_whole_days_between_counts_full_24_hour_periods(table):
    cases = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1), 0),
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12), 1),
        (datetime(2024, 11, 2, 12), datetime(2024, 11, 3, 11, 30), 0),
        (datetime(1924, 1, 1), datetime(2024, 1, 1), 36525),
    ]
    df = table("earlier timestamp_ntz, later timestamp_ntz", cases)
    days = whole_days_between(col("earlier"), col("later"))
    assert collect_rows(df.select("*", days)) == cases


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(table):
    birth_date = date(2000, 2, 29)
    cases = [
        (date(2023, 2, 28), 22),
        (date(2023, 3, 1), 23),
        (date(2024, 2, 29), 24),
        (birth_date, 0),
    ]
    cases += [(date(2000, 2, 28), None), (None, None)]
    df = table("day date", cases)
    assert (
        collect_rows(df.select("day", completed_years(lit(birth_date), col("day"))))
        == cases
    )
