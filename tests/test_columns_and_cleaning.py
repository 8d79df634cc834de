"""Tests for header normalization, column selection and type conversion."""

import math
from datetime import datetime

import pytest

from tallyhouse.errors import InputError, MissingColumnsError
from tallyhouse.operators import cleaning, columns
from tallyhouse.operators.imputation import impute_median, impute_mode
from tallyhouse.operators.order_facts import clean_orders
from tests.support import collect_column, collect_rows


def test_headers_are_normalized(table):
    raw_df = table("` Rent Amount (R$) ` int, `Area (m.2)` int", [])
    assert columns.normalize_headers(raw_df).columns == [
        "rent amount (r$)",
        "area (m.2)",
    ]
    assert columns.snake_case_headers(raw_df).columns == ["rent_amount", "area_m.2"]


def test_rejects_duplicate_headers_after_normalization(table):
    with pytest.raises(InputError, match="named: id"):
        columns.normalize_headers(table("id int, `ID ` int", []))


def test_rename_swaps_names_and_ignores_missing_columns(table):
    renamed_df = columns.rename_columns(
        table("a int, b int", []), {"a": "b", "b": "a", "c": "d"}
    )
    assert renamed_df.columns == ["b", "a"]


def test_select_columns_is_strict_by_default(table):
    df = table("a int, `b.c` int", [])
    assert columns.select_columns(df, ["b.c", "x"], strict=False).columns == ["b.c"]
    assert columns.drop_columns(df, ["b.c", "x"]).columns == ["a"]
    with pytest.raises(MissingColumnsError, match="x, y"):
        columns.select_columns(df, ["a", "x", "y"])


def test_booleans_and_dates_are_not_numeric(table):
    df = table("a int, b boolean, c date, d string, e double", [])
    assert columns.select_by_type(df, "numeric").columns == ["a", "e"]
    assert columns.select_by_type(df, "string").columns == ["d"]


def test_invalid_or_overflowing_casts_return_null(table):
    df = table("a string, b bigint", [("12", 2**40), ("x", 1)])
    assert collect_rows(columns.cast_columns(df, {"a": "int", "b": "int"})) == [
        (12, None),
        (None, 1),
    ]


def test_parsers_convert_non_string_columns(spark):
    typed_df = spark.sql(
        """SELECT TIMESTAMP '2024-03-10 07:30:00.000001Z' AS zoned, DATE '2024-01-02' AS day,
                  double('NaN') AS number, 3 AS money"""
    )
    parsed_df = cleaning.parse_timestamps(typed_df, ["zoned", "day"])
    parsed_df = cleaning.parse_currency(parsed_df, ["number", "money"])
    assert collect_rows(parsed_df) == [
        (datetime(2024, 3, 10, 7, 30, 0, 1), datetime(2024, 1, 2), None, 3.0)
    ]


def test_fill_values_are_not_truncated_to_column_type(table):
    df = table("a int, b double", [(None, math.nan), (1, 2.0)])
    assert collect_rows(cleaning.fill_constant(df, {"a": 2.5, "b": 0})) == [
        (2.5, 0.0),
        (1.0, 2.0),
    ]


def test_imputes_nulls_with_exact_median_or_smallest_mode(table):
    rows = zip(
        range(5),
        [1, 2, 3, 10, None],
        ["b", "a", "b", "a", None],
        [None] * 5,
        strict=True,
    )
    df = table("id int, number int, text string, nothing string", rows)
    imputed_df = impute_mode(impute_median(df, ["number"]), ["text", "nothing"])
    assert collect_column(imputed_df, "number", "id") == [1, 2, 3, 10, 2.5]
    assert collect_rows(imputed_df.filter("id = 4").select("text", "nothing")) == [
        ("a", None)
    ]


def test_clean_orders_rejects_missing_required_columns(table):
    raw_df = table("` ID` int, Customer int, createdAt string", [])
    with pytest.raises(
        MissingColumnsError, match="order export.*saleschannel, totalamount"
    ):
        clean_orders(raw_df)
