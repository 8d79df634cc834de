"""Strict parsing of numeric strings. Invalid values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_replace,
    rint,
    translate,
    when,
)

from tallyhouse.errors import InputError

# Validate first, because Spark's cast also accepts '12d', 'NaN', 'inf' and hexadecimal floats.
_NUMBER = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_NUMBER_THAT_CANNOT_OVERFLOW = r"^-?+\d{1,300}+\.?+\d{0,8}+\z"
_INTEGER = r"^ *+[+-]?+\d++ *+\z"

# Patterns for the currency symbol, whitespace and thousands separator, keyed by decimal separator.
_CURRENCY_NOISE = {".": r"[R$,\p{IsWhite_Space}]", ",": r"[R$.\p{IsWhite_Space}]"}


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def whole(number: Column, sql_type: str = "int") -> Column:
    """Cast to an integer type, returning null for fractional or out-of-range values."""
    return when(number == rint(number), number.try_cast(sql_type))


def is_integer_text(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign, ignoring surrounding spaces."""
    return text.rlike(_INTEGER)


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_THAT_CANNOT_OVERFLOW), number).when(
        text.rlike(_NUMBER), finite(number)
    )


def parse_whole_number(text: Column, sql_type: str = "int") -> Column:
    """Parse an integer from a numeric string such as '2', '2.0' or '2e1'.

    Integer strings skip the cast to double so that IDs above 2**53 do not lose precision.
    """
    return when(is_integer_text(text), text.try_cast(sql_type)).when(
        text.rlike(_NUMBER), whole(text.try_cast("double"), sql_type)
    )


def strip_currency(text: Column, decimal: str = ".") -> Column:
    """Normalize 'R$ 1,200.50', or 'R$ 1.200,50' with a decimal comma, to a numeric string."""
    if decimal not in _CURRENCY_NOISE:
        raise InputError(f"the decimal mark must be '.' or ',', not {decimal!r}")
    stripped = regexp_replace(text, _CURRENCY_NOISE[decimal], "")
    return stripped if decimal == "." else translate(stripped, ",", ".")


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative counts with exact integer division; ``/`` would cast them to double."""
    return call_function("div", dividend, lit(divisor))
