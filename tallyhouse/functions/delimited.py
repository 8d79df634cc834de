"""Split CSV text into records and fields when the separator varies by row.

Spark's CSV reader assumes a single separator and column order per scan. The regexes below use
possessive quantifiers to avoid backtracking and stack overflows on long inputs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    translate,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n|\z))++'
_QUOTED_FIELD = r'(?:"[^"]*+")*+'
_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def detect_separator(text: Column) -> Column:
    """Return ';' if the first line contains a semicolon, otherwise ','."""
    return when(substring_index(text, "\n", 1).contains(";"), ";").otherwise(",")


def first_record(text: Column) -> Column:
    """Return the first non-empty record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_records(text: Column) -> Column:
    """Split text into non-empty records on LF or CRLF outside double quotes."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving quotes. The separator must not be alphanumeric."""
    escaped_sep = concat(lit("\\"), separator)
    field_pattern = concat(
        lit(f"({_QUOTED_FIELD}[^"), escaped_sep, lit("]*+)"), escaped_sep
    )
    quote_aware_fields = regexp_extract_all(concat(record, separator), field_pattern, 1)
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, escaped_sep)
    )


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = substr(field, lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def plain_name(header: Column) -> Column:
    """Trim and lowercase a header."""
    return lower(regexp_replace(header, _OUTER_WHITE_SPACE, ""))


def snake_case_name(header: Column) -> Column:
    """Convert a header to snake_case, removing the '(R$)' currency marker and parentheses."""
    words = replace(plain_name(header), lit("(r$)"))
    return btrim(translate(words, " ()", "_"), lit("_"))
