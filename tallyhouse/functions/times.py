"""Parsing and arithmetic for UTC timestamps stored as ``timestamp_ntz``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    extract,
    left,
    length,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    substring,
    trim,
    when,
    year,
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _YEAR + r"-\d\d-\d\d"
_ISO_CLOCK = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?+"

_DAY_FIRST = rf"^\d\d?+/\d\d?+/{_YEAR}(?: \d\d?+:\d\d(?::\d\d)?+)?+\z"
_ISO_UTC = rf"^{_ISO_DATE}(?:{_ISO_CLOCK}Z?+)?+\z"
_ISO_WITH_OFFSET = rf"^{_ISO_DATE}{_ISO_CLOCK}[+-](?:[01]\d|2[0-3]):[0-5]\d\z"


def parse_time(text: Column, dayfirst: bool = True) -> Column:
    """Parse a 'd/M/yyyy[ H:mm[:ss]]' or ISO 8601 string into a UTC ``timestamp_ntz``.

    The format is detected per row, so a column may mix formats. Unsupported formats and invalid
    dates return null. With ``dayfirst=False``, slash-separated dates are parsed as 'M/d/yyyy'.
    """
    text = trim(text)
    year_first = regexp_replace(
        text, r"^(\d++)/(\d++)/(\d++)", "$3-$2-$1" if dayfirst else "$3-$1-$2"
    )
    # The cast would silently drop the UTC offset, so parse it separately and subtract it.
    local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return (
        when(text.rlike(_DAY_FIRST), year_first.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_UTC), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_WITH_OFFSET), local_time - offset)
    )


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract exactly ``days`` 24-hour periods from a timestamp."""
    return timestamp - make_dt_interval(lit(days))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between timestamps; ``datediff`` would count calendar days."""
    return extract(lit("DAY"), end - start).cast("bigint")


def completed_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in years on ``as_of``, or null if that is before the birth date.

    A 29 February birthday is treated as 1 March in non-leap years.
    """

    def to_month_day(date: Column) -> Column:
        return month(date) * 100 + dayofmonth(date)

    before_birthday = (to_month_day(as_of) < to_month_day(birth_date)).cast("int")
    return when(birth_date <= as_of, year(as_of) - year(birth_date) - before_birthday)
