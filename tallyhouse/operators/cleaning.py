"""Row-level parsing and cleaning of raw columns. Unparseable values become null."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    isnan,
    lit,
    month,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.columns import named, evaluate_once
from tallyhouse.functions.numbers import (
    finite,
    parse_number,
    parse_whole_number,
    strip_currency,
)
from tallyhouse.functions.phones import format_phone
from tallyhouse.functions.times import completed_years, parse_time


def parse_timestamps(
    df: DataFrame, columns: Iterable[str], dayfirst: bool = True
) -> DataFrame:
    """Convert string, date or timezone-aware timestamp columns to ``timestamp_ntz`` in UTC."""

    def convert(value: Column, source_type: DataType) -> Column:
        if isinstance(source_type, TimestampType):
            since_epoch = unix_micros(value) * expr("INTERVAL '0.000001' SECOND")
            return lit("1970-01-01").cast("timestamp_ntz") + since_epoch
        if isinstance(source_type, TimestampNTZType | DateType):
            return value.cast("timestamp_ntz")
        return parse_time(value.cast("string"), dayfirst)

    return _convert(df, columns, convert)


def parse_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert string or numeric columns to finite doubles."""

    def convert(value: Column, source_type: DataType) -> Column:
        if isinstance(source_type, NumericType):
            return finite(value.cast("double"))
        return parse_number(value.cast("string"))

    return _convert(df, columns, convert)


def parse_currency(
    df: DataFrame, columns: Iterable[str], decimal: str = "."
) -> DataFrame:
    """Parse columns of currency strings such as 'R$ 1,200.50' into finite doubles."""

    def strip(value: Column, source_type: DataType) -> Column:
        return (
            strip_currency(value, decimal)
            if isinstance(source_type, StringType)
            else value
        )

    columns = list(columns)
    return parse_numbers(_convert(df, columns, strip), columns)


def parse_as(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse string columns into the types declared in ``schema``. Other columns are unchanged."""

    def parse(text: Column, target_type: DataType) -> Column:
        if isinstance(target_type, IntegralType):
            return parse_whole_number(text, target_type.simpleString())
        if isinstance(target_type, FractionalType):
            return parse_number(text).try_cast(target_type)
        if isinstance(target_type, TimestampNTZType | DateType):
            return parse_time(text).cast(target_type)
        return text.try_cast(target_type)

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return df.withColumns(
        {
            f.name: parse(named(f.name), f.dataType)
            for f in schema
            if f.name in string_cols
        }
    )


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. The filter is pushed down to the scan."""
    for key in keys:
        df = df.filter(named(key).isNotNull())
    return df


def drop_unparseable(df: DataFrame, parsed_cols: Iterable[str]) -> DataFrame:
    """Drop rows where a parsed column is null, without re-evaluating the parse expression."""
    for name in parsed_cols:
        df = df.withColumn(name, evaluate_once(named(name))).filter(
            named(name).isNotNull()
        )
    return df


def fill_constant(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls and NaN with a constant per column.

    Unlike ``fillna``, a fractional fill value widens an integer column instead of being truncated.
    """
    filled_cols = {
        name: coalesce(nan_to_null(df, name), lit(fill))
        for name, fill in fill_values.items()
    }
    return df.withColumns(filled_cols)


def nan_to_null(df: DataFrame, column: str) -> Column:
    """Return the column with NaN replaced by null, since Spark aggregates skip only nulls."""
    value = named(column)
    is_float = df.schema[column].dataType.typeName() in ("float", "double")
    return when(~isnan(value), value) if is_float else value


def format_phones(df: DataFrame, column: str = "phone") -> DataFrame:
    """Format a column of phone numbers for display."""
    return df.withColumn(column, format_phone(named(column)))


def add_calendar_features(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``order_day_of_week`` (Monday is 0), ``order_hour`` and ``order_month``."""
    return df.withColumns(
        {
            "order_day_of_week": weekday(timestamp_col),
            "order_hour": hour(timestamp_col),
            "order_month": month(timestamp_col),
        }
    )


def customer_age(df: DataFrame, dob: str, as_of: str) -> DataFrame:
    """Add ``customer_age``, in completed years on the ``as_of`` date."""
    dates_df = df.withColumns(
        {"_born": named(dob).cast("date"), "_on": named(as_of).cast("date")}
    )
    age = completed_years(col("_born"), col("_on"))
    return dates_df.withColumn("customer_age", age).drop("_born", "_on")


def _convert(
    df: DataFrame,
    columns: Iterable[str],
    converter: Callable[[Column, DataType], Column],
) -> DataFrame:
    return df.withColumns(
        {c: converter(named(c), df.schema[c].dataType) for c in columns}
    )
