"""Select, rename and reshape columns. These only inspect the schema and trigger no Spark job."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, lit, struct
from pyspark.sql.types import NumericType, StringType, StructType

from tallyhouse.errors import InputError, MissingColumnsError
from tallyhouse.functions.columns import named

_TYPE_FAMILIES = {"numeric": NumericType, "string": StringType}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names."""
    return _rename_all(df, lambda name: name.strip().lower())


def snake_case_headers(df: DataFrame) -> DataFrame:
    """Convert display headers to snake case: ' Rent Amount (R$) ' becomes 'rent_amount'."""

    def to_snake_case(name: str) -> str:
        normalized = name.strip().lower().replace("(r$)", "")
        return normalized.translate(str.maketrans(" ", "_", "()")).strip("_")

    return _rename_all(df, to_snake_case)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, so names can be swapped. Missing columns are ignored."""
    return _rename_all(df, lambda name: mapping.get(name, name))


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(table_name, missing)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``, in the given order."""
    present = set(df.columns)
    return [name for name in columns if name in present]


def select_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Select the listed columns. Missing ones raise if ``strict`` and are skipped otherwise."""
    if strict:
        require_columns(df, columns)
    return df.select(*map(named, existing_columns(df, columns)))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns if they exist."""
    return df.drop(*columns)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the 'numeric' or the 'string' columns. Booleans and dates match neither."""
    if kind not in _TYPE_FAMILIES:
        raise InputError(
            f"kind must be one of {', '.join(_TYPE_FAMILIES)}, not {kind!r}"
        )
    base_type = _TYPE_FAMILIES[kind]
    return df.select(
        *(named(f.name) for f in df.schema if isinstance(f.dataType, base_type))
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: named(name).try_cast(dtype) for name, dtype in types.items()}
    )


def stack_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    id_cols: Sequence[str | Column] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to ``(*id_cols, column_name, value)`` rows, so one aggregate covers many columns."""
    if not isinstance(columns, Mapping):
        columns = {name: named(name) for name in columns}
    if not columns:
        raise InputError("at least one column is needed")
    structs = (
        struct(lit(name).alias("column_name"), value.cast(value_type).alias("value"))
        for name, value in columns.items()
    )
    return df.select(*id_cols, inline(array(*structs)))


def add_missing_column_rows(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return a row per name, null-filled if missing. ``column_name`` must be unique in ``df``."""
    names_df = literal_table(
        df.sparkSession, [(name,) for name in names], "column_name string"
    )
    return names_df.join(broadcast(df), "column_name", "left")


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _rename_all(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    new_names = [rename(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(new_names).items() if count > 1)
    if duplicates:
        raise InputError(f"several columns would be named: {', '.join(duplicates)}")
    return df if new_names == df.columns else df.toDF(*new_names)
