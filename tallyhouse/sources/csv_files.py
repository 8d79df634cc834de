"""Parse CSV files whose separator, column order and header spelling vary by file.

The input is a DataFrame of ``(file_name, content)``, where each row is a whole file or a chunk
with its header. Records are shuffled only for row numbering, and all parsing stays in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyhouse.errors import InputError
from tallyhouse.functions import delimited
from tallyhouse.functions.columns import named, evaluate_once
from tallyhouse.functions.numbers import is_integer_text, parse_number
from tallyhouse.operators.cleaning import parse_as
from tallyhouse.operators.columns import existing_columns, stack_columns
from tallyhouse.operators.ranking import rank_first
from tallyhouse.sources.files import CHUNK
from tallyhouse.sources.rejects import ReadResult
from tallyhouse.sources.schemas import MAX_COLUMNS
from tallyhouse.sources.storage import materialize

HeaderNormalizer = Callable[[Column], Column]

_REASON = "_reason"
_RECORD = "_record"
_INDEX = "_index"
# Header names that match a reserved name get a suffix.
_RESERVED_NAMES = ("", "file_name", "record_number", _REASON, _RECORD, _INDEX, CHUNK)
_SUFFIX = "_column"

# These columns are kept as strings to preserve leading zeros.
IDENTIFIERS = ("id", "customer")

# Inferred column types, from narrowest to widest.
_INFERRED_TYPES = ("empty", "integer", "float", "text")


def read_csv_files(
    files: DataFrame,
    schema: str,
    required: Sequence[str] = (),
    header_rule: HeaderNormalizer = delimited.plain_name,
) -> ReadResult:
    """Read the columns of ``schema`` from every file, matching them by header name.

    Missing columns are filled with nulls. A file is rejected if it lacks a ``required`` column
    or has duplicate column names. Short records are padded with nulls, and records with more
    fields than the header are rejected.

    The fields are materialized after splitting, so that rows and rejects share one scan of the
    files and type conversion for a large file is spread across many tasks.
    """
    raw = _read_as_strings(
        files, StructType.fromDDL(schema).names, required, header_rule
    )
    return ReadResult(parse_as(raw.rows.drop(CHUNK, _INDEX), schema), raw.rejects)


def read_csv_table(
    files: DataFrame,
    schema: str | None = None,
    required: Sequence[str] = (),
    header_rule: HeaderNormalizer = delimited.plain_name,
    numbered: bool = False,
    identifiers: Sequence[str] = IDENTIFIERS,
) -> ReadResult:
    """Like ``read_csv_files``, but also read the undeclared columns of the accepted files.

    An undeclared column is inferred as ``bigint`` if all its values are integers in range,
    ``double`` if all are numeric, and ``string`` otherwise. Undeclared ``identifiers`` are always
    strings. With ``numbered``, add a 1-based ``record_number`` within each file.
    """
    declared = StructType.fromDDL(schema) if schema else StructType()
    extra_cols = [
        n
        for n in collect_column_names(files, header_rule, required)
        if n not in declared.names
    ]
    raw = _read_as_strings(files, [*declared.names, *extra_cols], required, header_rule)
    inferred = _infer_types(
        raw.rows, [_escape_reserved_name(n) for n in extra_cols if n not in identifiers]
    )
    df = raw.rows
    if numbered:
        sort_cols = existing_columns(df, [CHUNK, _INDEX])
        df = rank_first(df, sort_cols, "record_number", by=["file_name"])
    typed_df = parse_as(df.drop(CHUNK, _INDEX), StructType([*declared, *inferred]))
    return ReadResult(typed_df, raw.rejects)


def unpivot_fields(numbered: DataFrame) -> DataFrame:
    """Unpivot an inferred table to one row per non-null field, with one value column per type."""
    key_cols = ["file_name", "record_number"]
    type_labels = {"bigint": "integer", "double": "float", "string": "text"}
    original_names = {_escape_reserved_name(name): name for name in _RESERVED_NAMES}

    def build_cell(name: str, value: Column, dtype: str) -> Column:
        values = ((value if t == dtype else lit(None)).cast(t) for t in type_labels)
        return when(
            value.isNotNull(), struct(lit(name), lit(type_labels[dtype]), *values)
        )

    cells = [
        build_cell(original_names.get(n, n), named(n), dtype)
        for n, dtype in numbered.drop(*key_cols).dtypes
    ]
    cells = array_compact(array(*cells or [build_cell("", lit(None), "string")]))
    names = [
        "column_name",
        "inferred_type",
        *(f"{label}_value" for label in type_labels.values()),
    ]
    return numbered.select(*key_cols, inline(cells)).toDF(*key_cols, *names)


def profile_csv_files(files: DataFrame) -> DataFrame:
    """Return the name, inferred type, record count and non-null count per file and column."""
    files_with_header = _with_header(files, delimited.plain_name).filter("header != ''")

    # Keep the header row so that columns without any records are profiled too.
    records = _explode_records(files_with_header).filter(size("fields") <= col("width"))
    cells = records.select(
        "file_name",
        "separator",
        "is_header",
        "fields",
        explode(sequence(lit(1), "width")).alias("column_number"),
    ).withColumn(
        "cell", delimited.unquote_field(try_element_at("fields", "column_number"))
    )

    cell, is_data = col("cell"), ~col("is_header")
    cell_type = (
        when(~is_data | cell.isNull(), _INFERRED_TYPES.index("empty"))
        .when(is_integer_text(cell), _INFERRED_TYPES.index("integer"))
        .when(parse_number(cell).isNotNull(), _INFERRED_TYPES.index("float"))
        .otherwise(_INFERRED_TYPES.index("text"))
    )
    # Grouping by the name, which is set only for header cells, keeps the large aggregation on
    # fixed-width buffers. The second aggregation merges just two rows per column.
    group_cols = ["file_name", "column_number", "separator"]
    name = when(~is_data, delimited.plain_name(coalesce(cell, lit(""))))
    return (
        cells.groupBy(*group_cols, name.alias("name"))
        .agg(
            F.max(cell_type).alias("type"),
            count_if(is_data).alias("records"),
            count_if(is_data & cell.isNotNull()).alias("filled"),
        )
        .groupBy(*group_cols)
        .agg(
            F.max("name").alias("column_name"),
            lit(list(_INFERRED_TYPES))[F.max("type")].alias("inferred_type"),
            F.sum("records").alias("record_count"),
            F.sum("filled").alias("filled_count"),
        )
    )


def collect_column_names(
    files: DataFrame,
    header_rule: HeaderNormalizer = delimited.plain_name,
    required: Sequence[str] = (),
) -> list[str]:
    """Return the distinct header names of the accepted files, ordered by earliest position."""
    columns = (
        _with_header(files, header_rule)
        .filter(_header_error(required).isNull())
        .select(posexplode("names").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise InputError(f"the CSV files have over {MAX_COLUMNS} header names in all")
    return [column.name for column in columns]


def _read_as_strings(
    files: DataFrame,
    names: Sequence[str],
    required: Sequence[str],
    header_rule: HeaderNormalizer,
) -> ReadResult:
    parsed_df = materialize(_parse_columns(files, names, required, header_rule))
    reason = col(_REASON)
    rejects = parsed_df.filter(reason.isNotNull()).select("file_name", reason, _RECORD)
    rejects = rejects.toDF("file_name", "reason", "record")
    # Deduplicate file-level rejects, which every chunk reports. Keep duplicate rejected records.
    rejects = (
        rejects.filter("record IS NULL")
        .distinct()
        .union(rejects.filter("record IS NOT NULL"))
    )
    return ReadResult(parsed_df.filter(reason.isNull()).drop(_REASON, _RECORD), rejects)


def _infer_types(df: DataFrame, names: Sequence[str]) -> list[StructField]:
    if not names:
        return []
    value = col("value")
    types = (LongType(), DoubleType(), StringType())
    is_integer = is_integer_text(value) & value.try_cast("bigint").isNotNull()
    type_rank = (
        when(is_integer, 0).when(parse_number(value).isNotNull(), 1).otherwise(2)
    )
    grouped = (
        stack_columns(df, names, value_type="string").dropna().groupBy("column_name")
    )
    return [
        StructField(name, types[rank])
        for name, rank in grouped.agg(F.max(type_rank)).collect()
    ]


def _escape_reserved_name(header: str) -> str:
    return header + _SUFFIX if header in _RESERVED_NAMES else header


def _parse_columns(
    files: DataFrame,
    names: Sequence[str],
    required: Sequence[str],
    header_rule: HeaderNormalizer,
) -> DataFrame:
    """Extract the named columns as strings. A rejected file yields one row, for its header."""
    header_error = col("fault")
    is_header = col("is_header")
    positions = array(
        *(array_position("names", name).cast("int") - 1 for name in names)
    )
    files_with_header = (
        _with_header(files, header_rule)
        .withColumns({"fault": _header_error(required), "places": positions})
        .withColumn("text", when(header_error.isNull(), col("text")).otherwise(""))
    )
    has_extra_fields = size("fields") > col("width")
    output_cols = list(map(_escape_reserved_name, names))
    return (
        _explode_records(files_with_header)
        .filter(~is_header | header_error.isNotNull())
        .select(
            "file_name",
            when(has_extra_fields, "more fields than the header")
            .otherwise(header_error)
            .alias(_REASON),
            when(has_extra_fields, col("record")).alias(_RECORD),
            *existing_columns(files, [CHUNK]),
            col("index").alias(_INDEX),
            *(
                get("fields", col("places")[i]).alias(name)
                for i, name in enumerate(output_cols)
            ),
        )
        .withColumns(
            {name: delimited.unquote_field(named(name)) for name in output_cols}
        )
    )


def _with_header(files: DataFrame, header_rule: HeaderNormalizer) -> DataFrame:
    """Add ``text``, the column ``names``, their count ``width``, and ``separator`` if absent."""

    def normalize_name(field: Column) -> Column:
        return header_rule(coalesce(delimited.unquote_field(field), lit("")))

    text = col("text")
    separator = (
        col("separator")
        if "separator" in files.columns
        else delimited.detect_separator(text)
    )
    header = delimited.split_fields(col("header"), col("separator"))
    return (
        files.withColumn("text", delimited.strip_byte_order_mark(col("content")))
        .select(
            "file_name",
            *existing_columns(files, [CHUNK]),
            text,
            separator.alias("separator"),
        )
        .withColumn("header", delimited.first_record(text))
        .withColumn("names", transform(header, normalize_name))
        .withColumn("width", size("names"))
    )


def _header_error(required: Sequence[str]) -> Column:
    names = col("names")
    missing = array_except(lit(list(required)).cast("array<string>"), names)
    duplicates = F.filter(names, lambda name, i: array_position(names, name) <= i)

    def format_error(error_type: str, columns: Column) -> Column:
        return concat(lit(f"{error_type} columns: "), array_join(columns, ", "))

    return (
        when(col("header") == "", "no header")
        .when(size(missing) > 0, format_error("missing", missing))
        .when(size(duplicates) > 0, format_error("repeated", duplicates))
    )


def _explode_records(files_with_header: DataFrame) -> DataFrame:
    """Explode files to one row per ``record``, with its ``fields`` and an ``is_header`` flag."""
    body = F.slice(delimited.split_records(col("text")), 2, 2**30)
    records = array_prepend(body, col("header"))
    passthrough_cols = files_with_header.drop("text", "header", "names").columns
    return (
        files_with_header.select(
            *passthrough_cols, posexplode(records).alias("index", "record")
        )
        .withColumn("is_header", col("index") == 0)
        .withColumn(
            "fields",
            evaluate_once(delimited.split_fields(col("record"), col("separator"))),
        )
    )
