"""Read xlsx workbooks into one table, decoding files on executors and casting cells in Spark."""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    rint,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.errors import InputError
from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import parse_number, parse_whole_number
from tallyhouse.sources import xlsx
from tallyhouse.sources.rejects import ReadResult
from tallyhouse.sources.schemas import MAX_COLUMNS
from tallyhouse.sources.storage import materialize

cloudpickle.register_pickle_by_value(xlsx)

_ID_COLUMN = "id"
_ANY_CELL_TYPE_KEY = "takes_any_kind_of_cell"

# Epoch for Excel serial dates, and the serial range covering years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_RANGE = (-693_593, 2_958_465)


def decode_sheets(files: DataFrame) -> ReadResult:
    """Decode the first sheet of each ``(file_name, content)`` to ``(file_name, sheet_row, cells)``.

    Decoding is expensive, so the result is materialized for reuse in later passes.
    """
    decoded = materialize(
        files.select("file_name", "content").mapInArrow(
            xlsx.decode_workbooks, from_arrow_schema(xlsx.SHEET_ROW_SCHEMA)
        )
    )
    return ReadResult(
        rows=decoded.where("reason IS NULL").drop("reason"),
        rejects=decoded.where("reason IS NOT NULL").select("file_name", "reason"),
    )


def read_workbooks(files: DataFrame, schema: str | None = None) -> ReadResult:
    """Read workbooks, casting cells to a given or inferred schema. Reject unreadable files."""
    sheets = decode_sheets(files)
    target_schema = StructType.fromDDL(schema) if schema else infer_schema(sheets.rows)
    return ReadResult(cast_cells(sheets.rows, target_schema), sheets.rejects)


def cast_cells(sheet_rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast cells to the columns of ``schema``, keeping ``file_name`` and ``sheet_row``.

    Cells that do not match their column's type become null, with two exceptions: a string ``id``
    column also accepts integers, as plain digits, and an inferred text column accepts any cell.
    """

    def output_name(field: StructField) -> str:
        is_reserved = field.name in ("file_name", "sheet_row")
        return f"{field.name}_column" if is_reserved else field.name

    cells = (try_element_at("cells", lit(f.name)).alias(output_name(f)) for f in schema)
    return sheet_rows.select("file_name", "sheet_row", *cells).withColumns(
        {
            output_name(field): _value(named(output_name(field)), field)
            for field in schema
        }
    )


def unfit_cells(sheet_rows: DataFrame, schema: StructType) -> DataFrame:
    """Return cells that ``cast_cells`` discards, with ``column_name``, ``kind`` and ``text``."""
    name, cell = col("column_name"), col("cell")
    cast_checks = (
        when(name == field.name, _value(cell, field).isNotNull()) for field in schema
    )
    return (
        sheet_rows.select(
            "file_name", "sheet_row", explode("cells").alias("column_name", "cell")
        )
        .where(~coalesce(*cast_checks, lit(False)))
        .select("file_name", "sheet_row", name, "cell.*")
    )


def infer_schema(sheet_rows: DataFrame, unanimous: bool = False) -> StructType:
    """Infer a schema from the most common cell type in each non-empty column.

    Manually edited sheets contain occasional notes, which should not force a column to string.
    With ``unanimous``, mixed-type columns do become strings, so no values are lost.
    """
    cell = col("cell")
    has_fraction = parse_whole_number(cell.text, "bigint").isNull()
    column_stats = (
        sheet_rows.select(explode("cells").alias("header", "cell"))
        .groupBy("header", cell.kind.alias("kind"))
        .agg(count("*").alias("uses"), bool_or(has_fraction).alias("has_fraction"))
        .groupBy("header")
        .agg(F.max(struct("uses", "kind", "has_fraction")), count("*"))
        .orderBy("header")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_stats) > MAX_COLUMNS:
        raise InputError(
            f"the workbooks hold over {MAX_COLUMNS} headers; declare a schema"
        )

    def infer_field(header: str, most_common, kind_count: int) -> StructField:
        numeric_type = DoubleType() if most_common.has_fraction else LongType()
        type_by_kind = {
            "number": numeric_type,
            "date": DateType(),
            "boolean": BooleanType(),
        }
        if header == _ID_COLUMN:
            return StructField(header, StringType())
        if most_common.kind in type_by_kind and not (unanimous and kind_count > 1):
            return StructField(header, type_by_kind[most_common.kind])
        return StructField(header, StringType(), metadata={_ANY_CELL_TYPE_KEY: True})

    return StructType([infer_field(*stats) for stats in column_stats])


def _value(cell: Column, field: StructField) -> Column:
    if _ANY_CELL_TYPE_KEY in field.metadata:
        date = when(cell.kind == "date", _cast_cell(cell, DateType())).cast("string")
        return coalesce(date, _cast_cell(cell, BooleanType()).cast("string"), cell.text)
    is_identifier = field.name == _ID_COLUMN and isinstance(field.dataType, StringType)
    return _cast_id_cell(cell) if is_identifier else _cast_cell(cell, field.dataType)


def _cast_cell(cell: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StringType):
        return when(cell.kind == "text", cell.text)
    if isinstance(target_type, BooleanType):
        return when(cell.kind == "boolean", cell.text.try_cast("boolean"))
    return when(_is_number(cell), _cast_numeric_text(cell.text, target_type))


def _cast_numeric_text(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, IntegralType):
        return parse_whole_number(text, target_type.simpleString())
    if isinstance(target_type, FractionalType):
        return parse_number(text).try_cast(target_type)
    if isinstance(target_type, DateType):
        serial = text.try_cast("double")
        epoch = lit(_SERIAL_EPOCH).cast("date")
        date = date_add(epoch, floor(serial).cast("int"))
        return when(serial.between(*_SERIAL_RANGE), date)
    raise InputError(
        f"a sheet column cannot have the type {target_type.simpleString()}"
    )


def _cast_id_cell(cell: Column) -> Column:
    number = cell.text.try_cast("double")
    digits = when(
        number == rint(number), cell.text.try_cast("decimal(38, 0)").cast("string")
    )
    return when(cell.kind == "text", cell.text).when(_is_number(cell), digits)


def _is_number(cell: Column) -> Column:
    return cell.kind.isin("number", "date")
