"""Validation of JSON records against a flat schema in which every field is required."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, when
from pyspark.sql.types import DoubleType, IntegralType, NumericType, StringType

from tallyhouse.functions.columns import named, evaluate_once
from tallyhouse.functions.numbers import parse_number, whole
from tallyhouse.sources.json_documents import (
    document_field,
    parse_documents,
    select_fields,
)


def validate_records(
    df: DataFrame, schema: str, json_column: str = "body"
) -> DataFrame:
    """Replace ``json_column`` with ``is_valid``, ``failed_fields`` and the typed fields.

    Quoted numbers and integers written as '2.0' are accepted. Missing, null or invalid fields
    become null and are listed in ``failed_fields``. If the payload is not a JSON object,
    ``failed_fields`` holds only the JSON column's name. Supports streaming DataFrames.
    """
    record = document_field(schema)
    field_names = record.declared.names
    passthrough_columns = [name for name in df.columns if name != json_column]

    # Read numeric fields both as a JSON number and as a string. At most one yields a value.
    projections = {}
    numeric_columns = {}
    integer_columns = {}
    for name in field_names:
        field = projections[name] = record[name]
        if isinstance(field.declared, NumericType):
            projections[name] = replace(field, declared=DoubleType())
            projections[f"_{name}_text"] = replace(field, declared=StringType())
            numeric_columns[name] = coalesce(
                named(name), parse_number(named(f"_{name}_text"))
            )
        if isinstance(field.declared, IntegralType):
            integer_columns[name] = whole(named(name), field.declared.simpleString())

    failed_fields = concat_ws(
        ",", *(when(named(name).isNull(), name) for name in field_names)
    )
    return (
        select_fields(
            parse_documents(df, json_column),
            [*passthrough_columns, "is_valid"],
            projections,
        )
        .withColumns(numeric_columns)
        .withColumns(integer_columns)
        .withColumn(
            "failed_fields",
            evaluate_once(when(col("is_valid"), failed_fields).otherwise(json_column)),
        )
        .withColumn("is_valid", col("failed_fields") == "")
        .select(
            *map(
                named, [*passthrough_columns, "is_valid", "failed_fields", *field_names]
            )
        )
    )
