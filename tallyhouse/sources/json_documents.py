"""Parse JSON documents and bulk exports from string columns using a declared schema."""

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import let, named, evaluate_once
from tallyhouse.functions.json_values import JsonField, is_object, scalar
from tallyhouse.functions.numbers import finite
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.cleaning import parse_as, parse_numbers

_TEMPORAL_TYPES = (TimestampNTZType, DateType)
# The parser recurses once per level, so deeper nesting could overflow a task's stack.
MAX_DEPTH = 2000
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_DEPTH),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def parse_documents(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the variant ``document`` and ``is_valid``, true if the body is exactly one JSON object.

    The raw text is kept only for invalid bodies, so that they can be quarantined.
    """
    is_valid = col("is_valid")
    return (
        _parse_single_json_value(df, body_col, "variant")
        .withColumn("is_valid", is_object(col("_value")))
        .withColumn("document", when(is_valid, col("_value")))
        .withColumn(body_col, when(~is_valid, col(body_col)))
        .drop("_value")
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array to one ``document`` per element, numbered from 1.

    A file that is not an array of objects yields one row with ``is_malformed`` set.
    """
    elements = col("_value")
    is_malformed = elements.isNull() | ~forall(elements, is_object)
    documents = when(col("is_malformed"), array(lit(None).cast("variant"))).otherwise(
        elements
    )
    return (
        _parse_single_json_value(files, "content", "array<variant>")
        .withColumn("is_malformed", is_malformed)
        .select(
            "file_name",
            "is_malformed",
            posexplode(documents).alias("index", "document"),
        )
        .withColumn(
            "record_number", when(col("is_malformed"), 0).otherwise(col("index") + 1)
        )
        .select("file_name", "record_number", "is_malformed", "document")
    )


def split_json_arrays(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array to one row per element, with ``text`` and ``is_object``.

    Non-array or malformed content yields one row with the file's full text.
    """
    value = col("_value")

    def build_record(text: Column, variant: Column) -> Column:
        return struct(text.alias("text"), is_object(variant).alias("is_object"))

    elements = try_variant_get(value, "$", "array<variant>")
    element_records = transform(elements, lambda x: build_record(to_json(x), x))
    records = coalesce(element_records, array(build_record(col("content"), value)))
    return _parse_single_json_value(files, "content", "variant").select(
        "file_name", inline(records)
    )


def find_schema_mismatches(value: Column, schema: DataType, path: Column) -> Column:
    """Return the ``json_path`` and JSON ``value`` of every undeclared or unparseable value."""
    root_mismatch = array(_unexpected_value_struct(path, value))
    if isinstance(schema, StructType):

        def check_members(members: Column) -> Column:
            def child_path(name: Column | str) -> Column:
                return concat(path, lit("."), lit(name))

            undeclared = map_entries(
                map_filter(members, lambda n, _: ~n.isin(schema.names))
            )
            return concat(
                transform(
                    undeclared,
                    lambda member: _unexpected_value_struct(
                        child_path(member.key), member.value
                    ),
                ),
                *(
                    find_schema_mismatches(
                        members[f.name], f.dataType, child_path(f.name)
                    )
                    for f in schema
                ),
            )

        mismatches = let(
            try_variant_get(value, "$", "map<string, variant>"), check_members
        )
    elif isinstance(schema, ArrayType):

        def check_element(element: Column, index: Column) -> Column:
            return find_schema_mismatches(
                element, schema.elementType, format_string("%s[%d]", path, index)
            )

        mismatches = flatten(
            transform(try_variant_get(value, "$", "array<variant>"), check_element)
        )
    else:
        parsed = scalar(value, schema)
        parsed = (
            let(parsed, parse_time) if isinstance(schema, _TEMPORAL_TYPES) else parsed
        )
        parsed = finite(parsed) if isinstance(schema, FractionalType) else parsed
        mismatches = when(parsed.isNotNull(), array())
    is_null = value.isNull() | is_variant_null(value)
    return when(is_null, array()).otherwise(coalesce(mismatches, root_mismatch))


def document_field(schema: str) -> JsonField:
    """Wrap the ``document`` column in a ``JsonField`` with the given DDL schema."""
    return JsonField(col("document"), StructType.fromDDL(schema))


def select_fields(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    fields: Mapping[str, JsonField | Column],
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the named fields, cast to their declared types.

    Extraction, validation and parsing are separate projections, so that each is evaluated once.
    """
    types = {name: f.declared for name, f in fields.items() if isinstance(f, JsonField)}
    extracted = (
        (f.variant() if name in types else f).alias(name) for name, f in fields.items()
    )
    fractional_cols = [
        name for name, dtype in types.items() if isinstance(dtype, FractionalType)
    ]
    temporal_fields = [
        StructField(name, dtype)
        for name, dtype in types.items()
        if isinstance(dtype, _TEMPORAL_TYPES)
    ]
    return (
        df.select(*map(named, passthrough_cols), *extracted)
        .withColumns(
            {name: scalar(named(name), dtype) for name, dtype in types.items()}
        )
        .transform(parse_numbers, fractional_cols)
        .transform(parse_as, StructType(temporal_fields))
    )


def explode_with_position(
    df: DataFrame, array_field: JsonField, position_col: str, keep_empty: bool = False
) -> tuple[DataFrame, JsonField]:
    """Explode an array with 1-based positions, returning the DataFrame and the element field.

    With ``keep_empty``, rows with a null or empty array are kept and get position 0.
    """
    element_col = f"_{position_col}_element"
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = df.select(
        "*", explode(array_field.elements()).alias(position_col, element_col)
    )
    numbered_df = exploded_df.withColumn(
        position_col, coalesce(col(position_col) + 1, lit(0))
    )
    return numbered_df, array_field.element(col(element_col))


def scalar_fields(field: JsonField) -> dict[str, JsonField]:
    """Return scalar fields outside arrays, keyed by snake_case path, e.g. 'total__delivery_fee'."""
    return {
        name: f
        for name, f in _iter_leaf_fields(field)
        if not isinstance(f.declared, ArrayType)
    }


def list_fields(field: JsonField) -> dict[str, JsonField]:
    """Return array fields that are not nested in other arrays, keyed as in ``scalar_fields``."""
    return {
        name: f
        for name, f in _iter_leaf_fields(field)
        if isinstance(f.declared, ArrayType)
    }


def _unexpected_value_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("json_path"), to_json(value).alias("value"))


def _iter_leaf_fields(
    field: JsonField, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, JsonField]]:
    if not isinstance(field.declared, StructType):
        yield "__".join(path) or "value", field
        return
    for name in field.declared.names:
        yield from _iter_leaf_fields(
            field[name], (*path, re.sub("(?=[A-Z])", "_", name).lower())
        )


def _parse_single_json_value(
    df: DataFrame, text_col: str, value_type: str
) -> DataFrame:
    """Parse the text into ``_value``, a variant or variant array, if it is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The parser only reads
    the sentinel as the second element if the text is a single, complete value.
    """
    sentinel = concat(lit("["), xxhash64(text_col).cast("string"), lit("]"))
    wrapped = concat(lit("["), col(text_col), lit(","), sentinel, lit("]"))
    pair = col("_pair")
    return (
        df.withColumn(
            "_pair", from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "_value",
            evaluate_once(when(to_json(get(pair, 1)) == sentinel, get(pair, 0))),
        )
        .drop("_pair")
    )
