"""Strictly typed access to JSON stored in variant columns.

``from_json`` coerces numbers to strings for string fields, and ``variant_get`` also coerces
strings to numbers. Here a value of the wrong JSON type becomes null without affecting other fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, to_json, try_variant_get, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    VariantType,
)


@dataclass(frozen=True, eq=False)
class JsonField:
    """A JSON path into a variant column, with the data type declared for it in the schema."""

    root: Column
    declared: DataType
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonField:
        """Access an object field by name or an array element by zero-based index."""
        if isinstance(key, int):
            return JsonField(
                self.root, self.declared.elementType, f"{self.path}[{key}]"
            )
        return JsonField(
            self.root, self.declared[key].dataType, f"{self.path}['{key}']"
        )

    def variant(self) -> Column:
        """Return the raw variant at this path, without type checking."""
        return self._get("variant")

    def value(self) -> Column:
        """Return the typed value at this path; see ``scalar``."""
        return scalar(self.variant(), self.declared)

    def elements(self) -> Column:
        """Return the value as an array of variants, or null if it is not a JSON array."""
        return self._get("array<variant>")

    def element(self, variant: Column) -> JsonField:
        """Wrap an item from ``elements`` in a ``JsonField`` with the declared element type."""
        return JsonField(variant, self.declared.elementType)

    def _get(self, sql_type: str) -> Column:
        return try_variant_get(self.root, self.path, sql_type)


def scalar(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, or return null if its JSON type does not match.

    Dates and timestamps are returned as unparsed strings, and ``VariantType`` as a JSON string.
    """
    if isinstance(data_type, VariantType):
        return to_json(variant)
    actual_type = schema_of_variant(variant)
    if isinstance(data_type, BooleanType):
        type_matches = actual_type == "BOOLEAN"
    elif isinstance(data_type, IntegralType):
        type_matches = actual_type == "BIGINT"
    elif isinstance(data_type, FractionalType):
        type_matches = ~actual_type.isin("STRING", "BOOLEAN")
    else:
        type_matches = actual_type == "STRING"
        data_type = StringType()
    return when(type_matches, try_variant_get(variant, "$", data_type.simpleString()))


def is_object(variant: Column) -> Column:
    """Check whether the variant is a JSON object. Only objects can be cast to a struct."""
    return try_variant_get(variant, "$", "struct<_: boolean>").isNotNull()
