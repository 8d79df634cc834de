"""Helpers for referencing and evaluating columns."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, explode, lit, transform, when


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a top-level column by name. Unlike ``F.col``, this treats dots literally."""
    return col(quote_identifier(name))


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, even if downstream filters reference it.

    Predicate pushdown inlines projected expressions into filters, which repeats expensive
    parsing. Wrapping the value in a generator blocks the pushdown.
    Use only as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def look_up(key: Column, mapping: Mapping, default) -> Column:
    """Return ``mapping[key]``, or ``default`` if the key is null or missing."""
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return when(key.isin(*mapping), lookup_map[key]).otherwise(lit(default))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), lit(0))
