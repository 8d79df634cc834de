"""Feature preprocessing expressions that convert raw columns to model inputs.

Fitted constants are inlined into SQL expressions. The expressions are saved with the model as a
``SQLTransformer`` stage and apply unchanged to batch and streaming data.
"""

from dataclasses import dataclass

from tallyhouse.functions.columns import quote_identifier
from tallyhouse.operators.scaling import ScalerParams

_UNSCALED = ScalerParams()


@dataclass(frozen=True)
class ModelInput:
    """A column name and the SQL that converts it to a finite double, or a string if categorical."""

    name: str
    sql: str


def number_input(
    name: str, fill: float = 0.0, scaler: ScalerParams = _UNSCALED
) -> ModelInput:
    """Build a numeric input that replaces null, NaN and infinity with ``fill`` before scaling."""
    cast_sql = f"CAST({quote_identifier(name)} AS DOUBLE)"
    imputed_sql = (
        f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, {_double_literal(fill)})"
    )
    return ModelInput(
        name,
        f"({imputed_sql} - {_double_literal(scaler.mean)}) / {_double_literal(scaler.deviation)}",
    )


def category_input(name: str, fill: str | None = None) -> ModelInput:
    """Build an unordered categorical input, matched by exact string, with ``fill`` for nulls."""
    cast_sql = f"CAST({quote_identifier(name)} AS STRING)"
    return ModelInput(
        name, cast_sql if fill is None else f"coalesce({cast_sql}, {_text(fill)})"
    )


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def _text(value: str) -> str:
    # Hex-encode so that quotes and placeholders like ${name} in the data are not parsed as SQL.
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
