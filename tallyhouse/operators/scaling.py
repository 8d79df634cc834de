"""Numeric model inputs, and their standardisation."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, stddev_pop, struct

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.columns import drop_columns, require_columns, select_by_type


class ScalerParams(NamedTuple):
    """What is subtracted from a column, and what the rest is divided by."""

    mean: float = 0.0
    deviation: float = 1.0


def build_feature_matrix(
    df: DataFrame, label: str, key: Sequence[str], exclude: Iterable[str] = ()
) -> DataFrame:
    """The key, ``label`` and every other numeric column not excluded, with gaps filled by 0."""
    require_columns(df, [label], "the feature table")
    names = select_by_type(drop_columns(df, [*key, label, *exclude]), "numeric").columns
    features = (
        coalesce(finite(named(n).cast("double")), lit(0.0)).alias(n) for n in names
    )
    return df.select(*key, named(label).cast("int").alias("label"), *features)


def fit_scaler(train: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Each column's mean and population deviation; ``StandardScaler`` uses the sample's.

    A constant column gets its value and 1, so that it scales to exactly 0.
    """
    statistics = (
        struct(F.min(value), F.max(value), avg(value), stddev_pop(value))
        for value in (finite(named(name).cast("double")) for name in columns)
    )
    found = zip(columns, train.agg(*statistics).first(), strict=True)
    return {
        name: (
            ScalerParams(mean, deviation)
            if low != high and deviation
            else ScalerParams(low or 0.0)
        )
        for name, (low, high, mean, deviation) in found
    }


def standard_scale(df: DataFrame, scales: Mapping[str, ScalerParams]) -> DataFrame:
    """Standardise columns with constants fitted earlier, on these rows or on others."""
    return df.withColumns(
        {n: (named(n) - s.mean) / s.deviation for n, s in scales.items()}
    )
