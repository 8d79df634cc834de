"""Categorical encoding that scales to high-cardinality columns."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    octet_length,
)

from tallyhouse.functions.columns import look_up, named
from tallyhouse.operators.columns import select_columns, stack_columns
from tallyhouse.operators.joins import skew_join, get_broadcast_threshold
from tallyhouse.operators.ranking import rank_first
from tallyhouse.sources.storage import materialize

# Estimated size of one entry in a join's hash table, excluding the category string.
_BYTES_PER_CODE = 48


def map_encode(
    df: DataFrame, column: str, mapping: Mapping[str, int], default: int = 0
) -> DataFrame:
    """Add ``<column>_code`` from ``mapping``, using ``default`` for unmapped values."""
    return df.withColumn(f"{column}_code", look_up(named(column), mapping, default))


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``(column_name, value)`` for the given string columns, ignoring nulls."""
    return (
        stack_columns(df, columns, value_type="string")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )


def assign_category_codes(categories: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to distinct ``(column_name, value)`` rows, sorted per column."""
    ranked = rank_first(
        categories.select("column_name", "value"), ["value"], by=["column_name"]
    )
    return ranked.select("column_name", "value", (col("rank") - 1).alias("code"))


@dataclass(frozen=True)
class Codebook:
    """A materialized ``assign_category_codes`` lookup table for encoding new data consistently.

    ``StringIndexer`` keeps every category in memory, which rules out high-cardinality columns
    such as email addresses. This class keeps the codes in a DataFrame and applies them with joins.
    """

    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Build a codebook from the distinct non-null values of ``columns`` in ``df``."""
        return cls(materialize(assign_category_codes(count_categories(df, columns))))

    def label_encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_code`` for each column; null for null and unknown values.

        A column's codes are broadcast if their measured size allows. Only the others shuffle.
        """
        encoded = df
        for name in columns:
            lookup_df = self.codes.filter(col("column_name") == name).select(
                col("value").alias(name), col("code").alias(f"{name}_code")
            )
            if self._sizes[name].bytes <= get_broadcast_threshold(df.sparkSession):
                encoded = encoded.join(broadcast(lookup_df), name, "left")
            else:
                encoded = skew_join(encoded, lookup_df, name, left_keys=df)
        return select_columns(
            encoded, [*df.columns, *(f"{name}_code" for name in columns)]
        )

    def one_hot_encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``set_indicators``, a sparse one-hot encoding stored as an array of indices."""
        indicators = set_indicators(columns, self.first_indicators(columns)[:-1])
        return self.label_encode(df, columns).select(
            *map(named, df.columns), indicators
        )

    def first_indicators(self, columns: Sequence[str]) -> list[int]:
        """Return each column's offset in the one-hot vector, followed by the vector's length."""
        return list(
            accumulate((self._sizes[name].codes for name in columns), initial=0)
        )

    @cached_property
    def _sizes(self) -> dict[str, Row]:
        """The cardinality (``codes``) and estimated in-memory size (``bytes``) of each column."""
        sizes = self.codes.groupBy("column_name").agg(
            count("*").alias("codes"),
            F.sum(octet_length("value") + _BYTES_PER_CODE).alias("bytes"),
        )
        sizes_by_column = {row.column_name: row for row in sizes.collect()}
        return defaultdict(lambda: Row(codes=0, bytes=0), sizes_by_column)


def set_indicators(columns: Sequence[str], offsets: Sequence[int]) -> Column:
    """Return the active one-hot indices of a label-encoded row, in ascending order."""
    column_offsets = zip(columns, offsets, strict=True)
    indices = array(
        *(named(f"{name}_code") + offset for name, offset in column_offsets)
    )
    return array_compact(indices).alias("set_indicators")
