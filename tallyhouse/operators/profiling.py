"""Data profiling: table shape, null counts, summary statistics and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    posexplode,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.cleaning import drop_null_keys, nan_to_null
from tallyhouse.operators.columns import literal_table, select_by_type
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranking import rank_first

_COLUMN_KINDS = {
    IntegralType: "integer",
    FractionalType: "float",
    StringType: "text",
    TimestampNTZType: "timestamp",
}


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and its non-null and null counts, in one scan."""
    non_null_counts = array(*(count(nan_to_null(df, name)) for name in df.columns))
    index = col("index")
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", posexplode("filled").alias("index", "filled_count"))
        .select(
            lit(df.columns)[index].alias("column_name"),
            (index + 1).alias("column_number"),
            lit([_column_kind(field.dataType) for field in df.schema])[index].alias(
                "column_kind"
            ),
            "row_count",
            lit(len(df.columns)).alias("column_count"),
            "filled_count",
            (col("row_count") - col("filled_count")).alias("null_count"),
        )
    )


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``null_count`` per ``column_name``, treating NaN as null."""
    selected = df if columns is None else df.select(*map(named, columns))
    return profile_table(selected).select("column_name", "null_count")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles per numeric column."""
    columns = columns or select_by_type(df, "numeric").columns

    def build_moments(name: str) -> Column:
        value = finite(named(name).cast("double"))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            (count("*") - count(value)).alias("null_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_dev"),
        )

    moments = df.agg(array(*map(build_moments, columns)).alias("all")).select(
        inline("all")
    )
    stat_names = ["min_value", "q1", "q2", "q3", "max_value"]
    quartiles = exact_quantiles(df, columns, 4).select(
        "column_name",
        *(col("quantiles")[i].alias(name) for i, name in enumerate(stat_names)),
    )
    return moments.join(quartiles, "column_name", "left")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over its ``pair_count`` complete rows.

    The correlation is null if either column is constant. A single scan feeds an aggregation keyed
    by the two column indices, so each task shuffles one row per cell of the upper triangle.
    """
    columns = list(columns or select_by_type(df, "numeric").columns)
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    pairs_sql = ", ".join(
        f"struct({i} AS first, {j} AS second)" for i, j in index_pairs
    )

    x = col("values")[col("first")]
    y = col("values")[col("second")]
    # Detect constant columns with min and max, as floating-point error can make variance nonzero.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    raw_correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    coefficient = (
        when(col("first") == col("second"), 1.0)
        .when(F.abs(raw_correlation) > 1, signum(raw_correlation))
        .otherwise(raw_correlation)
    )
    correlations = (
        df.select(
            array(*(finite(named(c).cast("double")) for c in columns)).alias("values")
        )
        .select("values", inline(expr(f"array({pairs_sql})")))
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("first", "second")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, coefficient).alias("correlation"),
        )
    )
    all_pairs = literal_table(
        df.sparkSession,
        [
            (a, b, min(i, j), max(i, j))
            for (i, a), (j, b) in product(enumerate(columns), repeat=2)
        ],
        "column_a string, column_b string, first int, second int",
    )
    full_matrix = all_pairs.join(correlations, ["first", "second"], "left").drop(
        "first", "second"
    )
    return full_matrix.fillna(0, ["pair_count"])


def group_means(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Compute ``value_count`` and ``mean_value`` per group, excluding null group keys."""
    return (
        drop_null_keys(df, [by])
        .groupBy(by)
        .agg(count(value_col).alias("value_count"), avg(value_col).alias("mean_value"))
    )


def rank_group_means(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Rank ``group_means`` by descending mean, adding a one-based ``position``.

    Means are compared after rounding to six decimal places, and ties are broken by group key.
    """
    sort_keys = [F.round("mean_value", 6).desc_nulls_last(), by]
    return rank_first(group_means(df, by, value_col), sort_keys, "position")


def _column_kind(data_type: DataType) -> str:
    kinds = (
        kind
        for base_type, kind in _COLUMN_KINDS.items()
        if isinstance(data_type, base_type)
    )
    return next(kinds, data_type.typeName())
