"""Impute missing values with a column's exact median or mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, when

from tallyhouse.operators.cleaning import fill_constant
from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.encoding import count_categories
from tallyhouse.operators.profiling import count_nulls
from tallyhouse.operators.quantiles import exact_quantiles


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each numeric column, omitting columns with no values."""
    if not columns:
        return {}
    return {
        row.column_name: row.quantiles[1]
        for row in exact_quantiles(df, columns, 2).collect()
    }


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns.

    Ties resolve to the smallest value. Values are counted with a distributed aggregation because
    Spark's ``mode`` holds all distinct values in a single task.
    """
    if not columns:
        return {}
    mode_expr = min_by("value", struct(-col("rows"), "value"))
    return dict(
        count_categories(df, columns).groupBy("column_name").agg(mode_expr).collect()
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in numeric columns with the median. All-null columns stay null."""
    return fill_constant(df, compute_medians(df, columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in string columns with the mode. All-null columns stay null."""
    return fill_constant(df, compute_modes(df, columns))


def imputation_report(
    df: DataFrame, num_cols: Sequence[str], str_cols: Sequence[str]
) -> DataFrame:
    """Report each column's fill value and its null counts before and after imputation."""
    medians = compute_medians(df, num_cols)
    modes = compute_modes(df, str_cols)
    fill_values = literal_table(
        df.sparkSession,
        [(name, "median", medians.get(name), None) for name in num_cols]
        + [(name, "mode", None, modes.get(name)) for name in str_cols],
        "column_name string, strategy string, fill_number double, fill_text string",
    )
    has_no_fill_value = col("fill_number").isNull() & col("fill_text").isNull()
    return (
        fill_values.join(count_nulls(df, [*num_cols, *str_cols]), "column_name")
        .withColumnRenamed("null_count", "nulls_before")
        .withColumn(
            "nulls_after", when(has_no_fill_value, col("nulls_before")).otherwise(0)
        )
    )
