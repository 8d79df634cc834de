"""Labelled vectors and matrices stored as DataFrames in coordinate (COO) format.

A matrix is ``(row_label, col_label, cell_value)`` with at most one row per cell, and a vector
is ``(col_label, cell_value)``. Cells may be omitted, so sparse matrices stay small.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.numbers import finite
from tallyhouse.operators.columns import existing_columns, rename_columns
from tallyhouse.operators.joins import skew_join

ROW = "row_label"
COLUMN = "col_label"
VALUE = "cell_value"


def filter_finite_entries(entries: DataFrame) -> DataFrame:
    """Drop the entries whose value is null, NaN or infinite."""
    return entries.filter(finite(col(VALUE)).isNotNull())


def matrix_from_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum entries with the same row and column labels, building one matrix per ``by`` group."""
    return entries.groupBy(*by, ROW, COLUMN).agg(F.sum(VALUE).alias(VALUE))


def matrix_stack(vectors: Mapping[str, DataFrame]) -> DataFrame:
    """Stack vectors into a matrix, using their names as row labels."""
    rows = (
        v.select(lit(name).alias(ROW), COLUMN, VALUE) for name, v in vectors.items()
    )
    return reduce(DataFrame.unionByName, rows)


def matrix_select_rows(matrix: DataFrame, labels: Sequence[str]) -> DataFrame:
    return matrix.filter(col(ROW).isin(*labels))


def matrix_transpose(matrix: DataFrame) -> DataFrame:
    """Transpose a matrix by swapping its row and column labels, without a shuffle."""
    return rename_columns(matrix, {ROW: COLUMN, COLUMN: ROW}).select(matrix.columns)


def scalar_multiply(matrix: DataFrame, factor: float) -> DataFrame:
    return matrix.withColumn(VALUE, col(VALUE) * factor)


def matrix_row_sums(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``cell_count`` and the sum of non-null cells for each matrix row."""
    return _sum_cells(matrix, [*by, ROW])


def matrix_col_sums(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``cell_count`` and the sum of non-null cells for each matrix column."""
    return _sum_cells(matrix, [*by, COLUMN])


def align(left: DataFrame, right: DataFrame) -> DataFrame:
    """Align two matrices or two vectors by label as ``left`` and ``right``, null where missing.

    The union and aggregation act as a full outer join and also sum duplicate entries.
    """
    labels = existing_columns(left, [ROW, COLUMN])
    unioned = left.select(*labels, col(VALUE).alias("left")).unionByName(
        right.select(*labels, col(VALUE).alias("right")), allowMissingColumns=True
    )
    return unioned.groupBy(*labels).agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Align the inputs and add their difference as ``cell_value``.

    A cell missing from either side yields null rather than being treated as zero.
    """
    return align(left, right).withColumn(VALUE, col("left") - col("right"))


def dot_product(
    aligned: DataFrame, left_col: str = "left", right_col: str = "right"
) -> DataFrame:
    """Compute the ``dot_product`` of two aligned vectors, or row-wise for two aligned matrices."""
    term = col(left_col) * col(right_col)
    return aligned.groupBy(*existing_columns(aligned, [ROW])).agg(
        count(term).alias("shared_columns"), _total(term).alias("dot_product")
    )


def matrix_multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices. Missing cells are treated as zero and produce no terms.

    Products are partially aggregated map-side, and skewed inner labels are salted across tasks.
    """
    return (
        skew_join(
            left.select(ROW, col(COLUMN).alias("inner"), col(VALUE).alias("left")),
            right.select(col(ROW).alias("inner"), COLUMN, col(VALUE).alias("right")),
            "inner",
            how="inner",
            skewed="both",
        )
        .groupBy(ROW, COLUMN)
        .agg(F.sum(col("left") * col("right")).alias(VALUE))
    )


def _sum_cells(matrix: DataFrame, by: Sequence[str]) -> DataFrame:
    return matrix.groupBy(*by).agg(
        count("*").alias("cell_count"), _total(col(VALUE)).alias(VALUE)
    )


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
