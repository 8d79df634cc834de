"""Linear algebra jobs on course results: labelled matrices and an OLS fit of pass counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, zeroifnull

from tallyhouse.operators import gram, matrices
from tallyhouse.operators.least_squares import linear_prediction, ols_fit, ols_predict
from tallyhouse.operators.matrices import COLUMN, ROW, VALUE
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

_NAME = "matrix_name"


def group_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix of total, passed and failed counts per group, with derived results.

    The output has one row per cell and includes the transpose, row and column sums, doubled pass
    counts, and the dot product of passes and failures. Unused labels are empty strings.
    """
    groups = read_table(spark, data_dir, "study_groups")
    group = F.col("group_name")
    total = F.col("total")
    passed = F.col("passed")
    row_exprs = {"total": total, "passed": passed, "failed": total - passed}

    def build_cell_array(*cells: tuple) -> Column:
        field_names = ("result_name", ROW, COLUMN, VALUE)
        named_cells = (zip(map(lit, cell), field_names, strict=True) for cell in cells)
        return array(
            *(struct(*(col.alias(name) for col, name in cell)) for cell in named_cells)
        )

    group_cells = build_cell_array(
        *(("matrix", row, group, value) for row, value in row_exprs.items()),
        *(("transposed", group, row, value) for row, value in row_exprs.items()),
        ("col_sum", "", group, sum(map(zeroifnull, row_exprs.values()))),
        ("doubled", "passed", group, 2 * passed),
    )
    aggregate_cells = build_cell_array(
        *(
            ("row_sum", row, "", zeroifnull(F.sum(value)))
            for row, value in row_exprs.items()
        ),
        ("dot", "", "", zeroifnull(F.sum(passed * row_exprs["failed"]))),
    )
    sums = groups.agg(aggregate_cells.alias("cells")).select(inline("cells"))
    return groups.select(inline(group_cells)).union(sums)


def fit_pass_line(spark: SparkSession, data_dir: str, new_size: int = 200) -> DataFrame:
    """Regress pass count on group size, then predict for each group and for ``new_size``."""
    groups = read_table(spark, data_dir, "study_groups").select(
        "group_name", "total", "passed"
    )
    predicted = ols_predict(
        groups, ols_fit(groups, "total", "passed"), "total", "predicted_passed"
    )
    return predicted.withColumn(f"predicted_at_{new_size}", linear_prediction(new_size))


def matrix_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract approved from enrolled student counts, aligned on group and subject labels."""
    entries = _read_entries(spark, data_dir)
    difference = matrices.subtract(
        _select_matrix(entries, "enrolled"), _select_matrix(entries, "approved")
    )
    return difference.toDF(ROW, COLUMN, "enrolled", "approved", "failed")


def matrix_row_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's dot product of approved and failed counts across subjects."""
    dot_products = matrices.dot_product(
        matrix_difference(spark, data_dir), "approved", "failed"
    )
    return dot_products.filter("shared_columns > 0")


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each stored matrix."""
    cells = matrices.matrix_from_entries(_read_entries(spark, data_dir), [_NAME])
    return matrices.matrix_transpose(cells)


def matrix_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row and column sums of each stored matrix."""
    cells = matrices.matrix_from_entries(_read_entries(spark, data_dir), [_NAME])

    def select_margin(axis: str, label_col: str, sums: DataFrame) -> DataFrame:
        return sums.select(_NAME, lit(axis), label_col, "cell_count", VALUE)

    row_sums = select_margin("row", ROW, matrices.matrix_row_sums(cells, [_NAME]))
    col_sums = select_margin("column", COLUMN, matrices.matrix_col_sums(cells, [_NAME]))
    return row_sums.union(col_sums).toDF(
        _NAME, "axis", "axis_label", "cell_count", "cell_sum"
    )


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the approved (groups by subjects) and credits (subjects by skills) matrices."""
    entries = _read_entries(spark, data_dir)
    approved, credits = (
        materialize(matrices.matrix_from_entries(_select_matrix(entries, name)))
        for name in ("approved", "credits")
    )
    return matrices.matrix_multiply(approved, credits)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embeddings' Gram matrix (X^T X), with an intercept column for least squares."""
    return gram.gram_matrix(read_table(spark, data_dir, "embeddings"), "embedding")


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.filter_finite_entries(read_table(spark, data_dir, "matrix_cells"))


def _select_matrix(entries: DataFrame, name: str) -> DataFrame:
    return entries.filter(F.col(_NAME) == name).drop(_NAME)
