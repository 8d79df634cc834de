"""Single-pass ordinary least squares, using centred sums for stability with large offsets."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, regr_slope, when

from tallyhouse.functions.columns import named
from tallyhouse.operators.cleaning import drop_unparseable, parse_numbers
from tallyhouse.operators.columns import literal_table, select_columns
from tallyhouse.operators.joins import attach_scalar_row

# Predictors count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def ols_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a simple linear regression per group, using only complete rows.

    Returns ``row_count``, ``intercept`` and ``slope``. Both coefficients are null unless ``x``
    has at least two distinct values.
    """
    slope = when(F.min(x) < F.max(x), regr_slope(y, x))
    return (
        _drop_incomplete_rows(df, [x, y], by)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            slope.alias("slope"),
        )
    )


def linear_prediction(x: Column | float) -> Column:
    """Return the prediction for ``x`` from the ``intercept`` and ``slope`` columns."""
    return col("intercept") + col("slope") * x


def ols_predict(
    df: DataFrame, fit: DataFrame, x: str, output_col: str = "prediction"
) -> DataFrame:
    """Append the prediction for ``x``, the intercept and the slope of an ungrouped ``ols_fit``."""
    with_coefficients = attach_scalar_row(df, fit.select("intercept", "slope"))
    prediction = linear_prediction(named(x)).alias(output_col)
    return with_coefficients.select(
        *map(named, df.columns), prediction, "intercept", "slope"
    )


def multiple_ols_fit(df: DataFrame, predictors: Sequence[str], y: str) -> DataFrame:
    """Fit a multiple regression, returning a ``coefficient`` for 'intercept' and each predictor.

    All coefficients are null if there is no unique solution. Spark aggregates the means and
    covariances, and only that small system is solved on the driver. Unlike ``LinearRegression``,
    this makes it possible to detect a singular system.
    """
    names = [*predictors, y]
    columns = [named(name) for name in names]
    moments = (
        _drop_incomplete_rows(df, names)
        .agg(
            count("*").alias("rows"),
            array(*map(avg, columns)).alias("means"),
            array(*(F.min(c) < F.max(c) for c in columns[:-1])).alias("varies"),
            array(
                *(covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
            ).alias("covariances"),
        )
        .first()
    )
    terms = ["intercept", *predictors]
    solution = None
    if moments.rows >= len(terms) and all(moments.varies):
        solution = _solve_normal_equations(np.array(moments.means), moments.covariances)
    coefficients = solution or [None] * len(terms)
    return literal_table(
        df.sparkSession,
        [
            (term, value, moments.rows)
            for term, value in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, row_count bigint",
    )


def _solve_normal_equations(
    means: np.ndarray, upper_triangle: list[float]
) -> list[float] | None:
    """Solve for the intercept and slopes, treating the last variable as the target.

    Returns None if the predictors are collinear or their correlations are not finite.
    """
    covariance = np.zeros((len(means), len(means)))
    upper_indices = np.triu_indices(len(means))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle

    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def _drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return drop_unparseable(
        parse_numbers(select_columns(df, [*by, *columns]), columns), columns
    )
