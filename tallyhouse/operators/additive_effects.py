"""Two-way fixed effects: least squares with an indicator for every level of two factors.

The design matrix is never built. Rows are aggregated to one cell per combination of levels, and
the higher-cardinality (``wide``) factor is absorbed: given the other factor's effects, its own are
the mean residuals (the Frisch-Waugh-Lovell theorem). That leaves one equation per level of the
lower-cardinality (``narrow``) factor. Small systems are solved directly, and large ones by
conjugate gradients on Spark.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    struct,
)

from tallyhouse.errors import ModelError
from tallyhouse.functions.columns import named
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.gram import sparse_gram_matrix
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.storage import ScratchScope, materialize

MAX_DIRECT_LEVELS = 500

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000


def fit_additive_effects(
    df: DataFrame,
    factor_a: str,
    factor_b: str,
    y: str,
    max_direct_levels: int = MAX_DIRECT_LEVELS,
) -> DataFrame:
    """Fit ``y`` as the sum of a ``factor_a`` effect and a ``factor_b`` effect.

    Returns the ``row_count``, ``mean_value`` and ``fitted_value`` of each observed combination.
    The effects themselves are not unique, but the fitted values are.
    """
    aggregated_df = materialize(
        drop_null_keys(df, [factor_a, factor_b])
        .groupBy(named(factor_a), named(factor_b))
        .agg(count(y).alias("rows"), avg(y).alias("mean"))
        .filter("rows > 0")
    )
    cardinalities = aggregated_df.agg(
        *(count_distinct(named(name)) for name in (factor_a, factor_b))
    ).first()
    (num_levels, narrow_col), (_, wide_col) = sorted(
        zip(cardinalities, (factor_a, factor_b), strict=True)
    )
    cells = aggregated_df.select(
        named(wide_col).alias("wide"), named(narrow_col).alias("narrow"), "rows", "mean"
    )

    solve = _solve_directly if num_levels <= max_direct_levels else _solve_iteratively
    effects_df = skew_join(cells, solve(cells), "narrow")
    fitted_df = _with_wide_mean(effects_df, col("mean") - col("effect"))
    return fitted_df.select(
        *(
            col("wide" if name == wide_col else "narrow").alias(name)
            for name in (factor_a, factor_b)
        ),
        col("rows").alias("row_count"),
        col("mean").alias("mean_value"),
        (col("wide_mean") + col("effect")).alias("fitted_value"),
    )


def _solve_directly(cells: DataFrame) -> DataFrame:
    """Solve for each narrow level's ``effect`` as a small dense system on the driver."""
    spark = cells.sparkSession
    levels = _demeaned_sums(cells, col("mean")).collect()
    level_type = cells.schema["narrow"].dataType.simpleString()
    level_index_df = literal_table(
        spark,
        [(level.narrow, n) for n, level in enumerate(levels)],
        f"narrow {level_type}, n int",
    )
    # The collected lists stay small: at most one entry for each of the few narrow levels.
    sparse_vectors_df = (
        cells.join(broadcast(level_index_df), "narrow")
        .groupBy("wide")
        .agg(
            collect_list(struct("n", "rows")).alias("entries"),
            (1 / F.sum("rows")).alias("weight"),
        )
    )
    row_counts = np.array([level.rows for level in levels], dtype=float)
    normal_matrix = np.diag(row_counts)
    for i, j, gram_entry in sparse_gram_matrix(
        sparse_vectors_df, "entries", "weight", len(levels)
    ).collect():
        normal_matrix[i, j] -= gram_entry

    # This scaling puts the eigenvalues in [0, 1]. Zero eigenvalues correspond to shifting all
    # effects in a connected component of levels, which leaves the fitted values unchanged.
    scale = np.sqrt(row_counts)
    eigenvalues, eigenvectors = np.linalg.eigh(normal_matrix / np.outer(scale, scale))
    nonzero = eigenvalues > 1e-13
    rhs = np.array([level.total for level in levels]) / scale
    effects = (
        eigenvectors[:, nonzero]
        @ (rhs @ eigenvectors[:, nonzero] / eigenvalues[nonzero])
        / scale
    )
    solution = [
        (level.narrow, e) for level, e in zip(levels, effects.tolist(), strict=True)
    ]
    return literal_table(spark, solution, f"narrow {level_type}, effect double")


def _solve_iteratively(cells: DataFrame) -> DataFrame:
    """Solve for each narrow level's ``effect`` by conjugate gradients, preconditioned by row count."""
    residual = col("residual")
    direction = col("direction")
    precond_residual = residual / col("rows")
    convergence_threshold = _TOLERANCE**2 * _sum(cells, col("rows") * col("mean") ** 2)

    state_df = materialize(
        _demeaned_sums(cells, col("mean"))
        .withColumnRenamed("total", "residual")
        .withColumns({"effect": lit(0.0), "direction": precond_residual})
    )
    error = _sum(state_df, residual * precond_residual)
    scratch = ScratchScope(cells.sparkSession)
    for _ in range(_MAX_ITERATIONS):
        if error <= convergence_threshold:
            return state_df.select("narrow", "effect")
        direction_df = skew_join(
            cells, state_df.select("narrow", "direction"), "narrow"
        )
        matvec_df = _demeaned_sums(direction_df, direction).select("narrow", "total")
        iteration_df = scratch.store(state_df.join(matvec_df, "narrow"))
        scratch.release(keep_last=1)
        step_size = error / _sum(iteration_df, direction * col("total"))
        state_df = iteration_df.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * col("total"),
            }
        ).drop("total")
        prev_error = error
        error = _sum(state_df, residual * precond_residual)
        state_df = state_df.withColumn(
            "direction", precond_residual + error / prev_error * direction
        )
    raise ModelError(f"the effects did not converge in {_MAX_ITERATIONS} iterations")


def _demeaned_sums(cells: DataFrame, value: Column) -> DataFrame:
    """Demean ``value`` by wide level, then return ``rows`` and weighted ``total`` per narrow level."""
    weighted_deviation = col("rows") * (value - col("wide_mean"))
    return (
        _with_wide_mean(cells, value)
        .groupBy("narrow")
        .agg(F.sum("rows").alias("rows"), F.sum(weighted_deviation).alias("total"))
    )


def _with_wide_mean(cells: DataFrame, value: Column) -> DataFrame:
    weighted_mean = F.sum(col("rows") * value) / F.sum("rows")
    return skew_join(
        cells, cells.groupBy("wide").agg(weighted_mean.alias("wide_mean")), "wide"
    )


def _sum(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0]
