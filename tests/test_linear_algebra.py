"""Tests for matrix operators and least squares against NumPy."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators import least_squares, matrices
from tallyhouse.operators.additive_effects import fit_additive_effects
from tallyhouse.operators.gram import gram_matrix
from tallyhouse.operators.listings import RENT, RENT_PREDICTORS
from tallyhouse.plans import listings_sql, orders_sql, rent, sales
from tallyhouse.plans import matrices as matrix_jobs
from tests.support import (
    assert_same_rows,
    collect_column,
    read_rows,
    collect_rows,
    run_sql,
)

TOTAL = [210, 180, 160, 50]
PASSED = [150, 120, 100, 20]


def to_matrix_entries(matrix):
    return [(i, j, float(value)) for (i, j), value in np.ndenumerate(matrix)]


def test_matrix_operations_on_small_input(table):
    total, passed = (
        table("col_label string, cell_value int", zip("abcd", counts, strict=True))
        for counts in (TOTAL, PASSED)
    )
    failed = matrices.subtract(total, passed)
    matrix = matrices.matrix_stack(
        {"1 total": total, "2 passed": passed, "3 failed": failed}
    )
    doubled = matrices.scalar_multiply(
        matrices.matrix_select_rows(matrix, ["2 passed"]), 2
    )
    product = matrices.matrix_multiply(matrix, matrices.matrix_transpose(matrix))

    def collect_values(df):
        return collect_column(
            df, "cell_value", [c for c in df.columns if c.endswith("label")]
        )

    dense = np.array([TOTAL, PASSED, np.subtract(TOTAL, PASSED)])
    assert collect_values(failed) == [60, 60, 60, 30]
    assert collect_values(matrices.matrix_row_sums(matrix)) == [600, 390, 210]
    assert collect_values(matrices.matrix_col_sums(matrix)) == [420, 360, 320, 100]
    assert collect_values(doubled) == [300, 240, 200, 40]
    assert collect_values(product) == list((dense @ dense.T).flat)
    assert collect_rows(matrices.dot_product(matrices.align(passed, failed))) == [
        (4, 22_800)
    ]


def test_simple_ols_fit_and_predict(table):
    df = table("total int, passed int", zip(TOTAL, PASSED, strict=True))
    fit = least_squares.ols_fit(df, "total", "passed")
    [predicted] = collect_rows(
        least_squares.ols_predict(table("total int", [(200,)]), fit, "total")
    )
    assert predicted == pytest.approx((200, 137.226027, -21.678082, 58 / 73))


def test_embedding_gram_matrix_matches_numpy(spark, sample_dir):
    x = np.array(
        [[1, *row["embedding"]] for row in read_rows(sample_dir, "embeddings")]
    )
    assert_same_rows(
        matrix_jobs.gram_matrix(spark, sample_dir), to_matrix_entries(x.T @ x)
    )


def test_gram_matrix_zero_fills_ragged_rows_and_non_finite_values(table):
    vectors = [[1.0], None, [], [2.0, None, 3.0], [math.nan, math.inf, -1.0], [1.0]]
    df = table("v array<float>", [(vector,) for vector in vectors])
    x = np.array(
        [[1, 1, 0, 0], [1, 0, 0, 0], [1, 2, 0, 3], [1, 0, 0, -1], [1, 1, 0, 0]]
    )
    assert_same_rows(gram_matrix(df, "v"), to_matrix_entries(x.T @ x))
    assert_same_rows(
        gram_matrix(df.coalesce(1), "v", False), to_matrix_entries((x.T @ x)[1:, 1:])
    )
    assert gram_matrix(df.where("v IS NULL"), "v").isEmpty()


def test_rent_coefficients_match_numpy(spark, sample_dir):
    listings = run_sql(listings_sql.CLEAN_LISTINGS, sample_dir).to_pandas()
    listings = listings[[*RENT_PREDICTORS, RENT]].dropna().assign(intercept=1)
    terms = ["intercept", *RENT_PREDICTORS]
    solution = np.linalg.lstsq(listings[terms], listings[RENT])[0].tolist()
    expected = [
        (term, value, len(listings))
        for term, value in zip(terms, solution, strict=True)
    ]
    assert_same_rows(rent.rent_least_squares(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "second, unique",
    [
        (lambda a: a * a + 1e9, True),
        (lambda a: 0.1, False),
        (lambda a: 0.3 * a - 7, False),
    ],
    ids=["far from zero", "constant", "collinear"],
)
def test_coefficients_are_null_only_when_rank_deficient(table, second, unique):
    rows = [(a, second(a), 2.0 * a + 3 * second(a)) for a in range(9)]
    fit = least_squares.multiple_ols_fit(
        table("a int, b double, y double", rows), ["a", "b"], "y"
    )
    slopes = collect_column(fit.where("term != 'intercept'"), "coefficient", "term")
    assert slopes == (pytest.approx([2, 3], rel=1e-6) if unique else [None, None])


def fit_dense_additive_model(rows):
    data = pd.DataFrame(rows, columns=["first", "second", "y"]).dropna()
    indicators = pd.get_dummies(data[["first", "second"]]).to_numpy(float)
    data["fitted"] = indicators @ np.linalg.lstsq(indicators, data.y)[0]
    return [
        (*key, len(group), float(group.y.mean()), float(group.fitted.mean()))
        for key, group in data.groupby(["first", "second"])
    ]


def test_store_and_channel_effects_match_dense_fit(spark, data_dir):
    query = f"SELECT containerid, saleschannel, order_amount FROM ({orders_sql.DISTINCT_ORDERS})"
    expected = fit_dense_additive_model(collect_rows(run_sql(query, data_dir)))
    assert_same_rows(
        sales.store_channel_least_squares(spark, data_dir), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("direct_levels", [100, 0], ids=["direct", "iterative"])
def test_both_solvers_handle_chained_and_disconnected_levels(spark, direct_levels):
    rng = random.Random(3)
    chained = [(f"s{n}", f"c{n // 2 + step}") for n in range(8) for step in (0, 1)]
    disconnected = [
        ("lone", "own"),
        ("far", "x"),
        ("far", "y"),
        ("farther", "x"),
        (None, "x"),
    ]
    level_pairs = chained + disconnected
    rows = [
        (*pair, rng.uniform(10, 90))
        for pair in level_pairs
        for _ in range(rng.randint(1, 9))
    ]
    df = spark.createDataFrame(rows, "store string, channel string, y double")
    fit = fit_additive_effects(df, "store", "channel", "y", direct_levels)
    assert_same_rows(fit, fit_dense_additive_model(rows), tolerance=1e-8)


def test_least_squares_handles_empty_tables(spark, empty_dir):
    assert sales.store_channel_least_squares(spark, empty_dir).isEmpty()
    assert (
        collect_rows(rent.rent_least_squares(spark, empty_dir).drop("term"))
        == [(None, 0)] * 9
    )
