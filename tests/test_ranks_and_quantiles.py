"""Distributed ranks and quantiles match their single-machine equivalents."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, pmod, row_number, struct, when

from tallyhouse.operators import quantiles, ranking, selection
from tallyhouse.operators.approximate_quantiles import approximate_quantile_bins
from tallyhouse.operators.selection import select_rows_by_rank
from tests.support import (
    assert_same_rows,
    collect_column,
    max_partition_fraction,
    collect_rows,
)


@pytest.fixture(scope="module")
def scores(table):
    """Return skewed data in which one team and one score each account for about half the rows."""
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"g{n % 40}"]),
            rng.choice([5.0, rng.random() * 10]),
        )
        for n in range(600)
    ]
    return table("id int, team string, score double", rows)


def numbers(table, values):
    return table("id int, x double", enumerate(values))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_rank_first_matches_window_row_number(scores, by):
    order_by = [desc("score"), "id"]
    expected = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    assert_same_rows(
        ranking.rank_first(scores, order_by, by=by),
        collect_rows(scores.withColumn("rank", expected)),
    )


def test_running_totals_match_window_sums(scores):
    window = Window.partitionBy("team")
    preceding_sum = F.sum("id").over(window.orderBy("score", "id")) - col("id")
    assert_same_rows(
        ranking.SortedPartitions(
            scores, ["score", "id"], ["team"], ["id"]
        ).with_running_totals(),
        collect_rows(scores.select("*", preceding_sum, F.sum("id").over(window))),
    )


def test_ties_get_average_rank(table):
    ranked = ranking.rank_average(
        numbers(table, [0.9, 0.8, 0.8, 0.0, -0.0, None, math.nan]), "x"
    )
    assert collect_column(ranked, "rank", "id") == [1, 2.5, 2.5, 4.5, 4.5, None, None]


@pytest.mark.parametrize(
    "ascending, ids", [(True, [1, 3, 2, 0]), (False, [2, 1, 3, 0])]
)
def test_nulls_sort_last_in_both_directions(table, ascending, ids):
    sorted_df = ranking.sort_rows(
        numbers(table, [None, 1.0, 2.0, 1.0]), "x", ascending, ["id"]
    )
    assert [row.id for row in sorted_df.collect()] == ids


def test_sort_spreads_duplicate_rows_across_partitions(shuffling_spark):
    value = when(col("id") % 10 > 0, 7).otherwise(col("id")).alias("x")
    skewed_df = shuffling_spark.range(8000, numPartitions=16).select(value)
    assert max_partition_fraction(ranking.sort_rows(skewed_df, "x")) < 0.4


def test_row_numbers_follow_write_order_with_multiple_files_per_task(spark, tmp_path):
    ids = spark.range(1, 101, numPartitions=3)
    ids.write.option("maxRecordsPerFile", 15).parquet(str(tmp_path / "ids"))
    numbered = ranking.number_rows_in_write_order(
        spark.read.parquet(str(tmp_path / "ids"))
    )
    assert_same_rows(numbered, [(n, n) for n in range(1, 101)])


def test_exact_quantiles_interpolate_like_numpy(scores):
    actual = dict(collect_rows(quantiles.exact_quantiles(scores, ["id", "score"], 7)))
    for name, values in scores.select("id", "score").toPandas().items():
        assert actual[name] == pytest.approx(np.quantile(values, np.arange(8) / 7))


@pytest.mark.parametrize(
    "values, bins",
    [
        ([0.0, 0.0, 0.0, 10.0, 20.0, 9999.0, None], [0, 0, 0, 0, 1, 2, None]),
        ([3.0, 3.0], [0, 0]),
        ([1.0, 2.0], [0, 4]),
    ],
)
def test_value_bins_merge_duplicate_edges(table, values, bins):
    binned = quantiles.quantile_bins_by_value(numbers(table, values), "x", "bin")
    assert collect_column(binned, "bin", "id") == bins


@pytest.mark.parametrize("bins", [[0], [0, 4], [0, 0, 1, 2, 3, 4, 4]])
def test_rank_bins_break_ties_by_key(table, bins):
    binned = quantiles.quantile_bins_by_rank(
        numbers(table, [1.0] * len(bins)), "x", ["id"], "bin"
    )
    assert collect_column(binned, "bin", "id") == bins


def test_quantile_bins_match_pandas_qcut(scores):
    score = col("score")
    actual = quantiles.quantile_bins(
        scores, by_value={"v": score}, by_rank={"r": score}, key=["id"]
    )
    actual = actual.orderBy("id").toPandas()
    assert list(actual.v) == list(
        pd.qcut(actual.score, 5, labels=False, duplicates="drop")
    )
    assert list(actual.r) == list(
        pd.qcut(actual.score.rank(method="first"), 5, labels=False)
    )


@pytest.mark.parametrize("rows", [1, 7, 100, 60_000])
def test_approximate_bins_have_rank_error_within_half_a_percent(spark, rows):
    # Breaking ties requires the second key, and the first key exceeds double precision.
    df = spark.range(rows, numPartitions=4).select(
        (pmod(F.hash("id"), lit(3)) > 0).cast("int").alias("x"),
        (2**62 + when(col("id") % 2 == 0, rows // 2).otherwise(col("id"))).alias(
            "first"
        ),
        nullif(col("id"), lit(0)).alias("second"),
    )
    binned = approximate_quantile_bins(
        df, by_value={}, by_rank={"bin": col("x")}, key=["first", "second"]
    )
    actual = np.array(collect_column(binned, "bin", ["x", "first", "second"]))
    positions = np.arange(rows)
    tolerance = rows // 200
    exact_bins = np.maximum(0, np.ceil(5 * positions / max(rows - 1, 1)) - 1)
    assert (np.diff(actual) >= 0).all()
    assert (exact_bins.take(positions - tolerance, mode="clip") <= actual).all()
    assert (actual <= exact_bins.take(positions + tolerance, mode="clip")).all()


@pytest.mark.parametrize("order", [["score"], ["team", "score", "id"]])
def test_sample_based_rank_selection_matches_full_sort(scores, order):
    df = scores.withColumn("column_name", lit("all"))
    actual = select_rows_by_rank(
        df, order, lambda n: [0, 1, n // 2, n - 1], sample_rows=60
    )
    ordered = collect_rows(scores.select(order).orderBy(order))
    assert actual == {
        "all": (600, {position: ordered[position] for position in (0, 1, 300, 599)})
    }


def test_bucket_assignment_avoids_interpreted_higher_order_functions(spark):
    df = spark.range(12).select(
        lit("n").alias("column_name"), struct("id").alias("row")
    )
    search = selection._RankSearch(12, [0])
    search.pivots = [(n,) for n in (1, 3, 5, 7, 9)]
    bucketed = selection._assign_buckets(df, {"n": search}, {"n": [0.0] * 11}).select(
        "row.id", "cell"
    )
    assert sorted(collect_rows(bucketed)) == [(n, min(n, 10)) for n in range(12)]
    assert (
        "lambdafunction"
        not in bucketed._jdf.queryExecution().optimizedPlan().toString()
    )


def test_median_of_high_cardinality_column_takes_two_scans(spark, monkeypatch):
    input_df = spark.range(100_000).selectExpr("id / 8 AS x")
    scans = []
    for name in ("collect", "toArrow"):
        fetch = getattr(type(input_df), name)
        monkeypatch.setattr(
            type(input_df), name, lambda df, fn=fetch: scans.append(df) or fn(df)
        )
    actual = quantiles.exact_quantiles(input_df, ["x"], 2)
    assert len(scans) == 2
    assert actual.first().quantiles == [0, 99_999 / 16, 99_999 / 8]


def test_rank_selection_handles_extreme_and_closely_spaced_values(table):
    clustered = [
        1 + step * scale for step in range(9) for scale in (2**-52, 2**-30, 2**-9)
    ]
    values = [*clustered, 0.0, 5e-324, 1e-323, 1.75e308, 1.76e308, 1.77e308, *[7.0] * 9]
    values += [-value for value in values]
    df = table("column_name string, value double", [("x", value) for value in values])
    expected = dict(enumerate(zip(sorted(values), strict=True)))
    assert selection.select_values_by_rank(df, range) == {"x": (len(values), expected)}
