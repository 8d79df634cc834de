"""Physical plan checks for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql.functions import rank

from tallyhouse.plans import (
    customers,
    documents,
    exports,
    listings,
    matrices,
    orders,
    sales,
)
from tests.support import get_physical_plan, assert_scalable_plan


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Return a function that captures the physical plans of a job's result and scratch tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    scratch_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if "/scratch-" in path:
            scratch_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda job: "\n".join(
        [get_physical_plan(job(session, sample_dir)), *scratch_plans]
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (sales.sales_kpis, {"customer", "totalamount"}),
        (sales.channel_order_counts, {"customer", "saleschannel"}),
        (customers.active_customers, {"customer", "createdat"}),
        (listings.rent_histogram, {"rent_amount"}),
    ],
)
def test_scans_prune_unused_columns(plan, job, columns):
    assert get_scanned_columns(plan(job)) == columns


@pytest.mark.parametrize(
    "job, pushed",
    [
        (orders.clean_orders, "IsNotNull(customer)"),
        (exports.scan_listing_csv, "EqualTo(dataset,listings)"),
        (matrices.matrix_difference, "EqualTo(matrix_name,enrolled)"),
    ],
)
def test_filters_are_pushed_down(plan, job, pushed):
    assert pushed in plan(job)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (orders.clean_orders, 0),
        (orders.preview_orders, 0),
        (exports.scan_order_csv, 0),
        (documents.flatten_order_items, 0),
        (customers.customer_order_metrics, 1),
        (matrices.matrix_difference, 1),
        (matrices.gram_matrix, 1),
    ],
)
def test_shuffles_match_expected_count_and_follow_partial_aggregation(
    plan, job, shuffles
):
    exchange_inputs = re.findall(r"- Exchange .*\n(.*)", plan(job))
    assert len(exchange_inputs) == shuffles
    assert all("partial_" in node for node in exchange_inputs)


def test_group_matrix_report_scans_input_twice(plan):
    assert plan(matrices.group_matrix_report).count("FileScan") == 2


def test_scalability_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    ids = spark.range(10)
    for df in (
        ids.join(ids.toDF("other")),
        ids.select(rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(df)
