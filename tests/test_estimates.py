"""Tests that approximate jobs stay within their documented error bounds."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tallyhouse.plans import (
    customers,
    listings,
    listings_sql,
    loyalty,
    loyalty_sql,
    orders_sql,
)
from tests.support import collect_rows, run_sql


def test_listing_quartiles_are_within_rank_error_bound(spark, data_dir):
    clean_listings = run_sql(listings_sql.CLEAN_LISTINGS, data_dir)
    quartiles = collect_rows(listings.approx_listing_quartiles(spark, data_dir))
    assert len(quartiles) == 30
    for col_name, quartile, count, estimate in quartiles:
        values = np.sort(clean_listings[col_name].drop_null())
        assert count == len(values)
        if not count:
            assert estimate is None
            continue
        min_rank = math.floor((quartile / 4 - 0.001) * count) - 1
        max_rank = math.ceil((quartile / 4 + 0.001) * count)
        assert (
            values.take(min_rank, mode="clip")
            <= estimate
            <= values.take(max_rank, mode="clip")
        )


def test_approx_rfm_scores_are_within_rank_error_bound(spark, data_dir):
    key_cols = ["customer_id", "sheet_row"]
    exact = run_sql(loyalty_sql.CUSTOMER_FEATURES, data_dir).to_pandas()
    approx = loyalty.approx_rfm_scores(spark, data_dir).toPandas()
    ranks = np.arange(len(exact))
    rank_tolerance = len(exact) // 100
    for measure, score in [
        ("frequency", "frequency_score"),
        ("monetary_value", "monetary_score"),
    ]:
        expected, actual = (
            scores.round(6).sort_values([measure, *key_cols])[score].values
            for scores in (exact, approx)
        )
        assert (np.diff(actual) >= 0).all()
        assert (expected.take(ranks - rank_tolerance, mode="clip") <= actual).all()
        assert (actual <= expected.take(ranks + rank_tolerance, mode="clip")).all()

    def score_recency(quantile_offset):
        bin_edges = set(
            np.quantile(approx.recency_days, np.arange(1, 5) / 5 + quantile_offset)
        )
        return sum(
            approx.recency_days > edge
            for edge in bin_edges - {approx.recency_days.min()}
        )

    assert approx.recency_score.between(score_recency(0.01), score_recency(-0.01)).all()
    component_sum = (
        approx.recency_score + approx.frequency_score + approx.monetary_score
    )
    assert (approx.rfm_score == component_sum).all()


def test_daily_active_customers_are_within_five_percent(spark, data_dir):
    query = f"SELECT order_date::DATE, customer_id FROM ({orders_sql.CLEAN_ORDERS})"
    orders = collect_rows(run_sql(f"{query} WHERE order_date IS NOT NULL", data_dir))
    daily_counts = collect_rows(
        customers.approx_daily_active_customers(spark, data_dir)
    )
    min_date = min(orders)[0]
    max_date = max(orders)[0]
    assert sorted(day for day, *_ in daily_counts) == [
        min_date + timedelta(n) for n in range((max_date - min_date).days + 1)
    ]
    for day, order_count, estimate in daily_counts:
        window_start = day - timedelta(29)
        customer_ids = [
            customer
            for order_date, customer in orders
            if window_start <= order_date <= day
        ]
        assert order_count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05)


def test_approx_jobs_handle_empty_tables(spark, empty_dir):
    assert loyalty.approx_rfm_scores(spark, empty_dir).isEmpty()
    assert customers.approx_daily_active_customers(spark, empty_dir).isEmpty()
    quartiles = collect_rows(listings.approx_listing_quartiles(spark, empty_dir))
    assert [row[2:] for row in quartiles] == [(0, None)] * 30
