"""Tests for the training set, customer features and sales alert using hand-computed cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import customer_features as features
from tallyhouse.operators import sales
from tallyhouse.operators.training_set import build_training_set
from tests.support import collect_column, collect_rows

LATEST_TIMESTAMP = datetime(2024, 4, 1, 1)
DAYS_BEFORE = [0, 30, 30.5, 31, 90, 91]


@pytest.fixture(scope="module")
def training_set(table):
    """Build a training set with one null-amount order per customer, except the last customer.

    Customer n's order is dated ``DAYS_BEFORE[n]`` days before ``LATEST_TIMESTAMP``.
    """
    orders = table(
        "order_id int, customer_id int, order_date timestamp_ntz, order_amount double",
        [
            (n, n, LATEST_TIMESTAMP - timedelta(days), None)
            for n, days in enumerate(DAYS_BEFORE)
        ],
    )
    customers = table("` ID ` int", [(n,) for n in range(len(DAYS_BEFORE) + 1)])
    return build_training_set(
        orders, customers, extra=table("note string", [("has no id",)])
    )


@pytest.fixture(scope="module")
def feature_table(training_set):
    features_df = features.build_customer_features(training_set)
    return features_df.orderBy("customer_id").toArrow().to_pydict()


def test_skips_sheet_without_id_column(training_set):
    metrics = ["total_orders", "total_spent", "avg_order_value", "last_order_date"]
    assert training_set.columns == ["customer_id", *metrics, "target"]


def test_null_amount_orders_are_counted_but_average_is_null(feature_table):
    assert feature_table["total_orders"] == [1] * 6 + [None]
    assert feature_table["total_spent"] == [0] * 6 + [None]
    assert (
        feature_table["avg_order_value"]
        == feature_table["spending_index"]
        == [None] * 7
    )


def test_target_uses_exact_timestamps_and_activity_flags_use_whole_days(feature_table):
    assert feature_table["recency_days"] == [0, 30, 30, 31, 90, 91, 9999]
    assert feature_table["target"] == [1, 1, 0, 0, 0, 0, 0]
    assert feature_table["is_active"] == [1, 1, 1, 0, 0, 0, 0]
    assert feature_table["is_inactive"] == [0, 0, 0, 0, 0, 1, 1]


def test_top_channel_defaults_to_unknown(feature_table):
    assert set(feature_table["top_channel"]) == {"unknown"}


def test_trends_are_null_without_order_metrics(table):
    assert collect_rows(features.spending_trends(table("customer_id int", [(1,)]))) == [
        (1, None, None)
    ]


def test_recency_can_be_inverted(training_set):
    scores = features.add_rfm_scores(
        features.add_rfm_measures(training_set), invert_recency=True
    )
    recency_component = (
        col("rfm_score") - col("frequency_score") - col("monetary_score")
    )
    assert collect_column(scores, recency_component, "customer_id") == [
        4,
        4,
        4,
        2,
        1,
        0,
        0,
    ]


def test_segment_upper_bounds_are_inclusive(table):
    scores = table(
        "score int", [(score,) for score in (-1, 0, 4, 5, 7, 8, 10, 11, 12, 13)]
    )
    segments = collect_column(scores, features.loyalty_segment(col("score")), "score")
    assert segments == [
        None,
        *(name for name in features.SEGMENTS for _ in range(2)),
        None,
    ]


@pytest.mark.parametrize(
    "revenues, alerts",
    [
        ([100.0, 110.0, 122.0, 100.0], [None, "stable", "growth", "drop"]),
        ([33.3, 36.63, 0.0, 5.0], [None, "stable", "drop", None]),
    ],
)
def test_revenue_change_of_exactly_ten_percent_is_stable(table, revenues, alerts):
    months = [
        (date(2024, month, 1), revenue)
        for month, revenue in enumerate(revenues, start=1)
    ]
    trend = sales.sales_trend_alert(table("sales_month date, revenue double", months))
    assert collect_column(trend, "alert", "sales_month") == alerts
