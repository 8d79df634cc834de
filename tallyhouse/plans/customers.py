"""Jobs for customer activity metrics and contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.phones import format_phone
from tallyhouse.operators import order_facts
from tallyhouse.operators.cleaning import format_phones
from tallyhouse.operators.customer_features import (
    RANKING_DECIMALS,
    activity_flags,
    add_rfm_measures,
)
from tallyhouse.operators.ranking import top_rows
from tallyhouse.operators.training_set import with_customer_key
from tallyhouse.plans.orders import clean_orders
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

CONTACT_COLUMNS = ("name", "phone", "email")


def customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total spend, average order value and last order date per customer."""
    return order_facts.customer_order_metrics(clean_orders(spark, data_dir))


def active_customers(
    spark: SparkSession, data_dir: str, days: int = order_facts.ACTIVE_DAYS
) -> DataFrame:
    """Return customers who ordered within ``days`` days of the latest order in the data."""
    return order_facts.active_customers(clean_orders(spark, data_dir), days)


def approx_daily_active_customers(
    spark: SparkSession, data_dir: str, days: int = order_facts.ACTIVE_DAYS
) -> DataFrame:
    """Estimate each day's distinct active customer count over the trailing ``days`` days."""
    return order_facts.daily_active_customers(clean_orders(spark, data_dir), days)


def format_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's phone number in the national display format."""
    customers = with_customer_key(read_table(spark, data_dir, "customer_rows"))
    return customers.select(
        "customer_id", format_phone(col("phone")).alias("formatted_phone")
    )


def winback_contacts(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return a win-back campaign contact list of the highest-spending inactive customers."""
    customers = with_customer_key(read_table(spark, data_dir, "customer_rows"))
    contacts = customers.select("customer_id", *CONTACT_COLUMNS)
    metrics = materialize(
        customer_order_metrics(spark, data_dir).join(contacts, "customer_id")
    )
    inactive_df = (
        activity_flags(add_rfm_measures(metrics))
        .filter("is_inactive = 1")
        .select(
            "customer_id",
            "recency_days",
            "total_orders",
            "total_spent",
            *CONTACT_COLUMNS
        )
    )
    sort_keys = [F.round("total_spent", RANKING_DECIMALS).desc(), "customer_id"]
    return format_phones(top_rows(inactive_df, sort_keys, count, "list_position"))
