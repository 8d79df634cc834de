"""The customer training set: customers with their order metrics, enrichment and target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from tallyhouse.functions.times import days_before, whole_days_between
from tallyhouse.operators.cleaning import fill_constant
from tallyhouse.operators.columns import (
    normalize_headers,
    rename_columns,
    require_columns,
    select_columns,
)
from tallyhouse.operators.customer_features import NEVER_ORDERED_DAYS
from tallyhouse.operators.joins import attach_global_stats, join_with_suffixes
from tallyhouse.operators.order_facts import ACTIVE_DAYS, customer_order_metrics
from tallyhouse.sources.storage import materialize

_KEY = "customer_id"


def build_training_set(
    orders_df: DataFrame, customers_df: DataFrame, extra: DataFrame | None = None
) -> DataFrame:
    """Return customers with their order metrics, the columns of ``extra``, and ``target``.

    Orders are scanned once and aggregated to one row per customer before any join.
    """
    return assemble_training_set(
        materialize(customer_order_metrics(orders_df)), customers_df, extra
    )


def assemble_training_set(
    metrics_df: DataFrame, customers_df: DataFrame, extra: DataFrame | None = None
) -> DataFrame:
    """Build the same result as ``build_training_set`` from materialized order metrics."""
    customers_df = with_customer_key(customers_df)
    require_columns(customers_df, [_KEY], "the customer table")
    training_df = join_customer_metrics(
        customers_df.drop("target"), label_recent_purchase(metrics_df)
    )
    if extra is not None:
        training_df = join_enrichment(
            training_df, with_customer_key(extra).drop("target"), keys=customers_df
        )
    non_target_columns = [name for name in training_df.columns if name != "target"]
    return select_columns(
        fill_constant(training_df, {"target": 0}), [*non_target_columns, "target"]
    )


def with_customer_key(df: DataFrame) -> DataFrame:
    """Normalise a customer table's column names and rename ``id`` to ``customer_id``."""
    return rename_columns(normalize_headers(df), {"id": _KEY})


def label_recent_purchase(metrics_df: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Add ``target``: 1 if the customer ordered within ``days`` of the dataset's latest order."""
    with_cutoff_df = attach_global_stats(
        metrics_df, _cutoff=days_before(F.max("last_order_date"), days)
    )
    is_recent = col("last_order_date") >= col("_cutoff")
    return with_cutoff_df.withColumn("target", when(is_recent, 1).otherwise(0)).drop(
        "_cutoff"
    )


def join_customer_metrics(customers_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join customers to their order metrics, which are null for customers with no orders."""
    return join_with_suffixes(customers_df, metrics_df, _KEY, _KEY, skewed="left")


def join_enrichment(
    df: DataFrame, extra: DataFrame, key: str = _KEY, keys: DataFrame | None = None
) -> DataFrame:
    """Join ``extra`` to ``df`` if it contains the join key. Duplicate keys produce extra rows.

    ``keys`` is an optional, cheaper DataFrame with the keys of ``df``, used to detect hot keys.
    """
    if key not in extra.columns:
        return df
    return join_with_suffixes(df, extra, key, key, skewed="both", left_keys=keys)


def build_backtest_set(
    orders_df: DataFrame, customers_df: DataFrame, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Build pre-cutoff customer features, with ``target`` flagging orders on or after the cutoff.

    The cutoff is ``days`` before the latest order. Features do not overlap the target window,
    which prevents target leakage.
    """
    cutoff = col("cutoff")
    order_date = col("order_date")
    past_amount = when(order_date < cutoff, col("order_amount"))
    last_past_order_date = F.max(when(order_date < cutoff, order_date))
    history_df = (
        attach_global_stats(orders_df, cutoff=days_before(F.max(order_date), days))
        .groupBy(_KEY)
        .agg(
            whole_days_between(last_past_order_date, F.max(cutoff)).alias(
                "recency_days"
            ),
            count_if(order_date < cutoff).alias("frequency"),
            F.sum(past_amount).alias("total_spent"),
            avg(past_amount).alias("monetary_value"),
            F.max((order_date >= cutoff).cast("int")).alias("target"),
        )
    )
    backtest_df = (
        with_customer_key(customers_df).select(_KEY).join(history_df, _KEY, "left")
    )
    zero_defaults = dict.fromkeys(
        ["frequency", "total_spent", "monetary_value", "target"], 0
    )
    return fill_constant(
        backtest_df, {"recency_days": NEVER_ORDERED_DAYS, **zero_defaults}
    )
