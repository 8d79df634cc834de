"""Build the typed order fact table and derive per-customer metrics from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    try_divide,
    unix_date,
)

from tallyhouse.functions.times import days_before
from tallyhouse.operators.cleaning import (
    drop_null_keys,
    drop_unparseable,
    parse_numbers,
    parse_timestamps,
)
from tallyhouse.operators.columns import (
    normalize_headers,
    rename_columns,
    require_columns,
    select_columns,
)
from tallyhouse.operators.joins import attach_global_stats
from tallyhouse.sources.storage import materialize

ACTIVE_DAYS = 30

# Maps export column names to fact table column names.
FACT_COLUMN_NAMES = {
    "id": "order_id",
    "customer": "customer_id",
    "createdat": "order_date",
    "saleschannel": "channel",
    "totalamount": "order_amount",
}

# HyperLogLog sketches of 2**14 registers have a standard error below one percent.
_SKETCH_BITS = 14


def clean_orders(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the five typed fact columns plus the raw columns in ``keep``. Supports streaming.

    Orders without a customer are dropped. Unparseable dates and amounts become null, and those
    orders are retained.
    """
    raw_df = normalize_headers(raw_df)
    columns = [*FACT_COLUMN_NAMES, *keep]
    require_columns(raw_df, columns, "the order export")
    return (
        rename_columns(select_columns(raw_df, columns), FACT_COLUMN_NAMES)
        .transform(drop_null_keys, ["customer_id"])
        .transform(parse_timestamps, ["order_date"])
        .transform(parse_numbers, ["order_amount"])
    )


def clean_store_orders(raw_df: DataFrame) -> DataFrame:
    """Return cleaned orders with their store ID (``containerid``), dropping those without one."""
    return drop_null_keys(clean_orders(raw_df, keep=["containerid"]), ["containerid"])


def deduplicate_orders(raw_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``order_id`` and the given columns, removing duplicates from overlapping exports."""
    return raw_df.select(col("id").alias("order_id"), *columns).distinct()


def revenue() -> Column:
    """Return the sum of ``order_amount``, or 0 if there are no non-null amounts."""
    return coalesce(F.sum("order_amount"), lit(0.0))


def aggregate_customer_totals(
    orders: DataFrame, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute per-customer totals that, unlike averages, can be merged incrementally.

    Every aggregate is combined map-side, so even a hot customer key shuffles one row per task.
    """
    return orders.groupBy(*by).agg(
        count("order_id").alias("total_orders"),
        revenue().alias("total_spent"),
        count("order_amount").alias("priced_orders"),
        F.max("order_date").alias("last_order_date"),
    )


def merge_customer_totals(
    existing_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    """Merge two ``aggregate_customer_totals`` results into one row per customer."""
    sums = (
        F.sum(name).alias(name)
        for name in ("total_orders", "total_spent", "priced_orders")
    )
    return (
        existing_totals.unionByName(new_totals)
        .groupBy("customer_id")
        .agg(*sums, F.max("last_order_date").alias("last_order_date"))
    )


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Replace ``priced_orders`` with the average order value, ``avg_order_value``."""
    avg_order_value = try_divide("total_spent", "priced_orders")
    return totals.withColumn("priced_orders", avg_order_value).withColumnRenamed(
        "priced_orders", "avg_order_value"
    )


def customer_order_metrics(
    orders: DataFrame, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute ``total_orders``, ``total_spent``, ``avg_order_value`` and ``last_order_date``."""
    return metrics_from_totals(aggregate_customer_totals(orders, by))


def filter_trailing_days(
    df: DataFrame, time_col: str, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Keep rows within ``days`` * 24 hours of the latest timestamp and add ``window_start``."""
    windowed = attach_global_stats(df, window_start=days_before(F.max(time_col), days))
    return windowed.filter(col(time_col) >= col("window_start"))


def active_customers(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Return customers who ordered in the trailing window, with their order counts for it."""
    return (
        filter_trailing_days(orders, "order_date", days)
        .groupBy("customer_id")
        .agg(
            count("*").alias("recent_orders"),
            F.max("order_date").alias("last_order_date"),
            F.max("window_start").alias("window_start"),
        )
    )


def daily_active_customers(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Compute rolling order counts and approximate distinct customers for each calendar day.

    Orders are scanned once to build one HyperLogLog sketch per day. Only the daily aggregates,
    not the orders, are exploded into the trailing windows that contain them.
    """
    daily_sketches = materialize(
        drop_unparseable(orders, ["order_date"])
        .groupBy(col("order_date").cast("date").alias("day"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "offset").alias("activity_day"))
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )
    epoch_day = unix_date("day")
    date_spine = (
        daily_sketches.agg(
            F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
        )
        .select(explode(sequence("first", "last")).alias("number"))
        .select(date_from_unix_date("number").alias("activity_day"))
    )
    return date_spine.join(rolling_counts, "activity_day", "left").fillna(0)


def channel_counts(df: DataFrame) -> DataFrame:
    """Count rows with a ``customer_id`` per non-null channel, as ``channel_orders``."""
    return (
        drop_null_keys(df, ["channel"])
        .groupBy("channel")
        .agg(count("customer_id").alias("channel_orders"))
    )


def get_top_channel(counts: DataFrame) -> DataFrame:
    """Return the ``top_channel`` of ``channel_counts`` in at most one row. Ties break by name."""
    ranked = counts.orderBy(desc("channel_orders"), "channel")
    return ranked.limit(1).select(col("channel").alias("top_channel"))
