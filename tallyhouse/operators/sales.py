"""Sales metrics and month-on-month alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    try_divide,
    when,
)

from tallyhouse.operators.cleaning import drop_unparseable
from tallyhouse.operators.joins import attach_global_stats
from tallyhouse.operators.order_facts import revenue

ALERT_THRESHOLD = 0.10


def sales_kpis(orders_df: DataFrame) -> DataFrame:
    """Return one row: ``order_count``, ``total_revenue`` and ``mean_ticket`` of priced orders."""
    return orders_df.agg(
        count("*").alias("order_count"),
        revenue().alias("total_revenue"),
        avg("order_amount").alias("mean_ticket"),
    )


def sales_month() -> Column:
    """Truncate ``order_date`` to the first day of its month."""
    return trunc(col("order_date").cast("date"), "month").alias("sales_month")


def monthly_totals(orders_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``order_count``, ``revenue`` and ``priced_orders`` by month (null if undated)."""
    return orders_df.groupBy(*by, sales_month()).agg(
        count("*").alias("order_count"),
        revenue().alias("revenue"),
        count("order_amount").alias("priced_orders"),
    )


def monthly_revenue(orders_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``monthly_totals`` for orders with a valid date."""
    return monthly_totals(drop_unparseable(orders_df, ["order_date"]), by)


def grand_totals(totals: DataFrame) -> DataFrame:
    """Sum the output of ``monthly_totals`` into a single row."""
    metric_columns = ("order_count", "revenue", "priced_orders")
    return totals.agg(*(F.sum(name).alias(name) for name in metric_columns)).fillna(0)


def with_mean_ticket(totals: DataFrame) -> DataFrame:
    """Replace ``priced_orders`` with their average order value, ``mean_ticket``."""
    return totals.withColumn(
        "priced_orders", try_divide("revenue", "priced_orders")
    ).withColumnRenamed("priced_orders", "mean_ticket")


def fill_month_gaps(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill each group's missing months with zero totals, up to the latest month of any group.

    Window partitions here and in ``sales_trend_alert`` hold one row per month, regardless of the
    group's order volume.
    """
    next_month = lead("sales_month").over(
        Window.partitionBy(*by).orderBy("sales_month")
    )
    gap_end = coalesce(next_month, add_months("_latest", 1))
    is_original_row = col("_offset") == 0
    metric_columns = [
        name for name in monthly.columns if name not in (*by, "sales_month")
    ]
    return (
        attach_global_stats(monthly, _latest=F.max("sales_month"))
        .withColumn("_months", months_between(gap_end, "sales_month").cast("int"))
        .withColumn("_offset", explode(sequence(lit(0), col("_months") - 1)))
        .select(
            *by,
            add_months("sales_month", "_offset").alias("sales_month"),
            *(
                when(is_original_row, col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
    )


def sales_trend_alert(
    monthly: DataFrame, by: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Add the month-on-month ``revenue_change`` and an ``alert``: drop, growth or stable.

    ``monthly`` must have no gaps. Both columns are null if there is no previous month or it had
    no revenue.
    """
    previous_revenue = lag("revenue").over(
        Window.partitionBy(*by).orderBy("sales_month")
    )
    # Round so that floating-point error cannot trigger an alert at exactly the threshold.
    change = F.round("revenue_change", 12)
    alert = (
        when(change < -threshold, "drop")
        .when(change > threshold, "growth")
        .when(change.isNotNull(), "stable")
    )
    return monthly.withColumn(
        "revenue_change",
        try_divide(col("revenue") - previous_revenue, previous_revenue),
    ).withColumn("alert", alert)
