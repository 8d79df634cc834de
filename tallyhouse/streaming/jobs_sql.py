"""DuckDB reference SQL for the expected final output of a streaming job."""

from tallyhouse.plans.orders_sql import CLEAN_ORDERS

MONTHLY_CHANNEL_REVENUE_SQL = f"""
    SELECT date_trunc('month', order_date)::DATE AS sales_month, channel, count(*) AS order_count,
           coalesce(sum(order_amount), 0) AS revenue, avg(order_amount) AS mean_ticket
    FROM (SELECT DISTINCT * FROM ({CLEAN_ORDERS}))
    WHERE order_date IS NOT NULL
    GROUP BY ALL
"""
