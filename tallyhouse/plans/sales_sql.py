"""The sales jobs in DuckDB SQL."""

from tallyhouse.plans.orders_sql import CLEAN_ORDERS, TYPED_ORDERS

_ALERT = """
    CASE WHEN round(revenue_change, 12) < -0.1 THEN 'drop'
         WHEN round(revenue_change, 12) > 0.1 THEN 'growth'
         WHEN revenue_change IS NOT NULL THEN 'stable' END
"""

SALES_KPIS = f"""
    SELECT count(*) AS order_count, coalesce(sum(order_amount), 0) AS total_revenue,
           avg(order_amount) AS mean_ticket
    FROM ({CLEAN_ORDERS})
"""

MONTHLY_SALES = f"""
    WITH orders AS (
        SELECT *, date_trunc('month', order_date)::DATE AS sales_month FROM ({CLEAN_ORDERS})
    ),
    calendar AS (
        SELECT unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE
               AS sales_month
        FROM orders
    ),
    months AS (
        SELECT sales_month, count(order_id) AS order_count,
               coalesce(sum(order_amount), 0) AS revenue, avg(order_amount) AS mean_ticket
        FROM calendar LEFT JOIN orders USING (sales_month)
        GROUP BY sales_month
    )
    SELECT *, (revenue - lag(revenue) OVER w) / nullif(lag(revenue) OVER w, 0) AS revenue_change,
           {_ALERT} AS alert
    FROM months
    WINDOW w AS (ORDER BY sales_month)
"""

STORE_SALES_ALERTS = f"""
    WITH orders AS (
        SELECT id, containerid, order_amount, date_trunc('month', order_date)::DATE AS sales_month
        FROM ({TYPED_ORDERS})
        WHERE customer IS NOT NULL AND containerid IS NOT NULL AND order_date IS NOT NULL
    ),
    calendar AS (
        SELECT containerid,
               unnest(generate_series(min(sales_month), (SELECT max(sales_month) FROM orders),
                                      INTERVAL 1 MONTH))::DATE AS sales_month
        FROM orders
        GROUP BY containerid
    ),
    months AS (
        SELECT containerid, sales_month, count(id) AS order_count,
               coalesce(round(sum(order_amount), 6), 0) AS revenue
        FROM calendar LEFT JOIN orders USING (containerid, sales_month)
        GROUP BY containerid, sales_month
    )
    SELECT *, (revenue - lag(revenue) OVER w) / nullif(lag(revenue) OVER w, 0) AS revenue_change,
           {_ALERT} AS alert
    FROM months
    WINDOW w AS (PARTITION BY containerid ORDER BY sales_month)
"""

CHANNEL_ORDER_COUNTS = f"""
    SELECT channel, count(*) AS channel_orders,
           first(channel) OVER (ORDER BY count(*) DESC, channel) AS top_channel
    FROM ({CLEAN_ORDERS})
    WHERE channel IS NOT NULL
    GROUP BY channel
"""
