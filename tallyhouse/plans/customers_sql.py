"""DuckDB SQL equivalents of the customer activity and contact jobs."""

from tallyhouse.plans.orders_sql import CLEAN_ORDERS


def recency_sql(start_ts: str, end_ts: str) -> str:
    """Return SQL for the whole 24-hour periods between two timestamps (9999 if either is null)."""
    return f"coalesce((epoch_us({end_ts}) - epoch_us({start_ts})) // 86400000000, 9999)"


CUSTOMER_ORDER_METRICS = f"""
    SELECT customer_id, count(*) AS total_orders, coalesce(sum(order_amount), 0) AS total_spent,
           avg(order_amount) AS avg_order_value, max(order_date) AS last_order_date
    FROM ({CLEAN_ORDERS})
    GROUP BY customer_id
"""

ORDERS_WITH_CUTOFF = f"""
    SELECT *, max(order_date) OVER () - INTERVAL 720 HOUR AS cutoff FROM ({CLEAN_ORDERS})
"""

ACTIVE_CUSTOMERS = f"""
    SELECT customer_id, count(*) AS recent_orders, max(order_date) AS last_order_date,
           cutoff AS window_start
    FROM ({ORDERS_WITH_CUTOFF})
    WHERE order_date >= cutoff
    GROUP BY customer_id, cutoff
"""

FORMATTED_PHONES = """
    WITH RECURSIVE stripped(id, digits) AS (
        SELECT id, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') FROM customer_rows
        UNION ALL
        SELECT id, digits[3:] FROM stripped WHERE len(digits) > 11 AND digits LIKE '55%'
    ),
    shortest AS (SELECT id, right(arg_min(digits, len(digits)), 11) AS d FROM stripped GROUP BY id)
    SELECT id AS customer_id,
           CASE WHEN len(d) >= 10 THEN '+55 (' || d[:2] || ') ' || d[3:-5] || '-' || d[-4:]
                WHEN len(d) >= 8 THEN '+55 ' || d[:-5] || '-' || d[-4:]
                ELSE d END AS formatted_phone
    FROM shortest
"""

WINBACK_CONTACTS = f"""
    WITH buyers AS (
        SELECT m.customer_id,
               {recency_sql("last_order_date", "max(last_order_date) OVER ()")} AS recency_days,
               total_orders, total_spent, name, formatted_phone AS phone, email
        FROM ({CUSTOMER_ORDER_METRICS}) m
        JOIN customer_rows c ON c.id = m.customer_id
        JOIN ({FORMATTED_PHONES}) p ON p.customer_id = m.customer_id
    )
    SELECT (row_number() OVER (ORDER BY round(total_spent, 6) DESC, customer_id))::INT
           AS list_position, *
    FROM buyers
    WHERE recency_days > 90
    QUALIFY list_position <= 50
"""
