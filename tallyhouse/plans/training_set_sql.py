"""The customer training set in DuckDB SQL."""

from tallyhouse.plans.customers_sql import ACTIVE_CUSTOMERS, CUSTOMER_ORDER_METRICS

TRAINING_SET = f"""
    SELECT c.id AS customer_id, s.sheet_row, c.name AS name_x, c.* EXCLUDE (id, name),
           m.* EXCLUDE (customer_id), s.name AS name_y, s.* EXCLUDE (sheet_row, id, name),
           (a.customer_id IS NOT NULL)::INT AS target
    FROM customer_rows c
    LEFT JOIN ({CUSTOMER_ORDER_METRICS}) m ON m.customer_id = c.id
    LEFT JOIN ({ACTIVE_CUSTOMERS}) a ON a.customer_id = c.id
    LEFT JOIN sheet_rows s ON s.id = c.id
"""

TRAINING_SET_METRICS = f"""
    SELECT customer_id, sheet_row, total_orders, total_spent, avg_order_value, last_order_date,
           target
    FROM ({TRAINING_SET})
"""
