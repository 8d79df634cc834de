"""DuckDB reference queries for the repurchase backtest and activity rule evaluation."""

from tallyhouse.plans.customers_sql import ORDERS_WITH_CUTOFF, recency_sql

BACKTEST_SET = f"""
    SELECT c.id AS customer_id,
           {recency_sql("max(order_date) FILTER (order_date < cutoff)", "max(cutoff)")}
           AS recency_days,
           count(*) FILTER (order_date < cutoff) AS frequency,
           coalesce(sum(order_amount) FILTER (order_date < cutoff), 0) AS total_spent,
           coalesce(avg(order_amount) FILTER (order_date < cutoff), 0) AS monetary_value,
           (count(*) FILTER (order_date >= cutoff) > 0)::INT AS target
    FROM customer_rows c LEFT JOIN ({ORDERS_WITH_CUTOFF}) o ON o.customer_id = c.id
    GROUP BY c.id
"""

_FORECAST = f"SELECT *, (recency_days <= 30)::INT AS predicted FROM ({BACKTEST_SET})"

RULE_METRICS = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (ORDER BY recency_days DESC)
                  + (count(*) OVER (PARTITION BY recency_days) - 1) / 2 AS mean_rank
        FROM ({_FORECAST})
    )
    SELECT count(*) AS customer_count, avg((target = predicted)::INT) AS accuracy,
           coalesce(avg(target) FILTER (predicted = 1), 0) AS precision_score,
           coalesce(avg(predicted) FILTER (target = 1), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score
                    / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2)
           / nullif(sum(1 - target), 0) AS auc
    FROM ranked
"""

RULE_REPORT = f"""
    WITH forecast AS MATERIALIZED ({_FORECAST}),
    classes AS (
        SELECT class::VARCHAR AS report_line,
               coalesce(avg((target = class)::INT) FILTER (predicted = class), 0)
               AS precision_score,
               coalesce(avg((predicted = class)::INT) FILTER (target = class), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1_score,
               count(*) FILTER (target = class) AS support
        FROM (SELECT *, unnest(list_distinct([target, predicted])) AS class FROM forecast)
        GROUP BY class
    )
    SELECT * FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, NULL, avg((target = predicted)::INT), count(*)
    FROM forecast HAVING count(*) > 0
    UNION ALL
    SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted avg', weighted_avg(precision_score, support),
           weighted_avg(recall_score, support), weighted_avg(f1_score, support),
           sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
"""

RULE_CONFUSION = f"""
    SELECT actual_class, predicted_class, count(customer_id) AS customer_count
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual_class, predicted_class)
    LEFT JOIN ({_FORECAST}) ON target = actual_class AND predicted = predicted_class
    GROUP BY actual_class, predicted_class
"""

_RANKING_ORDER = {
    "recency_days": "recency_days",
    "frequency": "frequency DESC",
    "monetary_value": "round(monetary_value, 6) DESC",
}
TOP_DECILE_RATES = f"WITH history AS MATERIALIZED ({BACKTEST_SET})" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS score_column, count(*) // 10 AS top_count,
           avg(target) FILTER (is_top) AS top_rate, avg(target) AS base_rate
    FROM (
        SELECT target,
               row_number() OVER (ORDER BY {order}, customer_id) <= count(*) OVER () // 10 AS is_top
        FROM history
    )
    """ for name, order in _RANKING_ORDER.items()
)
