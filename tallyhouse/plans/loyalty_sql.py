"""RFM scores and loyalty segments in DuckDB SQL."""

from tallyhouse.plans.customers_sql import recency_sql
from tallyhouse.plans.orders_sql import TYPED_ORDERS, quintile_edges_sql
from tallyhouse.plans.training_set_sql import TRAINING_SET


def _segment_sql(score: str) -> str:
    return f"""
        CASE WHEN {score} <= 4 THEN 'churned' WHEN {score} <= 7 THEN 'neutral'
             WHEN {score} <= 10 THEN 'loyal' ELSE 'vip' END"""


def _rfm_scores_sql(measures_query: str, tiebreaker: str) -> str:
    """Build a query that adds RFM scores and a loyalty segment within each ``population``."""

    def rank_score_sql(measure: str) -> str:
        rank = f"row_number() OVER (PARTITION BY population ORDER BY round({measure}, 6), {tiebreaker})"
        denominator = "greatest(count(*) OVER (PARTITION BY population) - 1, 1)"
        return f"greatest(0, ceil(5 * ({rank} - 1) / {denominator}) - 1)::INT"

    return f"""
        WITH measures AS MATERIALIZED ({measures_query}),
        bounds AS (
            SELECT population, {quintile_edges_sql("recency_days")} AS edges
            FROM measures
            GROUP BY population
        ),
        scores AS (
            SELECT measures.*,
                   len([edge FOR edge IN edges IF edge < recency_days])::INT AS recency_score,
                   {rank_score_sql("frequency")} AS frequency_score,
                   {rank_score_sql("monetary_value")} AS monetary_score
            FROM measures JOIN bounds USING (population)
        )
        SELECT *, recency_score + frequency_score + monetary_score AS rfm_score,
               {_segment_sql("rfm_score")} AS loyalty_segment
        FROM scores
    """


_CUSTOMER_MEASURES = f"""
    SELECT *, 'everyone' AS population,
           {recency_sql("last_order_date", "max(last_order_date) OVER ()")} AS recency_days,
           coalesce(total_orders, 0) AS frequency, coalesce(avg_order_value, 0) AS monetary_value
    FROM ({TRAINING_SET})
"""

FEATURE_TABLE = f"""
    WITH scored AS MATERIALIZED ({_rfm_scores_sql(_CUSTOMER_MEASURES, "customer_id, sheet_row")})
    SELECT * EXCLUDE (population),
           coalesce((SELECT channel FROM scored WHERE channel IS NOT NULL
                     GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1), 'unknown')
           AS top_channel,
           (recency_days <= 30)::INT AS is_active, (recency_days > 90)::INT AS is_inactive,
           (5 - recency_score + frequency_score + monetary_score)::DOUBLE AS engagement_score,
           ln(1 + total_orders) / nullif(max(total_orders) OVER (), 0) AS order_growth_est,
           avg_order_value / nullif(avg(avg_order_value) OVER (), 0) AS spending_index
    FROM scored
"""

CUSTOMER_FEATURES = f"""
    SELECT customer_id, sheet_row, recency_days, frequency, monetary_value, recency_score,
           frequency_score, monetary_score, rfm_score, top_channel, is_active, is_inactive,
           engagement_score, order_growth_est, spending_index, loyalty_segment
    FROM ({FEATURE_TABLE})
"""

LOYALTY_SEGMENT_COUNTS = f"""
    SELECT loyalty_segment, segment_order, count(customer_id) AS customer_count
    FROM (VALUES ('churned', 1), ('neutral', 2), ('loyal', 3), ('vip', 4))
         segments(loyalty_segment, segment_order)
    LEFT JOIN ({FEATURE_TABLE}) USING (loyalty_segment)
    GROUP BY loyalty_segment, segment_order
"""

RECENCY_INVERTED_SEGMENTS = f"""
    SELECT customer_id, sheet_row, rfm_score, loyalty_segment,
           4 - recency_score + frequency_score + monetary_score AS recent_first_score,
           {_segment_sql("recent_first_score")} AS recent_first_segment
    FROM ({FEATURE_TABLE})
"""

_STORE_MEASURES = f"""
    SELECT containerid AS population, customer AS customer_id,
           {recency_sql("max(order_date)", "max(max(order_date)) OVER (PARTITION BY containerid)")}
           AS recency_days,
           count(*) AS frequency, coalesce(avg(order_amount), 0) AS monetary_value
    FROM ({TYPED_ORDERS})
    WHERE customer IS NOT NULL AND containerid IS NOT NULL
    GROUP BY containerid, customer
"""

LOYALTY_SEGMENTS_BY_STORE = f"""
    SELECT * RENAME (population AS containerid) FROM ({_rfm_scores_sql(_STORE_MEASURES, "customer_id")})
"""
