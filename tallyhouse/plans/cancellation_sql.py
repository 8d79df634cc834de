"""DuckDB SQL equivalents of the cancellation jobs."""

from tallyhouse.plans.orders_sql import DISTINCT_ORDERS

_JOINED = f"""
    SELECT o.*, c.gender, c.dateofbirth, c.phone, c.email, c.status AS customer_status
    FROM ({DISTINCT_ORDERS}) o LEFT JOIN customer_rows c ON c.id = o.customer
"""


def _median(column: str) -> str:
    return f"(SELECT median({column}::DOUBLE) FROM joined)"


def _mode(column: str) -> str:
    return f"""(SELECT {column} FROM joined WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


CANCELLATION_RATES = f"""
    SELECT (isodow(order_date) - 1)::INT AS order_day_of_week, hour(order_date)::INT AS order_hour,
           count(*) AS order_count, sum(is_cancelled)::BIGINT AS cancelled_count,
           avg(is_cancelled) AS cancellation_rate
    FROM ({DISTINCT_ORDERS})
    WHERE order_date IS NOT NULL
    GROUP BY ALL
"""

SIGNAL_AUC = f"""
    WITH scores AS (
        SELECT is_cancelled,
               unnest(['totalamount', 'preparationtime', 'deliverytime', 'takeouttimeinseconds'])
               AS score_column,
               unnest([order_amount, preparationtime, deliverytime, takeouttimeinseconds]) AS score
        FROM ({DISTINCT_ORDERS})
    ),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY score_column ORDER BY score)
                  + (count(*) OVER (PARTITION BY score_column, score) - 1) / 2 AS mean_rank
        FROM scores
        WHERE score IS NOT NULL
    )
    SELECT score_column, count(*) FILTER (is_cancelled = 1) AS positives,
           count(*) FILTER (is_cancelled = 0) AS negatives,
           (avg(mean_rank) FILTER (is_cancelled = 1) - (positives + 1) / 2) / nullif(negatives, 0)
           AS auc
    FROM (VALUES ('totalamount'), ('preparationtime'), ('deliverytime'), ('takeouttimeinseconds'))
         names(score_column)
    LEFT JOIN ranked USING (score_column)
    GROUP BY score_column
"""

CLASS_WEIGHTS = f"""
    SELECT id AS order_id, is_cancelled,
           count(*) OVER () / count(DISTINCT is_cancelled) OVER ()
           / count(*) OVER (PARTITION BY is_cancelled) AS class_weight
    FROM ({DISTINCT_ORDERS})
"""

_FILLS = [
    f"SELECT '{name}', 'median', {_median(source)}, NULL, count(*) - count({source}) FROM joined"
    for name, source in (
        ("totalamount", "order_amount"),
        ("deliverytime", "deliverytime"),
    )
] + [
    f"SELECT '{name}', 'mode', NULL, {_mode(name)}, count(*) - count({name}) FROM joined"
    for name in ("paymentmethod", "city", "gender")
]
IMPUTATION_REPORT = f"""
    WITH joined AS MATERIALIZED ({_JOINED})
    SELECT *, if(fill_number IS NULL AND fill_text IS NULL, nulls_before, 0) AS nulls_after
    FROM ({" UNION ALL ".join(_FILLS)})
         fills(column_name, strategy, fill_number, fill_text, nulls_before)
"""

CANCELLATION_TABLE = f"""
    WITH joined AS MATERIALIZED ({_JOINED})
    SELECT id AS order_id, containerid, saleschannel, version, preparationtime,
           takeouttimeinseconds,
           coalesce(order_amount, {_median("order_amount")}) AS totalamount,
           coalesce(deliverytime, {_median("deliverytime")}) AS deliverytime,
           coalesce(paymentmethod, {_mode("paymentmethod")}) AS paymentmethod,
           coalesce(city, {_mode("city")}) AS city,
           coalesce(gender, {_mode("gender")}) AS gender,
           customer_status,
           CASE WHEN dateofbirth <= order_date
                THEN (strftime(order_date, '%Y%m%d')::INT - strftime(dateofbirth, '%Y%m%d')::INT)
                     // 10000 END AS customer_age,
           (isodow(order_date) - 1)::INT AS order_day_of_week, hour(order_date)::INT AS order_hour,
           month(order_date)::INT AS order_month, is_cancelled
    FROM joined
"""

ONE_HOT_ORDERS = f"""
    WITH cells AS MATERIALIZED (
        SELECT id, unnest(range(8)) AS place,
               unnest([containerid, saleschannel, version, paymentmethod, city, gender, phone,
                       email]) AS value
        FROM ({_JOINED})
    ),
    indicators AS (
        SELECT *, row_number() OVER (ORDER BY place, value) - 1 AS indicator
        FROM (SELECT DISTINCT place, value FROM cells WHERE value IS NOT NULL)
    )
    SELECT id AS order_id, (SELECT count(*) FROM indicators) AS indicator_count,
           coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), [])
           AS set_indicators
    FROM cells LEFT JOIN indicators USING (place, value)
    GROUP BY id
"""
